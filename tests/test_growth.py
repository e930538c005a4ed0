"""Work that must not grow with the number of tables or partitions, on small rows made for it."""

import datetime

import pytest
from pyspark.sql import functions as F

from agora.functions.sequencing import assign_ids
from agora.operators import accounts, friends, likes, posts, reports, search
from agora.plans import periods
from agora.sources import snapshots
from agora.sources.schemas import INDEXES, LOGS, STORED, TABLES
from agora.sources.tables import Tables, join_path, new_output_dir
from agora.streaming.requests import commit_batch, stream_outcomes


def test_erase_impact_counts_all_tables_in_one_aggregation(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    users = frame([(1,), (2,), (3,)], "user_id long")
    posts = frame([(10, 1), (11, 1), (12, 2)], "post_id long, user_id long")
    # The first row is by account 1 and on its own post, so it counts once.
    acts = frame([(10, 1), (10, 2), (12, 1), (12, 3), (99, 3)], "post_id long, user_id long")
    friends = frame([(1, 2), (3, 1), (1, 1)], "user_id long, friend_id long")
    ids = frame([(1,), (1,), (2,), (7,), (None,)], "user_id long")
    got = reports.erase_impact(users, posts, acts, acts, friends, ids)
    assert sorted(map(tuple, got.collect())) == [(1, True, 2, 3, 3, 3), (2, True, 1, 3, 3, 1), (7, False, 0, 0, 0, 0)]
    # A join per table would keep the sorted rows of all of them in the memory of one task.
    assert "LeftOuter" not in got._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_short_frame_is_numbered_in_few_pieces(spark, many_partitions):
    numbered = assign_ids(spark.range(1000).selectExpr("1000 - id AS seq"), ["seq"], 7, "new_id")
    assert [tuple(r) for r in numbered.orderBy("seq").select("seq", "new_id").collect()] == [(k, k + 7) for k in range(1, 1001)]
    assert numbered.rdd.getNumPartitions() < 10


def _made_tables(spark) -> Tables:
    """Tables whose rows are made by Spark's range, so that a plan that reads them again says so."""
    at = "timestamp_ntz'2024-01-01 00:00:00' AS created_at"
    rows = lambda *columns: spark.range(1, 6).selectExpr(*columns)
    return Tables(
        users=rows("id AS user_id", "concat('u', id) AS username", "'p' AS password", "concat(id, '@x') AS email", at),
        posts=rows("id AS post_id", "id AS user_id", "'text' AS content", "0L AS like_count", "0L AS comment_count", at),
        comments=rows("id AS comment_id", "1L AS post_id", "id AS user_id", "'text' AS content", at),
        likes=rows("id AS like_id", "id AS user_id", "1L AS post_id", at),
        friends=rows("id AS friendship_id", "id AS user_id", "id + 1 AS friend_id", "'pending' AS status", at),
        post_logs=rows("id AS log_id", "id + 100 AS post_id", "'text' AS post_content", "timestamp_ntz'2024-01-01 00:00:00' AS deleted_at"))


@pytest.mark.parametrize("apply, columns, expected", [
    (accounts.register_users, ["if(id = 1, 'U1', concat('new', id)) AS username", "'p' AS password", "concat('n', id) AS email"],
     [(1, "username_taken", None), (2, "ok", 6), (3, "ok", 7)]),
    (posts.add_posts, ["'insert' AS op", "0L AS post_id", "id * 2 AS user_id", "'text' AS content"],
     [(1, "ok", 6), (2, "ok", 7), (3, "missing_parent", None)]),
    (posts.delete_posts, ["'delete' AS op", "id AS post_id", "id AS user_id", "'text' AS content"],
     [(1, "has_children", None), (2, "ok", 6), (3, "ok", 7)]),
    (friends.request_friendships, ["id AS user_id", "id + 2 AS friend_id", "'pending' AS status"],
     [(1, "ok", 6), (2, "ok", 7), (3, "ok", 8)]),
])
def test_outcomes_are_read_without_judging_the_requests_again(spark, apply, columns, expected):
    requests = spark.range(1, 4).selectExpr("id AS seq", *columns, "timestamp_ntz'2024-02-01 00:00:00' AS ts")
    outcomes = apply(_made_tables(spark), requests).outcomes
    assert sorted(map(tuple, outcomes.collect())) == expected
    assert "Range (" not in outcomes._jdf.queryExecution().optimizedPlan().toString()


def test_only_changed_tables_are_counted_for_a_snapshot(spark, monkeypatch):
    folder = new_output_dir(spark, "test")
    tables = _made_tables(spark)
    for name in STORED:
        getattr(tables, name).write.parquet(join_path(folder, f"{name}.parquet"))
    store, first = join_path(folder, "store"), snapshots.exported(spark, folder)
    snapshots.publish(spark, store, first, 0)
    change = snapshots.Change(removed=spark.range(2, 4).withColumnRenamed("id", "like_id"))
    second = snapshots.store_change(spark, first, "likes", change, join_path(folder, "changes"))
    counted, read = [], snapshots.read_steps
    monkeypatch.setattr(snapshots, "read_steps", lambda spark, name, steps: counted.append(name) or read(spark, name, steps))
    snapshots.publish(spark, store, second, 1)
    assert counted == ["likes"]
    assert snapshots.current(spark, store)[1].row_counts == dict.fromkeys(TABLES, 5) | {"likes": 3, "post_logs": 0}


def test_changed_terms_read_the_index_once(spark):
    # Posts 1 to 4 hold "t1" and "t0" in turn; an entry without a post id stays, and ids may be named twice or be unknown.
    before = spark.range(1, 5).selectExpr("concat('t', id % 2) AS term", "id AS post_id", "array(0) AS positions")
    before = before.union(spark.createDataFrame([("t0", None, [0])], INDEXES["term_index"]))
    added = spark.createDataFrame([("t1", 9, [0]), ("new", 9, [1])], INDEXES["term_index"])
    removed = spark.createDataFrame([(1,), (1,), (3,), (7,), (None,)], "post_id long")
    changes = search.term_changes(before, added, removed)
    assert sorted(map(tuple, changes.collect())) == [("new", 1, 0, 1), ("t1", 1, 2, 1)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    nothing = search.term_changes(before, added.limit(0), removed.where("post_id = 7"))
    assert nothing.columns == ["term", "posts_added", "posts_removed", "posts"] and nothing.isEmpty()


def test_the_monthly_index_reads_no_table_of_posts(spark, monkeypatch):
    folder = new_output_dir(spark, "test")
    tables, at = _made_tables(spark), "timestamp_ntz'2024-02-01 00:00:00' AS ts"
    for name in STORED:
        rows = getattr(tables, name)
        (rows.limit(0) if name in ("likes", "comments") else rows).write.parquet(join_path(folder, f"{name}.parquet"))
    asked = spark.range(1, 4).selectExpr("id AS seq", "if(id < 3, 'insert', 'delete') AS op", "id + 3 AS post_id", "id AS user_id", "'text word' AS content", at)
    for name in periods.REQUEST_LOGS:
        rows = asked if name == "post_requests" else spark.createDataFrame([], LOGS[name])
        rows.write.parquet(join_path(folder, f"{name}.parquet"))
    indexed, read, seen = periods._index_new_posts, periods.read_steps, []
    monkeypatch.setattr(periods, "read_steps", lambda spark, name, steps: seen.append(name) or read(spark, name, steps))
    monkeypatch.setattr(periods, "_index_new_posts", lambda *a: seen.clear() or indexed(*a))
    # Posts 6 and 7 are new; post 6 is gone again within the month.
    got = sorted(tuple(r)[1:] for r in periods.monthly_term_index(spark, folder, join_path(folder, "store")).collect())
    assert got == [("text", 1, 0, 6), ("word", 1, 0, 1)]
    assert seen == ["term_index"]


def test_requests_stored_by_month_are_read_by_month(spark):
    folder, months = new_output_dir(spark, "test"), [datetime.date(2024, m, 1) for m in (1, 2)]
    times = [datetime.datetime(2024, 1, 31, 23, 59), datetime.datetime(2024, 2, 1), None, datetime.datetime(2024, 3, 1), datetime.datetime(2024, 2, 1)]
    rows = [(seq, 1, at) for seq, at in zip((1, 2, 3, 4, 2), times)]
    log = spark.createDataFrame(rows, LOGS["erase_requests"])
    log.write.parquet(join_path(folder, "erase_requests.parquet"))
    stored = periods.by_month(spark, folder, "erase_requests", months, join_path(folder, "stored"))
    for month, expected in zip([*months, datetime.date(2024, 3, 1)], ([1], [2, 2], [])):
        got = periods.in_month(stored, month)
        assert got.columns == log.columns and sorted(r["seq"] for r in got.collect()) == expected
        assert "PartitionFilters: [isnotnull(month" in got._jdf.queryExecution().executedPlan().toString()


AT = datetime.datetime(2024, 2, 1)


def _read_again(df) -> bool:
    return "Range (" in df._jdf.queryExecution().optimizedPlan().toString()


def test_removed_likes_are_found_without_reading_the_likes_again(spark):
    # Account 2 has liked post 1 twice; a like without an account stays.
    tables = _made_tables(spark)
    more = spark.createDataFrame([(6, 2, 1, AT), (7, None, 1, AT)], TABLES["likes"])
    requests = [(1, "delete", 2, 1, AT), (1, "delete", 2, 1, AT), (2, "insert", 3, 1, AT), (3, "delete", None, 1, AT), (4, "delete", 9, 1, AT)]
    result = likes.apply_like_requests(tables.replace(likes=tables.likes.union(more)), spark.createDataFrame(requests, LOGS["like_requests"]))
    assert sorted(tuple(r)[::2] for r in result.outcomes.select("seq", "op", "outcome").collect()) == [
        (1, "ok"), (2, "duplicate_key"), (3, "null_value"), (4, "no_match")]
    removed = result.changes["likes"].removed
    assert sorted(r["like_id"] for r in removed.collect()) == [2, 6]
    assert not _read_again(removed)


def test_accepted_friendships_are_found_without_reading_the_friendships_again(spark):
    # Friendship 1 is from account 1 to 2; it is stored twice, and others lack an account or a status.
    tables = _made_tables(spark)
    more = [(1, 1, 2, "Pending ", AT), (6, 1, None, "pending", AT), (7, 7, 8, None, AT), (8, 5, 4, "accepted", AT)]
    requests = [(1, 2, 1, AT), (2, 2, 1, AT), (3, None, 1, AT), (4, 8, 7, AT), (5, 5, 4, AT), (6, 1, 1, AT)]
    tables = tables.replace(friends=tables.friends.union(spark.createDataFrame(more, TABLES["friends"])))
    result = friends.accept_friendships(tables, spark.createDataFrame(requests, LOGS["accept_requests"]))
    assert sorted(map(tuple, result.outcomes.collect())) == [
        (1, "ok", 1), (2, "already_accepted", None), (3, "null_value", None), (4, "no_match", None), (5, "already_accepted", None), (6, "self_request", None)]
    accepted = result.changes["friends"].added
    assert accepted.columns == tables.friends.columns
    assert sorted(tuple(r)[:4] for r in accepted.collect()) == [(1, 1, 2, "accepted")] * 2
    assert not _read_again(accepted)


def test_only_new_rows_are_counted_for_a_table_that_has_grown(spark, monkeypatch):
    folder = new_output_dir(spark, "test")
    tables, store = _made_tables(spark), join_path(folder, "store")
    snapshot = snapshots.store_change(spark, snapshots.Snapshot({}), "likes", snapshots.Change(added=tables.likes), join_path(folder, "0"))
    number, read, counted = snapshots.publish(spark, store, snapshot, 0), snapshots.read_steps, []
    monkeypatch.setattr(snapshots, "read_steps", lambda spark, name, steps: counted.append(len(steps)) or read(spark, name, steps))
    # Rows are added, one is added again, one is replaced, and two are removed.
    more = tables.likes.withColumn("like_id", F.col("like_id") + 5)
    changes = [(snapshots.Change(added=more), 10), (snapshots.Change(added=more.limit(1)), 11),
               (snapshots.Change(added=tables.likes.limit(1), replaces=True), 11), (snapshots.Change(removed=more.limit(1)), 9)]
    for k, (change, expected) in enumerate(changes, 1):
        snapshot = snapshots.store_change(spark, snapshot, "likes", change, join_path(folder, str(k)))
        number = snapshots.publish(spark, store, snapshot, number)
        assert snapshots.current(spark, store)[1].row_counts == dict.fromkeys(TABLES, 0) | {"likes": expected}
    assert counted == [1, 1, 4, 5]


def test_a_micro_batch_reads_what_has_arrived_once(spark):
    folder, seen = new_output_dir(spark, "test"), []
    requests = spark.range(1, 4).selectExpr("id AS seq", "id AS user_id", "id + 2 AS friend_id", "'pending' AS status", "timestamp_ntz'2024-02-01 00:00:00' AS ts")

    def apply(t, batch):
        seen.append(_read_again(batch))
        return friends.request_friendships(t, batch)

    start = snapshots.store_change(spark, snapshots.Snapshot({}), "users", snapshots.Change(added=_made_tables(spark).users), join_path(folder, "users"))
    commit_batch(spark, start, join_path(folder, "state"), apply, requests, 0)
    commit_batch(spark, start, join_path(folder, "state"), apply, requests.limit(0), 1)
    # Requests that arrive again change nothing.
    commit_batch(spark, start, join_path(folder, "state"), apply, requests, 2)
    assert sorted(tuple(r) for r in stream_outcomes(spark, join_path(folder, "state")).collect()) == [(1, "ok", 1), (2, "ok", 2), (3, "ok", 3)]
    assert seen == [False]
