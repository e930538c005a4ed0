"""Snapshots carried forward by changes, against whole tables; ids, indexes and streams that start from them."""

import datetime
from collections import defaultdict

import pytest
from conftest import data_dir
from test_streams import redeliver, split_folder

from agora.functions.sequencing import seq_bucket
from agora.operators import accounts, posts, reports, search
from agora.plans import jobs, periods
from agora.sources import snapshots
from agora.sources.schemas import LOGS, PRIMARY_KEYS, TABLES
from agora.sources.tables import read_log, write_table
from agora.streaming import jobs as streams

NOW = datetime.datetime(2026, 3, 31, 12, 0)


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def all_rows(tables):
    return {name: rows(df) for name, df in tables.items()}


@pytest.fixture(scope="module")
def months(spark, tmp_path_factory):
    """The monthly run over the smallest tables, and its store."""
    store = str(tmp_path_factory.mktemp("months") / "store")
    return periods.monthly_term_index(spark, data_dir("sf0.001"), store), store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_changes_make_the_whole_tables(spark, tmp_path, folder):
    start = snapshots.exported(spark, data_dir(folder))
    for log, apply in periods.STEPS:
        result = apply(snapshots.read_snapshot_tables(spark, start), read_log(spark, data_dir(folder), log))
        after, _ = snapshots.store_result(spark, start, result, str(tmp_path / apply.__name__))
        found = snapshots.read_snapshot_tables(spark, after)
        for name in TABLES:
            assert rows(getattr(found, name)) == rows(getattr(result.tables, name)), (apply.__name__, name)


def test_monthly_snapshots_match_whole_tables_in_turn(spark, months, tmp_path, monkeypatch):
    folder, (_, store) = data_dir("sf0.001"), months
    t = snapshots.read_snapshot_tables(spark, snapshots.exported(spark, folder))
    last = {name: max((r[0] for r in getattr(t, name).select(key).collect()), default=0) for name, key in PRIMARY_KEYS.items()}
    last["posts"] = max(last["posts"], *(r["post_id"] for r in t.post_logs.collect()))
    expected = {}
    for month in periods.request_months(spark, folder):
        for k, (log, apply) in enumerate(periods.STEPS):
            object.__setattr__(t, "last_ids", dict(last))
            result = apply(t, periods.in_month(read_log(spark, folder, log), month))
            issued = [r.asDict() for r in result.outcomes.collect()]
            t = result.tables.replace(**{name: write_table(getattr(result.tables, name), str(tmp_path / f"{month}-{k}-{name}"))
                                         for name in result.changed})
            for name, key in PRIMARY_KEYS.items():
                ids = [r[0] for r in getattr(t, name).select(key).collect()] + [r.get(key) or 0 for r in issued]
                last[name] = max(last[name], *ids, 0)
        expected |= {(month, name): (df.count(), last[name]) for name, df in t.items()}
    # Merging the stored steps early changes nothing.
    monkeypatch.setattr(snapshots, "FAN_IN", 2)
    merged = str(tmp_path / "merged")
    for where in (store, merged):
        report = periods.monthly_snapshots(spark, folder, where).collect()
        assert {(r["month"], r["table_name"]): (r["row_count"], r["last_id"]) for r in report} == expected
        assert all_rows(snapshots.read_snapshot_tables(spark, snapshots.current(spark, where)[1])) == all_rows(t)


def test_monthly_index_matches_a_rebuild(spark, months):
    report, store = months
    held, got = [], {(str(r["month"]), r["term"]): tuple(r)[2:] for r in report.collect()}
    for _, snapshot in snapshots.published(spark, store):
        index = search.build_term_index(snapshots.read_steps(spark, "posts", snapshot.steps["posts"]))
        assert rows(index) == rows(snapshots.read_steps(spark, "term_index", snapshot.steps["term_index"]))
        terms = defaultdict(set)
        for r in index.collect():
            terms[r["term"]].add(r["post_id"])
        held.append((snapshot.label, terms))
    expected = {}
    for (_, before), (label, now) in zip(held, held[1:]):
        for term in before.keys() | now.keys():
            if before[term] != now[term]:
                expected[label, term] = (len(now[term] - before[term]), len(before[term] - now[term]), len(now[term]))
    assert got == expected


def test_the_last_month_as_streams_gives_the_same_tables(spark, months, tmp_path):
    folder, add_rest = split_folder(data_dir("sf0.001"), ["signup_requests", "post_requests", "like_requests"], 3, 3)
    for name in ("accept_requests", "post_logs"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    redeliver(folder, "like_requests")
    out = str(tmp_path / "live")
    first = streams.stream_from_snapshot(spark, folder, out).collect()
    stored = snapshots.published(spark, out + "/store")
    again = streams.stream_from_snapshot(spark, folder, out).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first)) and len(snapshots.published(spark, out + "/store")) == len(stored)
    by_month = [s for _, s in snapshots.published(spark, months[1])]
    assert all_rows(snapshots.read_snapshot_tables(spark, stored[-1][1])) == all_rows(snapshots.read_snapshot_tables(spark, by_month[-1]))
    assert stored[-1][1].last_ids == by_month[-1].last_ids
    month = periods.request_months(spark, folder)[-1]
    expected = set()
    for log in periods.REQUEST_LOGS:
        handled = periods.in_month(read_log(spark, data_dir("sf0.001"), log), month)
        if log == "post_requests":
            handled = handled.where("op in ('insert', 'delete')")
        expected |= {(log, r["seq"]) for r in handled.collect()}
    assert {(r["log_name"], r["seq"]) for r in first} == expected and len(first) == len(expected)


def test_ids_of_erased_accounts_are_not_issued_again(spark, tmp_path):
    # Accounts and sign-ups are made up for the test.
    t = snapshots.read_snapshot_tables(spark, snapshots.Snapshot({}))
    users = spark.createDataFrame([(1, "an", "x", "an@example.test", NOW), (2, "binh", "x", "binh@example.test", NOW)], TABLES["users"])
    snapshot, _ = snapshots.store_result(spark, snapshots.Snapshot({}), accounts.Result(
        t, users.select("user_id"), {"users": accounts.Change(added=users)}), str(tmp_path / "start"))
    erase = spark.createDataFrame([(1, 2, NOW)], LOGS["erase_requests"])
    sign_up = spark.createDataFrame([(1, "chi", "x", "chi@example.test", NOW)], LOGS["signup_requests"])
    for name, apply, requests in (("erase", accounts.erase_users, erase), ("register", accounts.register_users, sign_up)):
        result = apply(snapshots.read_snapshot_tables(spark, snapshot), requests)
        snapshot, _ = snapshots.store_result(spark, snapshot, result, str(tmp_path / name))
    assert sorted(r["user_id"] for r in snapshots.read_snapshot_tables(spark, snapshot).users.collect()) == [1, 3]
    assert snapshot.last_ids["users"] == 3


def test_a_failed_run_leaves_the_current_snapshot(spark, tmp_path, monkeypatch):
    store, folder = str(tmp_path / "store"), data_dir("sf0.001")
    snapshots.publish(spark, store, snapshots.exported(spark, folder), 0)
    before = snapshots.current(spark, store)

    def fail(*_):
        raise RuntimeError("stopped half way")

    monkeypatch.setattr(periods, "STEPS", (*periods.STEPS[:2], ("post_requests", fail)))
    with pytest.raises(RuntimeError, match="half way"):
        periods.monthly_snapshots(spark, folder, store)
    assert snapshots.current(spark, store) == before
    snapshots.publish(spark, store, before[1], 1)
    with pytest.raises(snapshots.PublishedMeanwhile):
        snapshots.publish(spark, store, before[1], 1)


def test_a_second_index_run_reads_only_new_posts(spark, tmp_path, monkeypatch):
    store, folder = str(tmp_path / "store"), data_dir("sf0.001")
    jobs.update_term_index(spark, folder, store)
    read = []
    build = search.build_term_index
    monkeypatch.setattr(search, "build_term_index", lambda df: read.append(df.count()) or build(df))
    index = jobs.update_term_index(spark, folder, store)
    now = snapshots.read_snapshot_tables(spark, snapshots.current(spark, store)[1]).posts
    assert rows(index) == rows(build(now))
    assert read == [posts.add_posts(snapshots.read_snapshot_tables(spark, snapshots.exported(spark, folder)),
                                    read_log(spark, folder, "post_requests")).changes["posts"].added.count()]


def test_phrases_and_prefixes(spark):
    texts = ["the state of art", "state in art", "state cat", "the cat", "theory", "spark cluster", "cluster spark"]
    table = spark.createDataFrame([(k, 1, t, 0, 0, NOW) for k, t in enumerate(texts)], TABLES["posts"])

    def found(all_of=(), any_of=(), none_of=()):
        return sorted(r["post_id"] for r in search.search_posts_boolean(table, all_of, any_of, none_of).collect())

    assert found(["state of art"]) == [0]
    assert found(["the state"]) == [0]
    assert found(["th*"]) == [4]
    assert found(["THE *"]) == [4]
    assert found(["Spark clúster"]) == [5]
    assert found(["of the", "cat"]) == [2, 3]  # a phrase without a term is dropped
    assert found([], ["spark", "cat"], ["the cat"]) == [2, 5, 6]
    assert found(["the"], ["theory"]) == [4]
    assert found(["the"], [], ["cat"]) == []


def test_retention_does_not_depend_on_the_zone(spark):
    stamp = datetime.datetime(2026, 3, 2, 0, 30)  # a Monday, shortly after midnight
    users = spark.createDataFrame([(1, "an", "x", "y", stamp - datetime.timedelta(7))], TABLES["users"])
    said = spark.createDataFrame([(1, 1, 1, "text", stamp)], TABLES["comments"])
    others = [spark.createDataFrame([], TABLES[name]) for name in ("posts", "likes")]
    try:
        for zone in ("UTC", "Asia/Bangkok", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            report = reports.user_retention(users, *others, said).orderBy("weeks_since").collect()
            assert [tuple(r) for r in report] == [(datetime.date(2026, 2, 23), 0, 1, 0), (datetime.date(2026, 2, 23), 1, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_one_far_value_leaves_ranges_even(spark):
    table = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long")).withColumnRenamed("id", "seq")
    sizes = table.withColumn("range", seq_bucket(table, "seq", 500)).groupBy("range").count().collect()
    assert len(sizes) >= 15 and max(r["count"] for r in sizes) <= 1500
    ends = table.withColumn("range", seq_bucket(table, "seq", 500)).groupBy("range").agg({"seq": "min"}).orderBy("range").collect()
    assert [r[1] for r in ends] == sorted(r[1] for r in ends)
