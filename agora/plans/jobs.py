"""Batch jobs over an export folder of the social tables.

Every job takes ``(spark, path)``: ``path`` holds one Parquet dataset per table
(``users.parquet``, ``like_requests.parquet``, ...).  Jobs that change tables
write their outputs under a fresh folder in the session's shared work folder
(``agora.output.dir`` or ``spark.checkpoint.dir``) and return their report read
back from storage, so the returned frame does not recompute the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import accounts, checks, counters, influence, merging, reports, search, views
from agora.operators import comments as comments_ops
from agora.operators import friends as friends_ops
from agora.operators import likes as likes_ops
from agora.operators import posts as posts_ops
from agora.operators.result import Change, Result
from agora.plans import ingest
from agora.sources import snapshots
from agora.sources.schemas import INGESTED_LOGS
from agora.sources.tables import (
    MARKER,
    Tables,
    join_path,
    load_tables,
    new_output_dir,
    read_log,
    with_new_log,
    write_table,
    write_snapshot,
    write_text_file,
)


# ---------------------------------------------------------------- reports


def user_activity_report(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.user_activity_report(t.users, t.posts, t.likes, t.comments)


def recount_engagement(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.recount_engagement(t.posts, t.likes, t.comments)


def repair_engagement_counters(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    changes, repaired = reports.repair_engagement_counters(t.posts, t.likes, t.comments)
    out = new_output_dir(spark, "repair_engagement_counters")
    repaired.write.parquet(join_path(out, "posts"))
    stored = write_table(changes, join_path(out, "changes"))
    write_text_file(spark, join_path(out, MARKER), "posts,changes")
    return stored


def erase_impact(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    ids = read_log(spark, path, "erase_requests")
    return reports.erase_impact(t.users, t.posts, t.comments, t.likes, t.friends, ids)


def user_retention(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return reports.user_retention(t.users, t.posts, t.likes, t.comments)


def post_log_report(spark: SparkSession, path: str) -> DataFrame:
    """Every audit row with its author and the request that removed the post, after deletions and erasures."""
    t = load_tables(spark, path)
    deletes, erasures = read_log(spark, path, "post_requests"), read_log(spark, path, "erase_requests")
    deleted = posts_ops.delete_posts(t, deletes)
    erased = accounts.erase_users(deleted.tables, erasures)

    def ok(r: Result, requests: DataFrame, key: str) -> DataFrame:
        seqs = r.outcomes.where("outcome = 'ok'").select("seq")
        return requests.join(seqs, "seq", "left_semi").select(key, F.col("seq").alias("request_seq")).distinct()

    by_erasure = t.posts.select("post_id", "user_id").join(ok(erased, erasures, "user_id"), "user_id").drop("user_id")
    columns = ["log_id", "post_id", "deleted_at"]
    nothing = [F.lit(None).cast("string").alias("cause"), F.lit(None).cast("long").alias("request_seq")]
    logs = (t.post_logs.select(*columns, *nothing)
            .union(deleted.changes["post_logs"].added.join(ok(deleted, deletes, "post_id"), "post_id")
                   .select(*columns, F.lit("request"), "request_seq"))
            .union(erased.changes["post_logs"].added.join(by_erasure, "post_id").select(*columns, F.lit("erasure"), "request_seq")))
    return reports.deleted_posts_by_author(logs, t.posts)


# ---------------------------------------------------------------- views and lookups


def user_info(spark: SparkSession, path: str) -> DataFrame:
    return views.user_info(load_tables(spark, path).users)


def post_engagement(spark: SparkSession, path: str) -> DataFrame:
    return views.post_engagement(load_tables(spark, path).posts)


def find_users_by_username(spark: SparkSession, path: str) -> DataFrame:
    probes = read_log(spark, path, "signup_requests").select(F.col("username").alias("probe"))
    return views.find_users_by_key(load_tables(spark, path).users, probes, "username")


def find_users_by_email(spark: SparkSession, path: str) -> DataFrame:
    probes = read_log(spark, path, "signup_requests").select(F.col("email").alias("probe"))
    return views.find_users_by_key(load_tables(spark, path).users, probes, "email")


def find_users_by_id(spark: SparkSession, path: str) -> DataFrame:
    return views.find_users_by_id(load_tables(spark, path).users, read_log(spark, path, "erase_requests"))


def friendships_of(spark: SparkSession, path: str) -> DataFrame:
    return views.friendships_of(load_tables(spark, path).friends, read_log(spark, path, "erase_requests"))


def friend_feed(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return friends_ops.friend_feed(t.users, t.friends, t.posts)


def rank_accounts(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return influence.rank_accounts(t.users, t.posts, t.likes, t.comments)


def trending_terms(spark: SparkSession, path: str) -> DataFrame:
    return search.trending_terms(load_tables(spark, path).posts)


def hash_signup_passwords(spark: SparkSession, path: str) -> DataFrame:
    return views.hash_passwords(read_log(spark, path, "signup_requests"))


# ---------------------------------------------------------------- checks


def _stored(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return dict(load_tables(spark, path).items())


def check_required(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_required(_stored(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_lengths(_stored(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_primary_keys(_stored(spark, path))


def check_account_keys(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_account_keys(load_tables(spark, path).users)


def check_like_pairs(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_like_pairs(load_tables(spark, path).likes)


def check_references(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_references(_stored(spark, path))


def check_deletable(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    deletes = read_log(spark, path, "post_requests").where(F.col("op") == "delete")
    return checks.check_deletable(t.posts, t.likes, t.comments, deletes)


def check_status(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_status(load_tables(spark, path).friends)


def check_friend_pairs(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_friend_pairs(load_tables(spark, path).friends)


# ---------------------------------------------------------------- writes


def publish(spark: SparkSession, job: str, result: Result) -> DataFrame:
    """Write the changed tables and the outcomes into a new folder, marker last.

    Readers take a folder only once its marker exists, so a failed run leaves
    nothing half-written in use.  Returns the outcomes read back from storage.
    """
    out = new_output_dir(spark, job)
    tables = dict(result.tables.items())
    for name in result.changed:
        tables[name].write.parquet(join_path(out, name))
    result.outcomes.write.parquet(join_path(out, "outcomes"))
    write_text_file(spark, join_path(out, MARKER), ",".join(result.changed))
    return spark.read.parquet(join_path(out, "outcomes"))


def _log(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_log(spark, path, name)


def add_posts(spark: SparkSession, path: str) -> DataFrame:
    r = posts_ops.add_posts(load_tables(spark, path), _log(spark, path, "post_requests"))
    return publish(spark, "add_posts", r)


def delete_posts(spark: SparkSession, path: str) -> DataFrame:
    r = posts_ops.delete_posts(with_new_log(load_tables(spark, path)), _log(spark, path, "post_requests"))
    return publish(spark, "delete_posts", r)


def add_likes(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "add_likes", likes_ops.add_likes(load_tables(spark, path), _log(spark, path, "like_requests")))


def remove_likes(spark: SparkSession, path: str) -> DataFrame:
    r = likes_ops.remove_likes(load_tables(spark, path), _log(spark, path, "like_requests"))
    return publish(spark, "remove_likes", r)


def apply_like_requests(spark: SparkSession, path: str) -> DataFrame:
    r = likes_ops.apply_like_requests(load_tables(spark, path), _log(spark, path, "like_requests"))
    return publish(spark, "apply_like_requests", r)


def add_comments(spark: SparkSession, path: str) -> DataFrame:
    r = comments_ops.add_comments(load_tables(spark, path), _log(spark, path, "comment_requests"))
    return publish(spark, "add_comments", r)


def remove_comments(spark: SparkSession, path: str) -> DataFrame:
    r = comments_ops.remove_comments(load_tables(spark, path), _log(spark, path, "comment_requests"))
    return publish(spark, "remove_comments", r)


def apply_comment_requests(spark: SparkSession, path: str) -> DataFrame:
    r = comments_ops.apply_comment_requests(load_tables(spark, path), _log(spark, path, "comment_requests"))
    return publish(spark, "apply_comment_requests", r)


def apply_counter_changes(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    posts = counters.apply_counter_changes(t.posts, _log(spark, path, "counter_changes"))
    out = new_output_dir(spark, "apply_counter_changes")
    stored = write_table(posts, join_path(out, "posts"))
    write_text_file(spark, join_path(out, MARKER), "posts")
    return stored.select("post_id", "like_count", "comment_count")


def request_friendships(spark: SparkSession, path: str) -> DataFrame:
    r = friends_ops.request_friendships(load_tables(spark, path), _log(spark, path, "friend_requests"))
    return publish(spark, "request_friendships", r)


def accept_friendships(spark: SparkSession, path: str) -> DataFrame:
    r = friends_ops.accept_friendships(load_tables(spark, path), _log(spark, path, "accept_requests"))
    return publish(spark, "accept_friendships", r)


def register_users(spark: SparkSession, path: str) -> DataFrame:
    r = accounts.register_users(load_tables(spark, path), _log(spark, path, "signup_requests"))
    return publish(spark, "register_users", r)


def erase_users(spark: SparkSession, path: str) -> DataFrame:
    r = accounts.erase_users(with_new_log(load_tables(spark, path)), _log(spark, path, "erase_requests"))
    return publish(spark, "erase_users", r)


def merge_accounts(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, "merge_accounts", merging.merge_accounts(load_tables(spark, path)))


# ---------------------------------------------------------------- search


def build_term_index(spark: SparkSession, path: str) -> DataFrame:
    return search.build_term_index(load_tables(spark, path).posts)


def search_posts(spark: SparkSession, path: str) -> DataFrame:
    return search.search_posts(load_tables(spark, path).posts)


def search_posts_boolean(spark: SparkSession, path: str) -> DataFrame:
    return search.search_posts_boolean(load_tables(spark, path).posts)


def _current_index(spark: SparkSession, path: str, store: str | None) -> DataFrame:
    """Bring the stored index in step with the post requests of ``path`` and publish it with the posts.

    Posts and index come from the current snapshot of ``store``.  If it has no index yet, or no store is given, the
    posts at hand are indexed first; from then on only the text of new posts is read.
    """
    out = new_output_dir(spark, "term_index")
    store = store or join_path(out, "store")
    number, snapshot = snapshots.current(spark, store)
    snapshot = snapshot or snapshots.exported(spark, path)
    t = snapshots.read_snapshot_tables(spark, snapshot)
    if "term_index" not in snapshot.steps:
        given = Change(added=search.by_term(search.build_term_index(t.posts)))
        snapshot = snapshots.store_change(spark, snapshot, "term_index", given, join_path(out, "given"))
    requests = _log(spark, path, "post_requests")
    # Both kinds of request are judged against the tables as they were.
    for apply in (posts_ops.delete_posts, posts_ops.add_posts):
        snapshot, _ = snapshots.store_result(spark, snapshot, apply(t, requests), join_path(out, apply.__name__))
    added = spark.read.parquet(join_path(out, "add_posts", "posts", "added"))
    removed = spark.read.parquet(join_path(out, "delete_posts", "posts", "removed"))
    change = Change(added=search.by_term(search.build_term_index(added)), removed=removed)
    snapshot = snapshots.store_change(spark, snapshot, "term_index", change, join_path(out, "changes"))
    snapshots.publish(spark, store, snapshot, number)
    return snapshots.read_steps(spark, "term_index", snapshot.steps["term_index"])


def update_term_index(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Bring the stored post index in step with a period's post requests and write it."""
    return _current_index(spark, path, store)


def search_stored_index(spark: SparkSession, path: str, searches: Sequence[str] = search.DEFAULT_SEARCHES,
                        store: str | None = None) -> DataFrame:
    """Answer many searches from the stored index, after the period's post requests."""
    return search.search_index(_current_index(spark, path, store), searches)


# ---------------------------------------------------------------- ingestion and snapshots


def _counts_frame(spark: SparkSession, counts: dict[str, int], key: str, value: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{key} string, {value} long")


def load_tables_report(spark: SparkSession, path: str) -> DataFrame:
    """Load the six tables with their fixed schemas and count the rows as stored."""
    t = load_tables(spark, path)
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in t.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_tables(spark: SparkSession, path: str) -> DataFrame:
    """Write a complete snapshot of the tables into a new folder, marker last."""
    t = load_tables(spark, path)
    target = join_path(new_output_dir(spark, "write_tables"), "snapshot")
    counts = write_snapshot(t, target)
    return _counts_frame(spark, counts, "table_name", "row_count")


def ingest_social_tables(spark: SparkSession, path: str) -> DataFrame:
    """Validate the raw tables; write the kept rows and the quarantine; marker last."""
    t = load_tables(spark, path)
    out = new_output_dir(spark, "ingest_social_tables")
    judged = ingest.judge_social_tables(t, lambda name, rows: write_table(rows, join_path(out, "judged", name)))
    kept, quarantine = ingest.split_judged(judged)
    for name, df in kept.items():
        df.write.parquet(join_path(out, name))
    stored = write_table(quarantine, join_path(out, "quarantine"))
    write_text_file(spark, join_path(out, MARKER), ",".join(list(kept) + ["quarantine"]))
    return stored


def ingest_request_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven logs with fixed schemas; write one row per seq and quarantine the rest."""
    out = new_output_dir(spark, "ingest_request_logs")
    rows = []
    for name in INGESTED_LOGS:
        raw = read_log(spark, path, name)
        good, bad = ingest.split_log(name, raw)
        good.write.parquet(join_path(out, name))
        bad.write.parquet(join_path(out, "quarantine", name))
        good_n = spark.read.parquet(join_path(out, name)).count()
        bad_n = spark.read.parquet(join_path(out, "quarantine", name)).count()
        rows.append((name, raw.count(), good_n + bad_n, bad_n))
    write_text_file(spark, join_path(out, MARKER), ",".join(INGESTED_LOGS))
    return spark.createDataFrame(rows, "log_name string, row_count long, request_count long, quarantined long")


# ---------------------------------------------------------------- periodic jobs


def daily_engagement_update(spark: SparkSession, path: str) -> DataFrame:
    """Apply a period's like and comment logs; write likes, comments and posts."""
    t = load_tables(spark, path)
    out = new_output_dir(spark, "daily_engagement_update")
    # Both logs' judgements are checkpointed, so each table below is computed and written once.
    liked = likes_ops.apply_like_requests(t, _log(spark, path, "like_requests"))
    commented = comments_ops.apply_comment_requests(t, _log(spark, path, "comment_requests"))
    posts = (liked.tables.posts.drop("comment_count")
             .join(commented.tables.posts.select("post_id", "comment_count"), "post_id")
             .select(*t.posts.columns))
    liked.tables.likes.write.parquet(join_path(out, "likes"))
    commented.tables.comments.write.parquet(join_path(out, "comments"))
    liked.outcomes.write.parquet(join_path(out, "outcomes", "likes"))
    commented.outcomes.write.parquet(join_path(out, "outcomes", "comments"))
    stored = write_table(posts, join_path(out, "posts"))
    write_text_file(spark, join_path(out, MARKER), "likes,comments,posts")
    return stored.select("post_id", "like_count", "comment_count")
