"""Streaming jobs over an export folder: each runs its log as a stream to the end
(``availableNow``) and returns the final result read from its committed output.

Logs are read as append-only file streams in stored order; the stored tables of
the folder are the starting state.  Every job keeps its progress in a checkpoint
under a fresh folder of the session's shared work folder, so it resumes after a
stop without applying anything twice.
"""

from __future__ import annotations

import datetime
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import accounts, comments, counters, friends, likes, posts, reports, search
from agora.plans import periods
from agora.sources.schemas import LOGS, TABLES
from agora.sources.snapshots import Snapshot, current, exported, publish, published, read_steps
from agora.sources.tables import join_path, load_tables, new_output_dir
from agora.streaming.commits import commit_once, committed_parts
from agora.streaming.requests import Apply, start_request_stream, stream_outcomes, stream_state
from agora.streaming.sources import table_stream


def run_requests(spark: SparkSession, path: str, log: str, apply: Apply, start: Snapshot, out: str,
                 month: datetime.date | None = None, in_order: bool = True) -> str:
    """Stream ``log`` of ``path``, or one month of it, through ``apply``; returns the state folder."""
    source = table_stream(spark, path, log, LOGS[log])
    if month:
        source = periods.in_month(source, month)
    q = start_request_stream(spark, source, start, join_path(out, "state"), join_path(out, "checkpoint"), apply, in_order=in_order)
    q.awaitTermination()
    return join_path(out, "state")


def _from_export(spark: SparkSession, path: str, job: str, log: str, apply: Apply, out: str | None) -> str:
    start = exported(spark, path)
    # The audit log of such a stream holds its own deletions, numbered from 1.
    start = replace(start, steps=start.steps | {"post_logs": []}, last_ids=start.last_ids | {"post_logs": 0})
    return run_requests(spark, path, log, apply, start, out or new_output_dir(spark, job))


def _outcomes(spark: SparkSession, state: str, columns: str) -> DataFrame:
    got = stream_outcomes(spark, state)
    if got is None:
        return spark.createDataFrame([], columns)
    names = [c.split()[0] for c in columns.split(",")]
    return got.select(*names)


def stream_friend_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    state = _from_export(spark, path, "stream_friend_requests", "friend_requests", friends.request_friendships, out)
    return _outcomes(spark, state, "seq long, outcome string, friendship_id long")


def stream_user_registrations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    state = _from_export(spark, path, "stream_user_registrations", "signup_requests", accounts.register_users, out)
    return _outcomes(spark, state, "seq long, outcome string, user_id long")


def stream_like_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    state = _from_export(spark, path, "stream_like_requests", "like_requests", likes.apply_like_requests, out)
    return _outcomes(spark, state, "seq long, op string, outcome string, like_id long")


def stream_comment_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    state = _from_export(spark, path, "stream_comment_requests", "comment_requests", comments.apply_comment_requests, out)
    return _outcomes(spark, state, "seq long, op string, outcome string, comment_id long")


def stream_erase_requests(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    state = _from_export(spark, path, "stream_erase_requests", "erase_requests", accounts.erase_users, out)
    return _outcomes(spark, state, "seq long, outcome string, posts_removed long, likes_removed long, "
                                   "comments_removed long, friendships_removed long")


def stream_post_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete requested posts as requests arrive; the result is the audit log."""
    state = stream_state(spark, _from_export(spark, path, "stream_post_audit", "post_requests", posts.delete_posts, out))
    return read_steps(spark, "post_logs", state.steps["post_logs"] if state else [])


def stream_engagement_counters(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep both counters of every post current; the result has the posts with any change."""
    folder = _from_export(spark, path, "stream_engagement_counters", "counter_changes", counters.count_changes, out)
    named, state = stream_outcomes(spark, folder), stream_state(spark, folder)
    if named is None:
        return spark.createDataFrame([], "post_id long, like_count long, comment_count long")
    now = read_steps(spark, "posts", state.steps["posts"])
    return now.join(named, "post_id", "left_semi").select("post_id", "like_count", "comment_count")


def stream_trending_posts(spark: SparkSession, path: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Each day's posts with the greatest gain in likes and comments, from counter events as they arrive.

    A late event counts for the day of its time.  Every micro-batch adds its sums, so the ranking is current after each.
    """
    out = out or new_output_dir(spark, "stream_trending_posts")
    state = run_requests(spark, path, "counter_changes", counters.daily_gains, exported(spark, path), out, in_order=False)
    gains = stream_outcomes(spark, state)
    return counters.top_gains(spark.createDataFrame([], "day date, post_id long, gain long") if gains is None else gains, k)


# The column in which a job's outcomes name the row that a request added.
NEW_IDS = {accounts.register_users: "user_id", posts.add_posts: "post_id", likes.apply_like_requests: "like_id",
           comments.apply_comment_requests: "comment_id", friends.request_friendships: "friendship_id"}


def stream_from_snapshot(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run all months but the last as batches, then handle the last one's requests as they arrive.

    Each log's stream starts from the snapshot that is current when it begins, and publishes the next when it ends.
    After a stop, a run with the same ``out`` goes on with the stream that was running.  Returns one row per request
    of the last month: its log, outcome and the id of the row it added.
    """
    out = out or new_output_dir(spark, "stream_from_snapshot")
    store, months = join_path(out, "store"), periods.request_months(spark, path)
    columns = "log_name string, seq long, outcome string, new_id long"
    if not months:
        return spark.createDataFrame([], columns)
    finished = {s.label for _, s in published(spark, store)}
    if not any(label and label > str(months[-1]) for label in finished):
        periods.run_months(spark, path, store, months[:-1])
    handled = []
    for k, (log, apply) in enumerate(periods.STEPS):
        label, folder = f"{months[-1]} {k} {apply.__name__}", join_path(out, f"{k}-{apply.__name__}")
        if label not in finished:
            number, start = current(spark, store)
            state = run_requests(spark, path, log, apply, start, folder, months[-1])
            publish(spark, store, replace(stream_state(spark, state) or start, label=label), number)
        outcomes = stream_outcomes(spark, join_path(folder, "state"))
        if outcomes is not None:
            new_id = F.col(NEW_IDS[apply]) if apply in NEW_IDS else F.lit(None).cast("long")
            if "op" in outcomes.columns:
                new_id = F.when(F.col("op") == "insert", new_id)
            handled.append(outcomes.select(F.lit(log).alias("log_name"), "seq", "outcome", new_id.alias("new_id")))
    return reduce(DataFrame.union, handled) if handled else spark.createDataFrame([], columns)


def stream_user_activity(spark: SparkSession, path: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Per-user activity counts kept in checkpointed streaming state; a row that arrives again counts once.

    A micro-batch takes all rows that have arrived, or ``files_per_trigger`` files of each table.  Each one visits every
    partition of the state, so the fewer they are, the less is reported to Spark's driver.
    """
    out = out or new_output_dir(spark, "stream_user_activity")
    feeds = [table_stream(spark, path, name, TABLES[name], files_per_trigger)
             .select("user_id", F.lit(kind).alias("kind"), F.col(key).alias("row_id"))
             for name, kind, key in (("posts", "total_posts", "post_id"), ("likes", "total_likes", "like_id"),
                                     ("comments", "total_comments", "comment_id"))]
    counts = (reduce(lambda a, b: a.unionByName(b), feeds)
              .where(F.col("user_id").isNotNull()).dropDuplicates(["kind", "row_id"])
              .groupBy("user_id", "kind").agg(F.count(F.lit(1)).alias("n")))
    updates_root = join_path(out, "updates")

    def each(batch: DataFrame, batch_id: int) -> None:
        commit_once(spark, updates_root, batch_id, lambda target: batch.write.parquet(target))

    q = (counts.writeStream.outputMode("update").foreachBatch(each)
               .option("checkpointLocation", join_path(out, "checkpoint"))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    parts = committed_parts(spark, updates_root)
    users = load_tables(spark, path).users
    if not parts:
        return reports.user_activity_report(users, *[spark.createDataFrame([], TABLES[n])
                                                     for n in ("posts", "likes", "comments")])
    latest = (spark.read.schema("user_id long, kind string, n long").parquet(*parts)
              .groupBy("user_id").pivot("kind", ["total_posts", "total_likes", "total_comments"]).agg(F.max("n")))
    joined = users.select("user_id", "username", "email").join(latest, "user_id", "left")
    return joined.select("user_id", "username", "email",
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                           for c in ("total_posts", "total_likes", "total_comments")]).orderBy("user_id")


def stream_post_index(spark: SparkSession, path: str, out: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Extend the term index as posts arrive; a post seen before adds nothing.

    A micro-batch takes all posts that have arrived, or ``files_per_trigger`` files; each one visits every partition of the state.
    """
    out = out or new_output_dir(spark, "stream_post_index")
    arriving = table_stream(spark, path, "posts", TABLES["posts"], files_per_trigger).dropDuplicates(["post_id"])
    parts_root = join_path(out, "index")

    def each(batch: DataFrame, batch_id: int) -> None:
        commit_once(spark, parts_root, batch_id, lambda target: search.build_term_index(batch).write.parquet(target))

    q = (arriving.writeStream.foreachBatch(each)
                 .option("checkpointLocation", join_path(out, "checkpoint"))
                 .trigger(availableNow=True).start())
    q.awaitTermination()
    parts = committed_parts(spark, parts_root)
    schema = "term string, post_id long, positions array<int>"
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
