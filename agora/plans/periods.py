"""Carrying the tables forward period by period, from each snapshot to the next.

Every run starts from the current snapshot of a store, applies the request logs one after another, stores what they
change and publishes the result as the next snapshot.  A run that is started again goes on after the last period that
was published.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from agora.operators import accounts, comments, friends, likes, posts, search
from agora.operators.result import Change, Result
from agora.sources.schemas import LOGS, TABLES
from agora.sources.snapshots import (
    Snapshot,
    current,
    exported,
    publish,
    published,
    read_snapshot_tables,
    read_steps,
    store_change,
    store_result,
)
from agora.sources.tables import Tables, join_path, new_output_dir, read_log, write_table

# Which job handles which log, in the order in which a period's logs are applied.
STEPS: tuple[tuple[str, Callable[[Tables, DataFrame], Result]], ...] = (
    ("signup_requests", accounts.register_users),
    ("post_requests", posts.add_posts),
    ("post_requests", posts.delete_posts),
    ("like_requests", likes.apply_like_requests),
    ("comment_requests", comments.apply_comment_requests),
    ("friend_requests", friends.request_friendships),
    ("accept_requests", friends.accept_friendships),
    ("erase_requests", accounts.erase_users),
)
REQUEST_LOGS = tuple(dict.fromkeys(log for log, _ in STEPS))


def _step_folder(folder: str, k: int, apply: Callable) -> str:
    return join_path(folder, f"{k}-{apply.__name__}")


def apply_logs(spark: SparkSession, snapshot: Snapshot, logs: Mapping[str, DataFrame], folder: str) -> tuple[Snapshot, list]:
    """Apply the given logs in order, each to the tables that the one before left.

    Returns the next snapshot, not published yet, and for each step its log, its operator and the path of its outcomes.
    """
    done = []
    for k, (log, apply) in enumerate(STEPS):
        if log in logs:
            result = apply(read_snapshot_tables(spark, snapshot), logs[log])
            snapshot, outcomes = store_result(spark, snapshot, result, _step_folder(folder, k, apply))
            done.append((log, apply, outcomes))
    return snapshot, done


# ---------------------------------------------------------------- months


def request_months(spark: SparkSession, path: str) -> list[datetime.date]:
    """First days of the months in which any request log has a row, ascending."""
    days = [read_log(spark, path, log).select(F.trunc("ts", "month").alias("month")).distinct() for log in REQUEST_LOGS]
    return [r["month"] for r in reduce(DataFrame.union, days).distinct().orderBy("month").collect()]


def by_month(spark: SparkSession, path: str, log: str, months: Sequence[datetime.date], folder: str) -> DataFrame:
    """One log's requests of the given months, stored by month, so that a month's jobs read no others."""
    month = F.trunc("ts", "month")
    target = join_path(folder, log)
    read_log(spark, path, log).where(month.isin(*months)).withColumn("month", month).write.partitionBy("month").parquet(target)
    return spark.read.schema(StructType([*LOGS[log], StructField("month", DateType())])).parquet(target)


def in_month(requests: DataFrame, month: datetime.date) -> DataFrame:
    """One month's requests; of logs stored by month, only that month's files are read."""
    of = F.col("month") if "month" in requests.columns else F.trunc("ts", "month")
    return requests.where(of == F.lit(month)).drop("month")


def _stored_posts(spark: SparkSession, folder: str, part: str, jobs: Sequence[Callable]) -> DataFrame:
    """What the given jobs stored under ``folder`` as the ``part`` of posts that they added or removed."""
    paths = [join_path(_step_folder(folder, k, apply), "posts", part) for k, (_, apply) in enumerate(STEPS) if apply in jobs]
    return spark.read.schema(TABLES["posts"] if part == "added" else "post_id long").parquet(*paths)


def _index_new_posts(spark: SparkSession, before: Snapshot, now: Snapshot, folder: str) -> Snapshot:
    """Bring the stored term index from one snapshot to the next and report the terms concerned.

    Which posts are new or gone is known from what the month's jobs stored, so neither snapshot's posts are read.
    """
    added = _stored_posts(spark, folder, "added", [posts.add_posts])
    gone = _stored_posts(spark, folder, "removed", [posts.delete_posts, accounts.erase_users]).distinct()
    gone = write_table(gone, join_path(folder, "gone_posts"))
    new = write_table(search.build_term_index(added.join(gone, "post_id", "left_anti")), join_path(folder, "new_terms"))
    now = store_change(spark, now, "term_index", Change(added=search.by_term(new), removed=gone), folder)
    report = join_path(folder, "term_changes")
    search.term_changes(read_steps(spark, "term_index", before.steps["term_index"]), new, gone).write.parquet(report)
    return replace(now, report=report)


def run_months(spark: SparkSession, path: str, store: str, months: list[datetime.date], index: bool = False) -> None:
    """Publish one snapshot per month in ``store``, which starts with the tables of the export folder ``path``.

    With ``index``, each snapshot also holds the term index of its posts.
    """
    number, snapshot = current(spark, store)
    if snapshot is None:
        snapshot = exported(spark, path, deleted_posts=True)
        if index:
            given = search.by_term(search.build_term_index(read_snapshot_tables(spark, snapshot).posts))
            snapshot = store_change(spark, snapshot, "term_index", Change(added=given), new_output_dir(spark, "given_index"))
        number = publish(spark, store, snapshot, number)
    months = [month for month in months if snapshot.label is None or str(month) > snapshot.label]
    if not months:
        return
    stored = new_output_dir(spark, "requests_by_month")
    requests = {log: by_month(spark, path, log, months, stored) for log in REQUEST_LOGS}
    for month in months:
        folder = new_output_dir(spark, f"month-{month}")
        logs = {log: in_month(df, month) for log, df in requests.items()}
        following, done = apply_logs(spark, snapshot, logs, folder)
        if index:
            following = _index_new_posts(spark, snapshot, following, folder)
        snapshot = replace(following, label=str(month))
        number = publish(spark, store, snapshot, number)


def monthly_snapshots(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Carry all tables forward month by month; returns rows and last issued id per month and table."""
    store = store or new_output_dir(spark, "monthly_snapshots")
    run_months(spark, path, store, request_months(spark, path))
    rows = [(datetime.date.fromisoformat(s.label), name, count, s.last_ids[name])
            for _, s in published(spark, store) if s.label for name, count in s.row_counts.items()]
    return spark.createDataFrame(rows, "month date, table_name string, row_count long, last_id long")


def monthly_term_index(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Carry the term index forward beside the snapshots; returns the terms whose posts changed, per month."""
    store = store or new_output_dir(spark, "monthly_term_index")
    run_months(spark, path, store, request_months(spark, path), index=True)
    reports = [spark.read.parquet(s.report).withColumn("month", F.lit(s.label).cast("date"))
               for _, s in published(spark, store) if s.report]
    if not reports:
        return spark.createDataFrame([], "month date, term string, posts_added long, posts_removed long, posts long")
    return reduce(DataFrame.union, reports).select("month", "term", "posts_added", "posts_removed", "posts")


# ---------------------------------------------------------------- one period


def apply_all_requests(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Apply every request log of a period and publish the next snapshot.

    Starts from the current snapshot of ``store``, at first from the tables in ``path``.  Returns the number of
    requests per log, job and outcome.
    """
    folder = new_output_dir(spark, "apply_all_requests")
    store = store or join_path(folder, "store")
    number, snapshot = current(spark, store)
    logs = {log: read_log(spark, path, log) for log in REQUEST_LOGS}
    snapshot, done = apply_logs(spark, snapshot or exported(spark, path, deleted_posts=True), logs, folder)
    publish(spark, store, snapshot, number)
    counts = [spark.read.parquet(outcomes).groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))
              .select(F.lit(log).alias("log_name"), F.lit(apply.__name__).alias("job"), "outcome", "requests")
              for log, apply, outcomes in done]
    return reduce(DataFrame.union, counts)
