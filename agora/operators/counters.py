"""Engagement counters: applying ordered +n/-n events with a floor at zero on every step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.sequencing import ROWS_PER_BUCKET, floored_result, floored_walk, one_per_seq, seq_bucket
from agora.operators.result import Change, Result
from agora.sources.tables import Tables, cut_lineage

KINDS = {"like": "like_count", "comment": "comment_count"}


def apply_steps(posts: DataFrame, steps: DataFrame, counter: str,
                rows_per_bucket: int = ROWS_PER_BUCKET, bucket=None, how: str = "left") -> DataFrame:
    """Apply ``steps`` (post_id, seq, delta; one row per step) to ``posts[counter]``.

    Each step sets ``count = max(count + delta, 0)``.  Posts without steps keep
    their stored value, or are left out with an ``inner`` join; steps for unknown posts change nothing.
    """
    walk = floored_walk(steps.where(F.col("post_id").isNotNull()), ["post_id"], "seq", "delta",
                        rows_per_bucket, bucket)
    joined = posts.join(walk, "post_id", how)
    return joined.withColumn(counter, floored_result(F.col(counter), F.col("total"), F.col("low"))) \
                 .drop("total", "low")


def stepped_posts(posts: DataFrame, steps: DataFrame, counter: str, bucket=None) -> DataFrame:
    """Only the posts that ``steps`` name, as :func:`apply_steps` leaves them."""
    return apply_steps(posts, steps, counter, bucket=bucket, how="inner").select(*posts.columns)


def apply_counter_changes(posts: DataFrame, changes: DataFrame,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Posts with both counters after an ordered log of counter events.

    Rows sharing a seq are one change; only kinds ``like`` and ``comment`` count;
    ``ts`` plays no part.  The scan per post and kind runs in seq buckets, so a
    viral post's events spread over many tasks.
    """
    events = one_per_seq(changes).where(F.col("kind").isin(*KINDS))
    walk = floored_walk(events, ["post_id", "kind"], "seq", "delta",
                        bucket=seq_bucket(changes, "seq", rows_per_bucket))
    out = posts
    for kind, counter in KINDS.items():
        part = walk.where(F.col("kind") == kind).drop("kind")
        out = (out.join(part, "post_id", "left")
                  .withColumn(counter, floored_result(F.col(counter), F.col("total"), F.col("low")))
                  .drop("total", "low"))
    return out.select(*posts.columns)


def count_changes(t: Tables, changes: DataFrame) -> Result:
    """The tables after a log of counter events; one outcome row per post that has any: ``post_id``."""
    named = changes.where(F.col("kind").isin(*KINDS)).select("post_id").distinct()
    posts = cut_lineage(apply_counter_changes(t.posts.join(named, "post_id", "left_semi"), changes))
    rest = t.posts.join(posts, "post_id", "left_anti")
    return Result(t.replace(posts=rest.unionByName(posts)), posts.select("post_id"), {"posts": Change(added=posts, replaces=True)})


def daily_gains(t: Tables, changes: DataFrame) -> Result:
    """Nothing changes; the outcomes are how much each post gained per ``day``, by the time of the events."""
    events = one_per_seq(changes).where(F.col("kind").isin(*KINDS)).join(t.posts.select("post_id"), "post_id", "left_semi")
    gains = events.groupBy(F.col("ts").cast("date").alias("day"), "post_id").agg(F.sum("delta").cast("long").alias("gain"))
    return Result(t, gains)


def top_gains(gains: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` posts with the greatest gain above zero; equal gains go by the smaller id."""
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("gain").desc(), "post_id"))
    days = gains.groupBy("day", "post_id").agg(F.sum("gain").alias("gain")).where("gain > 0")
    return days.withColumn("position", place).where(F.col("position") <= k).select("day", "position", "post_id", "gain")


# Reference SQL (DuckDB): a recursive replay of every post's events, one step at
# a time, as the original triggers applied them.
COUNTERS_AFTER_CHANGES_SQL = """
WITH RECURSIVE ev AS (
  SELECT DISTINCT seq, post_id, kind, delta FROM counter_changes
  WHERE kind IN ('like', 'comment') AND post_id IN (SELECT post_id FROM posts)
), ord AS (
  SELECT post_id, kind, delta, row_number() OVER (PARTITION BY post_id, kind ORDER BY seq) AS rn FROM ev
), walk(post_id, kind, rn, c) AS (
  SELECT p.post_id, k.kind, 0, CASE k.kind WHEN 'like' THEN p.like_count ELSE p.comment_count END
  FROM posts p CROSS JOIN (VALUES ('like'), ('comment')) AS k(kind)
  UNION ALL
  SELECT w.post_id, w.kind, o.rn, greatest(w.c + o.delta, 0)
  FROM walk w JOIN ord o ON o.post_id = w.post_id AND o.kind = w.kind AND o.rn = w.rn + 1
), last AS (
  SELECT post_id, kind, arg_max(c, rn) AS c FROM walk GROUP BY post_id, kind
)
SELECT post_id, max(c) FILTER (WHERE kind = 'like') AS like_count,
       max(c) FILTER (WHERE kind = 'comment') AS comment_count
FROM last GROUP BY post_id
"""
