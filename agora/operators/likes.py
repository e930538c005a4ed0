"""Likes: inserts and removals applied in seq order, with the like counter kept in step.

A (user, post) pair is either liked or not.  Requests of a pair depend on each
other only through that state, and the state before a request follows from the
previous request of the pair and the pair's stored rows:

* both user and post exist: after an insert the pair is liked (newly or
  already), after a delete it is not;
* user or post unknown: inserts never succeed, so only a delete changes the
  state (to not liked).

So one ordered lag per pair replaces a row-by-row replay, and the lag runs in
seq buckets (see :mod:`agora.functions.sequencing`) so a hot pair cannot
serialise the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.sequencing import (
    ROWS_PER_BUCKET,
    assign_ids,
    exists_flag,
    one_per_seq,
    previous_in_group,
    seq_bucket,
)
from agora.operators.counters import apply_steps, stepped_posts
from agora.operators.result import Change, Result
from agora.sources.tables import Tables, cut_lineage

PAIR = ["user_id", "post_id"]


def _judge(t: Tables, requests: DataFrame, rows_per_bucket: int) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Per request: outcome, new like id and rows removed; plus the accepted inserts and the stored likes of all pairs."""
    # Stored once: every look-up below asks for the requests' keys again.
    req = cut_lineage(one_per_seq(requests).select("seq", "op", "user_id", "post_id", "ts"))
    bucket = seq_bucket(requests, "seq", rows_per_bucket)
    asked = req.select(*PAIR).where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull()).distinct()
    # Kept for the removals, so that the likes are read once.
    stored = cut_lineage(t.likes.select("like_id", *PAIR).join(asked, PAIR, "left_semi"))
    stored_rows = stored.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_r0"))
    req = req.join(stored_rows, PAIR, "left").withColumn("_r0", F.coalesce("_r0", F.lit(0)))
    req = exists_flag(req, t.users, ["user_id"], "_user")
    # Stored once: the steps below read the requests several times.
    req = cut_lineage(exists_flag(req, t.posts, ["post_id"], "_post"))
    active = (F.col("op").isin("insert", "delete") & F.col("user_id").isNotNull()
              & F.col("post_id").isNotNull())
    acting = req.where(active)
    firsts = (acting.where(F.col("op") == "delete").groupBy(*PAIR)
                    .agg(F.min("seq").alias("_first_delete"), F.max("seq").alias("_last_delete")))
    acting = previous_in_group(acting, PAIR, "seq", "op", "_prev_op", bucket=bucket)
    acting = acting.join(firsts, PAIR, "left")

    parents = F.col("_user") & F.col("_post")
    earlier_delete = F.col("_first_delete").isNotNull() & (F.col("_first_delete") < F.col("seq"))
    liked = F.when(parents, F.when(F.col("_prev_op").isNull(), F.col("_r0") > 0)
                            .otherwise(F.col("_prev_op") == "insert")) \
             .otherwise(~earlier_delete & (F.col("_r0") > 0))
    rows_before = F.when(parents & (F.col("_prev_op") == "insert"),
                         F.when(earlier_delete, F.lit(1)).otherwise(F.greatest(F.col("_r0"), F.lit(1)))) \
                   .otherwise(F.col("_r0"))
    acting = acting.withColumn("_liked", liked).withColumn(
        "outcome",
        F.when(F.col("op") == "insert",
               F.when(F.col("_liked"), "duplicate_key").when(~parents, "missing_parent").otherwise("ok"))
         .otherwise(F.when(F.col("_liked"), "ok").otherwise("no_match"))
    ).withColumn("removed", F.when((F.col("op") == "delete") & F.col("_liked"), rows_before)
                             .otherwise(F.lit(0)).cast("long"))

    idle = req.where(~active).select(
        "seq", "op", "user_id", "post_id", "ts",
        F.when(~F.col("op").isin("insert", "delete"), "invalid_op").otherwise("null_value").alias("outcome"),
        F.lit(0).cast("long").alias("removed"),
        F.lit(None).cast("long").alias("_last_delete"))
    judged = cut_lineage(acting.select("seq", "op", "user_id", "post_id", "ts", "outcome", "removed",
                                       "_last_delete").unionByName(idle))
    inserted = assign_ids(
        judged.where((F.col("op") == "insert") & (F.col("outcome") == "ok"))
              .select("seq", "user_id", "post_id", "ts", "_last_delete"),
        ["seq"], t.last_id("likes"), "like_id")
    return judged, inserted, stored, bucket


def apply_like_log(t: Tables, requests: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Result:
    """Apply like and unlike requests one at a time in seq order.

    Outcomes: invalid_op (op not insert/delete); null_value; for inserts
    duplicate_key, missing_parent or ok; for deletes no_match or ok (removing every
    remaining row of the pair).  Outcome rows: seq, op, outcome, like_id, removed.
    """
    judged, inserted, stored, bucket = _judge(t, requests, rows_per_bucket)
    # Stored rows of a pair go at its first delete; an inserted like goes when a
    # later delete of its pair exists (that delete then finds it liked).
    deleted_pairs = judged.where((F.col("op") == "delete") & F.col("user_id").isNotNull()
                                 & F.col("post_id").isNotNull()).select(*PAIR).distinct()
    kept = t.likes.join(deleted_pairs, PAIR, "left_anti")
    survivors = inserted.where(F.col("_last_delete").isNull() | (F.col("_last_delete") < F.col("seq")))
    new_likes = survivors.select("like_id", "user_id", "post_id", F.col("ts").alias("created_at"))
    likes = kept.unionByName(new_likes)

    steps = judged.where(F.col("outcome") == "ok").select(
        "post_id", "seq", F.when(F.col("op") == "insert", F.lit(1)).otherwise(-F.col("removed")).alias("delta"))
    posts = apply_steps(t.posts, steps, "like_count", bucket=bucket)
    outcomes = judged.select("seq", "op", "outcome", "removed").join(
        inserted.select("seq", "like_id"), "seq", "left")
    return Result(t.replace(likes=likes, posts=posts), outcomes, {
        "likes": Change(added=new_likes, removed=stored.join(deleted_pairs, PAIR, "left_semi")),
        "posts": Change(added=stepped_posts(t.posts, steps, "like_count", bucket), replaces=True)})


def add_likes(t: Tables, requests: DataFrame) -> Result:
    """Insert likes (op insert rows), at most one per user and post; raise like counters."""
    r = apply_like_log(t, requests.where(F.col("op") == "insert"))
    return Result(r.tables, r.outcomes.select("seq", "outcome", "like_id"), r.changes)


def remove_likes(t: Tables, requests: DataFrame) -> Result:
    """Remove likes by (user, post) (op delete rows); lower like counters, never below zero."""
    r = apply_like_log(t, requests.where(F.col("op") == "delete"))
    return Result(r.tables, r.outcomes.select("seq", "outcome", "removed"), r.changes)


def apply_like_requests(t: Tables, requests: DataFrame) -> Result:
    """The full mixed log; outcome rows: seq, op, outcome, like_id."""
    r = apply_like_log(t, requests)
    return Result(r.tables, r.outcomes.select("seq", "op", "outcome", "like_id"), r.changes)
