"""Comments: inserts and removals applied in seq order, with the comment counter kept in step.

Inserts never depend on other requests (comments may repeat), so their outcomes
and new ids come first.  A removal then only needs to know whether its comment
exists at that point: stored comments exist from the start, new ones from the
seq of their insert, and the first eligible removal of an id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sequencing import (
    ROWS_PER_BUCKET,
    assign_ids,
    exists_flag,
    one_per_seq,
    seq_bucket,
)
from agora.operators.counters import apply_steps, stepped_posts
from agora.operators.result import Change, Result
from agora.sources.schemas import CONTENT_BYTES
from agora.sources.tables import Tables, cut_lineage


def apply_comment_log(t: Tables, requests: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Result:
    """Apply new comments and removals one at a time in seq order.

    Insert outcome: too_long, null_value, missing_parent, ok (new id continuing
    from the last issued id in seq order).  Removal outcome: null_value,
    no_match (unknown, not yet inserted, or already removed), ok.  Other ops give
    invalid_op.  Outcome rows: seq, op, outcome, comment_id (inserted or removed
    id when ok), post_id (the comment's post when ok).
    """
    req = cut_lineage(one_per_seq(requests).select("seq", "op", "comment_id", "post_id", "user_id", "content", "ts"))
    bucket = seq_bucket(requests, "seq", rows_per_bucket)

    ins = req.where(F.col("op") == "insert").drop("comment_id")
    ins = exists_flag(ins, t.users, ["user_id"], "_user")
    ins = exists_flag(ins, t.posts, ["post_id"], "_post")
    ins = ins.withColumn("outcome", F.when(F.octet_length("content") > CONTENT_BYTES, "too_long")
                         .when(F.col("post_id").isNull() | F.col("user_id").isNull() | F.col("content").isNull(),
                               "null_value")
                         .when(~(F.col("_user") & F.col("_post")), "missing_parent")
                         .otherwise("ok"))
    ins = cut_lineage(ins)
    inserted = assign_ids(ins.where(F.col("outcome") == "ok").select("seq", "post_id", "user_id", "content", "ts"),
                          ["seq"], t.last_id("comments"), "comment_id")

    # Every comment that can be removed: stored ones (from the start) and new ones (from their seq).
    catalog = (t.comments.select("comment_id", F.col("post_id").alias("_post_of"),
                                 F.lit(None).cast("long").alias("_born"))
                .unionByName(inserted.select("comment_id", F.col("post_id").alias("_post_of"),
                                             F.col("seq").alias("_born"))))
    dels = req.where(F.col("op") == "delete").select("seq", "op", "comment_id")
    named = dels.select("comment_id").where(F.col("comment_id").isNotNull()).distinct()
    catalog = catalog.join(named, "comment_id", "left_semi")
    dels = dels.join(catalog.withColumn("_known", F.lit(True)), "comment_id", "left")
    exists_now = F.col("_born").isNull() | (F.col("_born") < F.col("seq"))
    firsts = (dels.where(F.col("_known").isNotNull() & exists_now)
                   .groupBy("comment_id").agg(F.min("seq").alias("_first")))
    dels = dels.join(firsts, "comment_id", "left").withColumn(
        "outcome", F.when(F.col("comment_id").isNull(), "null_value")
                    .when(F.col("seq") == F.col("_first"), "ok")
                    .otherwise("no_match"))
    dels = cut_lineage(dels)

    others = req.where(~F.col("op").isin("insert", "delete")).select(
        "seq", "op", F.lit("invalid_op").alias("outcome"))

    outcomes = (ins.select("seq", "op", "outcome")
                   .join(inserted.select("seq", "comment_id", "post_id"), "seq", "left")
                   .unionByName(dels.select("seq", "op", "outcome",
                                            F.when(F.col("outcome") == "ok", F.col("comment_id")).alias("comment_id"),
                                            F.when(F.col("outcome") == "ok", F.col("_post_of")).alias("post_id")))
                   .unionByName(others.select("seq", "op", "outcome", F.lit(None).cast("long").alias("comment_id"),
                                              F.lit(None).cast("long").alias("post_id"))))

    removed = dels.where(F.col("outcome") == "ok").select("comment_id")
    new_comments = inserted.select("comment_id", "post_id", "user_id", "content", F.col("ts").alias("created_at"))
    comments = t.comments.unionByName(new_comments).join(removed, "comment_id", "left_anti")
    steps = outcomes.where(F.col("outcome") == "ok").select(
        "post_id", "seq", F.when(F.col("op") == "insert", F.lit(1)).otherwise(F.lit(-1)).alias("delta"))
    posts = apply_steps(t.posts, steps, "comment_count", bucket=bucket)
    return Result(t.replace(comments=comments, posts=posts), outcomes, {
        "comments": Change(added=new_comments.join(removed, "comment_id", "left_anti"), removed=removed),
        "posts": Change(added=stepped_posts(t.posts, steps, "comment_count", bucket), replaces=True)})


def add_comments(t: Tables, requests: DataFrame) -> Result:
    """Insert comments (op insert rows) on existing posts by existing users; raise counters."""
    r = apply_comment_log(t, requests.where(F.col("op") == "insert"))
    return Result(r.tables, r.outcomes.select("seq", "outcome", "comment_id"), r.changes)


def remove_comments(t: Tables, requests: DataFrame) -> Result:
    """Remove comments by id (op delete rows); lower counters, never below zero."""
    r = apply_comment_log(t, requests.where(F.col("op") == "delete"))
    return Result(r.tables, r.outcomes.select("seq", "outcome", "post_id"), r.changes)


def apply_comment_requests(t: Tables, requests: DataFrame) -> Result:
    """The full mixed log; outcome rows: seq, op, outcome, comment_id."""
    r = apply_comment_log(t, requests)
    return Result(r.tables, r.outcomes.select("seq", "op", "outcome", "comment_id"), r.changes)


# Reference SQL (DuckDB) of the insert-only and removal-only outcomes.
ADDED_COMMENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, post_id, user_id, content FROM comment_requests WHERE op = 'insert'),
j AS (
  SELECT seq, CASE WHEN strlen(content) > 65535 THEN 'too_long'
                   WHEN post_id IS NULL OR user_id IS NULL OR content IS NULL THEN 'null_value'
                   WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
                     OR NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = r.post_id) THEN 'missing_parent'
                   ELSE 'ok' END AS outcome
  FROM r)
SELECT seq, outcome,
       CASE WHEN outcome = 'ok' THEN (SELECT coalesce(max(comment_id), 0) FROM comments)
            + row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS comment_id
FROM j
"""

REMOVED_COMMENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, comment_id FROM comment_requests WHERE op = 'delete')
SELECT seq,
       CASE WHEN comment_id IS NULL THEN 'null_value'
            WHEN EXISTS (SELECT 1 FROM comments c WHERE c.comment_id = r.comment_id)
             AND seq = (SELECT min(seq) FROM r r2 WHERE r2.comment_id = r.comment_id) THEN 'ok'
            ELSE 'no_match' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM comments c WHERE c.comment_id = r.comment_id)
             AND seq = (SELECT min(seq) FROM r r2 WHERE r2.comment_id = r.comment_id)
            THEN (SELECT c.post_id FROM comments c WHERE c.comment_id = r.comment_id) END AS post_id
FROM r
"""
