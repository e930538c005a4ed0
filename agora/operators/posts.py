"""Adding and deleting posts, with the audit copy of every deleted post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sequencing import assign_ids, exists_flag, one_per_seq
from agora.operators.result import Change, Result
from agora.sources.schemas import CONTENT_BYTES
from agora.sources.tables import Tables, cut_lineage


def add_posts(t: Tables, requests: DataFrame) -> Result:
    """Insert new posts by existing authors with both counters at zero.

    Outcome, first that applies: too_long, null_value, missing_parent, ok.  New ids
    continue from the last issued one, in seq order, without gaps.
    """
    req = one_per_seq(requests.where(F.col("op") == "insert"))
    req = exists_flag(req, t.users, ["user_id"], "_author")
    outcome = (F.when(F.octet_length("content") > CONTENT_BYTES, "too_long")
                .when(F.col("user_id").isNull() | F.col("content").isNull(), "null_value")
                .when(~F.col("_author"), "missing_parent")
                .otherwise("ok"))
    judged = cut_lineage(req.withColumn("outcome", outcome))
    accepted = assign_ids(judged.where(F.col("outcome") == "ok").select("seq", "user_id", "content", "ts"),
                          ["seq"], t.last_id("posts"), "post_id")
    new_posts = accepted.select("post_id", "user_id", "content", F.lit(0).cast("long").alias("like_count"),
                                F.lit(0).cast("long").alias("comment_count"), F.col("ts").alias("created_at"))
    outcomes = judged.select("seq", "outcome").join(accepted.select("seq", "post_id"), "seq", "left")
    return Result(t.replace(posts=t.posts.unionByName(new_posts)), outcomes, {"posts": Change(added=new_posts)})


def delete_posts(t: Tables, requests: DataFrame) -> Result:
    """Delete requested posts that have no likes or comments; log each deleted post.

    Outcome, first that applies: null_value, no_match (unknown, or deleted by an
    earlier request), has_children, ok.  Log ids continue from the last issued one
    (1, 2, 3 for an empty log) over the ok requests in seq order.
    """
    req = one_per_seq(requests.where(F.col("op") == "delete")).select("seq", "post_id", "ts")
    named = req.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    stored = (t.posts.join(named, "post_id", "left_semi")
                     .select("post_id", F.col("content").alias("post_content"), F.lit(True).alias("_exists")))
    req = req.join(stored, "post_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    children = t.likes.select("post_id").unionByName(t.comments.select("post_id"))
    req = exists_flag(req, children, ["post_id"], "_children")
    deletable = F.col("post_id").isNotNull() & F.col("_exists") & ~F.col("_children")
    firsts = req.where(deletable).groupBy("post_id").agg(F.min("seq").alias("_first"))
    req = req.join(firsts, "post_id", "left")
    outcome = (F.when(F.col("post_id").isNull(), "null_value")
                .when(~F.col("_exists"), "no_match")
                .when(F.col("_children"), "has_children")
                .when(F.col("seq") == F.col("_first"), "ok")
                .otherwise("no_match"))
    judged = cut_lineage(req.select("seq", "post_id", "post_content", "ts", outcome.alias("outcome")))
    logged = assign_ids(judged.where(F.col("outcome") == "ok").select("seq", "post_id", "post_content", "ts"),
                        ["seq"], t.last_id("post_logs"), "log_id")
    new_logs = logged.select("log_id", "post_id", "post_content", F.col("ts").alias("deleted_at"))
    posts = t.posts.join(logged.select("post_id"), "post_id", "left_anti")
    outcomes = judged.select("seq", "outcome").join(logged.select("seq", "log_id"), "seq", "left")
    return Result(t.replace(posts=posts, post_logs=t.post_logs.unionByName(new_logs)),
                  outcomes, {"posts": Change(removed=logged), "post_logs": Change(added=new_logs)})


# Reference SQL (DuckDB) of the outcomes.
ADDED_POSTS_SQL = """
WITH r AS (SELECT DISTINCT seq, user_id, content FROM post_requests WHERE op = 'insert'),
j AS (
  SELECT seq, CASE WHEN strlen(content) > 65535 THEN 'too_long'
                   WHEN user_id IS NULL OR content IS NULL THEN 'null_value'
                   WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'missing_parent'
                   ELSE 'ok' END AS outcome
  FROM r)
SELECT seq, outcome,
       CASE WHEN outcome = 'ok' THEN (SELECT coalesce(max(post_id), 0) FROM posts)
            + row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS post_id
FROM j
"""

DELETED_POSTS_SQL = """
WITH r AS (SELECT DISTINCT seq, post_id FROM post_requests WHERE op = 'delete'),
j AS (
  SELECT seq, CASE WHEN post_id IS NULL THEN 'null_value'
                   WHEN NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_id = r.post_id) THEN 'no_match'
                   WHEN EXISTS (SELECT 1 FROM likes l WHERE l.post_id = r.post_id)
                     OR EXISTS (SELECT 1 FROM comments c WHERE c.post_id = r.post_id) THEN 'has_children'
                   WHEN seq = (SELECT min(seq) FROM r r2 WHERE r2.post_id = r.post_id) THEN 'ok'
                   ELSE 'no_match' END AS outcome
  FROM r)
SELECT seq, outcome,
       CASE WHEN outcome = 'ok' THEN row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS log_id
FROM j
"""
