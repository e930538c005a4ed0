"""Aggregate reports: per-user activity, counter recounts and erasure previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import cut_lineage


def _count_by(df: DataFrame, key: str, id_col: str, out: str) -> DataFrame:
    # Ids are primary keys (see check_primary_keys), so counting ids equals
    # counting distinct ids.  A plain count aggregates map-side, so a user or
    # post holding a large share of the rows costs one row per partition.
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(id_col).alias(out))


def user_activity_report(users: DataFrame, posts: DataFrame, likes: DataFrame,
                         comments: DataFrame) -> DataFrame:
    """Per account: posts written, likes given and comments written; zeros for idle accounts.

    Each table is counted per user before joining, so the join sees at most one
    row per user and side instead of the posts x likes x comments blow-up a
    join-then-count would make.  Rows of unknown users fall away in the left joins.
    """
    p = _count_by(posts, "user_id", "post_id", "total_posts")
    l = _count_by(likes, "user_id", "like_id", "total_likes")
    c = _count_by(comments, "user_id", "comment_id", "total_comments")
    report = (users.select("user_id", "username", "email")
                   .join(p, "user_id", "left")
                   .join(l, "user_id", "left")
                   .join(c, "user_id", "left"))
    return (report.select("user_id", "username", "email",
                          *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                            for n in ("total_posts", "total_likes", "total_comments")])
                  .orderBy("user_id"))


def true_counts(likes: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """True like count (distinct likers) and comment count (rows) per post id.

    Distinct likers are found by de-duplicating (post, user) pairs first, a shuffle
    keyed on the pair, so a viral post spreads over many tasks; the per-post count
    then aggregates map-side.
    """
    like_counts = (likes.select("post_id", "user_id")
                        .where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
                        .distinct()
                        .groupBy("post_id").agg(F.count(F.lit(1)).alias("like_count")))
    comment_counts = (comments.where(F.col("post_id").isNotNull())
                              .groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count")))
    return like_counts, comment_counts


def recount_engagement(posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: stored counters, true counts and the drift between them."""
    like_counts, comment_counts = true_counts(likes, comments)
    joined = (posts.select("post_id",
                           F.col("like_count").alias("stored_like_count"),
                           F.col("comment_count").alias("stored_comment_count"))
                   .join(like_counts, "post_id", "left")
                   .join(comment_counts, "post_id", "left")
                   .withColumn("like_count", F.coalesce("like_count", F.lit(0)).cast("long"))
                   .withColumn("comment_count", F.coalesce("comment_count", F.lit(0)).cast("long")))
    return joined.select(
        "post_id", "stored_like_count", "stored_comment_count", "like_count", "comment_count",
        (F.col("stored_like_count") - F.col("like_count")).alias("like_drift"),
        (F.col("stored_comment_count") - F.col("comment_count")).alias("comment_drift"))


def repair_engagement_counters(posts: DataFrame, likes: DataFrame,
                               comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corrected posts table and the list of repaired counters.

    Returns ``(changes, repaired_posts)``: one change row per post whose stored
    like or comment counter differs from its true count, and the posts table with
    both counters replaced by the true counts, all other columns unchanged.
    """
    like_counts, comment_counts = true_counts(likes, comments)
    joined = (posts.join(like_counts.withColumnRenamed("like_count", "_likes"), "post_id", "left")
                   .join(comment_counts.withColumnRenamed("comment_count", "_comments"), "post_id", "left")
                   .withColumn("_likes", F.coalesce("_likes", F.lit(0)).cast("long"))
                   .withColumn("_comments", F.coalesce("_comments", F.lit(0)).cast("long")))
    drifted = ~F.col("like_count").eqNullSafe(F.col("_likes")) | ~F.col("comment_count").eqNullSafe(F.col("_comments"))
    changes = joined.where(drifted).select(
        "post_id", F.col("like_count").alias("old_like_count"), F.col("_likes").alias("like_count"),
        F.col("comment_count").alias("old_comment_count"), F.col("_comments").alias("comment_count"))
    repaired = joined.select("post_id", "user_id", "content",
                             F.col("_likes").alias("like_count"),
                             F.col("_comments").alias("comment_count"), "created_at")
    return changes, repaired


def erase_impact(users: DataFrame, posts: DataFrame, comments: DataFrame, likes: DataFrame,
                 friends: DataFrame, ids: DataFrame) -> DataFrame:
    """Per id named for erasure: whether it exists and how many rows erasing it alone removes.

    A like or comment is removed when its author is the id or it sits on one of
    the id's posts; a row matching both ways counts once.  Each row gives its
    author one mark and, when different, its post's author another, so no
    de-duplication of large row sets is needed.  All marks are counted together:
    one aggregation with a row per id and task, whatever the tables' sizes.
    """
    wanted = ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    # Both short lists meet every table below, so they are made once.
    found = cut_lineage(wanted.join(users.select("user_id").distinct().withColumn("found", F.lit(True)), "user_id", "left"))
    erasers = found.where(F.col("found")).select("user_id")
    own_posts = cut_lineage(posts.select("post_id", "user_id").join(erasers, "user_id", "left_semi"))

    def marks(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.select(F.col(key).alias("user_id"), F.lit(None).cast("boolean").alias("found"), F.lit(name).alias("kind"))

    def by(rows: DataFrame, key: str, name: str) -> DataFrame:
        return marks(rows.select(key).join(erasers.withColumnRenamed("user_id", key), key, "left_semi"), key, name)

    def on_posts(rows: DataFrame, name: str) -> DataFrame:
        others = rows.select("post_id", F.col("user_id").alias("row_user")).join(own_posts, "post_id")
        return marks(others.where(~F.col("user_id").eqNullSafe(F.col("row_user"))), "user_id", name)

    other_ends = friends.where(~F.col("friend_id").eqNullSafe(F.col("user_id")))
    everything = [found.select("user_id", "found", F.lit(None).cast("string").alias("kind")), marks(own_posts, "user_id", "posts"),
                  by(likes, "user_id", "likes"), on_posts(likes, "likes"),
                  by(comments, "user_id", "comments"), on_posts(comments, "comments"),
                  by(friends, "user_id", "friendships"), by(other_ends, "friend_id", "friendships")]
    return reduce(DataFrame.union, everything).groupBy("user_id").agg(
        F.coalesce(F.max("found"), F.lit(False)).alias("found"),
        *[F.count_if(F.col("kind") == c).alias(c) for c in ("posts", "likes", "comments", "friendships")])


def user_retention(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per sign-up week and week since: the cohort's size and how many of its users were active.

    Activity shrinks to one row per user and week before it meets the users, so a busy
    account weighs no more than any other.  Rows without a time are ignored.
    """
    week = lambda df: df.where(F.col("created_at").isNotNull()).select(
        "user_id", F.trunc("created_at", "week").alias("week"))
    joined = week(users).withColumnRenamed("week", "cohort_week")
    acts = week(posts).union(week(likes)).union(week(comments)).distinct()
    last = week(users).union(acts).agg(F.max("week")).first()[0]
    sizes = joined.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("accounts"))
    weeks = sizes.select("cohort_week", "accounts", F.explode(
        F.sequence("cohort_week", F.lit(last).cast("date"), F.expr("interval 7 days"))).alias("week"))
    active = joined.join(acts, "user_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "accounts",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"))


def deleted_posts_by_author(logs: DataFrame, posts: DataFrame) -> DataFrame:
    """Audit rows with their author (null if the post isn't in ``posts``) and the author's number of rows."""
    authored = logs.join(posts.select("post_id", "user_id"), "post_id", "left")
    totals = authored.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("author_total"))
    return authored.join(totals, "user_id", "left").select(
        "log_id", "user_id", "post_id", "deleted_at", "cause", "request_seq", "author_total")


USER_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS c FROM users WHERE created_at IS NOT NULL),
a AS (SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS w
      FROM (SELECT user_id, created_at FROM posts UNION ALL SELECT user_id, created_at FROM likes
            UNION ALL SELECT user_id, created_at FROM comments) WHERE created_at IS NOT NULL),
g AS (SELECT c, count(*) AS n,
             unnest(range(0, CAST((greatest((SELECT max(w) FROM a), (SELECT max(c) FROM u)) - c) / 7 AS BIGINT) + 1)) AS k
      FROM u GROUP BY c)
SELECT g.c, CAST(k AS INTEGER), n,
       (SELECT count(DISTINCT a.user_id) FROM a JOIN u USING (user_id) WHERE u.c = g.c AND a.w = g.c + CAST(7 * k AS INTEGER))
FROM g
"""



# Reference SQL (DuckDB) of the reports.
USER_ACTIVITY_REPORT_SQL = """
WITH written AS (SELECT user_id, count(*) AS n FROM posts GROUP BY ALL),
     given AS (SELECT user_id, count(*) AS n FROM likes GROUP BY ALL),
     said AS (SELECT user_id, count(*) AS n FROM comments GROUP BY ALL)
SELECT user_id, username, email,
       coalesce(written.n, 0) AS total_posts, coalesce(given.n, 0) AS total_likes, coalesce(said.n, 0) AS total_comments
FROM users LEFT JOIN written USING (user_id) LEFT JOIN given USING (user_id) LEFT JOIN said USING (user_id)
ORDER BY user_id
"""

RECOUNT_ENGAGEMENT_SQL = """
SELECT p.post_id, p.like_count AS stored_like_count, p.comment_count AS stored_comment_count,
       (SELECT count(DISTINCT l.user_id) FROM likes l WHERE l.post_id = p.post_id) AS like_count,
       (SELECT count(*) FROM comments c WHERE c.post_id = p.post_id) AS comment_count,
       p.like_count - (SELECT count(DISTINCT l.user_id) FROM likes l WHERE l.post_id = p.post_id) AS like_drift,
       p.comment_count - (SELECT count(*) FROM comments c WHERE c.post_id = p.post_id) AS comment_drift
FROM posts p
"""

REPAIRED_COUNTERS_SQL = """
SELECT post_id, stored_like_count AS old_like_count, like_count,
       stored_comment_count AS old_comment_count, comment_count
FROM (""" + RECOUNT_ENGAGEMENT_SQL + """) r
WHERE like_drift <> 0 OR comment_drift <> 0
"""

ERASE_IMPACT_SQL = """
WITH ids AS (SELECT DISTINCT user_id FROM erase_requests WHERE user_id IS NOT NULL)
SELECT i.user_id,
       EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) AS found,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) THEN
         (SELECT count(*) FROM posts p WHERE p.user_id = i.user_id) ELSE 0 END AS posts,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) THEN
         (SELECT count(*) FROM likes l WHERE l.user_id = i.user_id
            OR l.post_id IN (SELECT post_id FROM posts p WHERE p.user_id = i.user_id)) ELSE 0 END AS likes,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) THEN
         (SELECT count(*) FROM comments c WHERE c.user_id = i.user_id
            OR c.post_id IN (SELECT post_id FROM posts p WHERE p.user_id = i.user_id)) ELSE 0 END AS comments,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = i.user_id) THEN
         (SELECT count(*) FROM friends f WHERE f.user_id = i.user_id OR f.friend_id = i.user_id) ELSE 0 END
         AS friendships
FROM ids i
"""
