"""Whose posts get attention, and from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import cut_lineage

# Share of a score that comes from attention; the rest is the same for all.
DAMPING = 0.85


def attention(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """``giver``, ``taker`` and ``share``: how a user's attention divides among the authors of posts it reacted to.

    A post counts once per user, however many likes and comments it got from them; own posts don't count.
    """
    reactions = likes.select("user_id", "post_id").union(comments.select("user_id", "post_id")).distinct()
    known = users.select("user_id")
    pairs = (reactions.join(posts.select("post_id", F.col("user_id").alias("taker")), "post_id").where("user_id != taker")
             .groupBy(F.col("user_id").alias("giver"), "taker").agg(F.count(F.lit(1)).alias("posts"))
             .join(known.toDF("giver"), "giver", "left_semi").join(known.toDF("taker"), "taker", "left_semi"))
    totals = pairs.groupBy("giver").agg(F.sum("posts").alias("total"))
    return pairs.join(totals, "giver").select("giver", "taker", (F.col("posts") / F.col("total")).alias("share"))


def rank_accounts(users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame, precision: float = 1e-5) -> DataFrame:
    """``user_id`` and ``score`` of every account; the scores sum to 1.

    An account passes most of its score on to the authors it pays attention to.  Accounts that react to nobody pass
    theirs to all alike.  Repeated until no score changes by more than ``precision`` of itself.
    """
    edges = cut_lineage(attention(users, posts, likes, comments))
    givers = edges.select(F.col("giver").alias("user_id"), F.lit(True).alias("gives")).distinct()
    accounts = cut_lineage(users.select("user_id").join(givers, "user_id", "left")
                           .select("user_id", F.coalesce("gives", F.lit(False)).alias("gives")))
    n = accounts.count()
    if not n:
        return accounts.select("user_id", F.lit(0.0).alias("score"))
    scores, idle, change = accounts.withColumn("score", F.lit(1 / n)), None, 1.0
    idle = accounts.where("not gives").count() / n
    while change > precision:
        given = (edges.join(scores.select(F.col("user_id").alias("giver"), "score"), "giver")
                 .groupBy(F.col("taker").alias("user_id")).agg(F.sum(F.col("score") * F.col("share")).alias("given")))
        base = (1 - DAMPING) / n + DAMPING * idle / n
        scores = cut_lineage(scores.withColumnRenamed("score", "before").join(given, "user_id", "left").select(
            "user_id", "gives", "before", (F.lit(base) + DAMPING * F.coalesce("given", F.lit(0.0))).alias("score"))
        ).select("user_id", "gives", "score", (F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change"))
        idle, change = scores.agg(F.sum(F.when(~F.col("gives"), F.col("score"))), F.max("change")).first()
        idle, scores = idle or 0.0, scores.drop("change")
    return scores.select("user_id", "score")
