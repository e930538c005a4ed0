"""Merging accounts that share an email address, with everything they own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import account_key
from agora.operators.result import Change, Result
from agora.sources.schemas import PRIMARY_KEYS
from agora.sources.tables import Tables, cut_lineage


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``user_id`` and ``kept_user_id`` of every account whose email an older account has too.

    Emails compare as account keys; null and blank ones are nobody's.
    """
    keyed = users.select("user_id", account_key("email").alias("_key")).where("_key != ''")
    oldest = keyed.groupBy("_key").agg(F.min("user_id").alias("kept_user_id"))
    return keyed.join(oldest, "_key").where("user_id != kept_user_id").select("user_id", "kept_user_id")


def _renamed(rows: DataFrame, merged: DataFrame, *ends: str) -> DataFrame:
    """The rows that name a merged account at one of the ``ends``, with the kept one instead."""
    for end in ends:
        rows = rows.join(merged.toDF(end, f"_{end}"), end, "left")
    named = rows.where(reduce(Column.__or__, [F.col(f"_{end}").isNotNull() for end in ends]))
    return named.withColumns({end: F.coalesce(f"_{end}", end) for end in ends}).drop(*[f"_{end}" for end in ends])


def _surplus(rows: DataFrame, moved: DataFrame, key: str, pair: list[Column], first: list[Column]) -> DataFrame:
    """Ids of rows that repeat the pair of a moved row, but for the first of each pair.

    ``rows`` are the stored rows, ``moved`` those of them that changed, as they are now.
    """
    names = [f"_{k}" for k in range(len(pair))]
    now = moved.select("*", *[p.alias(n) for p, n in zip(pair, names)])
    # Only pairs with a moved row are ever compared, so the other rows are read but not shuffled.
    others = (rows.join(moved.select(key), key, "left_anti").select("*", *[p.alias(n) for p, n in zip(pair, names)])
              .join(now.select(names).distinct(), names, "left_semi"))
    place = F.row_number().over(Window.partitionBy(names).orderBy(*first, key))
    return now.unionByName(others).withColumn("_place", place).where("_place > 1").select(key)


def merge_accounts(t: Tables) -> Result:
    """Merge accounts that share an email into the oldest of them, which takes over all they own.

    Outcome rows name every row that was removed or moved: ``table_name``, ``row_id``, ``action`` and, for accounts,
    ``kept_user_id``.  A friendship that comes to link an account with itself is removed.  Where a moved like or
    friendship repeats another of the same two ends, one stays: an accepted friendship first, then the smallest id.
    Each removed like lowers its post's counter, never below zero.
    """
    merged = cut_lineage(duplicate_accounts(t.users))
    moved_posts = cut_lineage(_renamed(t.posts, merged, "user_id"))
    moved_comments = cut_lineage(_renamed(t.comments, merged, "user_id"))
    moved_likes = cut_lineage(_renamed(t.likes, merged, "user_id"))
    moved_friends = cut_lineage(_renamed(t.friends, merged, "user_id", "friend_id"))

    likes = cut_lineage(_surplus(t.likes, moved_likes, "like_id", [F.col("user_id"), F.col("post_id")], []))
    to_itself = F.col("user_id") == F.col("friend_id")
    accepted = F.coalesce(F.lower(F.rtrim("status")) == "accepted", F.lit(False))
    between = [F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id")]
    friends = _surplus(t.friends.where(~to_itself), moved_friends.where(~to_itself), "friendship_id", between, [accepted.desc()])
    friends = cut_lineage(friends.union(moved_friends.where(to_itself).select("friendship_id")))

    lost = t.likes.join(likes, "like_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias("_lost"))
    owners = moved_posts.select("post_id", F.col("user_id").alias("_owner"))
    posts = (t.posts.join(lost, "post_id", "left").join(owners, "post_id", "left").where("_lost is not null or _owner is not null")
             .withColumn("user_id", F.coalesce("_owner", "user_id"))
             .withColumn("like_count", F.when(F.col("_lost").isNull(), F.col("like_count"))
                         .otherwise(F.greatest(F.col("like_count") - F.col("_lost"), F.lit(0)))))
    changes = {
        "users": Change(removed=merged),
        "posts": Change(added=cut_lineage(posts.select(*t.posts.columns)), replaces=True),
        "comments": Change(added=moved_comments, replaces=True),
        "likes": Change(added=moved_likes.join(likes, "like_id", "left_anti"), removed=likes, replaces=True),
        "friends": Change(added=moved_friends.join(friends, "friendship_id", "left_anti"), removed=friends, replaces=True),
    }

    def after(name: str) -> DataFrame:
        table, key, change = getattr(t, name), PRIMARY_KEYS[name], changes[name]
        for gone in (change.removed, change.added):
            table = table if gone is None else table.join(gone.select(key), key, "left_anti")
        return (table if change.added is None else table.unionByName(change.added)).select(*getattr(t, name).columns)

    def reported(name: str, rows: DataFrame, action: str, kept: Column = F.lit(None).cast("long")) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), F.lit(action).alias("action"),
                           kept.alias("kept_user_id"))

    outcomes = reduce(DataFrame.union, [
        reported("users", merged, "removed", F.col("kept_user_id")), reported("posts", moved_posts, "moved"),
        reported("comments", moved_comments, "moved"), reported("likes", likes, "removed"), reported("friends", friends, "removed"),
        reported("likes", changes["likes"].added, "moved"), reported("friends", changes["friends"].added, "moved")])
    return Result(t.replace(**{name: after(name) for name in changes}), outcomes, changes)
