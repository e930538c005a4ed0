"""Accounts: registering sign-ups and erasing accounts with everything hanging on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sequencing import assign_ids, exists_flag, one_per_seq
from agora.functions.text import account_key
from agora.operators.result import Change, Result
from agora.sources.tables import Tables, cut_lineage

USERNAME_CHARS, PASSWORD_CHARS, EMAIL_CHARS = 50, 255, 100


def _taken(req: DataFrame, users: DataFrame, column: str, key: str, name: str) -> DataFrame:
    """Flag requests whose account key ``key`` is that of a stored account's ``column``."""
    keys = users.where(F.col(column).isNotNull()).select(account_key(column).alias(key)).distinct() \
                .withColumn(name, F.lit(True))
    return req.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def register_users(t: Tables, requests: DataFrame) -> Result:
    """Register sign-ups as if submitted one at a time in seq order.

    Outcome, first that applies: too_long, username_taken, email_taken,
    null_value, ok.  A refused request claims neither key, so the accepted set is
    the greedy matching of requests to usernames and emails in seq order.  It is
    found in parallel rounds: among live requests, every request holding the
    lowest seq for both its username and its email is accepted, and live requests
    sharing a key with an accepted one are dropped.  Each round is checkpointed.
    The live request of lowest seq always wins its round, so every round makes
    progress and the loop ends; real logs settle in a few rounds (one per link
    of the longest chain of requests that contend for a key).
    """
    # Folding a name is costly, so each is folded once and its key is kept beside it.
    req = one_per_seq(requests).select("seq", "username", "password", "email", "ts",
                                       account_key("username").alias("_ku"), account_key("email").alias("_ke"))
    too_long = ((F.char_length("username") > USERNAME_CHARS) | (F.char_length("password") > PASSWORD_CHARS)
                | (F.char_length("email") > EMAIL_CHARS))
    has_null = F.col("username").isNull() | F.col("password").isNull() | F.col("email").isNull()
    req = _taken(_taken(req, t.users, "username", "_ku", "_taken_u"), t.users, "email", "_ke", "_taken_e")
    req = req.withColumn("_too_long", F.coalesce(too_long, F.lit(False))).withColumn("_null", has_null)
    req = cut_lineage(req)

    live = cut_lineage(req.where(~F.col("_too_long") & ~F.col("_null") & ~F.col("_taken_u") & ~F.col("_taken_e"))
                          .select("seq", "_ku", "_ke"))
    accepted = None
    while not live.isEmpty():
        by_name = live.groupBy("_ku").agg(F.min("seq").alias("_mu"))
        by_mail = live.groupBy("_ke").agg(F.min("seq").alias("_me"))
        won = (live.join(by_name, "_ku").join(by_mail, "_ke")
                   .where((F.col("seq") == F.col("_mu")) & (F.col("seq") == F.col("_me")))
                   .select("seq", "_ku", "_ke"))
        won = cut_lineage(won)
        accepted = won if accepted is None else cut_lineage(accepted.unionByName(won))
        live = cut_lineage(live.join(won.select("_ku"), "_ku", "left_anti").join(won.select("_ke"), "_ke", "left_anti")
                               .select("seq", "_ku", "_ke"))
    if accepted is None:
        accepted = live

    # Label every request against stored accounts and accepted requests of lower seq.
    labelled = (req.join(accepted.select("_ku", F.col("seq").alias("_su")), "_ku", "left")
                   .join(accepted.select("_ke", F.col("seq").alias("_se")), "_ke", "left"))
    outcome = (F.when(F.col("_too_long"), "too_long")
                .when(F.col("_taken_u") | F.coalesce(F.col("_su") < F.col("seq"), F.lit(False)), "username_taken")
                .when(F.col("_taken_e") | F.coalesce(F.col("_se") < F.col("seq"), F.lit(False)), "email_taken")
                .when(F.col("_null"), "null_value")
                .otherwise("ok"))
    judged = cut_lineage(labelled.select("seq", "username", "password", "email", "ts", outcome.alias("outcome")))
    numbered = assign_ids(judged.where(F.col("outcome") == "ok")
                                .select("seq", "username", "password", "email", "ts"),
                          ["seq"], t.last_id("users"), "user_id")
    new_users = numbered.select("user_id", "username", "password", "email", F.col("ts").alias("created_at"))
    outcomes = judged.select("seq", "outcome").join(numbered.select("seq", "user_id"), "seq", "left")
    return Result(t.replace(users=t.users.unionByName(new_users)), outcomes,
                  {"users": Change(added=new_users)})


def erase_users(t: Tables, requests: DataFrame) -> Result:
    """Erase accounts in seq order with their posts, likes, comments and friendships.

    Outcome: null_value, user_not_found (unknown or erased earlier), ok.  Erasing
    U removes U, U's posts, every like and comment by U or on U's posts, and every
    friendship with U at either end.  A row that two erasures would remove is
    credited to the earlier one.  Each removed post is copied to ``post_logs``
    (ids in (seq, post_id) order, ``deleted_at`` = the request's ts); removed
    likes and comments on surviving posts lower their counters, never below zero.
    Comments are not logged, and the logged post text is kept, as the original
    application did.
    """
    req = one_per_seq(requests).select("seq", "user_id", "ts")
    req = exists_flag(req, t.users, ["user_id"], "_found")
    firsts = req.where(F.col("_found")).groupBy("user_id").agg(F.min("seq").alias("_first"))
    req = req.join(firsts, "user_id", "left")
    judged = req.withColumn("outcome", F.when(F.col("user_id").isNull(), "null_value")
                            .when(F.col("seq") == F.col("_first"), "ok")
                            .otherwise("user_not_found"))
    ok = cut_lineage(judged.where(F.col("outcome") == "ok").select("user_id", "seq", "ts"))

    # Removed rows are found once and stored; counts, counters and every table below start from these short lists.
    by_user = ok.select("user_id", F.col("seq").alias("_by_user"))
    gone_posts = cut_lineage(t.posts.join(ok, "user_id").select("post_id", F.col("seq").alias("_seq"), "content", "ts"))
    by_post = gone_posts.select("post_id", F.col("_seq").alias("_by_post"))

    def gone(df: DataFrame, key: str) -> DataFrame:
        # The erasing request of a like or comment: the earlier of its author's and its post author's.
        found = df.select(key, "user_id", "post_id").join(by_user, "user_id", "left").join(by_post, "post_id", "left")
        return cut_lineage(found.withColumn("_seq", F.least("_by_user", "_by_post")).where("_seq is not null")
                           .select(key, "post_id", "_seq", F.col("_by_post").isNull().alias("_post_stays")))

    likes, comments = gone(t.likes, "like_id"), gone(t.comments, "comment_id")
    by_friend = by_user.toDF("friend_id", "_by_friend")
    friends = cut_lineage(t.friends.select("friendship_id", "user_id", "friend_id")
                          .join(by_user, "user_id", "left").join(by_friend, "friend_id", "left")
                          .withColumn("_seq", F.least("_by_user", "_by_friend")).where("_seq is not null")
                          .select("friendship_id", "_seq"))

    outcomes = judged.select("seq", "outcome")
    removed = {"posts_removed": gone_posts, "likes_removed": likes, "comments_removed": comments, "friendships_removed": friends}
    for name, rows in removed.items():
        counts = rows.groupBy(F.col("_seq").alias("seq")).agg(F.count(F.lit(1)).alias(name))
        outcomes = outcomes.join(counts, "seq", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))

    lost = (likes.select("post_id", "_post_stays", F.lit(1).alias("like"), F.lit(0).alias("comment"))
            .union(comments.select("post_id", "_post_stays", F.lit(0), F.lit(1)))
            .where("_post_stays").groupBy("post_id").agg(F.sum("like").alias("_like"), F.sum("comment").alias("_comment")))

    def lowered(posts: DataFrame, how: str) -> DataFrame:
        # A post that loses nothing keeps its counters as they are.
        fewer = {f"{kind}_count": F.when(F.coalesce(F.col(f"_{kind}"), F.lit(0)) == 0, F.col(f"{kind}_count"))
                 .otherwise(F.greatest(F.col(f"{kind}_count") - F.col(f"_{kind}"), F.lit(0))) for kind in ("like", "comment")}
        return posts.join(lost, "post_id", how).withColumns(fewer).select(*t.posts.columns)

    logs = assign_ids(gone_posts.select(F.col("_seq").alias("seq"), "post_id", "content", "ts"),
                      ["seq", "post_id"], t.last_id("post_logs"), "log_id")
    new_logs = logs.select("log_id", "post_id", F.col("content").alias("post_content"), F.col("ts").alias("deleted_at"))
    tables = t.replace(
        users=t.users.join(ok, "user_id", "left_anti"),
        posts=lowered(t.posts.join(gone_posts, "post_id", "left_anti"), "left"),
        likes=t.likes.join(likes, "like_id", "left_anti"),
        comments=t.comments.join(comments, "comment_id", "left_anti"),
        friends=t.friends.join(friends, "friendship_id", "left_anti"),
        post_logs=t.post_logs.unionByName(new_logs))
    return Result(tables, outcomes, {
        "users": Change(removed=ok),
        "posts": Change(added=lowered(t.posts, "inner"), removed=gone_posts, replaces=True),
        "comments": Change(removed=comments),
        "likes": Change(removed=likes),
        "friends": Change(removed=friends),
        "post_logs": Change(added=new_logs)})
