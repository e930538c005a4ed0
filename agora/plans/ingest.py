"""Ingestion: validating raw exports and request logs before any job uses them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sequencing import one_per_seq
from agora.functions.text import valid_status
from agora.operators.checks import first_holder
from agora.sources.schemas import BYTE_LIMITS, CHAR_LIMITS, PRIMARY_KEYS, STORED, TABLES
from agora.sources.tables import Tables, cut_lineage

REASONS = ("too_long", "null_value", "invalid_status", "self_request", "duplicate_key", "missing_parent")


def _too_long(table: str) -> F.Column:
    cond = F.lit(False)
    for (t, col), limit in CHAR_LIMITS.items():
        if t == table:
            cond = cond | F.coalesce(F.char_length(col) > limit, F.lit(False))
    for (t, col), limit in BYTE_LIMITS.items():
        if t == table:
            cond = cond | F.coalesce(F.octet_length(col) > limit, F.lit(False))
    return cond


def _any_null(table: str) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(f.name).isNull() for f in TABLES[table].fields])


def _present(df: DataFrame, on: str, parents: DataFrame, parent_key: str, name: str) -> DataFrame:
    keys = parents.select(F.col(parent_key).alias(on)).distinct().withColumn(name, F.lit(True))
    return df.join(keys, on, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def judge_social_tables(t: Tables, keep: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> dict[str, DataFrame]:
    """The five stored tables, each row with ``reason`` (null when the row is kept).

    ``keep`` may store a table as soon as it is judged and return it read back, so that
    the tables that refer to it don't judge it again.

    Reason, first that applies: too_long, null_value, invalid_status,
    self_request, duplicate_key, missing_parent.  A reference to a quarantined
    parent is missing too, so users are judged first, then posts, then the
    tables that point at users and posts.
    """
    judged: dict[str, DataFrame] = {}

    u = t.users
    dup_name = first_holder(u, "username").where(F.col("user_id") > F.col("first_user_id")).select("user_id")
    dup_mail = first_holder(u, "email").where(F.col("user_id") > F.col("first_user_id")).select("user_id")
    dups = dup_name.unionByName(dup_mail).distinct().withColumn("_dup", F.lit(True))
    u = u.join(dups, "user_id", "left")
    u = u.withColumn("reason", F.when(_too_long("users"), "too_long")
                                   .when(_any_null("users"), "null_value")
                                   .when(F.col("_dup").isNotNull(), "duplicate_key")).drop("_dup")
    judged["users"] = keep("users", u)
    good_users = cut_lineage(judged["users"].where(F.col("reason").isNull()).select("user_id"))

    p = _present(t.posts, "user_id", good_users, "user_id", "_u")
    p = p.withColumn("reason", F.when(_too_long("posts"), "too_long")
                                   .when(_any_null("posts"), "null_value")
                                   .when(~F.col("_u"), "missing_parent")).drop("_u")
    judged["posts"] = keep("posts", p)
    good_posts = cut_lineage(judged["posts"].where(F.col("reason").isNull()).select("post_id"))

    c = _present(_present(t.comments, "user_id", good_users, "user_id", "_u"), "post_id", good_posts, "post_id", "_p")
    c = c.withColumn("reason", F.when(_too_long("comments"), "too_long")
                                      .when(_any_null("comments"), "null_value")
                                      .when(~(F.col("_u") & F.col("_p")), "missing_parent")).drop("_u", "_p")
    judged["comments"] = keep("comments", c)

    firsts = (t.likes.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
                     .groupBy("user_id", "post_id").agg(F.min("like_id").alias("_first")))
    l = _present(_present(t.likes.join(firsts, ["user_id", "post_id"], "left"), "user_id", good_users, "user_id", "_u"),
                 "post_id", good_posts, "post_id", "_p")
    l = l.withColumn("reason", F.when(_any_null("likes"), "null_value")
                                   .when(F.col("like_id") > F.col("_first"), "duplicate_key")
                                   .when(~(F.col("_u") & F.col("_p")), "missing_parent")).drop("_first", "_u", "_p")
    judged["likes"] = keep("likes", l)

    f = t.friends.withColumn("_lo", F.least("user_id", "friend_id")).withColumn("_hi", F.greatest("user_id", "friend_id"))
    pair_first = f.where(F.col("_lo").isNotNull()).groupBy("_lo", "_hi").agg(F.min("friendship_id").alias("_first"))
    f = f.join(pair_first, ["_lo", "_hi"], "left")
    f = _present(_present(f, "user_id", good_users, "user_id", "_u"),
                 "friend_id", good_users.withColumnRenamed("user_id", "friend_id"), "friend_id", "_f")
    f = f.withColumn("reason", F.when(_too_long("friends"), "too_long")
                                     .when(_any_null("friends"), "null_value")
                                     .when(~valid_status("status"), "invalid_status")
                                     .when(F.col("user_id") == F.col("friend_id"), "self_request")
                                     .when(F.col("friendship_id") > F.col("_first"), "duplicate_key")
                                     .when(~(F.col("_u") & F.col("_f")), "missing_parent")
                                     ).drop("_lo", "_hi", "_first", "_u", "_f")
    judged["friends"] = keep("friends", f)

    return judged


def split_judged(judged: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Kept rows per table (stored columns) and one quarantine of (table_name, row_id, reason)."""
    kept = {name: judged[name].where(F.col("reason").isNull()).select(*[x.name for x in TABLES[name].fields])
            for name in STORED}
    quarantine = reduce(lambda a, b: a.unionByName(b), [
        judged[name].where(F.col("reason").isNotNull())
                    .select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), "reason")
        for name in STORED])
    return kept, quarantine


def quarantine_social_tables(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the five stored tables into kept rows and quarantined rows with a reason."""
    return split_judged(judge_social_tables(t))


# Valid operation codes of the logs that carry one.
OPS = ("insert", "delete")
KINDS = ("like", "comment")
DELTAS = (1, -1)


def log_fault(name: str) -> F.Column:
    """Condition under which no job can act on a request of log ``name``."""
    if name in ("post_requests", "like_requests", "comment_requests"):
        return ~F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    if name == "counter_changes":
        return ~F.coalesce(F.col("kind").isin(*KINDS) & F.col("delta").isin(*DELTAS), F.lit(False))
    return F.lit(False)


def split_log(name: str, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per seq, split into (actionable, quarantined)."""
    once = one_per_seq(log).withColumn("_fault", log_fault(name))
    return (once.where(~F.col("_fault")).drop("_fault"), once.where(F.col("_fault")).drop("_fault"))
