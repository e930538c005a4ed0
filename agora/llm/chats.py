"""Chat logs as training text: snapshots of a growing conversation collapse into its longest.

A client that logs the whole conversation after every turn leaves many rows that are
beginnings of others.  A hash rolled over the turns identifies every beginning, so finding
them is a join on one key; only conversations that begin no other are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(seed: int) -> Column:
    """Depends on place, role and text, so that exclusive-or over turns identifies their sequence."""
    return F.xxhash64(F.lit(seed), F.col("place"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: its ``place`` in the conversation and two hashes of all turns up to it."""
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_last() for c in ("turn", "role", "text")])
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(order))
    return placed.select("conv_id", "turn", "role", "text", "place",
                         F.bit_xor(_turn_hash(1)).over(so_far).alias("h1"), F.bit_xor(_turn_hash(2)).over(so_far).alias("h2"),
                         F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that begin no other; of equal ones the smallest id."""
    prefixes = turn_prefixes(turns).select("conv_id", "place", "n_turns", "h1", "h2")
    whole = (prefixes.where("place = n_turns").groupBy("n_turns", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_equal")))
    begun = prefixes.where("place < n_turns").select(F.col("place").alias("n_turns"), "h1", "h2").distinct()
    return whole.join(begun, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_equal")


def format_chats(conversations: DataFrame, opening: str = "<|", closing: str = "|>\n", ending: str = "\n") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_equal`` and the rendered ``text``.

    Each turn is rendered as its role between the marks, then its text.  Repeated rows count
    once; turns with the same number follow each other by role and text; a null turn number
    comes last, a null role is rendered as ``unknown`` and a null text as nothing.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  ``n_equal`` tells how many
    conversations had exactly these turns.  Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    kept = maximal_conversations(turns)
    rendered = F.transform(F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.col("role").isNull().alias("no_role"), "role",
        F.col("text").isNull().alias("no_text"), "text"))),
        lambda t: F.concat(F.lit(opening), F.coalesce(t["role"], F.lit("unknown")), F.lit(closing),
                           F.coalesce(t["text"], F.lit("")), F.lit(ending)))
    return turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_equal").agg(F.array_join(rendered, "").alias("text"))
