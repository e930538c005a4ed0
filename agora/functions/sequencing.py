"""Helpers that give a batch of requests the meaning "applied one at a time in seq order".

Everything here is written to survive one hot key holding a large share of the
rows (a viral post, a celebrity account, a popular user name):

* grouping uses partial (map-side) aggregation;
* ordered scans over a key are cut into seq buckets, scanned per (key, bucket)
  and stitched together over one summary row per (key, bucket), so no task ever
  sorts a whole hot key;
* ids are numbered over a range-partitioned, checkpointed frame, so no step runs
  in a single partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.tables import cut_lineage

# Rows per seq bucket for ordered scans; small enough to sort in one task.
ROWS_PER_BUCKET = 2_000_000
# Sampled values at which seq is cut; each range between two of them is divided evenly.
MOST_RANGES = 64


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: rows sharing a ``seq`` are one request."""
    return df.dropDuplicates(["seq"])


def seq_bucket(df: DataFrame, col: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Number of the row's bucket; buckets follow ``col`` and hold about ``rows_per_bucket`` rows each.

    The buckets are cut at quantiles, so single values far from all others don't gather the rest in one bucket.
    """
    buckets = math.ceil(df.count() / rows_per_bucket)
    if buckets <= 1:
        return F.lit(0).cast("long")
    ranges = min(buckets, MOST_RANGES)
    cuts = df.approxQuantile(col, [k / ranges for k in range(ranges + 1)], 0.25 / ranges)
    cuts = sorted({int(c) for c in cuts})
    parts = math.ceil(buckets / ranges)
    lows, highs = cuts[:-1] or cuts, cuts[1:] or cuts
    widths = [math.ceil((high - low + 1) / parts) for low, high in zip(lows, highs)]

    def place(first: int, last: int) -> Column:
        """Number of the range from ``first`` to ``last`` that the row is in, by bisection."""
        if first == last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        return F.when(F.col(col) < lows[middle], place(first, middle - 1)).otherwise(place(middle, last))

    index = place(0, len(lows) - 1)
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), index + 1)
    part = F.floor((F.col(col) - of(lows)) / of(widths)).cast("long")
    return index * parts + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))


def assign_ids(df: DataFrame, order_cols: list[str], start: int, id_col: str) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_cols`` order, without gaps.

    The frame is range-partitioned on the order (balanced by sampling, so a hot
    seq does not land in one task), sorted within partitions and checkpointed,
    which makes the per-partition row numbers stable.  Partition sizes (one row
    per partition) then give each partition its offset.
    """
    # Without a given number, adaptive execution joins small neighbouring ranges, so a short
    # frame isn't stored, read and written again in hundreds of pieces.
    ranged = (df.repartitionByRange(*order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged).withColumn("_pid", F.shiftright("_mid", 33))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (numbered.withColumn(id_col, F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
                    .drop("_mid", "_pid", "_off"))


def previous_in_group(df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str,
                      rows_per_bucket: int = ROWS_PER_BUCKET, bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same key in ``order_col`` order.

    ``value_col`` must be non-null.  The scan runs per (key, seq bucket); the first
    row of a bucket takes the last value of the key's nearest earlier bucket.
    ``bucket`` (from :func:`seq_bucket` on an upstream frame) saves a statistics pass.
    """
    bucket = bucket if bucket is not None else seq_bucket(df, order_col, rows_per_bucket)
    bucketed = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(order_col)
    local = (bucketed.withColumn("_prev", F.lag(value_col).over(w))
                     .withColumn("_first", F.row_number().over(w) == 1))
    last = bucketed.groupBy(*keys, "_b").agg(F.max_by(value_col, order_col).alias("_last"))
    carry = last.select(*keys, "_b",
                        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_carry"))
    return (local.join(carry, keys + ["_b"], "left")
                 .withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
                 .drop("_b", "_prev", "_first", "_carry"))


def floored_walk(events: DataFrame, keys: list[str], order_col: str, delta_col: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET, bucket: Column | None = None) -> DataFrame:
    """Per key: ``total`` (sum of deltas) and ``low`` (minimum running sum, in order).

    A counter that starts at ``c`` and is floored at zero after every step ends at
    ``total + greatest(c, -low)`` (see :func:`floored_result`).  Each row is one
    step; give a step that removes several rows one row with the summed delta.
    """
    bucket = bucket if bucket is not None else seq_bucket(events, order_col, rows_per_bucket)
    bucketed = events.withColumn("_b", bucket)
    w = (Window.partitionBy(*keys, "_b").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = bucketed.withColumn("_run", F.sum(delta_col).over(w))
    chunks = running.groupBy(*keys, "_b").agg(F.sum(delta_col).alias("_t"), F.min("_run").alias("_m"))
    before = (Window.partitionBy(*keys).orderBy("_b")
                    .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    return chunks.groupBy(*keys).agg(
        F.sum("_t").cast("long").alias("total"),
        F.min(F.col("_off") + F.col("_m")).cast("long").alias("low"))


def floored_result(start: Column, total: Column, low: Column) -> Column:
    """Final value of a counter floored at zero on every step; untouched keeps ``start``."""
    return F.when(total.isNull(), start).otherwise(total + F.greatest(start, -low))


def all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def exists_flag(left: DataFrame, right: DataFrame, on: list[str], name: str,
                right_on: list[str] | None = None) -> DataFrame:
    """Add boolean ``name``: some ``right`` row carries ``left``'s key.

    The right side is first narrowed to the keys the left side asks about (a
    semi join whose small side adaptive execution can broadcast, so a large
    right table is scanned but not shuffled), then reduced to distinct keys, so
    a hot key on the right costs one row; the left row count is kept.
    """
    right_on = right_on or on
    wanted = left.select(*on).where(all_not_null(on)).distinct()
    keys = (right.select(*[F.col(r).alias(l) for l, r in zip(on, right_on)])
                 .join(wanted, on, "left_semi")
                 .distinct()
                 .withColumn(name, F.lit(True)))
    return (left.join(keys, on, "left")
                .withColumn(name, F.coalesce(F.col(name), F.lit(False))))
