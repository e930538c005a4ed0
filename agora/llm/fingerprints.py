"""Document fingerprints by one-permutation MinHash, in built-in column functions.

Every five-word shingle is hashed once.  The top bits of a hash pick one of 128 bins, and a
bin keeps its smallest hash.  An empty bin borrows from a full one that a hash of its own
number picks, so two texts borrow alike.  Four low bits of each bin are stored, a hexadecimal
digit each; comparing takes the digits that agree by chance off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BIN_BITS, KEPT_BITS, SHINGLE_WORDS = 128, 7, 4, 5
# Bins that an empty one tries in turn; if all are empty, it compares the full ones.
TRIES = 12


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _shingles(words: Column) -> Column:
    """Sorted hashes of all runs of five word hashes; of the whole sequence if there are fewer."""
    def rolled(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
            starts, lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE_WORDS)]))).otherwise(F.array(F.xxhash64(w)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.sort_array(rolled(w)))


def _smallest_by_bin(hashes: Column) -> Column:
    """Bin number to smallest hash, for the bins that have one."""
    # Sorted hashes of a bin stand together; the first of them differs from the one before in a top bit.
    firsts = F.filter(hashes, lambda x, i: ~_bin(x.bitwiseXOR(F.get(hashes, i - 1))).eqNullSafe(F.lit(0)))
    return _let(firsts, lambda f: F.map_from_arrays(F.transform(f, _bin), f))


def _filled(full: Column) -> Column:
    """The value of every bin, borrowed where it is empty."""
    def value(i: Column) -> Column:
        tries = [F.try_element_at(full, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
        nearest = F.array_min(F.transform(F.map_entries(full), lambda e: F.struct(
            F.xxhash64(i, e["key"]).alias("order"), e["value"].alias("value"))))["value"]
        return F.coalesce(F.try_element_at(full, i), *tries, nearest)

    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)


def fingerprint(text: Column) -> Column:
    """128 hexadecimal digits; empty for null and for a text without words.  Equal texts have equal ones."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    digit = lambda value: F.substring(F.lit("0123456789abcdef"), value.bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
    written = lambda hashes: F.array_join(F.transform(_let(_smallest_by_bin(hashes), _filled), digit), "")
    return _let(words, lambda w: F.when(F.size(w) > 0, _let(_shingles(w), written)).otherwise(F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles (0 to 1) from two fingerprints; 1 if both are empty, 0 if one is."""
    places = F.sequence(F.lit(1), F.lit(BINS))
    same = F.size(F.filter(places, lambda i: F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1))))
    chance = 2.0 ** -KEPT_BITS
    return (F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))))


def with_next(docs: DataFrame, key: str, columns: list[str], rows_per_cell: int | None = None) -> DataFrame:
    """Adds ``next_<column>`` of the row with the next larger ``key``; after the last comes the first.

    Keys are cut into cells of equal width, each sorted on its own.  The first row of a cell
    is also laid at the end of the cell before.  Rows without a key are left out.
    """
    docs = docs.where(F.col(key).isNotNull())
    low, high, n = docs.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if not n:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_cell = rows_per_cell or min(20_000, max(200, n // (8 * tasks)))
    width = max(1, (high - low + 1) * rows_per_cell // n)
    cell = F.floor((F.col(key) - F.lit(low)) / F.lit(width))
    order = Window.orderBy("_cell")
    firsts = docs.groupBy(cell.alias("_cell")).agg(F.min(key).alias(key))
    last = (high - low) // width
    # One row per cell of thousands of documents: small enough to sort in one task and to broadcast.
    firsts = firsts.select(key, F.coalesce(F.lag("_cell").over(order), F.lit(last)).alias("_before"))
    laid = docs.join(F.broadcast(firsts), key, "left").withColumn("_place", F.explode(F.when(
        F.col("_before").isNull(), F.array(F.struct(cell.alias("cell"), F.lit(False).alias("copy")))).otherwise(
        F.array(F.struct(cell.alias("cell"), F.lit(False).alias("copy")),
                F.struct(F.col("_before").alias("cell"), F.lit(True).alias("copy"))))))
    following = Window.partitionBy("_place.cell").orderBy("_place.copy", key)
    nexts = laid.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return nexts.where("not _place.copy").drop("_before", "_place")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of a version whose last half is the start of the next document.

    ``near_edited`` and ``near_next`` tell how alike the fingerprint is to that of the edited
    text and of the next document; they show how well fingerprints measure likeness.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = paired.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half)).alias("edited"))
    done = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return done.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
