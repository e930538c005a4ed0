"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document retains its smallest ones.  Lists of
the documents that retain a value give pairs with their overlap; the sketch of the union
estimates how alike a pair is; the full shingle sets decide.

Documents with equal sets are one from the start.  Values that many documents retain, as
from a passage that is quoted everywhere, would give quadratic numbers of pairs.  Two alike
documents share most of what they retain, so such a list matters only to documents that
retain little else.  Those are first compared with one document of each list.  Where a list
still holds several groups, its documents are compared if they have a rare shingle in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.selection import only_ids
from agora.llm.words import bound_batches, flat_text, shingle_hashes, small_batches, word_hashes
from agora.sources.tables import cut_lineage

SKETCH, INDEXED = 64, 32
# Lists up to this length give all their pairs.
SHORT_LIST = 50
# Least share of the retained values that two alike documents have in common; at a true
# similarity of 0.75 fewer than one pair in 100,000 has so few.
LEAST_COMMON = 0.375
LEAST_ESTIMATE = 0.5
# Long lists in which a document is looked for: its smallest values.  Two alike documents share each with a
# chance of 0.75 or more, so they miss each other in all of them less than once in a million pairs.
HOT_VALUES = 10


def _sets(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches):
        words, _, _, bounds = word_hashes(*flat_text(part.column(1)))
        hashes, bounds = shingle_hashes(words, bounds)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        if whole:
            yield pa.record_batch({"id": part.column(0), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
            continue
        yield pa.record_batch({
            "id": part.column(0), "n": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "low": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))})


def shingle_sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, set size ``n``, a digest of the whole set and its 64 smallest hashes."""
    return docs.select(key, text).mapInArrow(lambda b: _sets(b, False), "id long, n long, content binary, low array<long>")


def _common(share: float, one: Column, other: Column, size: int) -> Column:
    return F.ceil(share * F.least(one, other, F.lit(size)))


def _estimates(one: pa.Array, other: pa.Array) -> np.ndarray:
    """Similarity by the sketch of the union: the share of its smallest values that both documents retain."""
    pair = np.concatenate([np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy())) for x in (one, other)])
    value = np.concatenate([x.flatten().to_numpy().view(np.uint64) for x in (one, other)])
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    again = np.zeros(len(pair), dtype=bool)
    again[1:] = (pair[1:] == pair[:-1]) & (value[1:] == value[:-1])
    distinct = np.cumsum(~again)
    rank = distinct - distinct[np.searchsorted(pair, pair)]
    inside = rank < SKETCH
    return (np.bincount(pair[again & inside], minlength=len(one))
            / np.maximum(np.bincount(pair[~again & inside], minlength=len(one)), 1))


def _estimate_batches(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for one, other in pairs:
        yield pa.array(_estimates(one, other))


def _alike(percent: int):
    def compare(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in pairs:
            out = []
            for a, b in zip(one, other):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that the union sketch lets pass and the full sets confirm."""
    pairs = cut_lineage(pairs)
    low = only_ids(sketches.select("id", "low"), pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    near = (pairs.join(low.toDF("a", "low_a"), "a").join(low.toDF("b", "low_b"), "b")
            .where(F.arrow_udf(_estimate_batches, "double")("low_a", "low_b") >= LEAST_ESTIMATE).select("a", "b"))
    near = cut_lineage(near)
    sets = _whole_sets(near.select(F.explode(F.array("a", "b")).alias(key)), docs, key, text)
    both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return cut_lineage(both.where(_alike(percent)("set_a", "set_b")).select("a", "b"))


def _whole_sets(ids: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    wanted = only_ids(docs.select(key, text), ids, key)
    return wanted.mapInArrow(lambda b: _sets(b, True), "id long, shingles binary").dropDuplicates(["id"])


def _size_class(n: Column) -> Column:
    """Alike documents are in the same class or in neighbouring ones."""
    return F.floor(F.log(n.cast("double")) / np.log(4 / 3)).cast("int")


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
        ids = np.repeat(batch.column("id").to_numpy(), [len(s) for s in sets])
        yield pa.record_batch({"id": pa.array(ids), "shingle": pa.array(np.concatenate([np.zeros(0, np.int64), *sets]))})


def _across_groups(hot: DataFrame, groups: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Pairs of members of long lists that may be alike although they are still in different groups.

    Alike documents have one of their rarest quarter of shingles in common, and the first they have in common leaves
    room for enough others.  A passage that is quoted everywhere isn't rare, so it brings no pairs.
    """
    members = hot.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = members.groupBy("value").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one != other")
    members = cut_lineage(members.join(apart, "value", "left_semi").select("id", "n", "component").distinct())
    sets = _whole_sets(members.select(F.col("id").alias(key)), docs, key, text)
    shingles = cut_lineage(sets.mapInArrow(_single_shingles, "id long, shingle long"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    # Shingles from the rarest on, as far as an alike document can have its first common one.
    rare_first = Window.partitionBy("id").orderBy("holders", "shingle")
    places = shingles.join(counts, "shingle").withColumn("place", F.row_number().over(rare_first) - 1).join(members, "id")
    rare = cut_lineage(places.where((100 * (F.col("n") - F.col("place")) >= percent * F.col("n")) & (F.col("holders") > 1))
                       .select("shingle", "id", "n", "component", (F.col("n") - F.col("place")).alias("rest")))
    # Of two holders in different groups, at least one is outside the largest group of the shingle and asks.
    sizes = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
    asking = rare.join(largest.where("groups > 1"), "shingle").where("component != largest").select(rare.columns)
    one, other = asking.toDF("shingle", "a", "n_a", "group_a", "rest_a"), rare.toDF("shingle", "b", "n_b", "group_b", "rest_b")
    room = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    return (one.join(other, "shingle").where((F.col("group_a") != F.col("group_b")) & room)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if they have at least ``percent`` hundredths of their joint five-word
    shingles in common; ``component_id`` is the smallest key reachable over links, and ``kept``
    tells whether it is the document's own.  A text of fewer words has one shingle; null and
    empty texts have none and stay alone.  Rows without a key are left out, rows that repeat a
    key are taken as one document with the row's text, and other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    docs = docs.where(F.col(key).isNotNull())
    all_sketches = cut_lineage(shingle_sketches(docs, key, text))
    groups = all_sketches.where("n > 0").groupBy("content").agg(F.min("id").alias("id"), F.min_by(F.struct("n", "low"), "id").alias("s"))
    sketches = cut_lineage(groups.select("id", "content", "s.n", "s.low"))

    retained = sketches.select("id", "n", F.explode(F.slice("low", 1, INDEXED)).alias("value"))
    lengths = retained.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(retained.join(lengths, "value"))
    long_list = F.col("members") > SHORT_LIST
    busy = shared.where(long_list).groupBy("id").agg(F.count(F.lit(1)).alias("in_long"))

    short = shared.where(~long_list).join(busy, "id", "left").select("value", "id", "n", F.coalesce("in_long", F.lit(0)).alias("in_long"))
    one, other = short.toDF("value", "a", "n_a", "long_a"), short.toDF("value", "b", "n_b", "long_b")
    overlaps = (one.join(other, "value").where("a < b and 4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
                                       F.first(F.least("long_a", "long_b")).alias("more")))
    pairs = overlaps.where(F.col("common") + F.col("more") >= _common(LEAST_COMMON, F.col("n_a"), F.col("n_b"), INDEXED)).select("a", "b")

    mostly = busy.join(sketches.select("id", "n"), "id").where(F.col("in_long") >= _common(LEAST_COMMON, F.col("n"), F.col("n"), INDEXED)).select("id")
    lowest = F.slice(F.sort_array(F.collect_list(F.struct(F.col("value").bitwiseXOR(F.lit(-2 ** 63)).alias("order"), "value"))), 1, HOT_VALUES)
    hot = cut_lineage(shared.where(long_list).join(mostly, "id", "left_semi").groupBy("id", "n").agg(lowest.alias("values"))
                      .select("id", "n", _size_class(F.col("n")).alias("size_class"), F.explode("values.value").alias("value")))
    centres = hot.groupBy("value", "size_class").agg(F.min_by("id", F.xxhash64("id", "value")).alias("centre"), F.min("id").alias("least"))
    near = hot.select("id", "value", F.explode(F.array(F.col("size_class"), F.col("size_class") + 1)).alias("size_class")).join(centres, ["value", "size_class"])
    spokes = (near.select("id", F.explode(F.array("centre", "least")).alias("other")).where("id != other")
              .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))

    links = _verified(pairs.union(spokes).distinct(), sketches, docs, key, text, percent)
    found = connected_components(links)
    more = _verified(_across_groups(hot, found, docs, key, text, percent), sketches, docs, key, text, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    named = sketches.select("id", "content").join(found, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    # Every component is named by the smallest key of its sets, which is the smallest of all its documents.
    return (all_sketches.select("id", "n", "content").join(named, "content", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
