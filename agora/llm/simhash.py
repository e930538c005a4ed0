"""Near-duplicate documents by 64-bit fingerprints that differ in a few bits.

A fingerprint is cut into three segments.  The binary Golay code has a codeword within three bits of every 23-bit
word; a segment's keys are the codeword nearest to it and, if that one is three bits away, the five that are four bits
away.  Segments of two alike fingerprints then have keys in common:

* up to two bits apart, they share a key;
* one bit apart, the nearest codeword of each is a key of the other.

Three differing bits leave at least one segment equal, unless each segment has one of them.  So candidates share two
equal segments, or an equal one and a key of the next, or a codeword in each of the three.  Fingerprints with a key in
common are compared bit by bit.  Where very many share a key, as with thousands of edited copies, pairs are replaced by
points: fingerprints one bit away from the same point are linked through it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import connected_components
from agora.llm.words import bound_batches, small_batches
from agora.sources.tables import cut_lineage

SHINGLE_WORDS, SEED, BITS, MOST_APART = 3, 42, 64, 3
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width
# Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
# Fingerprints with a key in common up to which all of them are compared with each other.
SHORT_LIST = 1000
# Shingles that are hashed before their bits are counted.
_STEP = 1 << 16


def _fingerprint(text: bytes) -> int:
    words = b" ".join(text.lower().split())  # bytes know ASCII letters and white space only
    if not words:
        return 0
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(words, np.uint8) == 32) + 1])
    ends = np.append(starts[1:] - 1, len(words))[SHINGLE_WORDS - 1:]
    if not len(ends):
        starts, ends = starts[:1], np.array([len(words)])
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), _STEP):
        spans = zip(starts[k:k + _STEP].tolist(), ends[k:k + _STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_batches(batches):
        made = [_fingerprint(t or b"") for t in part.column(1).cast(pa.binary()).to_pylist()]
        yield pa.record_batch({"id": part.column(0), "fingerprint": pa.array(made, pa.int64())})


def simhash(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of each row: the bits that over half of its three-word shingles' hashes have set.

    A-Z count as a-z.  A text of fewer words has one shingle, its whole sequence; one without words has fingerprint 0.
    """
    return docs.select(F.col(key).cast("long"), text).mapInArrow(_fingerprints, "id long, fingerprint long")


def _corrections() -> np.ndarray:
    """By syndrome: the nearest codeword's difference from a word and up to five differences of four bits, else -1."""
    def syndrome(word: int) -> int:
        while word.bit_length() > 11:
            word ^= GENERATOR << (word.bit_length() - 12)
        return word

    single = [syndrome(1 << k) for k in range(23)]
    table, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for k in bits:
                s ^= single[k]
            table[s, used[s]] = sum(1 << k for k in bits)
            used[s] += 1
    return table


def segment_keys(segment: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Codeword indices near each segment, the nearest first, six or one of them; -1 fills up."""
    rest = segment.copy()
    for bit in reversed(range(11, 23)):
        rest ^= np.where(rest >> bit & 1 == 1, GENERATOR << (bit - 11), 0)
    difference = table[rest]
    # The upper twelve bits name the codeword.
    return np.where(difference < 0, -1, (segment[:, None] ^ difference) >> 11)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _corrections()
    for batch in batches:
        for at in range(0, batch.num_rows, _STEP):
            part = batch.slice(at, _STEP)
            value = part.column("fingerprint").to_numpy().view(np.uint64)
            segments = [(value >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
            near = [segment_keys(s, table) for s in segments]
            keys = []

            def add(kind: int, first: np.ndarray, second: np.ndarray, shift: int) -> None:
                first, second = np.broadcast_arrays(first, second)
                keys.append(np.where((first < 0) | (second < 0), -1, kind << 48 | first << shift | second).reshape(len(value), -1))

            for k in range(3):
                following = (k + 1) % 3
                add(1 + k, segments[k][:, None], segments[following][:, None], 22)
                add(4 + k, segments[k][:, None], near[following], 12)
            for one, others in ((near[0], [n[:, :1] for n in near[1:]]), (near[0][:, :1], near[1:])):
                b, c = others[0][:, :, None], others[1][:, None, :]
                both = np.where((b < 0) | (c < 0), -1, b << 12 | c).reshape(len(value), 1, -1)
                add(7, one[:, :, None], both, 24)
            keys = np.sort(np.concatenate(keys, axis=1), axis=1)
            wanted = keys >= 0
            wanted[:, 1:] &= keys[:, 1:] != keys[:, :-1]
            row = np.repeat(np.arange(len(value)), wanted.sum(axis=1))
            yield pa.record_batch({"key": pa.array(keys[wanted]), "id": part.column("id").take(pa.array(row)),
                                   "fingerprint": part.column("fingerprint").take(pa.array(row))})


def _around(bits: int) -> Callable:
    """Points that differ from each fingerprint in up to ``bits`` bits."""
    masks = np.array([sum(1 << k for k in some) for n in range(bits + 1) for some in combinations(range(BITS), n)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 8):
                part = batch.slice(at, 1 << 8)
                value = part.column("fingerprint").to_numpy().view(np.uint64)
                yield pa.record_batch({"id": pa.array(np.repeat(part.column("id").to_numpy(), len(masks))),
                                       "point": pa.array((value[:, None] ^ masks).ravel().view(np.int64))})

    return run


def _through_points(lists: DataFrame) -> DataFrame:
    """Edges that join the members of long lists as the links between them do; every edge is a link."""
    crowd = cut_lineage(lists.select("id", "fingerprint").distinct())
    # All that are at most one bit away from a point differ in two bits at most, so one edge each is enough.
    points = crowd.mapInArrow(_around(1), "id long, point long")
    least = points.groupBy("point").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    close = cut_lineage(points.join(least.where("n > 1"), "point").where("id != least")
                        .select(F.col("id").alias("a"), F.col("least").alias("b")).distinct())
    # A link of three bits has a point two bits away from one end and one bit away from the other.  Only links between
    # groups are missing, and of the groups in a list all but the largest look for them.
    groups = (lists.join(connected_components(close), "id", "left")
              .select("key", "id", "fingerprint", F.coalesce("component", "id").alias("component")))
    sizes = groups.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    apart = groups.join(largest, "key").where("component != largest").select("id", "fingerprint").distinct()
    asking = apart.mapInArrow(_around(2), "id long, point long")
    far = asking.join(least, "point").where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return close.union(cut_lineage(far.distinct()))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``fingerprint`` in 16 hexadecimal digits and ``component_id``.

    Documents are linked if their fingerprints differ in three bits at most; ``component_id`` is the smallest key
    reachable over links.  Null and empty texts have fingerprint 0 and are linked like any other.  Rows without a key
    are left out, rows that repeat a key are judged one by one and stay in one component if their texts are alike,
    and other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    made = cut_lineage(simhash(docs.where(F.col(key).isNotNull()), key, text))
    distinct = cut_lineage(made.groupBy("fingerprint").agg(F.min("id").alias("id")))
    # Counting and comparing read the same shuffled rows.
    keyed = distinct.mapInArrow(_keys, "key long, id long, fingerprint long").repartition("key")
    lists = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = cut_lineage(keyed.join(lists, "key"))
    short = shared.where(F.col("members") <= SHORT_LIST)
    one, other = short.select("key", F.col("id").alias("a"), F.col("fingerprint").alias("x")), short.select("key", F.col("id").alias("b"), F.col("fingerprint").alias("y"))
    links = (one.join(other, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= MOST_APART))
             .select("a", "b").distinct())
    long = shared.where(F.col("members") > SHORT_LIST)
    if not long.isEmpty():
        links = links.union(_through_points(long))
    found = connected_components(links)
    named = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return (made.join(named, "fingerprint")
            .select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
