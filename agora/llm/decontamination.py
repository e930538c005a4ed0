"""Benchmark passages in documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item, compared by Karp-Rabin
hashes, are seeds.  Seeds that follow each other form matches; the longest match is marked
first, and no word is marked twice.  The share of the item's words that end up marked is its
coverage, which stays high when a passage is cut up and its parts change places.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import SHINGLE_WORDS, bound_batches, flat_text, shingle_hashes, small_batches, word_hashes

LEAST_COVERAGE = 0.5
# Characters of benchmark text held by each task at a time; a larger benchmark is taken in blocks.
BLOCK_CHARS = 16_000_000


def tiles(item_at: np.ndarray, text_at: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches as (place in item, place in text, words), from places of equal seeds."""
    order = np.lexsort((item_at, text_at - item_at))
    i, j = item_at[order], text_at[order]
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)) + 1
    begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(i)]])
    queue = [(-(int(e - b) + least - 1), int(i[b]), int(j[b])) for b, e in zip(begin, end) if e > b]
    heapq.heapify(queue)
    in_item, in_text, out = set(), set(), []
    while queue:
        size, a, b = heapq.heappop(queue)
        free = [a + k not in in_item and b + k not in in_text for k in range(-size)]
        if all(free):
            in_item.update(range(a, a - size))
            in_text.update(range(b, b - size))
            out.append((a, b, -size))
            continue
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= least:
                    heapq.heappush(queue, (start - k, a + start, b + start))
                start = None
    return out


def _finder(items: pa.Table, least_coverage: float):
    """A function over batches of documents that tiles them with the given benchmark items."""
    words, _, _, bounds = word_hashes(*flat_text(items.column(1)))
    sizes = np.diff(bounds)
    seeds, starts = shingle_hashes(words, bounds)
    owner = np.repeat(np.arange(len(sizes)), np.diff(starts))
    place = np.arange(len(seeds)) - starts[owner]
    usable = sizes[owner] >= SHINGLE_WORDS
    order = np.flatnonzero(usable)[np.argsort(seeds[usable], kind="stable")]
    seeds, owner, place, ids = seeds[order], owner[order], place[order], items.column(0).to_pylist()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(1 << 22, dtype=bool)  # by the first bits of a seed: most words need no search
        first[seeds >> np.uint64(42)] = True
        for batch in small_batches(batches):
            words, _, _, bounds = word_hashes(*flat_text(batch.column(1)))
            hashes, bounds = shingle_hashes(words, bounds)
            at = np.flatnonzero(first[hashes >> np.uint64(42)])
            low, high = np.searchsorted(seeds, hashes[at]), np.searchsorted(seeds, hashes[at], side="right")
            at, low, count = at[high > low], low[high > low], (high - low)[high > low]
            seed = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            doc = np.searchsorted(bounds, at, side="right") - 1
            order = np.lexsort((owner[seed], doc))
            doc, seed, at = doc[order], seed[order], at[order]
            breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(owner[seed]) != 0)) + 1
            rows = []
            for part in np.split(np.arange(len(doc)), breaks) if len(doc) else []:
                d, item = int(doc[part[0]]), int(owner[seed[part[0]]])
                found = tiles(place[seed[part]], at[part] - bounds[d])
                covered = sum(size for _, _, size in found)
                if covered >= least_coverage * sizes[item]:
                    rows.append((d, ids[item], covered, covered / sizes[item], len(found)))
            d, item, covered, share, n = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch({
                "key": batch.column(0).take(pa.array(d, pa.int64())), "item_id": pa.array(item, pa.int64()),
                "covered_words": pa.array(covered, pa.int64()), "coverage": pa.array(share, pa.float64()),
                "n_tiles": pa.array(n, pa.int64())})

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """A row per document and benchmark item found in it: ``key``, ``item_id``, ``covered_words``, ``coverage``, ``n_tiles``.

    An item is found if tiles of five words and more cover at least ``least_coverage`` of its
    words.  Items of fewer words are never found; null texts count as empty.  Rows that repeat a document or an
    item give repeated rows; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    schema = f"`{key}` long, item_id long, covered_words long, coverage double, n_tiles long"
    out = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        find = _finder(block, least_coverage)

        def named(batches, find=find):
            for batch in find(batches):
                yield batch.rename_columns([key, *batch.schema.names[1:]])

        found = docs.select(F.col(key).cast("long"), text).mapInArrow(named, schema)
        out = found if out is None else out.union(found)
    return out
