"""Stretches of text that repeat themselves: the same words over and over, as left by broken scrapers and templates.

All texts of a batch are searched together.  A suffix array lists their positions by what follows them; a wavelet
tree over it answers where a block of words occurs next to a given place.  Every text is cut into blocks of 2, 4,
8, ... words.  A stretch with period ``q`` that goes round four times or more holds a whole block of ``q + 1`` to
``2 * q`` words, and the nearest place where this block occurs again is ``q`` words away.  So each block gives at most
two candidate periods, and only the surroundings of blocks that agree on a period are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import bound_batches, pieces

# Least length of a run, in words and in periods.  The search relies on at least four periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

# Bytes of text that are searched together; the arrays of a search take some hundred times as much.
_STEP = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _groups(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each row's group, given a mark at the first row of each group."""
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(first)))
    return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)


def _suffixes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of texts whose words differ from text to text, and every repeated dyadic block of them.

    ``begin`` and ``end`` are the limits of each position's text.  The blocks of one size are rows of block start and
    range in the suffix array; a block that occurs only once in its text is left out.
    """
    order = np.argsort(words, kind="stable")
    low, high = _groups(np.diff(words[order], prepend=-1) != 0)
    rank = np.empty(len(words), np.int64)
    rank[order] = low
    slots = np.flatnonzero(high - low > 1)
    size, blocks = 1, []
    while len(slots):
        at = order[slots]
        after = at + size
        # What follows the first `size` words; a text that ends there comes first.
        following = np.where(after < end[at], rank[np.minimum(after, len(words) - 1)], -1)
        key = rank[at] * (len(words) + 1) + following + 1
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[slots] = at
        low, high = _groups(np.diff(key, prepend=-1) != 0)
        first = slots[low]
        rank[at] = first
        again = high - low > 1
        slots, at, low, high = slots[again], at[again], first[again], (first + high - low)[again]
        size *= 2
        aligned = (at - begin[at]) % size == 0
        blocks.append(np.stack([at[aligned], low[aligned], high[aligned]]))
    return order, blocks


class _WaveletTree:
    """Order statistics of ranges of an array of numbers, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0) + 1).bit_length())):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)])))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each range are less than its limit."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            up = (limit >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number at a place, counted from 0, in the ascending order of each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            up = place >= b - a
            value += np.where(up, 1 << bit, 0)
            place = np.where(up, place - (b - a), place)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return value


def _stretches(words: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int, at: np.ndarray,
               period: np.ndarray) -> np.ndarray:
    """Runs around blocks of ``size`` words whose surroundings may have the given periods: start, length, period."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = (np.diff(at, prepend=-1) != size) | (np.diff(period, prepend=0) != 0) | (np.diff(begin[at], prepend=-1) != 0)
    new[:1] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    q = period[first]
    # A run doesn't reach beyond the next whole block on either side, as that block would be one of these.
    low = np.maximum(begin[at[first]], at[first] - size)
    high = np.maximum(np.minimum(end[at[first]], at[last] + 2 * size + 1) - q, low)
    lengths = high - low + 1
    stop = np.cumsum(lengths)
    place = np.arange(stop[-1] if len(stop) else 0) - np.repeat(stop - lengths - low, lengths)
    other = np.minimum(place + np.repeat(q, lengths), len(words) - 1)
    same = words[place.clip(max=len(words) - 1)] == words[other]
    same[stop - 1] = False
    edges = np.flatnonzero(np.diff(same, prepend=False))
    a, b = edges[::2], edges[1::2]
    q = q[np.searchsorted(stop, a, side="right")]
    found = np.stack([place[a], b - a + q, q], axis=1)
    return found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)]


def _is_shortest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of the period is a period of the run too."""
    left, factor = period, 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor:
            factor += 1
            continue
        step = period // factor
        if np.array_equal(words[start:start + period], words[start + step:start + step + period]):
            return False
        while left % factor == 0:
            left //= factor
    return True


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs of all texts of a batch as rows of start, length and period, by start and period.

    ``words`` holds a number for each word, equal for equal words, and ``bounds`` where each text starts and ends.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin, end = bounds[:-1][text], bounds[1:][text]
    words = text * (words.max(initial=0) + 1) + words
    order, blocks = _suffixes(words, begin, end)
    found = [np.zeros((0, 3), np.int64)]
    if blocks:
        # The suffix array without the places that no block refers to.
        used = np.zeros(len(words) + 1, np.int64)
        for _, low, high in blocks[:1]:
            np.add.at(used, low, 1)
            np.add.at(used, high, -1)
        used = np.cumsum(used)[:-1] > 0
        slot = np.concatenate([[0], np.cumsum(used)])
        tree = _WaveletTree((order - begin[order])[used])
    for level, (at, low, high) in enumerate(blocks, 1):
        size = 2 ** level
        low, high, offset = slot[low], slot[high], at - begin[at]
        place = tree.below(low, high, offset)
        periods = []
        for there, exists in ((place + 1, place + 1 < high - low), (place - 1, place > 0)):
            distance = np.abs(tree.ranked(low[exists], high[exists], there[exists]) - offset[exists])
            near = (2 * distance >= size) & (distance < size)
            periods.append(np.stack([at[exists][near], distance[near]]))
        pairs = np.unique(np.concatenate(periods, axis=1), axis=1)
        if pairs.size:
            found.append(_stretches(words, begin, end, size, *pairs))
    runs = np.unique(np.concatenate(found), axis=0)
    shortest = [_is_shortest(words, start, period) for start, _, period in runs.tolist()]
    runs = runs[np.array(shortest, bool)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (batch.slice(*piece) for batch in batches for piece in pieces(batch.column(1), _STEP)):
        # Bytes are split at ASCII white space only, which is what separates words.
        split = [(t or b"").split() for t in part.column(1).cast(pa.binary()).to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in split])]).astype(np.int64)
        numbers = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode().indices
        runs = find_runs(numbers.to_numpy().astype(np.int64), bounds)
        limits = np.searchsorted(runs[:, 0], bounds)
        dropped = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        dropped = np.cumsum(dropped) > 0
        texts, lists = [], []
        for words, start, a, b in zip(split, bounds, limits[:-1], limits[1:]):
            own = runs[a:b] - [start, 0, 0]
            lists.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
            if len(own):
                words = [w for w, gone in zip(words, dropped[start:start + len(words)]) if not gone]
            texts.append(b" ".join(words))
        fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        yield pa.record_batch({"id": part.column(0), "n_words": pa.array(np.diff(bounds)),
                               "runs": pa.array(lists, pa.list_(fields)),
                               "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_words``, ``runs`` and ``collapsed``, the text with one round of each run.

    A run is a stretch of words that repeats with its shortest ``period``, for at least six words and four periods,
    and can't be made longer on either side.  Words are separated by white space and compared exactly; ``start``
    counts them from 0.  ``collapsed`` leaves out every word that some run holds after its first round and joins
    the others by single spaces.  Null and empty texts have no words and no runs.  Rows that repeat a key are
    judged one by one, a null key is kept, and other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        _batches, f"id long, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", key))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    # The longest run; of equally long ones the first, then the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shortness"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shortness")).alias("period"),
        F.expr("1000 * longest.length div -longest.shortness").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
