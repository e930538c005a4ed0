"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Each piece of the split pattern is merged on its own.  A segment tree over the byte
positions of the piece holds the merge rank of every live neighbouring pair; its root
gives the lowest rank, leftmost first, and a merge changes three leaves, so a piece of n
bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.words import bound_batches, pieces

# Contractions, words, numbers, other signs and white space, each with a leading space where it has one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 60
# Encoded pieces remembered by a Python worker, in entries; only pieces up to this many characters are kept.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: a line per token, its bytes in base64 and its rank.  Its size is fixed, not the data's."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return (ranks[piece],)
    n, rank_of = len(piece), ranks.get
    bits = (n - 1).bit_length()
    size = 1 << bits
    end = list(range(1, n + 1))  # of the part that starts here
    before = list(range(-1, n - 1))  # start of the part to the left
    # A leaf is the rank of the pair that starts there, then the place, so that a minimum is the leftmost.
    tree = [NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank << bits | i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    while (low := tree[1]) != NO_PAIR:
        left = low & (size - 1)
        right = end[left]
        end[left] = stop = end[right]
        changed = [(right, None), (left, None)]
        if stop < n:
            before[stop] = left
            changed[1] = (left, rank_of(piece[left:end[stop]]))
        if left:
            changed.append((before[left], rank_of(piece[before[left]:stop])))
        for at, rank in changed:
            node = size + at
            tree[node] = value = NO_PAIR if rank is None else rank << bits | at
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(out)


class _Pieces(dict):
    """Token ids by piece, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = merge_piece(piece.encode(), self.ranks)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def _encoded(texts: pa.Array, split: Callable[[str], list[str]], known: _Pieces) -> pa.Array:
    """Token ids of each text, as a list column."""
    found = [np.fromiter(chain.from_iterable(map(known.__getitem__, split(t.as_py() or ""))), np.int32) for t in texts]
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def _decoded(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; tokens taken in a row are a text already."""
    taken = tokens.take(token_ids.flatten())
    _, starts, data = taken.buffers()
    starts = np.frombuffer(starts or bytes(8), np.int64)[taken.offset:]
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy(zero_copy_only=False))])
    bounds = starts[ends.astype(np.int64)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(token_ids), [None, pa.py_buffer(bounds), data]).cast(pa.binary())


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary, sent to each Python worker once; pieces encoded there are remembered across tasks."""
    return spark.sparkContext.broadcast({"ranks": read_ranks(path)})


def _lookups(vocabulary: Broadcast) -> tuple[_Pieces, pa.Array]:
    """Ids by piece and bytes by id, made once in each Python worker."""
    held = vocabulary.value
    if "lookups" not in held:
        tokens = {rank: token for token, rank in held["ranks"].items()}
        held["lookups"] = _Pieces(held["ranks"]), pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())
    return held["lookups"]


def round_trip(vocabulary: Broadcast, pattern: str = SPLIT_PATTERN) -> Callable[[Column | str], Column]:
    """A column function from text to a struct of its ``token_ids`` and the bytes that these stand for, ``decoded``.

    Both come from one pass, so that the ids needn't travel back to Python.  Null and empty text give no ids.
    Nothing is a special token: text that looks like one is encoded as ordinary text.
    """
    def both(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        split = regex.compile(pattern).findall
        known, tokens = _lookups(vocabulary)
        for texts in arrays:
            done = []
            for at, size in [*pieces(texts)] or [(0, 0)]:
                ids = _encoded(texts.slice(at, size), split, known)
                done.append(pa.StructArray.from_arrays([ids, _decoded(ids, tokens)], ["token_ids", "decoded"]))
            yield pa.concat_arrays(done)

    return F.arrow_udf(both, "token_ids array<int>, decoded binary")


def decoder(vocabulary: Broadcast) -> Callable[[Column | str], Column]:
    """A column function from stored token ids to the bytes they stand for; null gives none."""
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, tokens = _lookups(vocabulary)
        for token_ids in arrays:
            yield _decoded(token_ids, tokens)

    return F.arrow_udf(decode, "binary")


def tokenized(docs: DataFrame, vocabulary: Broadcast, text: str = "text") -> DataFrame:
    """``docs`` with its token ids in ``token_ids`` and the bytes they decode to in ``decoded``.

    Columns of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("token_ids", "decoded")]
    encoded = round_trip(vocabulary)(F.col(text)).alias("encoded")
    return docs.select(F.struct(*others).alias("row"), encoded).select("row.*", "encoded.*")


def token_digests(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the decoded bytes, to compare encodings.

    Every document has a row; one without text has no tokens.
    """
    done = tokenized(docs.select(key, text), shared_ranks(docs.sparkSession, ranks_path), text)
    return done.select(
        key, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
