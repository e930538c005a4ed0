"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

Codebooks are fitted by rounds of k-means over all vectors.  Most parts keep their entry from one round to the next,
and a bound shows it without comparing them with all entries.  For each part we keep how far the nearest other entry
was when it was last looked for, and in which round.  No other entry can have come nearer than that by more than it
moved since, in a straight line from where it stood then.  So all earlier codebooks are kept; the distance between two
positions is never more than the way between them round by round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import bound_batches
from agora.sources.tables import join_path, new_output_dir, write_table

PARTS, ENTRIES, ROUNDS, UNITS = 16, 64, 2, 256
# Whole numbers up to this size have exact squared distances in double precision.
LARGEST = 1 << 20
# Vectors compared at once.
_STEP = 1 << 13

STATE = "id long, label int, vector array<int>, code binary, other binary, since binary"


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str, parts: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole 256ths, rounded down, of every usable row.

    Left out are rows without a key, without a vector or with a component that is null or not finite, and those whose
    vector has another length than most.  A component of 4096 or more in size is an error.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)))
    size = F.size(vector)
    lengths = usable.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max_by("size", F.struct("n", "size"))).first()[0]
    whole = F.transform(vector, lambda x: F.when(F.abs(x) < LARGEST // UNITS, F.floor(x.cast("double") * UNITS).cast("int"))
                        .otherwise(F.raise_error(F.lit("a vector's component is too large"))))
    return usable.where(size == F.lit(usual)).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), whole.alias("vector"))


def _first_entries(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the vectors with the smallest ids, as an array by part, entry and position."""
    ids = [r["id"] for r in rows.select("id").distinct().orderBy("id").limit(entries).collect()]
    found = rows.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    vectors = np.array([r["vector"] for r in found], np.int64).reshape(len(found), -1) if found else np.zeros((0, 0), np.int64)
    return vectors.reshape(len(found), parts, vectors.shape[1] // parts).transpose(1, 0, 2)


def _by_part(column: pa.Array, parts: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), parts, -1).transpose(1, 0, 2)


def _bytes(values: np.ndarray) -> pa.Array:
    """One binary value per column of an array by part and vector."""
    rows = np.ascontiguousarray(values.T)
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _read(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts).T.copy()


def nearest(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the one with the lower number if two are, and the distance of the next nearest.

    ``points`` is an array by point and position, ``books`` one by entry and position.
    """
    apart = (points ** 2).sum(1)[:, None] - 2 * points @ books.T + (books ** 2).sum(1)
    code = apart.argmin(1)
    apart[np.arange(len(points)), code] = np.inf
    return code, np.sqrt(apart.min(1))


def reassign(points: np.ndarray, code: np.ndarray, other: np.ndarray, since: np.ndarray, history: np.ndarray) -> int:
    """Bring the codes of one part's points up to date with the last codebook of ``history``, in place.

    ``other`` is the least distance of any entry but the point's own in round ``since``.  Returns how many points had
    to be compared with all entries.
    """
    now, latest = history[-1], len(history) - 1
    moved = np.sqrt(((history - now) ** 2).sum(2))  # by round and entry
    ranked = np.sort(moved, axis=1)
    # The most that any entry but the point's own has moved since.
    most = np.where(moved[since, code] == ranked[since, -1], ranked[since, -2] if len(now) > 1 else 0, ranked[since, -1])
    own = np.sqrt(((points - now[code]) ** 2).sum(1))
    # The margin covers rounding; where bounds meet, a tie is possible and the entries are compared.
    unsure = np.flatnonzero(own >= other - most - 1e-3)
    code[unsure], other[unsure] = nearest(points[unsure], now)
    since[unsure] = latest
    return len(unsure)


def _assigner(history: np.ndarray, parts: int) -> Callable:
    """Assign every part to the last codebook of ``history``, an array by round, part, entry and position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _STEP):
                rows = batch.slice(at, _STEP)
                points = _by_part(rows.column("vector"), parts)
                if "code" in rows.schema.names:
                    code, other, since = (_read(rows.column(name), kind, parts) for name, kind in
                                          (("code", np.uint8), ("other", np.float32), ("since", np.uint8)))
                else:
                    code = np.zeros(points.shape[:2], np.uint8)
                    other, since = np.full(code.shape, -1, np.float32), np.zeros_like(code)
                for p in range(parts):
                    reassign(points[p], code[p], other[p], since[p], history[:, p])
                yield pa.record_batch({"id": rows.column("id"), "label": rows.column("label"), "vector": rows.column("vector"),
                                       "code": _bytes(code), "other": _bytes(other), "since": _bytes(since)})

    return run


def _summer(parts: int, entries: int) -> Callable:
    """Number of vectors and sum of components per part and entry, one row each for every task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = count = None
        for batch in batches:
            for at in range(0, batch.num_rows, _STEP):
                rows = batch.slice(at, _STEP)
                points, code = _by_part(rows.column("vector"), parts), _read(rows.column("code"), np.uint8, parts)
                if total is None:
                    total, count = np.zeros((parts, entries, points.shape[2]), np.int64), np.zeros((parts, entries), np.int64)
                for p in range(parts):
                    count[p] += np.bincount(code[p], minlength=entries)
                    for k in range(points.shape[2]):
                        total[p, :, k] += np.bincount(code[p], points[p, :, k], entries).astype(np.int64)
        if total is not None:
            part, entry = np.nonzero(count)
            yield pa.record_batch({"part": pa.array(part), "entry": pa.array(entry), "n": pa.array(count[part, entry]),
                                   "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    return run


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its vectors, rounded down; unused entries stay."""
    parts, entries, width = books.shape
    sums = state.select("vector", "code").mapInArrow(_summer(parts, entries), "part long, entry long, n long, total array<long>")
    # As many rows as the codebooks have entries.
    means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(k))).alias(f"s{k}") for k in range(width)])
    books = books.copy()
    for part, entry, n, *total in means.collect():
        books[part, entry] = [t // n for t in total]
    return books


def _errors(books: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, code = _by_part(batch.column("vector"), len(books)), _read(batch.column("code"), np.uint8, len(books))
            error = sum(((points[p] - books[p][code[p]]) ** 2).sum(1) for p in range(len(books)))
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "code": batch.column("code"),
                                   "error": pa.array(error.astype(np.int64))})

    return run


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array by part, entry and position.

    The codes have ``key``, ``label``, ``code`` (one byte for each part), and ``error``, the squared distance between
    the vector and what its code stands for, in 256ths.  Codebooks start as the parts of the ``entries`` (256 at most)
    vectors with the smallest keys and move ``rounds`` times.  See :func:`whole_vectors` for rows that are left out;
    rows that repeat a key are all coded, and the smallest vector of a key may start an entry.  If no row is left,
    there are no codes, and the codebooks are empty.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    folder = new_output_dir(spark, "vector_codes")
    state = whole_vectors(vectors, key, vector, label, parts)
    history = _first_entries(state, parts, entries)[None]
    if not history.size:
        return spark.createDataFrame([], f"`{key}` long, label int, code binary, error long"), history[0]
    for k in range(rounds + 1):
        state = write_table(state.mapInArrow(_assigner(history.astype(np.float64), parts), STATE), join_path(folder, f"round-{k}"))
        if k < rounds:
            history = np.concatenate([history, _moved(state, history[-1])[None]])
    coded = state.select("id", "label", "vector", "code").mapInArrow(
        _errors(history[-1].astype(np.float64)), "id long, label int, code binary, error long")
    return coded.withColumnRenamed("id", key), history[-1]


def code_report(vectors: DataFrame) -> DataFrame:
    """Per vector its code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(vectors)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
