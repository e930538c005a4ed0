"""Applying a request log continuously, one micro-batch at a time, with exactly-once commits.

Each micro-batch runs the batch operator (the same code as the batch job) on the tables that the micro-batch before
left, and stores only the rows that it changes.  Micro-batch ``n`` writes into a fresh attempt folder inside ``v<n>``
and then a commit file that says what the tables consist of now.  A replayed micro-batch finds its commit file and does
nothing; an attempt that died before committing is ignored.

Copies of a request share its ``seq``; every applied ``seq`` is recorded, and only recorded ones are skipped.  A
micro-batch takes all files that have arrived and sorts them by ``seq``, so the order in which files were finished does
not matter.  A new request below one that an earlier micro-batch applied cannot be given its place any more; the stream
then stops with :class:`LateRequest` and loses nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from agora.operators.result import Result
from agora.sources.snapshots import Snapshot, read_snapshot_tables, store_result, with_step
from agora.sources.tables import (
    Tables,
    cut_lineage,
    join_path,
    list_dirs,
    path_exists,
    read_text_file,
    write_text_file,
)

COMMIT = "_COMMITTED"

Apply = Callable[[Tables, DataFrame], Result]


class LateRequest(RuntimeError):
    """A request arrived after one with a higher seq had been applied and committed."""


@dataclass(frozen=True)
class Progress:
    """What a stream has done up to a micro-batch: the tables, the outcomes and the applied seqs, with the highest."""

    snapshot: Snapshot
    outcomes: list[dict] = field(default_factory=list)
    outcome_schema: dict | None = None
    seqs: list[dict] = field(default_factory=list)
    max_seq: int | None = None


def _version(batch_id: int) -> str:
    return f"v{batch_id:012d}"


def latest_progress(spark: SparkSession, state_root: str, before: int | None = None) -> Progress | None:
    """The newest committed progress (of a micro-batch below ``before``, when given)."""
    for name in reversed(list_dirs(spark, state_root)):
        if before is not None and name >= _version(before):
            continue
        commit = join_path(state_root, name, COMMIT)
        if path_exists(spark, commit):
            found = json.loads(read_text_file(spark, commit))
            return Progress(**found | {"snapshot": Snapshot(**found["snapshot"])})
    return None


def _list_read(spark: SparkSession, files: list[dict], schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f["path"] for f in files])


def _list_with(spark: SparkSession, files: list[dict], path: str, schema: StructType | str) -> list[dict]:
    """A list of file sets and one more; many small ones are merged in between."""
    def merge(last: list[dict], n: int) -> dict:
        target = f"{path}-merged-{n}-{last[-1]['rank']}"
        _list_read(spark, last, schema).write.parquet(target)
        return {"path": target, "rank": last[-1]["rank"] + 1}

    return with_step(files, {"path": path}, merge)


def commit_batch(spark: SparkSession, start: Snapshot, state_root: str, apply: Apply, batch: DataFrame, batch_id: int,
                 in_order: bool = True) -> None:
    """Apply one micro-batch of requests and commit what it changes."""
    vdir = join_path(state_root, _version(batch_id))
    if path_exists(spark, join_path(vdir, COMMIT)):
        return
    progress = latest_progress(spark, state_root, before=batch_id) or Progress(start)
    # Stored once: every use below would read the files that have arrived again.
    batch = cut_lineage(batch)
    first, top = batch.agg(F.min("seq"), F.max("seq")).first()
    if first is not None and progress.max_seq is not None and first <= progress.max_seq:
        # Only requests among the applied ones can be copies.
        applied = _list_read(spark, progress.seqs, "seq long").where(F.col("seq") >= first)
        batch = batch.join(applied, "seq", "left_anti")
        first, top = batch.agg(F.min("seq"), F.max("seq")).first()
        if in_order and first is not None and first < progress.max_seq:
            raise LateRequest(f"request {first} arrived after request {progress.max_seq} had been applied")
    if top is not None:
        attempt = join_path(vdir, "attempt-" + uuid.uuid4().hex)
        result = apply(read_snapshot_tables(spark, progress.snapshot), batch)
        snapshot, outcomes = store_result(spark, progress.snapshot, result, attempt)
        seqs = join_path(attempt, "seqs")
        batch.select("seq").distinct().write.parquet(seqs)
        schema = result.outcomes.schema
        progress = Progress(snapshot, _list_with(spark, progress.outcomes, outcomes, schema), schema.jsonValue(),
                            _list_with(spark, progress.seqs, seqs, "seq long"), max(int(top), progress.max_seq or 0))
    write_text_file(spark, join_path(vdir, COMMIT), json.dumps(asdict(progress)))


def start_request_stream(spark: SparkSession, source: DataFrame, start: Snapshot, state_root: str,
                         checkpoint: str, apply: Apply, available_now: bool = True, in_order: bool = True) -> StreamingQuery:
    """Start applying ``source`` (a streaming request log) with ``apply`` per micro-batch, from the tables of ``start``.

    Without ``in_order``, requests may arrive after others with a higher seq.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, start, state_root, apply, batch, batch_id, in_order)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_outcomes(spark: SparkSession, state_root: str) -> DataFrame | None:
    """All outcome rows committed so far (None before the first commit with requests)."""
    progress = latest_progress(spark, state_root)
    if progress is None or not progress.outcomes:
        return None
    return _list_read(spark, progress.outcomes, StructType.fromJson(progress.outcome_schema))


def stream_state(spark: SparkSession, state_root: str) -> Snapshot | None:
    """The tables as the stream has left them, if it has committed anything."""
    progress = latest_progress(spark, state_root)
    return progress and progress.snapshot
