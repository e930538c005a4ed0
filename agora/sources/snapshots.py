"""Snapshots of all tables in a shared folder, the newest of which is the current one.

A *store* is a folder that one job after another carries forward.  Its ``versions`` hold one small file per
snapshot, numbered from 1; the highest number is current.  A snapshot counts from the moment its file exists, which is
written last and in one step, so a run that fails leaves the snapshot before it in use.

A snapshot lists, for each table, the steps that made it: rows that were added and keys of rows that were removed since
the step before.  So a run stores only what it changes, and steps are merged when many have gathered.  Files are never
changed once written; older snapshots stay readable.  Beside the tables, a snapshot records the last id ever issued
for each, which never falls, whatever is removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.result import Change, Result
from agora.sources.schemas import INDEXES, PRIMARY_KEYS, STORED, TABLES
from agora.sources.tables import (
    Tables,
    empty_table,
    export_path,
    join_path,
    list_files,
    load_tables,
    path_exists,
    read_text_file,
    write_text_file,
)

# Steps of the same rank that are merged into one of the next rank.
FAN_IN = 8

SCHEMAS = TABLES | INDEXES
KEYS = PRIMARY_KEYS | {"term_index": "post_id"}


@dataclass(frozen=True)
class Snapshot:
    """Where the tables of a snapshot are stored, and what is known about them.

    ``steps`` holds per table a list of ``{"added", "removed", "replaces", "rank"}``; both paths may be missing.
    ``label`` names the period that led to it, and ``report`` is where the period's report is stored, if it has one.
    """

    steps: dict[str, list[dict]]
    last_ids: dict[str, int] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    label: str | None = None
    report: str | None = None

    def to_json(self) -> dict:
        return asdict(self)


class PublishedMeanwhile(RuntimeError):
    """Another run has published a snapshot since this one read the current one."""


# ---------------------------------------------------------------- reading


def _stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _keys(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(f"{KEYS[name]} long").parquet(path)


def read_steps(spark: SparkSession, name: str, steps: list[dict]) -> DataFrame:
    """A table put together from its steps: every added row that no later step removes or replaces."""
    key = KEYS[name]
    rows, gone = [], []
    for k, step in enumerate(steps):
        if step.get("added"):
            added = _stored(spark, name, step["added"])
            rows.append(added.withColumn("_step", F.lit(k)))
            if step.get("replaces"):
                gone.append(added.select(key, F.lit(k).alias("_gone")))
        if step.get("removed"):
            gone.append(_keys(spark, name, step["removed"]).select(key, F.lit(k).alias("_gone")))
    if not rows:
        return spark.createDataFrame([], SCHEMAS[name])
    table = reduce(DataFrame.union, rows)
    if gone and len(steps) > 1:
        gone = reduce(DataFrame.union, gone).withColumnRenamed(key, "_key")
        table = table.join(gone, (F.col(key) == F.col("_key")) & (F.col("_step") < F.col("_gone")), "left_anti")
    return table.drop("_step")


def read_snapshot_tables(spark: SparkSession, snapshot: Snapshot) -> Tables:
    return Tables(**{name: read_steps(spark, name, snapshot.steps.get(name, [])) for name in TABLES},
                  last_ids=snapshot.last_ids)


def exported(spark: SparkSession, path: str, deleted_posts: bool = False) -> Snapshot:
    """The tables of an export folder, as they are, with their highest ids.

    With ``deleted_posts``, ids that only the audit log mentions count as issued too.
    """
    files = {name: export_path(path, name) for name in (*STORED, "post_logs")}
    steps = {name: [{"added": file, "rank": -1}] for name, file in files.items() if path_exists(spark, file)}
    t = load_tables(spark, path)
    ids = [df.select(F.lit(name).alias("name"), F.col(PRIMARY_KEYS[name]).alias("id")) for name, df in t.items()]
    if deleted_posts:
        ids.append(t.post_logs.select(F.lit("posts"), "post_id"))
    ids = reduce(DataFrame.union, ids)
    found = {r["name"]: r["last"] for r in ids.groupBy("name").agg(F.max("id").alias("last")).collect()}
    return Snapshot(steps, {name: found.get(name) or 0 for name in TABLES})


# ---------------------------------------------------------------- storing changes


def _merge(spark: SparkSession, name: str, steps: list[dict], folder: str) -> dict:
    """One step that does what several successive ones did."""
    key = KEYS[name]
    merged = {"rank": steps[-1]["rank"] + 1, "added": join_path(folder, "added"), "removed": join_path(folder, "removed")}
    read_steps(spark, name, steps).write.parquet(merged["added"])
    gone = [_keys(spark, name, s["removed"]) for s in steps if s.get("removed")]
    gone += [_keys(spark, name, s["added"]) for s in steps if s.get("replaces")]
    keys = reduce(DataFrame.union, gone) if gone else spark.createDataFrame([], SCHEMAS[name]).select(key)
    keys.distinct().write.parquet(merged["removed"])
    return merged


def with_step(steps: list[dict], step: dict, merge: Callable[[list[dict], int], dict]) -> list[dict]:
    """``steps`` and one more; as soon as ``FAN_IN`` of one rank stand at the end, they become one.

    So n steps leave at most about ``FAN_IN * log(n)``, and each row is written again only as often as ranks rise.
    """
    steps = [*steps, {"rank": 0, **step}]
    while len(last := steps[-FAN_IN:]) == FAN_IN and len({s["rank"] for s in last}) == 1:
        steps = [*steps[:-FAN_IN], merge(last, len(steps))]
    return steps


def store_change(spark: SparkSession, snapshot: Snapshot, name: str, change: Change, folder: str) -> Snapshot:
    """Write one table's changed rows under ``folder`` and list them as its next step."""
    step = {"replaces": change.replaces}
    for part in ("added", "removed"):
        rows = getattr(change, part)
        if rows is not None:
            step[part] = join_path(folder, name, part)
            rows.select(KEYS[name] if part == "removed" else SCHEMAS[name].names).write.parquet(step[part])
    merge = lambda steps, n: _merge(spark, name, steps, join_path(folder, name, f"merged-{n}-{steps[-1]['rank']}"))
    return replace(snapshot, steps=snapshot.steps | {name: with_step(snapshot.steps.get(name, []), step, merge)})


def store_result(spark: SparkSession, snapshot: Snapshot, result: Result, folder: str) -> tuple[Snapshot, str]:
    """Write what an operator changed, and its outcomes; returns the next snapshot and the path of the outcomes."""
    for name, change in result.changes.items():
        snapshot = store_change(spark, snapshot, name, change, folder)
    outcomes = join_path(folder, "outcomes")
    result.outcomes.write.parquet(outcomes)
    # Outcomes name every id that was issued, also of rows that a later request removed again.
    stored, last_ids = spark.read.schema(result.outcomes.schema).parquet(outcomes), dict(snapshot.last_ids)
    for name, change in result.changes.items():
        if KEYS[name] in stored.columns:
            issued = stored
        elif change.added is not None and not change.replaces:
            issued = _stored(spark, name, join_path(folder, name, "added"))
        else:
            continue
        last_ids[name] = max(last_ids.get(name, 0), issued.agg(F.max(KEYS[name])).first()[0] or 0)
    return replace(snapshot, last_ids=last_ids), outcomes


# ---------------------------------------------------------------- publishing


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name.split(".")[0]) for name in list_files(spark, join_path(store, "versions")) if name.endswith(".json"))


def _version_path(store: str, version: int) -> str:
    return join_path(store, "versions", f"{version:012d}.json")


def _read_version(spark: SparkSession, store: str, version: int) -> Snapshot:
    return Snapshot(**json.loads(read_text_file(spark, _version_path(store, version))))


def published(spark: SparkSession, store: str) -> list[tuple[int, Snapshot]]:
    """All snapshots of a store with their numbers, the oldest first."""
    return [(v, _read_version(spark, store, v)) for v in _versions(spark, store)]


def current(spark: SparkSession, store: str) -> tuple[int, Snapshot | None]:
    """The newest snapshot of a store and its number; 0 and nothing for a store without any."""
    versions = _versions(spark, store)
    if not versions:
        return 0, None
    return versions[-1], _read_version(spark, store, versions[-1])


def publish(spark: SparkSession, store: str, snapshot: Snapshot, after: int) -> int:
    """Make ``snapshot`` the current one, if number ``after`` still is; returns its number.

    A table that has only grown since snapshot ``after`` keeps its count, to which the rows of its later steps are added.
    """
    before = _read_version(spark, store, after) if after else Snapshot({})
    counts, rows = {}, []
    for name in TABLES:
        steps, known = snapshot.steps.get(name, []), before.steps.get(name, [])
        later = steps[len(known):]
        grown = (name in before.row_counts and steps[:len(known)] == known
                 and not any(step.get("removed") or step.get("replaces") for step in later))
        counts[name] = before.row_counts[name] if grown else 0
        if uncounted := later if grown else steps:
            rows.append(read_steps(spark, name, uncounted).select(F.lit(name).alias("name")))
    if rows:
        for r in reduce(DataFrame.union, rows).groupBy("name").count().collect():
            counts[r["name"]] += r["count"]
    target = _version_path(store, after + 1)
    if _versions(spark, store)[-1:] not in ([], [after]) or path_exists(spark, target):
        raise PublishedMeanwhile(f"{store} has a newer snapshot than {after}")
    write_text_file(spark, target, json.dumps(replace(snapshot, row_counts=counts).to_json()))
    return after + 1


def start_of(spark: SparkSession, path: str) -> Snapshot:
    """The current snapshot if ``path`` is a store, else the tables of an export folder."""
    return current(spark, path)[1] or exported(spark, path)
