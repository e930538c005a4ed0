"""Reading and writing the social tables.

Two layouts are read:

* an *export folder* holding one Parquet dataset per table, named ``<table>.parquet``;
* a *snapshot folder* written by :func:`write_snapshot`, holding one Parquet folder
  per table and a completion marker that is written last.  A snapshot without its
  marker is an unfinished write and is refused, so a job that fails half way leaves
  the previous snapshot as the newest complete one.

Every read applies the declared schema; a missing column or a column of another
type is an error rather than a silent null column.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.schemas import LOGS, PRIMARY_KEYS, STORED, TABLES

MARKER = "_SNAPSHOT_COMPLETE"


class SchemaMismatch(ValueError):
    """A table on storage does not carry its declared columns and types."""


class IncompleteSnapshot(RuntimeError):
    """A snapshot folder exists but its completion marker does not."""


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file through the cluster file system (used for markers).

    The file gets its name when it is complete, so a reader never sees half of it.
    """
    fs, p = _fs(spark, path)
    _, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(unfinished, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"could not name {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory() == folders)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return _names(spark, path, True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    return _names(spark, path, False)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [x.strip("/") for x in parts])


# ---------------------------------------------------------------- work folders


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    ``agora.output.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  Nothing falls back to a machine-local folder.
    """
    conf = spark.conf
    root = conf.get("agora.output.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or agora.output.dir) to a shared folder")
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return join_path(work_root(spark), "agora-output", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the session's checkpoint folder, as ``checkpoint()`` needs."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(join_path(work_root(spark), "agora-checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- tables


@dataclass(frozen=True)
class Tables:
    """One consistent state of the six social tables.

    ``last_ids`` holds the last id ever issued per table, where it is on record; ids of
    removed rows are not issued again.
    """

    users: DataFrame
    posts: DataFrame
    comments: DataFrame
    likes: DataFrame
    friends: DataFrame
    post_logs: DataFrame
    last_ids: Mapping[str, int] = field(default_factory=dict)

    def replace(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed)

    def items(self):
        return [(name, getattr(self, name)) for name in TABLES]

    def last_id(self, name: str) -> int:
        """The last issued id of a table: the one on record, else its largest (0 without rows)."""
        if name in self.last_ids:
            return self.last_ids[name]
        return getattr(self, name).agg(F.max(PRIMARY_KEYS[name])).first()[0] or 0


def _check_schema(found, declared, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{what}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{what}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")


def read_with_schema(spark: SparkSession, path: str | list[str], schema, what: str) -> DataFrame:
    """Read Parquet at ``path``, or at several, with the declared ``schema``, refusing mismatches."""
    paths = [path] if isinstance(path, str) else path
    for one in paths:
        _check_schema(spark.read.parquet(one).schema, schema, what)
    return spark.read.schema(schema).parquet(*paths)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def export_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def with_new_log(t: Tables) -> Tables:
    """The same tables with an empty audit log, for jobs whose log holds their own deletions only, numbered from 1."""
    last_ids = {name: n for name, n in t.last_ids.items() if name != "post_logs"}
    return replace(t, post_logs=empty_table(t.users.sparkSession, "post_logs"), last_ids=last_ids)


def is_snapshot(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, join_path(path, MARKER)) or path_exists(spark, join_path(path, "users"))


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Load the six tables from an export folder or a complete snapshot folder."""
    if is_snapshot(spark, path):
        return read_snapshot(spark, path)
    loaded = {name: read_with_schema(spark, export_path(path, name), TABLES[name], name) for name in STORED}
    logs = export_path(path, "post_logs")
    loaded["post_logs"] = (read_with_schema(spark, logs, TABLES["post_logs"], "post_logs")
                           if path_exists(spark, logs) else empty_table(spark, "post_logs"))
    return Tables(**loaded)


def read_snapshot(spark: SparkSession, path: str) -> Tables:
    if not path_exists(spark, join_path(path, MARKER)):
        raise IncompleteSnapshot(f"{path} has no completion marker; it is not a finished snapshot")
    return Tables(**{name: read_with_schema(spark, join_path(path, name), schema, name)
                     for name, schema in TABLES.items()})


def write_snapshot(tables: Tables, path: str) -> dict[str, int]:
    """Write every table under ``path`` (a new folder), then the marker.

    Returns the row counts, which are also stored in the marker.  Row counts come
    from the written files' footers, so they describe what a reader will see.
    """
    spark = tables.users.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"snapshot folder {path} already exists")
    counts = {}
    for name, df in tables.items():
        target = join_path(path, name)
        df.select([c.name for c in TABLES[name].fields]).write.parquet(target)
        counts[name] = spark.read.parquet(target).count()
    write_text_file(spark, join_path(path, MARKER), json.dumps(counts, sort_keys=True))
    return counts


def snapshot_counts(spark: SparkSession, path: str) -> dict[str, int]:
    return json.loads(read_text_file(spark, join_path(path, MARKER)))


def read_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one request log from an export folder with its declared schema."""
    return read_with_schema(spark, export_path(path, name), LOGS[name], name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back, cutting the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
