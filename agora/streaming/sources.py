"""Streaming reads of the tables and logs of an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.sources.tables import _fs, join_path


def table_stream(spark: SparkSession, path: str, name: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``name`` from ``path`` as an append-only source.

    ``<path>/<name>.parquet`` may be one file (read through a glob filter on its
    folder) or a folder of files.  A micro-batch takes all files that have arrived, or
    the ``files_per_trigger`` oldest.
    """
    target = join_path(path, f"{name}.parquet")
    fs, p = _fs(spark, target)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)
