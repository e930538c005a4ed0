"""Once-only output per micro-batch for sinks that foreachBatch writes itself."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from agora.sources.tables import join_path, list_dirs, path_exists, read_text_file, write_text_file

COMMIT = "_COMMITTED"


def commit_once(spark: SparkSession, root: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Run ``write(folder)`` for ``batch_id`` unless that micro-batch already committed.

    Each attempt writes into its own folder; the commit file written afterwards
    names the attempt, so an attempt that died half way is never read.
    """
    bdir = join_path(root, f"b{batch_id:012d}")
    if path_exists(spark, join_path(bdir, COMMIT)):
        return
    attempt = join_path(bdir, "attempt-" + uuid.uuid4().hex)
    write(attempt)
    write_text_file(spark, join_path(bdir, COMMIT), attempt)


def committed_parts(spark: SparkSession, root: str) -> list[str]:
    parts = []
    for name in list_dirs(spark, root):
        commit = join_path(root, name, COMMIT)
        if path_exists(spark, commit):
            parts.append(read_text_file(spark, commit).strip())
    return parts
