"""Picking the rows of a large table that a list of ids names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids that are broadcast at most, some 20 bytes each.
MOST_SENT = 500_000


def only_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``ids``, which may repeat.

    Up to a known number of ids are sent to the rows, which then needn't be shuffled.
    """
    ids = ids.distinct()
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, key, "left_semi")
