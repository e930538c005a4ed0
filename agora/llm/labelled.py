"""Training rows of bounded number, and thresholds that turn raw scores into calibrated ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calibrated scores from here on count as label 1.
DECISION = 0.7


def held_out(key: str, parts: int, part: int) -> Column:
    """Rows set aside for measuring: the checksum of the key, as text, has remainder ``part``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, max_rows: int) -> DataFrame:
    """Texts with their ``label``, at most about ``max_rows`` of them, chosen by a hash of the key.

    Rows without a label are left out.  The bound makes the sampled labels small enough to broadcast.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors, both labels weighing the same; midway between the scores beside it."""
    order = np.argsort(scores, kind="stable")
    s, y = np.asarray(scores, float)[order], np.asarray(labels)[order] == 1
    if not y.any() or y.all():
        return 0.5
    # Errors when everything from place k on is called 1.
    wrong = np.concatenate([[0], np.cumsum(y) / y.sum()]) + np.concatenate([np.cumsum(~y[::-1])[::-1], [0]]) / (~y).sum()
    edges = np.concatenate([[0.0], s, [1.0]])
    allowed = np.concatenate([[True], s[1:] > s[:-1], [True]])
    k = int(np.argmin(np.where(allowed, wrong, np.inf)))
    return float(np.clip((edges[k] + edges[k + 1]) / 2, 1e-6, 1 - 1e-6))


def calibrated(scores: np.ndarray, threshold: float) -> np.ndarray:
    """Scores from 0 to 1, stretched so that ``threshold`` becomes the decision value."""
    s = np.clip(scores, 0, 1)
    return np.where(s < threshold, DECISION * s / threshold,
                    DECISION + (1 - DECISION) * (s - threshold) / (1 - threshold))
