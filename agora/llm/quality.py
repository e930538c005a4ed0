"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are surface features of the line and of
the lines beside it, and the label of the line before.  The quality of a document is the
mean of its lines' marginal probabilities of being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.labelled import DECISION, best_threshold, calibrated, held_out, training_texts
from agora.llm.words import bound_batches, flat_text, pieces, word_hashes

MAX_TRAINING_ROWS = 6_000
# Kinds of bytes whose share of a line is a feature; a letter beyond ASCII counts as lower case.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-", b"#$%&*@^~+=<>/\\_", b"|{}[]", b" \t\r\v\f")
OWN_FEATURES = len(KINDS) + 5


@dataclass
class LineModel:
    """Weights for "good" of each feature, transition scores, scaling, and the cut on document means."""

    weights: np.ndarray
    moves: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    threshold: float = 0.5


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line that holds a word, and the range of lines of each text."""
    data, offsets = flat_text(column)
    words, starts, ends, bounds = word_hashes(data, offsets)
    newlines = np.flatnonzero(data == 10)
    # A line is known by the number of text starts and line feeds before its first word.
    place = np.searchsorted(newlines, starts) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    first = np.flatnonzero(new)
    bounds = np.searchsorted(first, bounds)
    if not len(first):
        return np.zeros((0, 3 * OWN_FEATURES)), np.zeros(0), bounds
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], ends[last]
    size, count = (end - begin).astype(float), (last - first + 1).astype(float)
    kind = np.full(256, len(KINDS), dtype=np.uint8)
    for k, members in enumerate(KINDS):
        kind[list(members)] = k
    kinds, own = kind[data], np.empty((len(first), OWN_FEATURES))
    for k in range(len(KINDS)):
        total = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])
        own[:, k] = (total[end] - total[begin]) / size
    same = np.zeros(len(words))
    same[1:] = words[1:] == words[:-1]
    same[first] = 0
    own[:, -5] = np.add.reduceat(same, first) / count
    own[:, -4] = np.log1p(count)
    own[:, -3] = np.log1p(size / count)
    own[:, -2] = _seen_before(np.add.reduceat(words, first), bounds)
    own[:, -1] = 1.0
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sides = np.zeros((2, len(first), OWN_FEATURES))
    follows = text[1:] == text[:-1]
    sides[0, 1:][follows] = own[:-1][follows]
    sides[1, :-1][follows] = own[1:][follows]
    return np.hstack([own, sides[0], sides[1]]), size, bounds


def _seen_before(lines: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1 for a line that stood earlier in its text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((lines, text))
    again = np.zeros(len(lines))
    again[order[1:]] = (lines[order[1:]] == lines[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return again


def marginals(good: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for each line, and the expected number of moves between labels.

    ``good`` is the score of "good" against "bad".  Forward and backward passes run over all
    texts at once, a line of each at a time.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begin, counts = bounds[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = [int(np.searchsorted(-counts, -t, side="left")) for t in range(longest)]
    emit = np.zeros((len(good), 2))
    emit[:, 1] = good
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t in range(longest):
        at = begin[:active[t]] + t
        value = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        value = (behind[at + 1] * emit[at + 1]) @ step.T
        behind[at] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    both /= both.sum(axis=1, keepdims=True)
    inner = np.ones(len(good), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step[None] * (emit[at] * behind[at])[:, None, :]
    return both[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_lines(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 2,
              steps: int = 120) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of line labels.

    Only documents are labelled.  Each line starts with the label of its document; later
    rounds call lines of a bad document good where the model is sure that they are.
    """
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    constant = features.std(axis=0) < 1e-9
    mean = np.where(constant, 0.0, mean)
    x = (features - mean) / np.where(constant, 1.0, spread)
    spread = np.where(constant, 1.0, spread)
    document = np.repeat(labels, np.diff(bounds)).astype(float)
    inner = np.ones(len(x), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    weight = np.where(document == 1, 0.5 / max(document.mean(), 1e-9), 0.5 / max(1 - document.mean(), 1e-9))
    target, model = document.copy(), LineModel(np.zeros(x.shape[1]), np.zeros((2, 2)), mean, spread)
    for _ in range(rounds):
        now, before = target[at].astype(int), target[at - 1].astype(int)
        moved = np.zeros((2, 2))
        np.add.at(moved, (before, now), 1.0)
        speed_w, speed_m = np.zeros_like(model.weights), np.zeros((2, 2))
        for _ in range(steps):
            p, expected = marginals(x @ model.weights, model.moves, bounds)
            speed_w = 0.9 * speed_w + (x.T @ ((target - p) * weight)) / len(x) - 1e-3 * model.weights
            speed_m = 0.9 * speed_m + (moved - expected) / max(len(at), 1) - 1e-3 * model.moves
            model.weights = model.weights + 0.3 * speed_w
            model.moves = model.moves + 0.3 * speed_m
        p, _ = marginals(x @ model.weights, np.zeros((2, 2)), bounds)
        target = np.where((document == 0) & (p > 0.9), 1.0, document)
    return model


def document_means(column: pa.Array, model: LineModel) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good; 0.5 for a text without words."""
    features, size, bounds = line_features(column)
    p, _ = marginals(((features - model.mean) / model.spread) @ model.weights, model.moves, bounds)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    total = np.bincount(text, weights=size, minlength=len(column))
    good = np.bincount(text, weights=size * p, minlength=len(column))
    return np.where(total > 0, good / np.maximum(total, 1), 0.5)


def learn_quality(training: DataFrame) -> LineModel | None:
    """The fitted model, or nothing if the labels are all alike.  The sample's bound keeps this on one machine."""
    rows = training.select("text", "label").toArrow()
    labels = rows.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    texts = rows.column("text").combine_chunks()
    features, _, bounds = line_features(texts)
    model = fit_lines(features, bounds, labels)
    model.threshold = best_threshold(document_means(texts, model), labels)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``docs`` with a ``quality_score`` column from 0 to 1; 0.7 and more means good.

    ``labels`` holds the labelled keys to learn from, about ``max_training_rows`` of which are
    used.  Texts without words score as an undecided line does.  If the labels are all alike,
    every text scores 0.5.  Repeated rows stay, and all columns are kept.
    """
    bound_batches(docs.sparkSession)
    model = learn_quality(training_texts(docs, labels, label, key, text, max_training_rows))

    def scores(texts: pa.Array) -> np.ndarray:
        return calibrated(document_means(texts, model), model.threshold) if model else np.full(len(texts), 0.5)

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            parts = [scores(texts.slice(at, size)) for at, size in pieces(texts, 1 << 21)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]))

    return docs.withColumn("quality_score", F.arrow_udf(score, "double")(F.col(text)))


def quality_report(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2) -> DataFrame:
    """Score and decision per document, learnt only from labels that are not held out."""
    scored = quality_scores(docs.select("doc_id", "text"), labels.where(~held_out("doc_id", parts, part)))
    return scored.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= DECISION).cast("int").alias("predicted"))
