"""Toxicity scores from a weighted lexicon.

The lexicon holds words and word beginnings that labelled toxic texts use far more often
than the others.  Texts are folded first (case, look-alike letters of other scripts, digits
that stand for letters), and one Aho-Corasick automaton finds every entry in one pass.
The weights found are summed, hits inside an exception phrase are taken back, and the sum is
normalised by the length of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.labelled import DECISION, best_threshold, calibrated, held_out, training_texts
from agora.llm.words import bound_batches

# Cyrillic and Greek letters and the Latin ones they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнαορτυικν", "aeopcyxijsdhkmtbhaoptuikv"))
# Digits and the letters they stand for.
DIGITS = dict(zip("013457", "oieast"))
# Harmless phrases that hold a word which is insulting elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser")

MAX_TRAINING_ROWS = 20_000
SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 10
# Least share of the toxic texts that uses an entry; keeps out the chance words of a group of copies.
LEAST_SHARE = 0.02


class Folding(dict):
    """A table for ``str.translate``: letters lower-cased and folded, anything else a space."""

    def __missing__(self, code: int) -> str:
        letter = chr(code).lower()
        letter = LOOK_ALIKES.get(letter, DIGITS.get(letter, letter))
        self[code] = letter if letter.isalnum() else " "
        return self[code]


def _folded_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding = Folding()
    for batch in batches:
        texts, labels = batch.column("text").to_pylist(), batch.column("label").to_pylist()
        for text, label in zip(texts, labels):
            words = list(set((text or "").translate(folding).split()))
            yield pa.record_batch({"word": pa.array(words, pa.string()), "label": pa.array([label] * len(words), pa.int32())})


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Words (``" word "``) and beginnings (``" begin"``) that mark label 1, with their log odds.

    An entry must be so one-sided that chance would hardly bring forth one like it among all
    candidates.  A beginning all of whose uses share one more letter gives way to the longer
    one, and a longer one goes if a beginning of it says as much.
    """
    sizes = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return {}
    words = (training.mapInArrow(_folded_words, "word string, label int")
             .groupBy("word").agg(F.sum(F.col("label").cast("long")).alias("bad"), F.count(F.lit(1)).alias("n")))
    lengths = F.sequence(F.lit(SHORTEST_BEGINNING), F.least(F.length("word"), F.lit(LONGEST_BEGINNING)))
    begins = (words.where(F.length("word") >= SHORTEST_BEGINNING)
              .select(F.explode(F.transform(lengths, lambda k: F.concat(F.lit(" "), F.substring(F.col("word"), F.lit(1), k))))
                      .alias("term"), "bad", "n"))
    terms = (begins.union(words.select(F.concat(F.lit(" "), "word", F.lit(" ")), "bad", "n"))
             .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")))
    base = bad / (bad + good)
    share = F.col("bad") / F.col("n")
    surprise = F.col("bad") * F.log(share / base) + F.when(
        F.col("bad") < F.col("n"), (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    needed = math.log(max(words.count(), 1) * 4) + 4
    found = terms.where((share > 0.5) & (share > base) & (F.col("bad") >= max(4, LEAST_SHARE * bad))
                        & (surprise > needed)).collect()
    return _without_repeats({r["term"]: (r["bad"], r["n"] - r["bad"]) for r in found}, bad, good)


def _without_repeats(found: dict[str, tuple[int, int]], bad: int, good: int) -> dict[str, float]:
    weights = {t: math.log((b + 0.5) / (bad + 1)) - math.log((g + 0.5) / (good + 1)) for t, (b, g) in found.items()}
    longer = {(t[:-1], counts) for t, counts in found.items()}
    kept: dict[str, float] = {}
    for term in sorted(weights, key=len):
        if (term, found[term]) in longer:
            continue
        shorter = [kept[term[:k]] for k in range(SHORTEST_BEGINNING + 1, len(term)) if term[:k] in kept]
        if not shorter or weights[term] > max(shorter) + 1:
            kept[term] = weights[term]
    return kept


def _matcher(lexicon: dict[str, float], exceptions: tuple[str, ...]):
    """A function from a text to its summed weight, normalised by length, from 0 to 1."""
    import ahocorasick

    folding = Folding()
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        automaton.add_word(term, (len(term), max(weight, 0.1)))
    for phrase in exceptions:
        entry = f" {phrase.translate(folding)} "
        automaton.add_word(entry, (len(entry), 0.0))
    automaton.make_automaton()

    def weigh(text: str | None) -> float:
        folded = f" {(text or '').translate(folding)} "
        heaviest: dict[int, float] = {}
        excused = []
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight:
                heaviest[start] = max(weight, heaviest.get(start, 0.0))
            else:
                excused.append((start, end))
        total = sum(w for at, w in heaviest.items() if not any(a <= at < b for a, b in excused))
        total /= 1 + math.log1p(len(folded) / 1000)
        return total / (1 + total)

    return weigh if len(automaton) else lambda text: 0.0


def _scorer(lexicon: dict[str, float], exceptions: tuple[str, ...], threshold: float | None):
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weigh = _matcher(lexicon, exceptions)
        for texts in arrays:
            raw = np.array([weigh(t.as_py()) for t in texts], dtype=float)
            yield pa.array(raw if threshold is None else calibrated(raw, threshold), pa.float64())

    return F.arrow_udf(score, "double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS,
                    max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``docs`` with a ``toxicity`` column from 0 to 1; 0.7 and more means toxic.

    ``labels`` holds the labelled keys to learn from; the lexicon is learnt from about
    ``max_training_rows`` of them.  Null and empty texts score 0, and so does every text if
    the labels are all alike.  Repeated rows stay, and all columns are kept.
    """
    bound_batches(docs.sparkSession)
    training = training_texts(docs, labels, label, key, text, max_training_rows).persist()
    try:
        lexicon = learn_lexicon(training)
        rows = (training.select(_scorer(lexicon, exceptions, None)("text").alias("raw"), "label").toPandas()
                if lexicon else None)
    finally:
        training.unpersist()
    threshold = best_threshold(rows["raw"].to_numpy(), rows["label"].to_numpy()) if lexicon else 0.5
    return docs.withColumn("toxicity", _scorer(lexicon, exceptions, threshold)(F.col(text)))


def toxicity_report(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1) -> DataFrame:
    """Score and decision per document, learnt only from labels that are not held out."""
    scored = toxicity_scores(docs.select("doc_id", "text"), labels.where(~held_out("doc_id", parts, part)))
    return scored.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= DECISION).cast("int").alias("predicted"))
