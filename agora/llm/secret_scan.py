"""Finding secrets in text: known forms by pattern, unknown ones by how random they look.

A long run of letters and digits is held against ordinary text by three tests: are its
characters spread evenly over the alphabet of its encoding (chi-squared), does it switch
between letters and digits as often as a random string (runs), and are neighbouring
characters unrelated (serial correlation)?  A run counts as a secret if ordinary text would
hardly look like it, with the share of false finds controlled over the whole table, apart for
each class of length.  Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms in the order in which spans with the same start are listed: pattern, the group
# whose length counts, and its least length.
ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
KNOWN_FORMS = {"assign": ASSIGNED, "access": (r"AKIA[A-Z0-9]{16,}", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
RANDOM = "random"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Encodings from the narrowest: pattern, number of characters, and how far ordinary text is from
# an even spread (sum of squared shares times the number of characters, less one).
ENCODINGS = ((r"^[0-9]+$", 10, 1.0), (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 3.0), (r"^([a-z]+|[A-Z]+)$", 26, 0.7),
             (r"^[A-Z2-7]+=*$", 32, 1.1), (r"^([a-z0-9]+|[A-Z0-9]+)$", 36, 1.4), (r"", 64, 3.2))
TEXT_SWITCHES = 0.1  # places of ordinary text where letters, digits and capitals take turns
LENGTH_CLASSES = (32, 64)
FALSE_SHARE = 0.001


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, value=None) -> Column:
    """Start and end (exclusive) of each match, in characters; ``value`` gives each span a number of its own."""
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    number = value or (lambda match: F.lit(0.0))
    zipped = F.arrays_zip(found.alias("match"), sizes.alias("size"), F.slice(between, 1, F.size(found)).alias("gap"))
    state = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,size:int,number:double>>)").alias("spans"))

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + item["gap"]
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), end.alias("end"), item["size"].alias("size"), number(item["match"]).alias("number"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    all_spans = F.aggregate(zipped, state, step, lambda done: done["spans"])
    good = F.filter(all_spans, lambda s: s["size"] >= least)
    rank = [*KNOWN_FORMS, RANDOM].index(kind)
    named = F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), s["number"].alias("number")))
    return F.when(text.rlike(pattern), named).otherwise(F.expr(
        "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,number:double>>)"))


def _below(z: Column) -> Column:
    """Share of the normal distribution below ``z``, by a logistic curve, as its logarithm to base 10."""
    return -F.log1p(F.exp(-(1.5976 * z + 0.070566 * z * z * z))) / math.log(10)


def surprise(run: Column) -> Column:
    """How unlikely it is that ordinary text looks as random as ``run``: minus the power of ten, from 0 up."""
    def judged(chars: Column) -> Column:
        n = F.size(chars).cast("double")
        alphabet, distance = F.lit(ENCODINGS[-1][1]), F.lit(ENCODINGS[-1][2])
        for pattern, size, far in reversed(ENCODINGS[:-1]):
            fits = run.rlike(pattern)
            alphabet, distance = F.when(fits, size).otherwise(alphabet), F.when(fits, far).otherwise(distance)
        squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(
            F.length(run) - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)))
        chi, free = alphabet * squares / n - n, alphabet - 1.0
        even = (chi - free) / F.sqrt(2 * free)
        like_text = (chi - free - n * distance) / F.sqrt(2 * (free + 2 * n * distance))
        switches = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(
            run, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "0")) - 1.0
        turns = (n * TEXT_SWITCHES - switches) / F.sqrt(n * TEXT_SWITCHES * (1 - TEXT_SWITCHES))
        return F.when((even > 4) | (F.abs(serial(chars, n)) > 4), 0.0).otherwise(
            F.greatest(-_below(F.greatest((like_text + turns) / math.sqrt(2), F.lit(-12.0))), F.lit(0.0)))

    def serial(chars: Column, n: Column) -> Column:
        """Correlation of each character's code with the next one's, in standard errors."""
        codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
        sums = F.aggregate(codes, F.struct(*[F.lit(0.0).alias(x) for x in ("one", "two", "both")], F.lit(None).cast("double").alias("last")),
                           lambda s, x: F.struct((s["one"] + x).alias("one"), (s["two"] + x * x).alias("two"),
                                                 (s["both"] + F.coalesce(s["last"] * x, F.lit(0.0))).alias("both"), x.alias("last")))
        return _let(sums, lambda s: (s["both"] * n / (n - 1) - s["one"] * s["one"] / n)
                    / F.greatest(s["two"] - s["one"] * s["one"] / n, F.lit(1e-9)) * F.sqrt(n))

    return _let(F.split(run, ""), lambda c: judged(F.array_remove(c, "")))


def _length_class(size: Column) -> Column:
    out = F.lit(len(LENGTH_CLASSES))
    for k in reversed(range(len(LENGTH_CLASSES))):
        out = F.when(size < LENGTH_CLASSES[k], k).otherwise(out)
    return out


def least_surprise(docs: DataFrame, text: str, false_share: float = FALSE_SHARE) -> list[float]:
    """For each class of length, the surprise from which at most ``false_share`` of the finds are ordinary text.

    The step-up rule of Benjamini and Hochberg over counts of tenths of a power of ten, so that
    the driver gets a few hundred rows, whatever the number of candidates.
    """
    runs = docs.where(F.col(text).rlike(RUN)).select(F.explode(F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))).alias("run"))
    counts = (runs.select(_length_class(F.length("run")).alias("class"), F.floor(surprise(F.col("run")) * 10).alias("tenth"))
              .groupBy("class", "tenth").count().collect())
    cuts = [math.inf] * (len(LENGTH_CLASSES) + 1)
    for k in range(len(cuts)):
        own = sorted(((r["tenth"], r["count"]) for r in counts if r["class"] == k), reverse=True)
        total, above = sum(n for _, n in own), 0
        for tenth, n in own:
            above += n
            if 10 ** (-tenth / 10) <= false_share * above / total:
                cuts[k] = tenth / 10
    return cuts


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with ``secret_spans``: start, rank, end, kind and number of each secret, by start, then rank.

    Starts and ends count characters; ends are exclusive.  All matches of the known forms stay;
    a run that only looks random is added where it touches none of them.  Null and empty texts
    have no spans.  All rows and columns are kept, repeated rows too.
    """
    cuts = least_surprise(docs, text, false_share)
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[_spans(whole, kind, *form) for kind, form in KNOWN_FORMS.items()])
    needed = F.lit(cuts[-1])
    runs = _spans(whole, RANDOM, RUN, 0, 20, surprise)

    def cut(span: Column) -> Column:
        k = _length_class(span["end"] - span["start"])
        out = needed
        for i, value in enumerate(cuts[:-1]):
            out = F.when(k == i, F.lit(value)).otherwise(out)
        return out

    def join(known: Column) -> Column:
        free = lambda r: ~F.exists(known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))
        return F.sort_array(F.concat(known, F.filter(runs, lambda r: (r["number"] >= cut(r)) & free(r))))

    return docs.withColumn("secret_spans", _let(known, join))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs``, from :func:`find_secrets`, with each secret in the text replaced by ``mark``; the spans go."""
    whole = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]
        piece = F.concat(done["out"], F.substring(whole, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["out"]).otherwise(piece).alias("out"))

    clean = F.aggregate("secret_spans", start, step,
                        lambda done: F.concat(done["out"], F.substring(whole, done["at"] + 1, F.length(whole))))
    return docs.withColumn(text, F.when(F.size("secret_spans") > 0, clean).otherwise(whole)).drop("secret_spans")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of secrets of each known form, and all spans as ``kind:start:end``, joined by commas."""
    found = find_secrets(docs.select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secret_spans", lambda s: s["kind"] != RANDOM)
    of_kind = lambda kind: F.filter("secret_spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KNOWN_FORMS]
    return found.select("doc_id", *counts, F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secret_spans")).alias("spans"))
