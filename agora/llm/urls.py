"""URL filtering: host and path rules first, gradient-boosted trees for the rest.

The trees learn from the URLs that the rules decide, and see lexical features only: length,
depth, digits, entropy, parameters, and how often URLs with the same host suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After the first "://", the host ends at "/", "?" or "#", and the path at "?" or "#".
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "depth", "labels", "digit_ratio", "sign_ratio", "entropy", "parameters",
            "longest_word", "suffix_blocked", "suffix_seen"]


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: same host or a subdomain, and the path starts alike."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return F.when(size > 0, bits).otherwise(0.0)


def with_features(urls: DataFrame, url: Column, host: Column, path: Column) -> DataFrame:
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words = F.split(text, "[^A-Za-z]+")
    return urls.select(
        "*", F.length(text).cast("double").alias("url_length"), F.length(host).cast("double").alias("host_length"),
        F.size(F.array_remove(F.split(path, "/"), "")).cast("double").alias("depth"),
        F.size(F.split(host, r"\.")).cast("double").alias("labels"),
        (F.lit(1.0) - left("[0-9]") / size).alias("digit_ratio"),
        (left("[A-Za-z0-9]") / size).alias("sign_ratio"), _entropy(text).alias("entropy"),
        F.when(F.locate("?", text) > 0, F.size(F.split(F.substring_index(text, "?", -1), "&"))).otherwise(0)
        .cast("double").alias("parameters"),
        F.array_max(F.transform(words, F.length)).cast("double").alias("longest_word"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("_suffix"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url",
                max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block).

    ``rules`` maps ``host/path`` to a verdict.  URLs without a rule get the verdict of trees
    trained on about ``max_training_rows`` URLs that have one; if those are all allowed or all
    blocked, or there are none, they are allowed.  Null URLs have an empty host and path and
    are judged like any other.  Columns named as the four new ones are replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_of(F.col(url)), path_of(F.col(url))
    # The page's own columns travel as one, so that none has the name of a feature.
    judged = pages.select(F.struct(*names).alias("_page"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    judged = judged.withColumn("_by_rule", by_rule)

    known = judged.where("rule is not null").select("url", "host", "path", "_by_rule")
    sizes = {r["_by_rule"]: r["count"] for r in known.groupBy("_by_rule").count().collect()}
    if len(sizes) < 2:
        return judged.select("_page.*", "host", "path", "rule", F.coalesce("_by_rule", F.lit(ALLOW)).alias("verdict"))
    share = min(1.0, max_training_rows / sum(sizes.values()))
    blocked = (F.col("_by_rule") == BLOCK).cast("double")
    sample = (with_features(known, F.col("url"), F.col("host"), F.col("path")).withColumn("label", blocked)
              .where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)).persist())
    try:
        # At most a row per sampled URL, so small enough to broadcast.
        suffixes = sample.groupBy("_suffix").agg(F.sum("label").alias("_blocked"), F.count("label").cast("double").alias("_seen"))
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=15, maxDepth=4, seed=7)
        trees.setPredictionCol("_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
        model = trees.fit(assemble.transform(_with_suffixes(sample, suffixes, own=F.col("label"))))
        table = suffixes.collect()
    finally:
        sample.unpersist()
    learnt = pages.sparkSession.createDataFrame(table, suffixes.schema)
    scored = with_features(judged, F.col("url"), F.col("host"), F.col("path"))
    scored = model.transform(assemble.transform(_with_suffixes(scored, learnt)))
    guess = F.when(vector_to_array("_probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("_page.*", "host", "path", "rule", F.coalesce("_by_rule", guess).alias("verdict"))


def _with_suffixes(urls: DataFrame, suffixes: DataFrame, own: Column | None = None) -> DataFrame:
    """Adds the suffix statistics; a suffix never seen counts as undecided.

    ``own`` is the label of rows that are part of the statistics; each row's are then those of the others.
    """
    found = urls.join(F.broadcast(suffixes), "_suffix", "left").fillna({"_blocked": 0.0, "_seen": 0.0})
    blocked, seen = (F.col("_blocked"), F.col("_seen")) if own is None else (F.col("_blocked") - own, F.col("_seen") - 1)
    return found.withColumns({"suffix_blocked": (blocked + 1) / (seen + 2), "suffix_seen": F.log1p(seen)})


# Rules on sites of the page table; where several fit, the longest wins.
SITE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def url_verdicts(pages: DataFrame, rules: dict[str, str] = SITE_RULES) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return filter_urls(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
