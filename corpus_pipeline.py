"""From raw documents to token ids, in stages.

Every stage takes the documents that the one before kept and returns a table with the same
columns; the last returns token ids.  :func:`run` stores each stage's result, so a later
failure doesn't repeat earlier work within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import bpe, decontamination, dedup, secret_scan, toxicity
from agora.llm.labelled import DECISION
from agora.llm.queries import ranks_path
from agora.sources.tables import join_path, new_output_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the decision value."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    return toxicity.toxicity_scores(docs, labels).where(F.col("toxicity") < DECISION).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(join_path(sf_dir, "benchmark.parquet"))
    found = decontamination.benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    clean = secret_scan.redact(secret_scan.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a flag that tells whether they decode to its text."""
    done = bpe.tokenized(docs.select("doc_id", "lang", "source", "text"), bpe.shared_ranks(spark, ranks_path()))
    whole = F.coalesce("text", F.lit("")).cast("binary")
    return done.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == whole).alias("decodes"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("secrets", mask_secrets), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written as Parquet and read again."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = new_output_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), join_path(folder, f"{k + 1}-{name.replace(' ', '-')}"))
    return docs
