"""The corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.llm import (
    bpe,
    chats,
    decontamination,
    dedup,
    fingerprints,
    quality,
    secret_scan,
    simhash,
    toxicity,
    urls,
    vector_codes,
)
from agora.sources.tables import join_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def ranks_path() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return dedup.near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item they cover."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they measure likeness."""
    return fingerprints.fingerprint_report(_table(spark, folder, "documents"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training text, without those that only begin a longer one."""
    return chats.format_chats(_table(spark, folder, "conversations"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by its URL."""
    return urls.url_verdicts(_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of what they decode to."""
    return bpe.token_digests(_table(spark, folder, "documents"), ranks_path())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints are nearly equal."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, and how much it loses."""
    return vector_codes.code_report(_table(spark, folder, "embeddings"))
