"""Ready-made jobs over the text tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm import byte_bpe, embedding_dedup, exact_dedup, line_dedup, ngram_join, packing, suffix_dedup, token_counts, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.similar_documents(_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document, without the passages that an earlier one holds."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def tokens_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_token_counts(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every embedding."""
    return embedding_dedup.embedding_duplicates(_table(spark, root, "embeddings"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, root, "documents")
    return toxicity.toxicity_scores(docs, docs, _table(spark, root, "labels"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded bytes of every document."""
    return byte_bpe.token_digests(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a digest of the rest."""
    cut = suffix_dedup.cut_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"))
