"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, root), where ``root`` is the folder of tables, and
works on all that the stage before it kept. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.llm.line_dedup import drop_repeated_lines
from standin.llm.membership import split_by_membership
from standin.llm.ngram_join import similar_documents
from standin.llm.packing import pack_documents
from standin.llm.staging import Staging
from standin.llm.suffix_dedup import cut_repeats, whole_characters
from standin.llm.toxicity import toxicity_scores


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Documents with the texts of ``changed`` (``doc_id``, ``text``) and their new lengths, without those now empty; others as they are."""
    new = changed.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    # The row travels as one value, so no name of its columns can clash.
    concerned, rest = split_by_membership(docs, "doc_id", new, "_id")
    joined = concerned.select(F.struct("*").alias("_row")).join(new, F.col("_row.doc_id") == F.col("_id"), "left")
    joined = joined.filter("_text is null or _text != ''")
    own = {c: F.col(f"_row.`{c}`") for c in docs.columns}
    own["text"] = F.coalesce("_text", own["text"])
    if "n_chars" in own:
        own["n_chars"] = F.when(F.col("_text").isNull(), own["n_chars"]).otherwise(F.length("_text")).cast("long")
    # Documents whose text stays as it is aren't moved.
    return joined.select(*[value.alias(name) for name, value in own.items()]).union(rest)


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """Documents whose id isn't in ``gone``; only those that may be there are moved."""
    ids = Staging(docs.sparkSession, name).write(gone.select(F.col("doc_id").alias("_id")), "gone")
    concerned, rest = split_by_membership(docs, "doc_id", ids, "_id")
    return concerned.join(ids, concerned["doc_id"] == ids["_id"], "left_anti").union(rest)


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scores = toxicity_scores(docs, docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _without(docs, scores.filter("predicted = 1"), "toxic")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document holds; drop documents left empty by it."""
    cut = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.filter("n_lines_removed = 0 or trim(text) != ''").select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = similar_documents(docs)
    return _without(docs, groups.filter("component_id != doc_id"), "near-duplicates")


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes or more that stand more than once; drop documents left empty by it."""
    cut = cut_repeats(docs).filter("n_removed > 0")
    staged = Staging(spark, "pipeline").write(cut.select("doc_id", "kept"), "cut")
    return _with_text(docs, staged.select("doc_id", whole_characters("kept").alias("text")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of up to 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("n-gram join", remove_near_duplicates),
    ("suffix dedup", remove_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents table, each result written and read again."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
