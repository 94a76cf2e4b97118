"""Exact duplicates among whole texts, safe when one text fills a third of the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.staging import Staging

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_duplicates(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = lambda c: F.sha2(c, 256)) -> DataFrame:
    """Find texts that are identical once A-Z are lower-cased; the row with the largest ``doc_id`` stays.

    Copies are first combined inside each task and salted digest group, then the
    groups' winners are combined for the whole table. Texts are compared in full at
    both stages; the digest only decides where they meet, so two texts that share a
    digest stay apart. Returns per row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one.
    """
    staging = Staging(docs.sparkSession, "exact-dedup")
    normal = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    keyed = docs.select("doc_id", normal.alias("normal")).withColumn("digest", digest(F.col("normal")))
    keyed = keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    winners = keyed.groupBy("digest", "salt", "normal").agg(F.max("doc_id").alias("best"), F.count("*").alias("n"))
    groups = winners.groupBy("digest", "normal").agg(F.max("best").alias("keep_id"), F.sum("n").alias("group_size"))
    sizes = groups.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts"))
    sizes = staging.write(sizes, "sizes")
    rows = staging.write(keyed.select("doc_id", "digest", "salt", F.sha2("normal", 256).alias("text_sha256")), "rows")
    # A digest held by many rows meets them in as many places as it has salts.
    places = rows.select("digest", "salt").distinct().join(sizes.filter("texts = 1"), "digest")
    found = rows.join(places, ["digest", "salt"])
    clashes = sizes.filter("texts > 1").select("digest")
    if not clashes.isEmpty():
        apart = groups.join(clashes, "digest", "left_semi")
        texts = keyed.join(clashes, "digest", "left_semi").withColumn("text_sha256", F.sha2("normal", 256))
        found = found.select("doc_id", "keep_id", "group_size", "text_sha256").union(
            texts.join(apart, ["digest", "normal"]).select("doc_id", "keep_id", "group_size", "text_sha256")
        )
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
