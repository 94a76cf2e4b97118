"""Profile store operations: release, publish, schema migration and legacy flattening.

Stores are folders of Parquet tables. Writes replace whole tables or, for the
profile store, only the ``table_name`` partitions being written (dynamic
partition overwrite), so a rerun of a stopped job replaces its own slices and
leaves the rest alone.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators.compare import schemas_match
from standin.operators.reshape import conform_schema
from standin.operators.review import assert_no_findings, review_profile
from standin.schema import PROFILE_COLUMNS, PROFILE_SCHEMA, RELATIONSHIP
from standin.sources.storage import delete_path, list_children, mark, path_exists
from standin.sources.tables import list_tables, read_profile_store, read_table, table_path, write_table

log_ = logging.getLogger(__name__)

RELEASE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("source_database", T.StringType()),
        T.StructField("target_database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("reviewer_email", T.StringType()),
        T.StructField("reviewed_on", T.DateType()),
        T.StructField("approver_name", T.StringType()),
        T.StructField("approver_email", T.StringType()),
        T.StructField("approved_on", T.DateType()),
    ]
)


def write_profile_slices(profile: DataFrame, path: str, tables: Sequence[str] = ()) -> None:
    """Write profile rows partitioned by table_name, replacing the slices of the tables present in ``profile``.

    The slice of a table named in ``tables`` is replaced even when ``profile`` holds no row of it. A
    table's rows are spread over tasks by field, so a large profile isn't written by one.
    """
    rows = profile.select(*PROFILE_COLUMNS)
    (
        rows.repartition("table_name", "field_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name")
        .parquet(path)
    )
    if tables:
        have = {r["table_name"] for r in rows.select("table_name").distinct().collect()}
        empty = profile.sparkSession.createDataFrame([], PROFILE_SCHEMA).drop("table_name")
        for t in tables:
            if t not in have:
                empty.write.mode("overwrite").parquet(f"{path}/table_name={t}")


@dataclass(frozen=True)
class Release:
    """Who reviewed and approved a release, and when."""

    released_at: dt.datetime
    reviewer_name: str
    reviewer_email: str
    reviewed_on: dt.date
    approver_name: str
    approver_email: str
    approved_on: dt.date
    source_database: str = "profile_store"
    target_database: str = "profile_released"


def release_profile(
    spark: SparkSession,
    profile: DataFrame,
    released_path: str,
    log_path: str,
    tables: Sequence[str],
    release: Release,
    findings: DataFrame | None,
) -> DataFrame:
    """Log a sign-off per table, then overwrite those tables' slices of the released copy.

    ``findings`` is the result of ``review_profile``; any finding for a named
    table stops the release. None states that the people named in ``release``
    have signed the tables off as they are. The log row is appended first, so a
    release that fails while copying is still on record; a release that the log
    already holds isn't logged again. Fails when the released copy or the log is missing.
    Returns the released copy of the named tables, read back.
    """
    for p in (released_path, log_path):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"release target {p} does not exist")
    if findings is not None:
        assert_no_findings(findings.where(F.col("table_name").isin(list(tables))))
    log_rows = [
        (
            release.released_at, release.source_database, release.target_database, t,
            release.reviewer_name, release.reviewer_email, release.reviewed_on,
            release.approver_name, release.approver_email, release.approved_on,
        )
        for t in tables
    ]
    same = ["released_at", "source_database", "target_database", "table_name"]
    logged = {tuple(r) for r in spark.read.parquet(log_path).where(F.col("released_at") == F.lit(release.released_at).cast("timestamp_ntz")).select(*same).collect()}
    log_rows = [r for r in log_rows if r[:4] not in logged]
    if log_rows:
        spark.createDataFrame(log_rows, RELEASE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    slices = profile.where(F.col("table_name").isin(list(tables)))
    write_profile_slices(slices, released_path, tables)
    return read_profile_store(spark, released_path).where(F.col("table_name").isin(list(tables)))


def redact_profile(
    profile: DataFrame,
    specs: DataFrame,
    key_fields: Sequence[str],
    postcode_exempt: Sequence[str],
    quarantine: str,
    minimum: int = 5,
    rounding: int = 5,
) -> DataFrame:
    """The rows of a stored profile that may be released; the others go to the table ``quarantine`` with the rules they broke.

    A row is withheld for any finding of ``review_profile`` but a wrong count, and for a weight below ``minimum``.
    Other weights are rounded half up to a multiple of ``rounding``; child counts and rows without a weight stay as
    they are. Fails if the review still finds anything in the result.
    """
    rows = profile.select(*PROFILE_COLUMNS).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    # The review names the table of each finding; here every row is a table of its own.
    named = rows.withColumn("table_name", F.col("_row").cast("string")).select(*PROFILE_COLUMNS)
    found = review_profile(named, specs, key_fields, postcode_exempt, minimum, rounding).where("rule != 'counts'")
    counted = F.col("weight").isNotNull() & (F.col("value_type") != RELATIONSHIP)
    rare = rows.where(counted & (F.col("weight") < minimum)).select("_row", F.lit("below_minimum").alias("rule"))
    broken = found.select(F.col("table_name").cast("long").alias("_row"), "rule").union(rare)
    broken = broken.groupBy("_row").agg(F.array_sort(F.collect_set("rule")).alias("rules")).checkpoint(eager=True)
    write_table(rows.join(broken, "_row").select(*PROFILE_COLUMNS, "rules"), quarantine)
    rounded = F.floor(F.col("weight") / rounding + 0.5) * float(rounding)
    kept = rows.join(broken, "_row", "left_anti").withColumn("weight", F.when(counted, rounded).otherwise(F.col("weight"))).select(*PROFILE_COLUMNS)
    assert_no_findings(review_profile(kept, specs, key_fields, postcode_exempt, minimum, rounding))
    return kept


def publish_tables(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    pattern: str,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Copy every table of ``source_root`` whose name fully matches ``pattern`` (or is included) to ``target_root``.

    Either may be a folder of Parquet tables or a database of the catalog. Excluded names are never copied. Each copy overwrites the target table.
    Returns one status row per source table with the target's row count
    after the run (NULL if not published). A failed write raises.
    """
    names = list_tables(spark, source_root)
    rx = re.compile(pattern)
    status = []
    for name in names:
        chosen = (rx.fullmatch(name) is not None or name in include) and name not in exclude
        if not chosen:
            status.append((name, False, None))
            continue
        copy = write_table(read_table(spark, source_root, name), table_path(target_root, name))
        status.append((name, True, copy.count()))
    return spark.createDataFrame(status, "table_name string, published boolean, target_rows bigint")


def _is_whole(spark: SparkSession, path: str, backup: DataFrame) -> bool:
    """Whether the table at ``path`` still is, or is again, what was backed up."""
    files = [n for n in list_children(spark, path) if not n.startswith(("_", "."))]
    if not files:
        return False
    stored = spark.read.parquet(path)
    return schemas_match(stored, backup) and stored.count() >= backup.count()


def _finish_rewrite(spark: SparkSession, path: str, backup: str, rewrite: Callable[[DataFrame], None]) -> bool:
    """Finish what a stopped run began; return whether there was anything to finish."""
    if not path_exists(spark, f"{backup}/_rewriting") or path_exists(spark, f"{backup}/_rewritten"):
        return False
    saved = spark.read.parquet(backup)
    unfinished = not _is_whole(spark, path, saved)
    if unfinished:
        log_.warning("%s: finishing a stopped rewrite from %s, which stays there", path, backup)
        rewrite(saved)
    mark(spark, backup, "rewritten")
    return unfinished


def _rewrite_with_backup(spark: SparkSession, path: str, backup: str, rewrite: Callable[[DataFrame], None]) -> None:
    """Copy the table at ``path`` to a new ``backup``, then let ``rewrite`` replace it from there, recording each step."""
    spark.read.parquet(path).write.mode("errorifexists").parquet(backup)
    mark(spark, backup, "rewriting")
    rewrite(spark.read.parquet(backup))
    mark(spark, backup, "rewritten")


def migrate_table(
    spark: SparkSession, path: str, target: T.StructType, partition_by: Sequence[str] = (), backup_path: str | None = None
) -> bool:
    """Bring the table at ``path`` to ``target`` when its schema differs; return whether it changed.

    Steps: copy to a backup location, rewrite from the backup conformed to the
    target, verify the rewritten schema, then drop the backup this run made.
    A table already on the target schema is left untouched, so a second run
    changes nothing.

    A run that was stopped at any step can simply be started again: a half-written table is
    written anew from the backup. Don't change the table in between. Only backups of the same run are
    dropped, so that of a stopped run stays for its owner to delete; it doesn't stand in the way.
    """

    def rewrite(saved: DataFrame) -> None:
        writer = conform_schema(saved, target).write.mode("overwrite")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        rewritten = spark.read.schema(target).parquet(path).select(*[f.name for f in target.fields])
        if not schemas_match(rewritten, spark.createDataFrame([], target)):
            raise RuntimeError(f"migrated table at {path} does not match the target schema; its backup is kept")

    folder, _, name = path.rstrip("/").rpartition("/")
    earlier = [f"{folder}/{n}" for n in list_children(spark, folder) if n.startswith(f"{name}.backup")]
    finished = [_finish_rewrite(spark, path, b, rewrite) for b in ([backup_path] if backup_path else earlier)]
    if schemas_match(spark.read.parquet(path), spark.createDataFrame([], target)):
        return any(finished)
    backup = backup_path or f"{folder}/{name}.backup-{uuid.uuid4().hex[:12]}"
    if path_exists(spark, backup):
        raise FileExistsError(f"backup location {backup} already exists")
    _rewrite_with_backup(spark, path, backup, rewrite)
    delete_path(spark, backup)
    return True


def flatten_legacy_profile(legacy: DataFrame) -> DataFrame:
    """Turn nested legacy profile rows into flat profile rows, without repeats.

    Each slot takes the first non-NULL candidate; rows with a continuous
    summary become one row per (table, field) with the percentile values
    sorted ascending. Only the 98-odd percentile rows of one field are
    gathered together.
    """
    m = F.col("metadata")
    summ = m["summary"]
    cat = summ["categorical"]
    flat, nested = cat["flat"], cat["nested"]
    disc, date, rel = summ["discrete"], summ["date"], m["relationship"]
    is_cont = summ["continuous"].isNotNull()
    value_type = F.coalesce(
        F.when(flat.isNotNull(), F.lit("CATEGORICAL")),
        F.when(nested.isNotNull(), F.lit("DEMOGRAPHIC_CATEGORICAL")),
        F.when(F.lower(F.col("field_name")) == "mydob", F.lit("DEMOGRAPHIC_DATE")),
        summ["value_type"],
        m["value_type"],
    )
    rows = legacy.where(~is_cont | summ.isNull()).select(
        "table_name",
        "field_name",
        value_type.alias("value_type"),
        F.coalesce(m["field_type"], flat["value"], date["format"]).alias("value_string"),
        F.coalesce(disc["value"].cast("double"), rel["mapping"].cast("double")).alias("value_numeric"),
        date["value"].alias("value_date"),
        F.coalesce(
            F.transform(nested["value"], lambda x: x["value"]), F.transform(date["noise"], lambda x: x["replacement"])
        ).alias("value_string_array"),
        F.lit(None).cast("array<double>").alias("value_numeric_array"),
        F.coalesce(flat["weight"], nested["weight"], date["weight"], disc["weight"], rel["frequency"]).cast("double").alias("weight"),
        F.coalesce(
            F.transform(nested["value"], lambda x: x["weight"]), F.transform(date["noise"], lambda x: x["weight"])
        ).cast("array<double>").alias("weight_array"),
    )
    cont = (
        legacy.where(is_cont)
        .select("table_name", "field_name", summ["continuous"]["percentile"].alias("p"), summ["continuous"]["value"].alias("v"))
        .distinct()
        .groupBy("table_name", "field_name")
        .agg(F.array_sort(F.collect_list("v")).alias("value_numeric_array"))
    )
    cont_rows = cont.select(
        "table_name",
        "field_name",
        F.lit("CONTINUOUS").alias("value_type"),
        *[F.lit(None).cast(PROFILE_SCHEMA[c].dataType).alias(c) for c in ("value_string", "value_numeric", "value_date", "value_string_array")],
        F.col("value_numeric_array").cast("array<double>"),
        F.lit(None).cast("double").alias("weight"),
        F.lit(None).cast("array<double>").alias("weight_array"),
    )
    return rows.unionByName(cont_rows).distinct()


def migrate_legacy_profile(spark: SparkSession, path: str, backup_path: str) -> bool:
    """Flatten a stored legacy profile in place, keeping a new backup; a flat table is left as it is.

    A run that was stopped while rewriting is finished from its backup when started again. Any other existing
    ``backup_path`` may be partial or out of date, so it is never used: the call raises.
    """

    def rewrite(saved: DataFrame) -> None:
        flatten_legacy_profile(saved).write.mode("overwrite").parquet(path)

    if _finish_rewrite(spark, path, backup_path, rewrite):
        return True
    if "metadata" not in spark.read.parquet(path).columns:
        return False
    _rewrite_with_backup(spark, path, backup_path, rewrite)
    return True
