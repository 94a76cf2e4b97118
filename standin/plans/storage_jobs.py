"""Store and comparison jobs, each taking (spark, root).

Jobs that write take their scratch space from the session's shared
checkpoint folder; each run writes under a new folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standin.operators.compare import check_subset, compare_profiles, diff_tables
from standin.plans.presets import KEY_FIELDS, POSTCODE_EXEMPT_FIELDS
from standin.sources.storage import fresh_dir
from standin.sources.store import migrate_legacy_profile, publish_tables, redact_profile
from standin.sources.tables import load_profile, read_table, write_table

# Tables of the profile store, and the rule for which of them are published.
STORE_TABLES = ["field_profiles", "legacy_profiles", "kind_overrides", "table_specs", "id_patterns", "release_log"]
PUBLISH_PATTERN = r".*_profiles|table_specs"
PUBLISH_INCLUDE = ["id_patterns"]
PUBLISH_EXCLUDE = ["legacy_profiles"]


def inpatient_extract_written(spark: SparkSession, root: str) -> DataFrame:
    """Write an inpatient extract partitioned by financial year (twice, overwriting) and read it back."""
    df = read_table(spark, root, "inpatient_episodes").select(
        "epikey", "patient_id", "fyear", "epistart", "diag_4_01", "submitted_at"
    )
    target = fresh_dir(spark, "inpatient-extract")
    write_table(df, target, mode="overwrite", partition_by=["fyear"])
    return write_table(df, target, mode="overwrite", partition_by=["fyear"])


def outpatient_profile_slice(spark: SparkSession, root: str) -> DataFrame:
    """The categorical and date rows of one outpatient year's profile."""
    return load_profile(read_table(spark, root, "field_profiles"), "op_2122", ["CATEGORICAL", "DATE"])


def published_store(spark: SparkSession, root: str) -> DataFrame:
    """Publish the profile store's releasable tables to a new folder; one status row per store table."""
    source = fresh_dir(spark, "store")
    for name in STORE_TABLES:
        read_table(spark, root, name).write.mode("overwrite").parquet(f"{source}/{name}.parquet")
    target = fresh_dir(spark, "published")
    return publish_tables(spark, source, target, PUBLISH_PATTERN, PUBLISH_INCLUDE, PUBLISH_EXCLUDE)


def flattened_legacy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Migrate a copy of the legacy profile to the flat layout (twice: the second run is a no-op)."""
    work = fresh_dir(spark, "legacy")
    path, backup = f"{work}/legacy_profiles.parquet", f"{work}/legacy_profiles_backup.parquet"
    read_table(spark, root, "legacy_profiles").write.parquet(path)
    migrate_legacy_profile(spark, path, backup)
    migrate_legacy_profile(spark, path, backup)
    return spark.read.parquet(path)


def outpatient_profile_year_differences(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows found in only one of two outpatient years."""
    profile = read_table(spark, root, "field_profiles")
    first = profile.where(F.col("table_name") == "op_2021").drop("table_name")
    second = profile.where(F.col("table_name") == "op_2122").drop("table_name")
    return diff_tables(first, second)


def redacted_profile(spark: SparkSession, root: str) -> DataFrame:
    """What of the stored profile may be released; the rest is kept for the reviewer in a table of its own."""
    quarantine = fresh_dir(spark, "quarantine")
    return redact_profile(read_table(spark, root, "field_profiles"), read_table(spark, root, "table_specs"), KEY_FIELDS, POSTCODE_EXEMPT_FIELDS, quarantine)


def yearly_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a reviewer should see before sign-off: each year's profile against the next of its family."""
    tables = read_table(spark, root, "table_specs").select("family", F.col("table_name").alias("from_table")).distinct()
    following = F.lead("from_table").over(Window.partitionBy("family").orderBy("from_table"))
    pairs = tables.select("from_table", following.alias("to_table")).where("to_table is not null")
    return compare_profiles(read_table(spark, root, "field_profiles"), pairs)


def early_episodes_missing_later(spark: SparkSession, root: str) -> DataFrame:
    """Episodes submitted before 2021 that are absent from the episodes starting in 2020 or later."""
    df = read_table(spark, root, "inpatient_episodes")
    cols = ["epikey", "patient_id", "epistart"]
    first = df.where(F.col("submitted_at") < F.lit("2021-01-01").cast("timestamp_ntz")).select(*cols)
    second = df.where(F.col("epistart") >= F.lit("2020-01-01").cast("date")).select(*cols)
    return check_subset(first, second)


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)

INPATIENT_EXTRACT_WRITTEN_SQL = """
SELECT epikey, patient_id, fyear, epistart, diag_4_01, submitted_at FROM inpatient_episodes
"""

OUTPATIENT_PROFILE_SLICE_SQL = """
SELECT * FROM field_profiles WHERE table_name = 'op_2122' AND value_type IN ('CATEGORICAL', 'DATE')
"""

_OP = "SELECT * EXCLUDE (table_name) FROM field_profiles WHERE table_name = '{}'"

OUTPATIENT_PROFILE_YEAR_DIFFERENCES_SQL = f"""
SELECT 'first_only' AS side, * FROM ({_OP.format('op_2021')} EXCEPT {_OP.format('op_2122')})
UNION ALL
SELECT 'second_only' AS side, * FROM ({_OP.format('op_2122')} EXCEPT {_OP.format('op_2021')})
"""

EARLY_EPISODES_MISSING_LATER_SQL = """
SELECT *, false AS mismatch FROM (
  SELECT epikey, patient_id, epistart FROM inpatient_episodes WHERE submitted_at < TIMESTAMP '2021-01-01'
  EXCEPT
  SELECT epikey, patient_id, epistart FROM inpatient_episodes WHERE epistart >= DATE '2020-01-01'
)
"""

YEARLY_PROFILE_CHANGES_SQL = """
WITH pairs AS (
  SELECT * FROM (SELECT table_name AS from_table, LEAD(table_name) OVER (PARTITION BY family ORDER BY table_name) AS to_table FROM table_specs)
  WHERE to_table IS NOT NULL
), vals AS (
  SELECT table_name, field_name, value_type,
    CASE WHEN value_type IN ('CATEGORICAL', 'DEMOGRAPHIC_DATE') THEN to_json([value_string])
         WHEN value_type = 'DEMOGRAPHIC_CATEGORICAL' THEN to_json({'v': value_string_array, 'w': weight_array})
         ELSE to_json([value_numeric]) END AS val, SUM(weight) AS w
  FROM field_profiles WHERE weight > 0 AND value_type NOT IN ('DATE', 'CONTINUOUS') GROUP BY ALL
), shares AS (
  SELECT * EXCLUDE (w), w / SUM(w) OVER (PARTITION BY table_name, field_name, value_type) AS share FROM vals
), earlier AS (SELECT * FROM pairs JOIN shares ON table_name = from_table
), later AS (SELECT * FROM pairs JOIN shares ON table_name = to_table)
SELECT from_table, to_table, field_name, value_type,
  COUNT(*) FILTER (e.share IS NULL) AS n_new, COUNT(*) FILTER (l.share IS NULL) AS n_gone,
  CASE WHEN COUNT(e.share) > 0 AND COUNT(l.share) > 0 THEN SUM(ABS(COALESCE(e.share, 0) - COALESCE(l.share, 0))) / 2 END AS share_moved
FROM earlier e FULL JOIN later l USING (from_table, to_table, field_name, value_type, val)
GROUP BY ALL
"""

PUBLISHED_STORE_SQL = """
SELECT 'field_profiles' AS table_name, true AS published, (SELECT COUNT(*) FROM field_profiles) AS target_rows
UNION ALL SELECT 'legacy_profiles', false, NULL
UNION ALL SELECT 'kind_overrides', false, NULL
UNION ALL SELECT 'table_specs', true, (SELECT COUNT(*) FROM table_specs)
UNION ALL SELECT 'id_patterns', true, (SELECT COUNT(*) FROM id_patterns)
UNION ALL SELECT 'release_log', false, NULL
"""
