"""Profiling jobs over the episode tables, each taking (spark, root).

``root`` is a folder of Parquet tables. Parameters are those the data team
runs with: minimum 5 and rounding 5 for every safe count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.operators import profile as P
from standin.operators.reshape import exclude_fields, kinds_for
from standin.plans.presets import ENTITY_KEY, family_spec
from standin.sources.tables import read_table

MINIMUM = 5
ROUNDING = 5


def provider_counts(spark: SparkSession, root: str) -> DataFrame:
    """Safe episode counts per provider code."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.safe_counts(df, ["procode"], MINIMUM, ROUNDING).select("procode", "weight")


def outpatient_categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    """Categorical profile of the outpatient attendance and provider codes."""
    df = read_table(spark, root, "outpatient_appointments")
    return P.profile_categorical(
        df, ["attended", "firstatt", "stafftyp", "priority", "procode"], "outpatient_appointments", MINIMUM, ROUNDING
    )


def emergency_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Discrete profile of age at arrival."""
    df = read_table(spark, root, "emergency_attendances")
    return P.profile_discrete(df, ["arrivalage"], "emergency_attendances", MINIMUM, ROUNDING)


def inpatient_date_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily profile of the five episode dates."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.profile_date(
        df, ["admidate", "epistart", "epiend", "disdate", "elecdate"], "inpatient_episodes", MINIMUM, ROUNDING
    )


def inpatient_percentile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percentile profile of episode duration and alcohol fraction."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.profile_continuous(df, ["epidur", "alcfrac"], "inpatient_episodes")


def episodes_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patients per number of distinct episodes."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.profile_relationship(df, "epikey", "patient_id", "inpatient_episodes")


def patient_sex_ethnicity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient mixes of sex and ethnic group."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.profile_entity_mix(df, ENTITY_KEY, ["sex", "ethnos"], "inpatient_episodes", MINIMUM, ROUNDING)


def patient_birth_month_mode(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient most common month of birth and its incidence."""
    df = read_table(spark, root, "inpatient_episodes")
    return P.profile_entity_mode(df, ENTITY_KEY, ["mydob"], "inpatient_episodes", MINIMUM, ROUNDING)


def episode_range_summary(spark: SparkSession, root: str) -> DataFrame:
    """A user-defined RANGE summary of duration and episode order."""
    df = read_table(spark, root, "inpatient_episodes")
    summary = P.range_summary(min_count=5)
    return summary(P.long_values(df, ["epidur", "epiorder"]), "inpatient_episodes")


def emergency_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every non-excluded field of the emergency table, profiled by its declared kind."""
    df = read_table(spark, root, "emergency_attendances")
    spec = family_spec(read_table(spark, root, "table_specs"), "ae", "emergency_attendances")
    kept = exclude_fields(df, spec.excluded_fields, keep=[spec.entity_key])
    kinds = kinds_for(kept, read_table(spark, root, "kind_overrides"))
    return P.profile_fields(kept, kinds, "emergency_attendances", spec.entity_key, MINIMUM, ROUNDING)


def outpatient_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Field and relationship profile of the outpatient table."""
    df = read_table(spark, root, "outpatient_appointments")
    spec = family_spec(read_table(spark, root, "table_specs"), "op", "outpatient_appointments")
    kinds = kinds_for(df, read_table(spark, root, "kind_overrides"))
    return P.profile_table(df, spec, kinds, minimum=MINIMUM, rounding=ROUNDING)


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states what the job above returns, over views named like the
# tables. Tests compare the job's rows with these.

PROVIDER_COUNTS_SQL = """
SELECT procode, CAST(((2 * n + 5) // 10) * 5 AS DOUBLE) AS weight
FROM (SELECT procode, COUNT(*) AS n FROM inpatient_episodes GROUP BY procode)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

_SAFE = "CAST(((2 * n + 5) // 10) * 5 AS DOUBLE)"

OUTPATIENT_CATEGORICAL_PROFILE_SQL = f"""
SELECT 'outpatient_appointments' AS table_name, field_name, 'CATEGORICAL' AS value_type,
       value_string, CAST(NULL AS DOUBLE) AS value_numeric, CAST(NULL AS DATE) AS value_date,
       CAST(NULL AS VARCHAR[]) AS value_string_array, CAST(NULL AS DOUBLE[]) AS value_numeric_array,
       {_SAFE} AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (
  SELECT field_name, value_string, COUNT(*) AS n FROM (
    UNPIVOT (SELECT attended, firstatt, stafftyp, priority, procode FROM outpatient_appointments)
    ON attended, firstatt, stafftyp, priority, procode INTO NAME field_name VALUE value_string
  ) GROUP BY ALL
  UNION ALL
  SELECT f.field_name, NULL, COUNT(*) FROM outpatient_appointments o,
    (VALUES ('attended'), ('firstatt'), ('stafftyp'), ('priority'), ('procode')) f(field_name)
  WHERE CASE f.field_name WHEN 'attended' THEN o.attended WHEN 'firstatt' THEN o.firstatt
        WHEN 'stafftyp' THEN o.stafftyp WHEN 'priority' THEN o.priority ELSE o.procode END IS NULL
  GROUP BY f.field_name
)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

EMERGENCY_AGE_PROFILE_SQL = f"""
SELECT 'emergency_attendances' AS table_name, 'arrivalage' AS field_name, 'DISCRETE' AS value_type,
       CAST(NULL AS VARCHAR) AS value_string, CAST(arrivalage AS DOUBLE) AS value_numeric,
       CAST(NULL AS DATE) AS value_date, CAST(NULL AS VARCHAR[]) AS value_string_array,
       CAST(NULL AS DOUBLE[]) AS value_numeric_array, {_SAFE} AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (SELECT arrivalage, COUNT(*) AS n FROM emergency_attendances GROUP BY arrivalage)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

INPATIENT_DATE_PROFILE_SQL = f"""
WITH long AS (
  SELECT 'admidate' AS field_name, admidate AS d FROM inpatient_episodes
  UNION ALL SELECT 'epistart', epistart FROM inpatient_episodes
  UNION ALL SELECT 'epiend', epiend FROM inpatient_episodes
  UNION ALL SELECT 'disdate', disdate FROM inpatient_episodes
  UNION ALL SELECT 'elecdate', elecdate FROM inpatient_episodes
)
SELECT 'inpatient_episodes' AS table_name, field_name, 'DATE' AS value_type,
       CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_numeric, d AS value_date,
       CAST(NULL AS VARCHAR[]) AS value_string_array, CAST(NULL AS DOUBLE[]) AS value_numeric_array,
       {_SAFE} AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (SELECT field_name, d, COUNT(*) AS n FROM long GROUP BY ALL)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

EPISODES_PER_PATIENT_SQL = """
SELECT 'inpatient_episodes' AS table_name, 'epikey' AS field_name, 'RELATIONSHIP' AS value_type,
       'patient_id' AS value_string, CAST(c AS DOUBLE) AS value_numeric, CAST(NULL AS DATE) AS value_date,
       CAST(NULL AS VARCHAR[]) AS value_string_array, CAST(NULL AS DOUBLE[]) AS value_numeric_array,
       CAST(COUNT(*) AS DOUBLE) AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (SELECT patient_id, COUNT(DISTINCT epikey) AS c FROM inpatient_episodes
      WHERE patient_id IS NOT NULL GROUP BY patient_id)
GROUP BY c
"""

PATIENT_SEX_ETHNICITY_MIX_SQL = f"""
WITH long AS (
  SELECT patient_id, 'sex' AS field_name, sex AS v FROM inpatient_episodes WHERE patient_id IS NOT NULL
  UNION ALL SELECT patient_id, 'ethnos', ethnos FROM inpatient_episodes WHERE patient_id IS NOT NULL
), per_value AS (
  SELECT patient_id, field_name, v, COUNT(*) AS c FROM long GROUP BY ALL
), per_entity AS (
  SELECT field_name,
         list(v ORDER BY v ASC NULLS FIRST) AS vals,
         list(CAST((20 * c + t) // (2 * t) AS DOUBLE) / 10 ORDER BY v ASC NULLS FIRST) AS shares
  FROM (SELECT *, SUM(c) OVER (PARTITION BY patient_id, field_name) AS t FROM per_value)
  GROUP BY patient_id, field_name
)
SELECT 'inpatient_episodes' AS table_name, field_name, 'DEMOGRAPHIC_CATEGORICAL' AS value_type,
       CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_numeric,
       CAST(NULL AS DATE) AS value_date, vals AS value_string_array, CAST(NULL AS DOUBLE[]) AS value_numeric_array,
       {_SAFE} AS weight, shares AS weight_array
FROM (SELECT field_name, vals, shares, COUNT(*) AS n FROM per_entity GROUP BY ALL)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

PATIENT_BIRTH_MONTH_MODE_SQL = f"""
WITH per_value AS (
  SELECT patient_id, mydob AS v, COUNT(*) AS c FROM inpatient_episodes
  WHERE patient_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, SUM(c) OVER (PARTITION BY patient_id) AS t,
         ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY c DESC, v IS NULL, v) AS rn
  FROM per_value
)
SELECT 'inpatient_episodes' AS table_name, 'mydob' AS field_name, 'DEMOGRAPHIC_DATE' AS value_type,
       v AS value_string, inc AS value_numeric, CAST(NULL AS DATE) AS value_date,
       CAST(NULL AS VARCHAR[]) AS value_string_array, CAST(NULL AS DOUBLE[]) AS value_numeric_array,
       {_SAFE} AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (SELECT v, COUNT(*) AS n, AVG(c / t) AS inc FROM ranked WHERE rn = 1 GROUP BY v)
WHERE n >= 5 AND ((2 * n + 5) // 10) * 5 > 0
"""

EPISODE_RANGE_SUMMARY_SQL = """
SELECT 'inpatient_episodes' AS table_name, field_name, 'RANGE' AS value_type,
       CAST(NULL AS VARCHAR) AS value_string, CAST(NULL AS DOUBLE) AS value_numeric,
       CAST(NULL AS DATE) AS value_date, CAST(NULL AS VARCHAR[]) AS value_string_array,
       [CAST(lo AS DOUBLE), CAST(hi AS DOUBLE)] AS value_numeric_array,
       CAST(n AS DOUBLE) AS weight, CAST(NULL AS DOUBLE[]) AS weight_array
FROM (
  SELECT 'epidur' AS field_name, COUNT(epidur) AS n, MIN(epidur) AS lo, MAX(epidur) AS hi FROM inpatient_episodes
  UNION ALL
  SELECT 'epiorder', COUNT(epiorder), MIN(epiorder), MAX(epiorder) FROM inpatient_episodes
)
WHERE n >= 5
"""
