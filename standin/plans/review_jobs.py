"""Disclosure-review and kind-inference jobs, each taking (spark, root).

The review jobs read the stored profile (``field_profiles``) and the table
specs; the inference jobs read episode tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.operators import infer as I
from standin.operators import review as V
from standin.operators.explain import unexplained_values
from standin.plans.pipelines import family_patterns
from standin.plans.presets import KEY_FIELDS, POSTCODE_EXEMPT_FIELDS, table_spec
from standin.sources.tables import read_table


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_profiles")


def profile_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_counts(_profile(spark, root), 5, 5)


def profile_forbidden_field_audit(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_forbidden_fields(_profile(spark, root), read_table(spark, root, "table_specs"), KEY_FIELDS)


def profile_key_field_audit(spark: SparkSession, root: str) -> DataFrame:
    return V.audit_key_fields(_profile(spark, root), KEY_FIELDS)


def profile_field_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return V.field_cardinality(_profile(spark, root))


def profile_identifier_risk(spark: SparkSession, root: str) -> DataFrame:
    return V.rank_identifier_risk(V.field_cardinality(_profile(spark, root)))


def profile_rare_long_values(spark: SparkSession, root: str) -> DataFrame:
    return V.rare_long_values(_profile(spark, root))


def profile_length_outliers(spark: SparkSession, root: str) -> DataFrame:
    return V.length_outliers(V.rare_long_values(_profile(spark, root)))


def profile_check_digit_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.scan_check_digits(V.rare_long_values(_profile(spark, root)))


def profile_contact_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.scan_contact_details(V.rare_long_values(_profile(spark, root)), POSTCODE_EXEMPT_FIELDS)


def profile_word_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.scan_word_values(V.rare_long_values(_profile(spark, root)))


def profile_whitespace_scan(spark: SparkSession, root: str) -> DataFrame:
    return V.scan_inner_whitespace(V.rare_long_values(_profile(spark, root)))


def profile_review(spark: SparkSession, root: str) -> DataFrame:
    """All findings over the stored profile; empty means it may be released."""
    return V.review_profile(_profile(spark, root), read_table(spark, root, "table_specs"), KEY_FIELDS, POSTCODE_EXEMPT_FIELDS)


def inpatient_date_columns(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "inpatient_episodes")
    return spark.createDataFrame([(c,) for c in I.detect_date_columns(df)], "field_name string")


def emergency_text_columns(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "emergency_attendances")
    return spark.createDataFrame([(c,) for c in I.detect_text_columns(df, I.detect_date_columns(df))], "field_name string")


def emergency_continuous_columns(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "emergency_attendances")
    dates = I.detect_date_columns(df)
    text = I.detect_text_columns(df, dates)
    return I.detect_continuous_columns(df, I.numeric_candidates(df, dates + text), 100)


def emergency_inferred_kinds(spark: SparkSession, root: str) -> DataFrame:
    return I.infer_kinds(read_table(spark, root, "emergency_attendances"), threshold=100, sample_fraction=1.0)


#: Episode tables that are held against the profile of one year, as tables generated from it would be.
AUDITED_TABLES = {"inpatient_episodes": "apc_2122", "outpatient_appointments": "op_2122", "emergency_attendances": "ae_2122"}


def generated_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the episode tables, the values that one year's profile could not have produced."""
    specs, id_patterns = read_table(spark, root, "table_specs"), read_table(spark, root, "id_patterns")
    found = None
    for name, profiled in AUDITED_TABLES.items():
        spec = table_spec(specs, profiled)
        patterns = {field: pattern for field, pattern, _ in family_patterns(id_patterns, spec.family)}
        profile = _profile(spark, root).where(F.col("table_name") == profiled)
        own = unexplained_values(read_table(spark, root, name), profile, name, patterns, spec.excluded_fields, ("startage",))
        found = own if found is None else found.unionByName(own)
    return found


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)

PROFILE_COUNT_AUDIT_SQL = """
SELECT * FROM field_profiles
WHERE value_type <> 'RELATIONSHIP' AND weight IS NOT NULL AND (weight < 5 OR weight % 5 <> 0)
"""

PROFILE_FORBIDDEN_FIELD_AUDIT_SQL = """
SELECT * FROM field_profiles
WHERE field_name IN (SELECT unnest(excluded_fields) FROM table_specs)
  AND field_name NOT IN ('patient_id', 'epikey', 'attendkey', 'aekey')
"""

PROFILE_KEY_FIELD_AUDIT_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN value_type <> 'RELATIONSHIP' THEN 'not_relationship'
    WHEN value_date IS NOT NULL OR value_string_array IS NOT NULL OR weight_array IS NOT NULL THEN 'has_value'
    WHEN value_string IS NULL OR value_string NOT IN ('patient_id', 'epikey', 'attendkey', 'aekey') THEN 'bad_link'
  END AS rule
  FROM field_profiles WHERE field_name IN ('patient_id', 'epikey', 'attendkey', 'aekey')
) WHERE rule IS NOT NULL
"""

PROFILE_FIELD_CARDINALITY_SQL = """
SELECT table_name, field_name, value_type, COUNT(*) AS n_values, COUNT(*) FILTER (WHERE weight < 100) AS n_rare,
       SUM(weight) AS total_weight,
       COUNT(DISTINCT {'s': value_string, 'n': value_numeric, 'd': value_date, 'a': value_string_array}) AS n_distinct_values
FROM field_profiles WHERE value_type <> 'RELATIONSHIP' GROUP BY ALL
"""

PROFILE_IDENTIFIER_RISK_SQL = f"""
SELECT table_name, field_name, value_type, records_to_values,
       CAST(ROW_NUMBER() OVER (ORDER BY records_to_values ASC NULLS LAST, table_name, field_name, value_type) AS INTEGER) AS rank
FROM (SELECT *, total_weight / n_values AS records_to_values FROM ({PROFILE_FIELD_CARDINALITY_SQL}))
"""

PROFILE_RARE_LONG_VALUES_SQL = """
SELECT table_name, field_name, value_type, value, weight, CAST(length(value) AS INTEGER) AS value_length
FROM (
  SELECT table_name, field_name, value_type, weight,
         COALESCE(value_string, e, CAST(value_numeric AS VARCHAR), strftime(value_date, '%Y-%m-%d')) AS value
  FROM (
    SELECT *, unnest(CASE WHEN len(value_string_array) > 0 THEN value_string_array ELSE [NULL::VARCHAR] END) AS e
    FROM field_profiles WHERE value_type <> 'RELATIONSHIP'
  )
)
WHERE length(value) > 5 AND weight < 100
"""

PROFILE_LENGTH_OUTLIERS_SQL = f"""
WITH c AS ({PROFILE_RARE_LONG_VALUES_SQL}),
ranked AS (
  SELECT table_name, field_name, value_type, value_length,
         ROW_NUMBER() OVER (PARTITION BY table_name, field_name, value_type ORDER BY value_length) AS r,
         COUNT(*) OVER (PARTITION BY table_name, field_name, value_type) AS n
  FROM c
),
stats AS (
  SELECT table_name, field_name, value_type,
         CAST(MAX(value_length) FILTER (WHERE r = (n + 1) // 2) AS INTEGER) AS median_length,
         AVG(value_length) AS mean_length, CAST(MIN(value_length) AS INTEGER) AS min_length,
         CAST(MAX(value_length) AS INTEGER) AS max_length
  FROM ranked GROUP BY ALL
)
SELECT c.*, s.median_length, s.mean_length, s.min_length, s.max_length
FROM c JOIN stats s USING (table_name, field_name, value_type)
"""

PROFILE_CHECK_DIGIT_SCAN_SQL = f"""
SELECT * FROM ({PROFILE_RARE_LONG_VALUES_SQL})
WHERE regexp_full_match(value, '[0-9]{{10}}') AND (
  CASE (11 - (""" + " + ".join(f"CAST(substring(value, {i}, 1) AS INTEGER) * {11 - i}" for i in range(1, 10)) + """) % 11)
    WHEN 11 THEN 0 WHEN 10 THEN -1 ELSE (11 - (""" + " + ".join(
    f"CAST(substring(value, {i}, 1) AS INTEGER) * {11 - i}" for i in range(1, 10)
) + """) % 11) END) = CAST(substring(value, 10, 1) AS INTEGER)
"""

_WS = r"[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PROFILE_CONTACT_SCAN_SQL = f"""
WITH c AS (SELECT *, regexp_replace(value, '{_WS}', '', 'g') AS sq FROM ({PROFILE_RARE_LONG_VALUES_SQL}))
SELECT table_name, field_name, value_type, value, weight, value_length, 'email' AS kind FROM c
WHERE regexp_matches(sq, '{V.EMAIL_PATTERN}')
UNION ALL
SELECT table_name, field_name, value_type, value, weight, value_length, 'postcode' FROM c
WHERE regexp_matches(sq, '{V.POSTCODE_PATTERN}') AND field_name NOT IN ('procode', 'referorg', 'purcode', 'gpprac')
UNION ALL
SELECT table_name, field_name, value_type, value, weight, value_length, 'phone' FROM c
WHERE value_length > 10 AND regexp_matches(sq, '{V.PHONE_PATTERN}')
"""

PROFILE_WORD_SCAN_SQL = f"""
SELECT * FROM ({PROFILE_RARE_LONG_VALUES_SQL}) WHERE regexp_full_match(value, '[A-Za-z]{{6,}}')
"""

PROFILE_WHITESPACE_SCAN_SQL = f"""
SELECT table_name, field_name, value, weight, trimmed, no_spaces FROM (
  SELECT *, regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g') AS trimmed,
         regexp_replace(value, '{_WS}', '', 'g') AS no_spaces
  FROM ({PROFILE_RARE_LONG_VALUES_SQL})
) WHERE trimmed <> no_spaces
"""

PROFILE_REVIEW_SQL = f"""
SELECT table_name, field_name, value_type, 'counts' AS rule, CAST(NULL AS VARCHAR) AS value_text, weight
FROM ({PROFILE_COUNT_AUDIT_SQL})
UNION ALL SELECT table_name, field_name, value_type, 'forbidden_field', NULL, weight FROM ({PROFILE_FORBIDDEN_FIELD_AUDIT_SQL})
UNION ALL SELECT table_name, field_name, value_type, 'key_field', NULL, weight FROM ({PROFILE_KEY_FIELD_AUDIT_SQL})
UNION ALL SELECT table_name, field_name, value_type, 'check_digit', value, weight FROM ({PROFILE_CHECK_DIGIT_SCAN_SQL})
UNION ALL SELECT table_name, field_name, value_type, kind, value, weight FROM ({PROFILE_CONTACT_SCAN_SQL})
UNION ALL SELECT table_name, field_name, value_type, 'word_value', value, weight FROM ({PROFILE_WORD_SCAN_SQL})
UNION ALL SELECT c.table_name, c.field_name, c.value_type, 'inner_whitespace', c.value, c.weight
FROM ({PROFILE_RARE_LONG_VALUES_SQL}) c
WHERE regexp_replace(c.value, '^{_WS}+|{_WS}+$', '', 'g') <> regexp_replace(c.value, '{_WS}', '', 'g')
"""

_CELLS = """
  SELECT '{name}' AS table_name, '{profile}' AS profile, '{family}' AS family, name AS field_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM {name}) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
"""

GENERATED_VALUE_AUDIT_SQL = f"""
WITH cells AS (
{"UNION ALL".join(_CELLS.format(name=n, profile=p, family=p.split("_")[0]) for n, p in AUDITED_TABLES.items())}
), live AS (
  SELECT p.* FROM field_profiles p JOIN table_specs s USING (table_name)
  WHERE NOT list_contains(s.excluded_fields, field_name) AND (weight > 0 OR value_type = 'CONTINUOUS' AND len(value_numeric_array) > 0)
), dates AS (SELECT DISTINCT table_name, field_name FROM live WHERE value_type = 'DATE'
), known AS (
  SELECT table_name, field_name, value_string AS value FROM live WHERE value_type IN ('CATEGORICAL', 'DEMOGRAPHIC_DATE')
  UNION SELECT table_name, field_name, UNNEST(value_string_array) FROM live WHERE value_type = 'DEMOGRAPHIC_CATEGORICAL'
  UNION SELECT table_name, field_name, CASE WHEN value_numeric = floor(value_numeric) THEN value_numeric::BIGINT::VARCHAR ELSE value_numeric::VARCHAR END
        FROM live WHERE value_type = 'DISCRETE'
  UNION SELECT d.table_name, d.field_name, value_date::VARCHAR FROM live l JOIN dates d USING (table_name) WHERE value_type = 'DATE'
), ranges AS (
  SELECT table_name, field_name, MIN(value_numeric_array[1]) AS low, MAX(value_numeric_array[-1]) AS high FROM live WHERE value_type = 'CONTINUOUS' GROUP BY ALL
), usable AS (SELECT DISTINCT table_name, field_name FROM live WHERE value_type <> 'RELATIONSHIP'
), counted AS (SELECT *, COUNT(*) AS n FROM cells GROUP BY ALL)
SELECT c.table_name, c.field_name, SUM(n)::BIGINT AS n_rows,
  SUM(CASE WHEN i.pattern IS NOT NULL THEN CASE WHEN regexp_full_match(c.value, i.pattern) THEN 0 ELSE n END
           WHEN u.field_name IS NULL THEN CASE WHEN c.value IS NULL THEN 0 ELSE n END
           WHEN k.field_name IS NOT NULL THEN 0
           WHEN TRY_CAST(c.value AS DOUBLE) BETWEEN CASE WHEN c.field_name = 'epidur' THEN LEAST(low, trunc(low)) ELSE low END AND high THEN 0
           ELSE n END)::BIGINT AS n_unexplained
FROM counted c
LEFT JOIN (SELECT DISTINCT family, field_name, pattern FROM id_patterns) i ON i.family = c.family AND i.field_name = c.field_name
LEFT JOIN usable u ON u.table_name = c.profile AND u.field_name = c.field_name
LEFT JOIN known k ON k.table_name = c.profile AND k.field_name = c.field_name AND k.value IS NOT DISTINCT FROM c.value
LEFT JOIN ranges r ON r.table_name = c.profile AND r.field_name = c.field_name
WHERE c.field_name <> 'startage'
GROUP BY ALL
"""
