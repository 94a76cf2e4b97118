"""Row-level jobs over the episode tables, each taking (spark, root).

These are the per-row building blocks of the cycle (reading, reshaping,
deriving, filling and comparing columns), run with the parameters the data
team uses on the episode tables. Each streams through its input in one
projection or one unpivot; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.functions import derive as D
from standin.functions.fill import fill_alphabet, fill_choice, fill_integer
from standin.operators import reshape as R
from standin.operators.compare import diff_columns, diff_columns_approx
from standin.plans.presets import family_spec
from standin.plans.recipes import APC_DIAG, APC_OPER, numbered
from standin.sources.tables import read_table, scan_tagged

SEED = 20240401


def emergency_tagged(spark: SparkSession, root: str) -> DataFrame:
    """The emergency table with its name on every row."""
    return scan_tagged(spark, root, "emergency_attendances")


EMERGENCY_TARGET = T.StructType(
    [
        T.StructField("aekey", T.LongType()),
        T.StructField("arrivaldate", T.StringType()),
        T.StructField("arrivaltime", T.IntegerType()),
        T.StructField("arrivalage", T.DoubleType()),
        T.StructField("attendno", T.StringType()),
    ]
)


def emergency_conformed(spark: SparkSession, root: str) -> DataFrame:
    """The emergency table conformed to a five-column publication schema."""
    return R.conform_schema(read_table(spark, root, "emergency_attendances"), EMERGENCY_TARGET)


def emergency_without_excluded(spark: SparkSession, root: str) -> DataFrame:
    """The emergency table without the family's excluded fields, keeping the patient key."""
    spec = family_spec(read_table(spark, root, "table_specs"), "ae", "emergency_attendances")
    return R.exclude_fields(read_table(spark, root, "emergency_attendances"), spec.excluded_fields, keep=[spec.entity_key])


def emergency_melted(spark: SparkSession, root: str) -> DataFrame:
    """Arrival mode, department type and age of each attendance as (field, text value) rows."""
    df = read_table(spark, root, "emergency_attendances")
    return R.melt(df, ["aearrivalmode", "aedepttype", "arrivalage"], keep=["aekey"])


def emergency_long(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the emergency table in the typed slots of the long table."""
    return R.to_long(read_table(spark, root, "emergency_attendances"), keep=["aekey"])


def inpatient_kinds(spark: SparkSession, root: str) -> DataFrame:
    """The declared kind of every inpatient column."""
    return R.assign_kinds(read_table(spark, root, "inpatient_episodes"), read_table(spark, root, "kind_overrides"))


def emergency_rewidened(spark: SparkSession, root: str) -> DataFrame:
    """The melted emergency fields pivoted back to one row per attendance key."""
    fields = ["aearrivalmode", "aedepttype", "arrivalage"]
    return R.to_wide(emergency_melted(spark, root), ["aekey"], "field_name", "value", fields)


def inpatient_stay_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Stay in days and weeks and admission year, each derived from the one before where needed."""
    df = read_table(spark, root, "inpatient_episodes")
    out, _skipped = R.derive_columns(
        df,
        [
            ("stay_days", F.datediff(F.col("epiend"), F.col("epistart"))),
            ("stay_weeks", F.col("stay_days") / F.lit(7.0)),
            ("adm_year", F.year(F.col("admidate"))),
        ],
    )
    return out.select("epikey", F.col("stay_days").cast("int"), F.col("stay_weeks").cast("double"), F.col("adm_year").cast("int"))


def late_arrival_times(spark: SparkSession, root: str) -> DataFrame:
    """Attendances whose arrival time holds an hour of 24 or more."""
    df = read_table(spark, root, "emergency_attendances")
    return R.filter_matches(df, "arrivaltime", "(2[4-9]|[3-9][0-9])[0-9][0-9]").select("aekey", "arrivaltime")


def inpatient_fractional_age(spark: SparkSession, root: str) -> DataFrame:
    """Age at admission as a fraction of years."""
    df = read_table(spark, root, "inpatient_episodes")
    return df.select("epikey", D.fractional_age(F.col("admidate"), D.month_of_birth(F.col("mydob"))).alias("startage_calc"))


def inpatient_age_code(spark: SparkSession, root: str) -> DataFrame:
    """Age at admission as an integer code."""
    df = read_table(spark, root, "inpatient_episodes")
    return df.select("epikey", D.age_code(F.col("admidate"), D.month_of_birth(F.col("mydob"))).alias("startage"))


def outpatient_decoded_age(spark: SparkSession, root: str) -> DataFrame:
    """Stored appointment age codes as fractional ages."""
    df = read_table(spark, root, "outpatient_appointments")
    return df.select("attendkey", D.decode_age_code(F.col("apptage")).alias("apptage_calc"))


def inpatient_short_codes(spark: SparkSession, root: str) -> DataFrame:
    """Three-character diagnosis and procedure codes."""
    df = read_table(spark, root, "inpatient_episodes")
    diag3 = numbered("diag_3_", 20)
    oper3 = numbered("opertn_3_", 24)
    out = D.truncate_codes(df, APC_DIAG + APC_OPER, diag3 + oper3, 3)
    return out.select("epikey", *diag3, *oper3)


def _short(cols: list[str]) -> list:
    return [F.substring(F.col(c), 1, 3) for c in cols]


def inpatient_joined_codes(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis and procedure families joined with commas, full and three-character."""
    df = read_table(spark, root, "inpatient_episodes")
    return df.select(
        "epikey",
        D.concat_codes([F.col(c) for c in APC_DIAG]).alias("diag_4_concat"),
        D.concat_codes(_short(APC_DIAG)).alias("diag_3_concat"),
        D.concat_codes([F.col(c) for c in APC_OPER]).alias("opertn_4_concat"),
        D.concat_codes(_short(APC_OPER)).alias("opertn_3_concat"),
    )


def inpatient_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of real diagnosis and procedure codes per episode."""
    df = read_table(spark, root, "inpatient_episodes")
    return df.select(
        "epikey",
        D.count_codes([F.col(c) for c in APC_DIAG]).alias("diag_count"),
        D.count_codes([F.col(c) for c in APC_OPER]).alias("opertn_count"),
    )


def inpatient_ordered_dates(spark: SparkSession, root: str) -> DataFrame:
    """The five episode dates sorted within each row."""
    df = read_table(spark, root, "inpatient_episodes")
    cols = ["elecdate", "admidate", "epistart", "epiend", "disdate"]
    return D.order_columns(df, cols).select("epikey", *cols)


def outpatient_contact_choice(spark: SparkSession, root: str) -> DataFrame:
    """A weighted contact method and a uniform letter per appointment key."""
    df = read_table(spark, root, "outpatient_appointments")
    return df.select(
        "attendkey",
        fill_choice(["email", "letter", "phone"], ["attendkey"], SEED, "contact", [1, 2, 7]).alias("contact"),
        fill_choice(["a", "b", "c", "d"], ["attendkey"], SEED, "letter").alias("letter"),
    )


def inpatient_random_day(spark: SparkSession, root: str) -> DataFrame:
    """A uniform day number between the episode order and order plus duration."""
    df = read_table(spark, root, "inpatient_episodes")
    lo = F.col("epiorder")
    hi = F.col("epiorder") + F.col("epidur")
    return df.select(
        "epikey", lo.alias("lower"), hi.alias("upper"), fill_integer(lo, hi, ["epikey"], SEED, "day").cast("int").alias("value")
    )


def emergency_reference_codes(spark: SparkSession, root: str) -> DataFrame:
    """An 8 to 12 character reference with one '#' per attendance key."""
    df = read_table(spark, root, "emergency_attendances")
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    value = fill_alphabet(["aekey"], SEED, "reference", alphabet, 8, 12, include="#", exclude="O0")
    return df.select("aekey", value.alias("value"))


def specialty_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose main and treatment specialties differ."""
    df = read_table(spark, root, "inpatient_episodes")
    return diff_columns(df, "mainspef", "tretspef").select("epikey", "mainspef", "tretspef")


def duration_age_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Episodes whose duration and start age differ by more than 20% of the duration."""
    df = read_table(spark, root, "inpatient_episodes")
    return diff_columns_approx(df, "epidur", "startage", 0.2).select("epikey", "epidur", "startage")


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)

EMERGENCY_TAGGED_SQL = "SELECT *, 'emergency_attendances' AS table_name FROM emergency_attendances"

EMERGENCY_CONFORMED_SQL = """
SELECT aekey, strftime(arrivaldate, '%Y-%m-%d') AS arrivaldate,
       TRY_CAST(TRY_CAST(trim(arrivaltime) AS DECIMAL(38, 10)) AS INTEGER) AS arrivaltime,
       CAST(arrivalage AS DOUBLE) AS arrivalage, CAST(NULL AS VARCHAR) AS attendno
FROM emergency_attendances
"""

EMERGENCY_WITHOUT_EXCLUDED_SQL = """
SELECT * EXCLUDE (aekey, postcode, submitted_at) FROM emergency_attendances
"""

EMERGENCY_MELTED_SQL = """
SELECT aekey, 'aearrivalmode' AS field_name, aearrivalmode AS value FROM emergency_attendances
UNION ALL SELECT aekey, 'aedepttype', aedepttype FROM emergency_attendances
UNION ALL SELECT aekey, 'arrivalage', CAST(arrivalage AS VARCHAR) FROM emergency_attendances
"""

INPATIENT_KINDS_SQL = """
SELECT c.column_name AS field_name, COALESCE(MIN(k.value_type), 'CATEGORICAL') AS value_type
FROM (DESCRIBE inpatient_episodes) c LEFT JOIN kind_overrides k ON k.field_name = c.column_name
GROUP BY c.column_name
"""

INPATIENT_STAY_LENGTHS_SQL = """
SELECT epikey, CAST(epiend - epistart AS INTEGER) AS stay_days,
       CAST(epiend - epistart AS DOUBLE) / 7 AS stay_weeks, CAST(year(admidate) AS INTEGER) AS adm_year
FROM inpatient_episodes
"""

LATE_ARRIVAL_TIMES_SQL = """
SELECT aekey, arrivaltime FROM emergency_attendances
WHERE regexp_extract(arrivaltime, '(2[4-9]|[3-9][0-9])[0-9][0-9]', 0) <> ''
"""

_BIRTH = "CASE WHEN regexp_full_match(mydob, '[0-9]{6}') THEN TRY_CAST(TRY_STRPTIME('01' || mydob, '%d%m%Y') AS DATE) END"
_DAYS = f"(admidate - ({_BIRTH}))"

INPATIENT_FRACTIONAL_AGE_SQL = f"""
SELECT epikey, CASE WHEN d IS NULL THEN NULL WHEN d <= 0 THEN 0.002 WHEN d <= 6 THEN 0.010 WHEN d <= 28 THEN 0.048
  WHEN d <= 90 THEN 0.167 WHEN d <= 181 THEN 0.375 WHEN d <= 272 THEN 0.625 WHEN d <= 364 THEN 0.875
  WHEN d < 43800 THEN d / 365.0 ELSE 120.0 END AS startage_calc
FROM (SELECT epikey, {_DAYS} AS d FROM inpatient_episodes)
"""

INPATIENT_AGE_CODE_SQL = f"""
SELECT epikey, CAST(CASE WHEN d IS NULL THEN NULL WHEN d <= 0 THEN 7001 WHEN d <= 6 THEN 7002 WHEN d <= 28 THEN 7003
  WHEN d <= 90 THEN 7004 WHEN d <= 181 THEN 7005 WHEN d <= 272 THEN 7006 WHEN d <= 364 THEN 7007
  WHEN d < 43800 THEN (2 * d + 365) // 730 ELSE 120 END AS INTEGER) AS startage
FROM (SELECT epikey, {_DAYS} AS d FROM inpatient_episodes)
"""

OUTPATIENT_DECODED_AGE_SQL = """
SELECT attendkey, CASE apptage WHEN 7001 THEN 0.002 WHEN 7002 THEN 0.010 WHEN 7003 THEN 0.048 WHEN 7004 THEN 0.167
  WHEN 7005 THEN 0.375 WHEN 7006 THEN 0.625 WHEN 7007 THEN 0.875 ELSE CAST(apptage AS DOUBLE) END AS apptage_calc
FROM outpatient_appointments
"""

INPATIENT_SHORT_CODES_SQL = "SELECT epikey, " + ", ".join(
    [f"substring(diag_4_{i:02d}, 1, 3) AS diag_3_{i:02d}" for i in range(1, 21)]
    + [f"substring(opertn_4_{i:02d}, 1, 3) AS opertn_3_{i:02d}" for i in range(1, 25)]
) + " FROM inpatient_episodes"


def _concat_sql(cols: list[str]) -> str:
    return "regexp_replace(concat_ws(',', " + ", ".join(f"COALESCE({c}, '')" for c in cols) + "), ',+$', '')"


INPATIENT_JOINED_CODES_SQL = (
    "SELECT epikey, "
    + _concat_sql(APC_DIAG) + " AS diag_4_concat, "
    + _concat_sql([f"substring({c}, 1, 3)" for c in APC_DIAG]) + " AS diag_3_concat, "
    + _concat_sql(APC_OPER) + " AS opertn_4_concat, "
    + _concat_sql([f"substring({c}, 1, 3)" for c in APC_OPER]) + " AS opertn_3_concat "
    + "FROM inpatient_episodes"
)


def _count_sql(cols: list[str]) -> str:
    n = " + ".join(f"CAST({c} IS NOT NULL AND {c} NOT IN ('&', '-') AS INTEGER)" for c in cols)
    return f"CAST(NULLIF(LEAST({n}, 24), 0) AS INTEGER)"


INPATIENT_CODE_COUNTS_SQL = (
    f"SELECT epikey, {_count_sql(APC_DIAG)} AS diag_count, {_count_sql(APC_OPER)} AS opertn_count FROM inpatient_episodes"
)

INPATIENT_ORDERED_DATES_SQL = """
SELECT epikey, s[1] AS elecdate, s[2] AS admidate, s[3] AS epistart, s[4] AS epiend, s[5] AS disdate
FROM (SELECT epikey, list_sort([elecdate, admidate, epistart, epiend, disdate], 'ASC', 'NULLS LAST') AS s
      FROM inpatient_episodes)
"""

SPECIALTY_MISMATCHES_SQL = """
SELECT epikey, mainspef, tretspef FROM inpatient_episodes WHERE mainspef IS DISTINCT FROM tretspef
"""

DURATION_AGE_MISMATCHES_SQL = """
SELECT epikey, epidur, startage FROM inpatient_episodes
WHERE (epidur IS NULL) <> (startage IS NULL) OR abs(epidur - startage) > 0.2 * abs(epidur)
"""
