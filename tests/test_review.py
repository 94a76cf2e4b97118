import pytest
from pyspark.sql import functions as F

from standin.plans import review_jobs as J
from tests.helpers import assert_same_rows

SQL_CASES = [
    (J.profile_count_audit, J.PROFILE_COUNT_AUDIT_SQL),
    (J.profile_forbidden_field_audit, J.PROFILE_FORBIDDEN_FIELD_AUDIT_SQL),
    (J.profile_key_field_audit, J.PROFILE_KEY_FIELD_AUDIT_SQL),
    (J.profile_field_cardinality, J.PROFILE_FIELD_CARDINALITY_SQL),
    (J.profile_identifier_risk, J.PROFILE_IDENTIFIER_RISK_SQL),
    (J.profile_rare_long_values, J.PROFILE_RARE_LONG_VALUES_SQL),
    (J.profile_length_outliers, J.PROFILE_LENGTH_OUTLIERS_SQL),
    (J.profile_check_digit_scan, J.PROFILE_CHECK_DIGIT_SCAN_SQL),
    (J.profile_contact_scan, J.PROFILE_CONTACT_SCAN_SQL),
    (J.profile_word_scan, J.PROFILE_WORD_SCAN_SQL),
    (J.profile_whitespace_scan, J.PROFILE_WHITESPACE_SCAN_SQL),
    (J.profile_review, J.PROFILE_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_scans_find_planted_leaks(spark, root):
    found = {r["rule"] for r in J.profile_review(spark, root).select("rule").distinct().collect()}
    assert {"counts", "forbidden_field", "key_field", "email", "postcode", "phone", "check_digit", "word_value", "inner_whitespace"} <= found


def test_plain_number_text(spark):
    from standin.operators.review import plain_number_text

    vals = [7001.0, 1e10, 1.0e-5, 0.001, 12345678.0, -2.5e-7, 123.25, 1.5e300]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    want = []
    for v in vals:
        r = repr(v)
        if "e" in r:
            from decimal import Decimal

            r = format(Decimal(r), "f")
            if "." not in r:
                r += ".0"
        want.append(r)
    assert got == want


def test_inferred_kinds(spark, root, duck):
    kinds = {r["field_name"]: r["value_type"] for r in J.emergency_inferred_kinds(spark, root).collect()}
    assert kinds["arrivaldate"] == "DATE" and kinds["submitted_at"] == "DATE"
    assert kinds["patient_id"] == "CATEGORICAL"
    assert kinds["aekey"] == "CONTINUOUS"
    assert "DISCRETE" not in kinds.values()
    cont = {r["field_name"]: r["n_distinct"] for r in J.emergency_continuous_columns(spark, root).collect()}
    (n,) = duck.execute("SELECT COUNT(DISTINCT aekey) FROM emergency_attendances").fetchone()
    assert cont["aekey"] == n


def test_date_columns(spark, root):
    cols = {r["field_name"] for r in J.inpatient_date_columns(spark, root).collect()}
    assert {"admidate", "epistart", "epiend", "disdate", "elecdate", "submitted_at"} <= cols
    assert "mydob" not in cols


def test_final_newline_is_no_letter_and_no_digit(spark):
    from standin.operators.review import scan_check_digits, scan_word_values

    values = ["Abcdefg", "Abcdefg\n", "9434765919", "9434765919\n"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r["value"] for r in scan_word_values(df).collect()] == ["Abcdefg"]
    assert [r["value"] for r in scan_check_digits(df).collect()] == ["9434765919"]
