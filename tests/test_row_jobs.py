import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from standin.plans import row_jobs as J
from tests.helpers import assert_same_rows

SQL_CASES = [
    (J.emergency_tagged, J.EMERGENCY_TAGGED_SQL),
    (J.emergency_conformed, J.EMERGENCY_CONFORMED_SQL),
    (J.emergency_without_excluded, J.EMERGENCY_WITHOUT_EXCLUDED_SQL),
    (J.emergency_melted, J.EMERGENCY_MELTED_SQL),
    (J.inpatient_kinds, J.INPATIENT_KINDS_SQL),
    (J.inpatient_stay_lengths, J.INPATIENT_STAY_LENGTHS_SQL),
    (J.late_arrival_times, J.LATE_ARRIVAL_TIMES_SQL),
    (J.inpatient_fractional_age, J.INPATIENT_FRACTIONAL_AGE_SQL),
    (J.inpatient_age_code, J.INPATIENT_AGE_CODE_SQL),
    (J.outpatient_decoded_age, J.OUTPATIENT_DECODED_AGE_SQL),
    (J.inpatient_short_codes, J.INPATIENT_SHORT_CODES_SQL),
    (J.inpatient_joined_codes, J.INPATIENT_JOINED_CODES_SQL),
    (J.inpatient_code_counts, J.INPATIENT_CODE_COUNTS_SQL),
    (J.inpatient_ordered_dates, J.INPATIENT_ORDERED_DATES_SQL),
    (J.specialty_mismatches, J.SPECIALTY_MISMATCHES_SQL),
    (J.duration_age_mismatches, J.DURATION_AGE_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_to_long_slots(spark, root):
    out = J.emergency_long(spark, root)
    stored = spark.read.parquet(f"{root}/emergency_attendances.parquet")
    assert out.count() == stored.count() * (len(stored.columns) - 1)
    row = out.where((F.col("field_name") == "arrivalage") & F.col("value_numeric").isNotNull()).first()
    assert row["value_string"] is None and row["value_date"] is None
    ts = out.where(F.col("field_name") == "submitted_at").first()
    assert ts["value_timestamp"] is not None and ts["value_string"] is None


def test_to_wide_round_trip(spark, root):
    wide = J.emergency_rewidened(spark, root)
    stored = spark.read.parquet(f"{root}/emergency_attendances.parquet")
    once = stored.groupBy("aekey").count().where("count = 1").select("aekey")
    want = stored.join(once, "aekey").select(
        "aekey", "aearrivalmode", "aedepttype", F.col("arrivalage").cast("string").alias("arrivalage")
    )
    got = wide.join(once, "aekey")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert wide.count() == stored.select("aekey").distinct().count()


def _within(observed, s, m):
    return abs(observed - s) <= 5 * math.sqrt(s * (1 - s) / m)


def test_fill_choice_shares(spark, root):
    out = J.outpatient_contact_choice(spark, root)
    per_key = out.distinct()
    assert per_key.count() == out.select("attendkey").distinct().count()
    rows = per_key.collect()
    m = len(rows)
    contact = Counter(r["contact"] for r in rows)
    for v, s in [("email", 0.1), ("letter", 0.2), ("phone", 0.7)]:
        assert _within(contact[v] / m, s, m)
    letter = Counter(r["letter"] for r in rows)
    for v in "abcd":
        assert _within(letter[v] / m, 0.25, m)


def test_fill_integer_bounds(spark, root):
    out = J.inpatient_random_day(spark, root)
    bad = out.where(
        (F.col("lower").isNull() | F.col("upper").isNull()) & F.col("value").isNotNull()
        | (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    )
    assert bad.isEmpty()
    rows = out.where((F.col("lower") == 1) & (F.col("upper") == 11)).select("epikey", "value").distinct().collect()
    m = len(rows)
    counts = Counter(r["value"] for r in rows)
    assert set(counts) <= set(range(1, 12))
    for v in range(1, 12):
        assert _within(counts[v] / m, 1 / 11, m)


def test_fill_alphabet_laws(spark, root):
    rows = J.emergency_reference_codes(spark, root).distinct().collect()
    alphabet = set("ABCDEFGHIJKLMNPQRSTUVWXYZ123456789")
    assert len(alphabet) == 34
    lengths = Counter()
    chars = Counter()
    for r in rows:
        v = r["value"]
        assert 8 <= len(v) <= 12 and v.count("#") == 1
        assert set(v.replace("#", "")) <= alphabet
        lengths[len(v)] += 1
        chars.update(v.replace("#", ""))
    m = len(rows)
    for n in range(8, 13):
        assert _within(lengths[n] / m, 0.2, m)
    total = sum(chars.values())
    for c in alphabet:
        assert _within(chars[c] / total, 1 / 34, total)
