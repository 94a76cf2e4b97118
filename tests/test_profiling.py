from standin.plans import profiling_jobs as J
from tests.helpers import assert_same_rows


def test_provider_counts(spark, root, duck):
    assert_same_rows(J.provider_counts(spark, root), duck, J.PROVIDER_COUNTS_SQL)


def test_outpatient_categorical(spark, root, duck):
    assert_same_rows(J.outpatient_categorical_profile(spark, root), duck, J.OUTPATIENT_CATEGORICAL_PROFILE_SQL)


def test_emergency_age(spark, root, duck):
    assert_same_rows(J.emergency_age_profile(spark, root), duck, J.EMERGENCY_AGE_PROFILE_SQL)


def test_inpatient_dates(spark, root, duck):
    assert_same_rows(J.inpatient_date_profile(spark, root), duck, J.INPATIENT_DATE_PROFILE_SQL)


def test_episodes_per_patient(spark, root, duck):
    assert_same_rows(J.episodes_per_patient(spark, root), duck, J.EPISODES_PER_PATIENT_SQL)


def test_entity_mix(spark, root, duck):
    assert_same_rows(J.patient_sex_ethnicity_mix(spark, root), duck, J.PATIENT_SEX_ETHNICITY_MIX_SQL)


def test_entity_mode(spark, root, duck):
    assert_same_rows(J.patient_birth_month_mode(spark, root), duck, J.PATIENT_BIRTH_MONTH_MODE_SQL)


def test_range_summary(spark, root, duck):
    assert_same_rows(J.episode_range_summary(spark, root), duck, J.EPISODE_RANGE_SUMMARY_SQL)


def test_percentiles_within_rank_error(spark, root, duck):
    out = {r["field_name"]: r["value_numeric_array"] for r in J.inpatient_percentile_profile(spark, root).collect()}
    assert set(out) == {"epidur", "alcfrac"}
    for field, arr in out.items():
        vals = sorted(v for (v,) in duck.execute(f"SELECT {field} FROM inpatient_episodes WHERE {field} IS NOT NULL").fetchall())
        n = len(vals)
        assert len(arr) == 98 and arr == sorted(arr)
        for i, got in enumerate(arr):
            p = (i + 2) / 100
            exact_rank = -(-int(round(p * n * 1e6)) // 1_000_000)
            ranks = [k + 1 for k, v in enumerate(vals) if v == got]
            assert ranks, f"{field}: {got} is not a stored value"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
