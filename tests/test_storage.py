import pytest
from pyspark.sql import functions as F

from standin.plans import storage_jobs as J
from tests.helpers import assert_same_rows

SQL_CASES = [
    (J.inpatient_extract_written, J.INPATIENT_EXTRACT_WRITTEN_SQL),
    (J.outpatient_profile_slice, J.OUTPATIENT_PROFILE_SLICE_SQL),
    (J.outpatient_profile_year_differences, J.OUTPATIENT_PROFILE_YEAR_DIFFERENCES_SQL),
    (J.early_episodes_missing_later, J.EARLY_EPISODES_MISSING_LATER_SQL),
    (J.published_store, J.PUBLISHED_STORE_SQL),
    (J.yearly_profile_changes, J.YEARLY_PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_load_profile_warns_when_empty(spark, root):
    from standin.sources.tables import load_profile, read_table

    with pytest.warns(UserWarning):
        out = load_profile(read_table(spark, root, "field_profiles"), "no_such_table")
    assert out.isEmpty()


def test_flattened_legacy_profile(spark, root, duck):
    out = J.flattened_legacy_profile(spark, root)
    from standin.schema import PROFILE_COLUMNS

    assert out.columns == PROFILE_COLUMNS
    assert out.count() == out.distinct().count()
    cont = out.where(F.col("value_type") == "CONTINUOUS").collect()
    assert cont
    for r in cont:
        arr = r["value_numeric_array"]
        assert arr == sorted(arr) and r["weight"] is None
    (n_fields,) = duck.execute(
        "SELECT COUNT(DISTINCT (table_name, field_name)) FROM legacy_profiles WHERE metadata.summary.continuous IS NOT NULL"
    ).fetchone()
    assert len(cont) == n_fields
    cats = out.where(F.col("value_type") == "DEMOGRAPHIC_CATEGORICAL").first()
    assert cats["value_string_array"] and len(cats["value_string_array"]) == len(cats["weight_array"])
