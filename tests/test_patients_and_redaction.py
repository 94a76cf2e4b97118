"""The implied patient table, and what redaction keeps and withholds."""

from __future__ import annotations

from collections import Counter

from standin.operators.review import review_profile
from standin.plans.patient_jobs import PATIENT_TABLE_SQL, patient_table
from standin.plans.presets import KEY_FIELDS, POSTCODE_EXEMPT_FIELDS
from standin.sources.store import redact_profile
from tests.helpers import assert_same_rows


def test_patient_table(spark, root, duck):
    assert_same_rows(patient_table(spark, root), duck, PATIENT_TABLE_SQL)


def test_redaction(spark, root, tmp_path):
    stored, specs = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("field_profiles", "table_specs"))
    kept = redact_profile(stored, specs, KEY_FIELDS, POSTCODE_EXEMPT_FIELDS, f"{tmp_path}/withheld").persist()
    withheld = spark.read.parquet(f"{tmp_path}/withheld")
    rules = {r for row in withheld.select("rules").distinct().collect() for r in row["rules"]}
    assert {"below_minimum", "email", "postcode", "phone", "check_digit", "word_value", "forbidden_field", "key_field"} <= rules

    def rows(df):
        return Counter(str(tuple(r)) for r in df.drop("weight", "rules").collect())

    assert rows(kept) + rows(withheld) == rows(stored) and kept.count() > 0
    assert review_profile(kept, specs, KEY_FIELDS, POSTCODE_EXEMPT_FIELDS).isEmpty()
    again = redact_profile(kept, specs, KEY_FIELDS, POSTCODE_EXEMPT_FIELDS, f"{tmp_path}/again")
    assert Counter(map(str, again.collect())) == Counter(map(str, kept.collect()))
    assert spark.read.parquet(f"{tmp_path}/again").isEmpty()
