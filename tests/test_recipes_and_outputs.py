"""Derived columns of the outpatient and emergency families, exact percentiles, and output checks by name."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T
from standin.operators.profile import PERCENTILES, profile_continuous
from standin.plans.presets import BASE_SCHEMAS, FAMILY_SCHEMAS
from standin.plans.recipes import apply_derivations


def derived(spark, family, values):
    row = tuple(values.get(f.name) for f in BASE_SCHEMAS[family].fields)
    out = apply_derivations(spark.createDataFrame([row], BASE_SCHEMAS[family]), family)
    assert {(f.name, f.dataType) for f in out.schema.fields} == {(f.name, f.dataType) for f in FAMILY_SCHEMAS[family].fields}
    return out.first()


def test_outpatient_recipe(spark):
    row = derived(spark, "op", {"apptage": 7005, "diag_4_01": "J459", "diag_4_03": "-", "diag_4_04": "E11", "opertn_4_02": "X501"})
    assert row["apptage_calc"] == 0.375
    assert [row[f"diag_3_0{i}"] for i in range(1, 5)] == ["J45", None, "-", "E11"]
    assert (row["diag_4_concat"], row["diag_3_concat"], row["diag_count"]) == ("J459,,-,E11", "J45,,-,E11", 2)
    assert (row["opertn_4_concat"], row["opertn_3_concat"], row["opertn_count"]) == (",X501", ",X50", 1)


def test_outpatient_recipe_without_codes(spark):
    row = derived(spark, "op", {"apptage": 44, "opertn_4_01": "&"})
    assert (row["apptage_calc"], row["diag_4_concat"], row["diag_count"], row["opertn_count"]) == (44.0, "", None, None)


def test_emergency_recipe(spark):
    row = derived(spark, "ae", {"arrivalage": 7007, "diag_01": "0512", "diag_12": "38", "treat_02": "21"})
    assert row["arrivalage_calc"] == 0.875
    assert (row["diag3_01"], row["diag3_02"], row["diag3_12"], row["treat3_01"], row["treat3_02"]) == ("051", None, "38", None, "21")
    assert derived(spark, "ae", {})["arrivalage_calc"] is None


def test_exact_percentiles_are_ranks_of_the_sorted_values(spark):
    df = spark.range(3001).select(
        ((F.col("id") * 7919) % 1009 / 4).alias("a"), F.when(F.col("id") % 5 > 0, F.lit(2.5)).alias("b"), F.lit(None).cast("double").alias("c")
    )
    found = {r["field_name"]: r["value_numeric_array"] for r in profile_continuous(df, ["a", "b", "c"], "t", exact=True).collect()}
    ordered = sorted(r["a"] for r in df.collect())
    assert found == {"a": [ordered[math.ceil(p * 3001 - 1e-9) - 1] for p in PERCENTILES], "b": [2.5] * 98}
