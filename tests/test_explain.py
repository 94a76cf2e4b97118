"""Generated values are held against the profile: planted errors are counted, and the job agrees with SQL."""

from __future__ import annotations

import datetime as dt

from standin.operators.explain import unexplained_values
from standin.plans import review_jobs as J
from standin.schema import PROFILE_SCHEMA
from tests.helpers import assert_same_rows


def _row(field, kind, text=None, number=None, day=None, texts=None, numbers=None, weight=5.0):
    return ("t", field, kind, text, number, day, texts, numbers, weight, None)


def test_planted_errors_are_counted(spark):
    first, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    profile = spark.createDataFrame(
        [
            _row("word", "CATEGORICAL", "a"), _row("word", "CATEGORICAL", "b", weight=0.0), _row("word", "CATEGORICAL"),
            _row("n", "DISCRETE", number=3.0), _row("day", "DATE", day=first), _row("later", "DATE", day=other),
            _row("mix", "DEMOGRAPHIC_CATEGORICAL", texts=["x", None]), _row("mode", "DEMOGRAPHIC_DATE", "m", 0.5),
            _row("size", "CONTINUOUS", numbers=[2.5, 3.0, 9.5], weight=None), _row("whole", "CONTINUOUS", numbers=[2.5, 9.5], weight=None),
            _row("bare", "CONTINUOUS", weight=None), _row("hidden", "CATEGORICAL", "h"),
        ],
        PROFILE_SCHEMA,
    )
    schema = "id long, word string, n int, day date, later date, mix string, mode string, size double, whole int, bare double, hidden string, made int"
    good = [(123, "a", 3, other, first, "x", "m", 2.5, 2, None, None, 1), (456, None, 3, first, other, None, "m", 9.5, 9, None, None, 2)]
    bad = [(12, "b", 4, None, dt.date(2024, 1, 3), "y", None, 2.4, 10, 1.0, "h", 3), (None, "a ", None, first, first, "X", "M", None, 1, None, None, 4)]
    expected = {"id": 2, "word": 2, "n": 2, "day": 1, "later": 1, "mix": 2, "mode": 2, "size": 2, "whole": 2, "bare": 1, "hidden": 1}

    def check(rows):
        found = unexplained_values(spark.createDataFrame(rows, schema), profile, "t", {"id": r"\d{3}"}, ["hidden"], ["made"]).collect()
        assert {r["n_rows"] for r in found} == {len(rows)} and {r["table_name"] for r in found} == {"t"}
        return {r["field_name"]: r["n_unexplained"] for r in found}

    assert check(good) == dict.fromkeys(expected, 0) == check([])
    assert check(good + bad + good) == expected


def test_only_values_to_look_up_leave_their_row(spark):
    profile = spark.createDataFrame([_row("word", "CATEGORICAL", "a"), _row("size", "CONTINUOUS", numbers=[2.5, 9.5], weight=None)], PROFILE_SCHEMA)
    df = spark.createDataFrame([("123", "a", 3.0, None), ("12", "b", 1.0, "c")], "id string, word string, size double, bare string")
    found = unexplained_values(df, profile, "t", {"id": r"\d{3}"})
    assert {tuple(r) for r in found.collect()} == {("t", "id", 2, 1), ("t", "word", 2, 1), ("t", "size", 2, 1), ("t", "bare", 2, 1)}
    plan = found._jdf.queryExecution().analyzed().toString().splitlines()
    moved = [line for line in plan if "Generate inline(array(" in line and "n_wrong" not in line]
    assert moved and not any(f"field_name, {name}," in line for line in moved for name in ("id", "size", "bare"))


def test_audit_agrees_with_sql(spark, root, duck):
    assert_same_rows(J.generated_value_audit(spark, root), duck, J.GENERATED_VALUE_AUDIT_SQL)
