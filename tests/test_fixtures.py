"""Small hand-built inputs with known answers, including odd rows (NULLs, repeats, ties)."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from standin.functions import derive as D
from standin.operators import generate as G
from standin.operators import profile as P
from standin.operators import review as V
from standin.operators.sampling import build_guide, cdf_bins


def _key(row):
    return tuple((x is not None, x) for x in row)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_safe_counts_suppress_before_rounding(spark):
    data = [("a",)] * 7 + [("b",)] * 8 + [("c",)] * 9 + [("d",)] * 10 + [("e",)] * 13 + [("f",)] * 16 + [(None,)] * 4
    df = spark.createDataFrame(data, "v string")
    out = P.safe_counts(df, ["v"], minimum=10, rounding=5)
    assert rows_of(out, "v", "weight") == [("d", 10.0), ("e", 15.0), ("f", 15.0)]
    out = P.safe_counts(df, ["v"], minimum=1, rounding=5)
    assert dict(rows_of(out, "v", "weight"))["a"] == 5.0 and dict(rows_of(out, "v", "weight"))["b"] == 10.0


def test_round_to_zero_is_dropped(spark):
    df = spark.createDataFrame([("a",)] * 2, "v string")
    assert P.safe_counts(df, ["v"], minimum=1, rounding=5).isEmpty()


@pytest.mark.parametrize(
    "pairs,expected",
    [
        ([("a", "1"), ("b", "2"), ("c", "3")] * 2, {1.0: 3.0}),
        ([("a", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "3"), ("f", "3")] * 2, {1.0: 1.0, 2.0: 1.0, 3.0: 1.0}),
        ([("1", "a"), ("2", "b"), ("2", "c"), ("3", "d"), ("3", "e"), ("3", "f")], {1.0: 6.0}),
        ([(None, "1")], {0.0: 1.0}),
        ([("a", None)], {}),
    ],
)
def test_relationship_fixture(spark, pairs, expected):
    df = spark.createDataFrame(pairs, "child string, parent string")
    out = P.profile_relationship(df, "child", "parent", "t")
    assert dict(rows_of(out, "value_numeric", "weight")) == expected


def test_entity_mix_fixture(spark):
    rows = []
    for e in range(12):
        rows += [(f"p{e}", "x")] * 3 + [(f"p{e}", "y")] * 3
    for e in range(6):
        rows += [(f"q{e}", "x")] * 15
    for e in range(4):
        rows += [(f"r{e}", "x")] + [(f"r{e}", "z")] * 3
    for e in range(3):
        rows += [(f"s{e}", "x"), (f"s{e}", None)]
    df = spark.createDataFrame(rows, "pid string, f string")
    out = P.profile_entity_mix(df, "pid", ["f"], "t", 5, 5)
    got = {(tuple(r["value_string_array"]), tuple(r["weight_array"])): r["weight"] for r in out.collect()}
    assert got == {(("x", "y"), (0.5, 0.5)): 10.0, (("x",), (1.0,)): 5.0}
    low = P.profile_entity_mix(df, "pid", ["f"], "t", 1, 1)
    got = {(tuple(r["value_string_array"]), tuple(r["weight_array"])): r["weight"] for r in low.collect()}
    assert got[(("x", "z"), (0.3, 0.8))] == 4.0
    assert got[((None, "x"), (0.5, 0.5))] == 3.0


def test_entity_mode_fixture(spark):
    rows = []
    for e in range(12):
        rows += [(f"a{e}", "2020-01-01")] * 75 + [(f"a{e}", f"2019-{m:02d}-01") for m in range(1, 13) for _ in range(2)] + [(f"a{e}", "2018-01-01")]
    for e in range(6):
        rows += [(f"b{e}", "2021-01-01")] * 11
    df = spark.createDataFrame(rows, "pid string, d string")
    out = {r["value_string"]: (r["value_numeric"], r["weight"]) for r in P.profile_entity_mode(df, "pid", ["d"], "t", 5, 5).collect()}
    assert out["2020-01-01"] == (0.75, 10.0)
    assert out["2021-01-01"] == (1.0, 5.0)


def test_entity_mode_ties_prefer_smallest_and_null_loses(spark):
    rows = [("e1", "b"), ("e1", "a"), ("e2", None), ("e2", "z")]
    df = spark.createDataFrame(rows, "pid string, v string")
    out = {r["value_string"]: r["weight"] for r in P.profile_entity_mode(df, "pid", ["v"], "t", 1, 1).collect()}
    assert out == {"a": 1.0, "z": 1.0}


def test_running_sum_fixture(spark):
    df = spark.createDataFrame([("t", "f", "a", 1.0), ("t", "f", "b", 4.0), ("t", "f", "c", 7.0)], "table_name string, field_name string, value_string string, weight double")
    out = rows_of(cdf_bins(df, ["table_name", "field_name"], ["value_string"]), "value_string", "cum_weight", "total")
    assert out == [("a", 1.0, 12.0), ("b", 5.0, 12.0), ("c", 12.0, 12.0)]


def test_repeated_values_merge_before_bins(spark):
    df = spark.createDataFrame([("t", "f", "a", 2.0), ("t", "f", "a", 2.0), ("t", "f", None, 4.0)], "table_name string, field_name string, value_string string, weight double")
    out = rows_of(cdf_bins(df, ["table_name", "field_name"], ["value_string"]), "value_string", "weight", "lower", "upper")
    assert out == [(None, 4.0, 0.0, 0.5), ("a", 4.0, 0.5, 1.0)]


def _relationship_profile(spark, counts):
    rows = [("t", "k", "RELATIONSHIP", "p", float(n), w) for n, w in counts]
    return spark.createDataFrame(rows, "table_name string, field_name string, value_type string, value_string string, value_numeric double, weight double")


def test_children_cap_and_zero(spark):
    prof = _relationship_profile(spark, [(250, 1.0)])
    guide = G.relationship_guide(prof, "k")
    out = G.generate_children(spark, 50, guide, "t", "k", 1, cap=100)
    per = out.groupBy("entity_id").count().collect()
    assert len(per) == 50 and all(r["count"] == 100 for r in per)
    prof = _relationship_profile(spark, [(0, 5.0), (3, 0.0)])
    assert G.generate_children(spark, 50, G.relationship_guide(prof, "k"), "t", "k", 1).isEmpty()


def test_children_shares(spark):
    prof = _relationship_profile(spark, [(1, 1.0), (2, 2.0), (3, 3.0)])
    out = G.generate_children(spark, 6000, G.relationship_guide(prof, "k"), "t", "k", 5)
    counts = Counter(r["count"] for r in out.groupBy("entity_id").count().collect())
    for n, s in [(1, 1 / 6), (2, 2 / 6), (3, 3 / 6)]:
        assert abs(counts[n] / 6000 - s) < 5 * (s * (1 - s) / 6000) ** 0.5


def test_entity_mix_generation_fixture(spark):
    rows = [
        ("t", "f", "DEMOGRAPHIC_CATEGORICAL", ["a", "b"], [2.0, 3.0], 1.0),
        ("t", "f", "DEMOGRAPHIC_CATEGORICAL", ["c", "d"], [1.0, 1.0], 2.0),
        ("t", "f", "DEMOGRAPHIC_CATEGORICAL", ["e"], [1.0], 3.0),
    ]
    prof = spark.createDataFrame(rows, "table_name string, field_name string, value_type string, value_string_array array<string>, weight_array array<double>, weight double")
    spine = spark.range(10_000).withColumnRenamed("id", "entity_id").select("entity_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(9).cast("long"))).alias("record_id"))
    out = G.generate_entity_mix(spine, G.mix_guide(prof), "t", "f", 11, out="v")
    counts = Counter(r["v"] for r in out.collect())
    for v, s in [("a", 1 / 15), ("b", 1 / 10), ("c", 1 / 6), ("d", 1 / 6), ("e", 1 / 2)]:
        assert abs(counts[v] / 100_000 - s) < 0.1 * s


def test_age_fixture(spark):
    dobs = ["2021-12-31", "2021-12-26", "2021-12-04", "2021-10-08", "2021-07-05", "2021-05-04", "2021-01-01", "2001-12-31", "1900-12-21", None]
    df = spark.createDataFrame([(d,) for d in dobs], "dob string").select(F.to_date("dob").alias("dob"))
    ref = F.lit(dt.date(2021, 12, 31))
    out = df.select(D.fractional_age(ref, F.col("dob")).alias("f"), D.age_code(ref, F.col("dob")).alias("c")).collect()
    assert [r["f"] for r in out] == [0.002, 0.010, 0.048, 0.167, 0.375, 0.625, 0.875, 7305 / 365, 120.0, None]
    assert [r["c"] for r in out] == [7001, 7002, 7003, 7004, 7005, 7006, 7007, 20, 120, None]


def test_month_of_birth_rejects_bad_text(spark):
    df = spark.createDataFrame([("031985",), ("131985",), ("03198",), (None,), ("ab1985",)], "m string")
    assert [r[0] for r in df.select(D.month_of_birth(F.col("m"))).collect()] == [dt.date(1985, 3, 1), None, None, None, None]


def test_order_columns_assigns_at_once(spark):
    d = [dt.date(2020, 1, i) for i in (3, 1, 2)]
    df = spark.createDataFrame([(1, d[0], d[1], d[2]), (2, None, d[0], None)], "k int, a date, b date, c date")
    out = rows_of(D.order_columns(df, ["a", "b", "c"]), "k", "a", "b", "c")
    assert out == [(1, d[1], d[2], d[0]), (2, d[0], None, None)]


def test_code_family_fixture(spark):
    df = spark.createDataFrame([("abcd", None, "bcde", "&", None)], "c1 string, c2 string, c3 string, c4 string, c5 string")
    cols = [F.col(c) for c in df.columns]
    r = df.select(D.concat_codes(cols).alias("j"), D.count_codes(cols).alias("n")).first()
    assert r["j"] == "abcd,,bcde,&" and r["n"] == 2
    empty = spark.createDataFrame([(None, None)], "c1 string, c2 string")
    r = empty.select(D.concat_codes([F.col("c1"), F.col("c2")]).alias("j"), D.count_codes([F.col("c1"), F.col("c2")]).alias("n")).first()
    assert r["j"] == "" and r["n"] is None


def test_check_digit_numbers(spark):
    df = spark.createDataFrame([("9434765919",), ("9434765918",), ("943476591",), ("94347659x9",)], "value string")
    assert [r[0] for r in V.scan_check_digits(df).collect()] == ["9434765919"]


def test_contact_patterns(spark):
    # Made-up contact details for the pattern test.
    values = ["a.b@example.com", "ab@examplecom", "07123456789", "+447123456789", "0712 345 678 9",
              "SW1A 1AA", "sw1a1aa", "GIR 0AA", "abcdef"]
    df = spark.createDataFrame([(v, "f", len(v)) for v in values], "value string, field_name string, value_length int")
    kinds = Counter((r["value"], r["kind"]) for r in V.scan_contact_details(df).collect())
    assert ("a.b@example.com", "email") in kinds and ("ab@examplecom", "email") not in kinds
    assert ("07123456789", "phone") in kinds and ("+447123456789", "phone") in kinds
    assert ("SW1A 1AA", "postcode") in kinds and ("sw1a1aa", "postcode") in kinds and ("GIR 0AA", "postcode") in kinds
    words = [r[0] for r in V.scan_word_values(spark.createDataFrame([("abcdef",), ("abcde",), ("abc def",)], "value string")).collect()]
    assert words == ["abcdef"]


def test_audit_counts_fixture(spark):
    df = spark.createDataFrame([("CATEGORICAL", 4.0), ("CATEGORICAL", 7.0), ("CATEGORICAL", 15.0), ("CATEGORICAL", None), ("RELATIONSHIP", 3.0)], "value_type string, weight double")
    assert sorted(r["weight"] for r in V.audit_counts(df, 5, 5).collect()) == [4.0, 7.0]


def test_guide_never_draws_zero_weight(spark):
    rows = [("t", "f", "a", 0.0), ("t", "f", "b", 1.0), ("t", "f", None, 1.0)]
    prof = spark.createDataFrame(rows, "table_name string, field_name string, value_string string, weight double")
    guide = build_guide(prof, ["table_name", "field_name"], ["value_string"])
    assert "a" not in {r["value_string"] for r in guide.df.collect()}


def plain_profile(spark, sizes: dict[str, int]):
    """Made-up text fields, each with so many values of rising weight."""
    rows = [("t", f, "CATEGORICAL", f"v{i}", 5.0 * (1 + i % 7)) for f, n in sizes.items() for i in range(n)]
    prof = spark.createDataFrame(rows, "table_name string, field_name string, value_type string, value_string string, weight double")
    for c, t in [("value_numeric", "double"), ("value_date", "date"), ("value_numeric_array", "array<double>")]:
        prof = prof.withColumn(c, F.lit(None).cast(t))
    return prof


def test_draws_are_the_same_in_memory_and_by_join(spark, monkeypatch):
    prof = plain_profile(spark, {"a": 50, "b": 2})
    spine = spark.range(4000).withColumnRenamed("id", "row_id")
    held = G.generate_fields(spine, prof, "t", ["row_id"], 9).collect()
    monkeypatch.setattr(G, "VALUES_IN_MEMORY", 10)
    assert sorted(G.generate_fields(spine, prof, "t", ["row_id"], 9).collect()) == sorted(held)
    monkeypatch.undo()
    grown = plain_profile(spark, {"a": 3000, "b": 2})
    assert sorted((r.row_id, r.b) for r in G.generate_fields(spine, grown, "t", ["row_id"], 9).collect()) == sorted((r.row_id, r.b) for r in held)


def test_a_large_distribution_does_not_enlarge_the_others(spark):
    guide = build_guide(plain_profile(spark, {"a": 5000, "b": 2}), ["field_name"], ["value_string"])
    assert guide.buckets == {("a",): 8192, ("b",): 2}
    assert guide.df.where("field_name = 'b'").count() <= 4


def child_counts(spark, counts):
    rows = [("t", "k", "RELATIONSHIP", n, w) for n, w in counts]
    return spark.createDataFrame(rows, "table_name string, field_name string, value_type string, value_numeric double, weight double")


def test_unknown_and_large_child_counts(spark):
    guide = G.relationship_guide(child_counts(spark, [(None, 50.0), (0.0, 10.0), (250.0, 40.0)]), "k")
    for cap, most in ((None, 250), (100, 100)):
        sizes = Counter(r["entity_id"] for r in G.generate_children(spark, 300, guide, "t", "k", 1, cap=cap).collect())
        assert set(sizes.values()) == {most} and 60 < len(sizes) < 180


def test_positions_with_repeated_keys(spark):
    from standin.operators.common import row_positions

    df = spark.range(0, 200_000, 1, 7).select((F.col("id") % 50).alias("key"), F.col("id").alias("other"))
    placed = row_positions(df, ["key"])
    assert placed.agg(F.count_distinct("_pos"), F.min("_pos"), F.max("_pos")).first()[:] == (200_000, 0, 199_999)
    assert placed.where("floor(_pos / 4000) != key").isEmpty()


def test_skipped_derivations_include_callables(spark):
    from standin.operators.reshape import derive_columns

    df = spark.range(2)
    out, skipped = derive_columns(df, [("a", lambda d: d["missing"] + 1), ("b", F.col("id") + 1)], skip_missing=True)
    assert skipped == ["a"] and out.columns == ["id", "b"]


def test_every_foreign_key_and_missing_entity_key(spark):
    df = spark.createDataFrame([(1, 1, 7, "x"), (2, 1, 7, "x"), (3, 2, 7, "x")], "line long, order_id long, part long, kind string")
    spec = P.TableSpec("t", "any", "line", "order_id", "order_id", other_foreign_keys=("part",))
    rel = P.profile_table(df, spec, {}, minimum=1, rounding=1).where("value_type = 'RELATIONSHIP'").collect()
    assert {(r["value_string"], r["value_numeric"], r["weight"]) for r in rel} == {("order_id", 2, 1), ("order_id", 1, 1), ("part", 3, 1)}
    with pytest.raises(ValueError, match="entity_key"):
        P.profile_fields(df, {"kind": "DEMOGRAPHIC_CATEGORICAL"}, "t")


def test_inpatient_recipe_orders_dates_before_age(spark):
    from standin.plans.recipes import APC_DIAG, APC_OPER, derive_apc

    d = dt.date
    row = {"elecdate": d(2021, 12, 31), "admidate": d(2021, 1, 1), "epistart": None, "epiend": d(2021, 6, 1), "disdate": d(2021, 6, 2), "mydob": "012001", "startage": 99}
    codes = {c: None for c in APC_DIAG + APC_OPER}
    codes.update({"diag_4_01": "K35X", "diag_4_03": "&", "opertn_4_01": "H011"})
    schema = ", ".join(
        [f"{c} date" for c in ["elecdate", "admidate", "epistart", "epiend", "disdate"]]
        + ["mydob string", "startage int"] + [f"{c} string" for c in codes]
    )
    df = spark.createDataFrame([tuple(list(row.values()) + list(codes.values()))], schema)
    out = derive_apc(df).first()
    assert (out["elecdate"], out["admidate"], out["epistart"], out["epiend"], out["disdate"]) == (
        d(2021, 1, 1), d(2021, 6, 1), d(2021, 6, 2), d(2021, 12, 31), None
    )
    days = (d(2021, 6, 1) - d(2001, 1, 1)).days
    assert out["startage"] == round(days / 365) and abs(out["startage_calc"] - days / 365) < 1e-12
    assert out["diag_3_01"] == "K35" and out["diag_4_concat"] == "K35X,,&" and out["diag_count"] == 1
    assert out["opertn_3_concat"] == "H01" and out["opertn_count"] == 1
