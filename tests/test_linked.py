"""Tables that share their patients, and the drift report of per-patient fields."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from standin.plans.entity_fidelity import entity_roundtrip_fidelity
from standin.plans.linked import profile_overlap, store_overlap
from standin.plans.pipeline_jobs import inpatient_entity_fidelity, linked_episode_tables
from standin.schema import PROFILE_SCHEMA
from standin.sources.storage import fresh_dir

OVERLAP_SQL = """
WITH seen AS (
  SELECT patient_id, 'ae' AS t FROM emergency_attendances UNION SELECT patient_id, 'apc' FROM inpatient_episodes
  UNION SELECT patient_id, 'op' FROM outpatient_appointments
), sets AS (SELECT patient_id, list_sort(list(t)) AS tables FROM seen WHERE patient_id IS NOT NULL GROUP BY 1)
SELECT tables, floor(count(*) / 5.0 + 0.5) * 5 AS weight FROM sets GROUP BY 1 HAVING count(*) >= 5
"""


def test_overlap_counts_each_set_of_tables(spark, root, duck):
    sources = {"apc": "inpatient_episodes", "op": "outpatient_appointments", "ae": "emergency_attendances"}
    frames = {n: spark.read.parquet(f"{root}/{t}.parquet") for n, t in sources.items()}
    found = store_overlap(spark, frames, "patient_id", fresh_dir(spark, "overlap-test")).collect()
    assert {(tuple(r["value_string_array"]), r["weight"]) for r in found} == {(tuple(t), w) for t, w in duck.sql(OVERLAP_SQL).fetchall()}


def test_overlap_leaves_out_missing_keys_and_small_sets(spark):
    one = spark.range(12).select(F.when(F.col("id") < 11, F.col("id").cast("string")).alias("k"))
    two = spark.range(9, 30).select(F.col("id").cast("string").alias("k"))
    rows = profile_overlap({"one": one, "two": two}, "k").collect()
    # 0 to 8 are in one alone, 9 and 10 in both, 11 to 29 in two alone.
    assert {(tuple(r["value_string_array"]), r["weight"]) for r in rows} == {(("one",), 10.0), (("two",), 20.0)}


def test_linked_tables_share_patients(spark, root, duck):
    rows = linked_episode_tables(spark, root).collect()
    assert len(rows) == len({r["patient_id"] for r in rows}) == 10_000
    columns = {"ae": "n_emergency", "apc": "n_inpatient", "op": "n_outpatient"}
    weights = {tuple(t): w for t, w in duck.sql(OVERLAP_SQL).fetchall()}
    drawn = [tuple(t for t, c in columns.items() if r[c]) for r in rows]
    assert set(drawn) <= set(weights)
    for tables, weight in weights.items():
        s = weight / sum(weights.values())
        assert abs(drawn.count(tables) / len(rows) - s) <= 5 * math.sqrt(s * (1 - s) / len(rows))
    for family, column in columns.items():
        counts = duck.sql(f"""SELECT value_numeric, sum(weight) FROM field_profiles WHERE table_name = '{family}_2122'
                              AND value_type = 'RELATIONSHIP' AND value_numeric >= 1 AND weight > 0 GROUP BY 1""").fetchall()
        own = [r[column] for r in rows if r[column]]
        assert set(own) <= {n for n, _ in counts}
        for n, weight in counts:
            s = weight / sum(w for _, w in counts)
            assert abs(own.count(n) / len(own) - s) <= 5 * math.sqrt(s * (1 - s) / len(own))
    for field in ("sex", "ethnos"):
        mixes = duck.sql(f"""SELECT value_string_array FROM field_profiles WHERE table_name = 'apc_2122' AND field_name = '{field}'
                             AND value_type = 'DEMOGRAPHIC_CATEGORICAL' AND weight > 0""").fetchall()
        for found in {tuple(r[field]) for r in rows}:
            assert list(found) == sorted(set(found), key=lambda v: (v is not None, v or ""))
            assert any(set(found) <= set(m) for m, in mixes)


def test_generated_patients_keep_their_profile(spark, root):
    rows = inpatient_entity_fidelity(spark, root).collect()
    assert {r["field_name"] for r in rows} == {"sex", "ethnos", "mydob"}
    checked = 0
    for r in rows:
        s, v = r["source_entity_share"], r["source_value_share"]
        if s >= 0.005:
            checked += 1
            assert abs(r["generated_entity_share"] - s) <= 0.001 + 5 * math.sqrt(s * (1 - s) / 10_000), r
            n = r["generated_entity_share"] * 10_000
            assert abs(r["generated_value_share"] - v) <= 0.01 + 3 * math.sqrt(v * (1 - v) / n), r
    assert checked > 10
    for field in ("sex", "ethnos", "mydob"):
        shares = {(tuple(r["mix"] or ()), r["value"] if r["mix"] is None else None): r["source_entity_share"] for r in rows if r["field_name"] == field}
        assert math.isclose(sum(shares.values()), 1.0, abs_tol=1e-9)


def test_fidelity_merges_repeated_mixes_and_drops_unused_values(spark):
    def row(values, shares, weight):
        return ("t", "f", "DEMOGRAPHIC_CATEGORICAL", None, None, None, values, None, weight, shares)

    profile = spark.createDataFrame(
        [row(["b", None], [0.5, 0.5], 30.0), row([None, "b"], [0.5, 0.5], 30.0), row(["a", "c"], [1.0, 0.0], 40.0), row(["z"], [1.0], None), row(["d", "e"], [0.0, 0.0], 100.0)],
        PROFILE_SCHEMA,
    )
    rows = entity_roundtrip_fidelity(spark, profile, "t", ["f"], 2000, 50, 3).collect()
    found = {(tuple(r["mix"]), r["value"]): (r["source_entity_share"], r["source_value_share"]) for r in rows}
    assert found == {
        ((None, "b"), None): (0.3, 0.5), ((None, "b"), "b"): (0.3, 0.5), (("a",), "a"): (0.2, 1.0),
        (("d", "e"), "d"): (0.5, 0.5), (("d", "e"), "e"): (0.5, 0.5),
    }
    assert all(abs(r["generated_entity_share"] - r["source_entity_share"]) < 0.06 for r in rows)
