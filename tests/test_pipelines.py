from pyspark.sql import functions as F

from standin.plans import pipeline_jobs as J
from standin.plans.presets import SOURCE_TABLES


def test_profile_store_excludes_fields(spark, root):
    out = J.episode_profile_store(spark, root)
    specs = spark.read.parquet(f"{root}/table_specs.parquet").collect()
    excluded = {f for r in specs for f in r["excluded_fields"]}
    names = {r["field_name"] for r in out.where(F.col("value_type") != "RELATIONSHIP").select("field_name").distinct().collect()}
    assert not names & excluded
    kinds = {r["value_type"] for r in out.select("value_type").distinct().collect()}
    assert {"CATEGORICAL", "DISCRETE", "DATE", "CONTINUOUS", "RELATIONSHIP", "DEMOGRAPHIC_CATEGORICAL", "DEMOGRAPHIC_DATE"} <= kinds
    assert {r["table_name"] for r in out.select("table_name").distinct().collect()} == set(SOURCE_TABLES)
    rel = out.where(F.col("value_type") == "RELATIONSHIP").select("table_name", "field_name", "value_string").distinct().collect()
    assert {(r["table_name"], r["field_name"], r["value_string"]) for r in rel} == {
        ("inpatient_episodes", "epikey", "patient_id"),
        ("outpatient_appointments", "attendkey", "patient_id"),
        ("emergency_attendances", "aekey", "patient_id"),
    }
    bad = out.where((F.col("value_type") != "RELATIONSHIP") & F.col("weight").isNotNull() & ((F.col("weight") < 5) | (F.col("weight") % 5 != 0)))
    assert bad.isEmpty()


def test_generated_tables_laws(spark, root):
    rows = {r["table_name"]: r for r in J.generated_episode_tables(spark, root).collect()}
    prof = spark.read.parquet(f"{root}/field_profiles.parquet")
    specs = spark.read.parquet(f"{root}/table_specs.parquet").collect()
    assert set(rows) == {r["table_name"] for r in specs}
    for spec in specs:
        r = rows[spec["table_name"]]
        assert r["n_entities"] <= 2000
        rel = prof.where(
            (F.col("table_name") == spec["table_name"]) & (F.col("value_type") == "RELATIONSHIP")
            & (F.col("field_name") == spec["primary_key"]) & (F.col("weight") > 0)
        ).groupBy("value_numeric").agg(F.sum("weight").alias("w")).collect()
        total = sum(x["w"] for x in rel)
        mean = sum((x["value_numeric"] or 0) * x["w"] for x in rel) / total
        assert abs(r["n_rows"] / 2000 - mean) <= 0.1 * mean


def test_roundtrip_fidelity(spark, root):
    out = J.inpatient_roundtrip_fidelity(spark, root).collect()
    assert out
    for r in out:
        assert not (r["source_share"] == 0 and r["generated_share"] > 0), r
        if r["source_share"] >= 0.05:
            assert abs(r["generated_share"] - r["source_share"]) <= 0.1 * r["source_share"], r


def test_release_cycle_runs_every_stage(spark, root):
    out = J.episode_release_cycle(spark, root).collect()
    stages = {(r["table_name"], r["stage"]): r["status"] for r in out}
    for t in SOURCE_TABLES:
        for s in ["profile", "review", "release", "generate", "check"]:
            assert stages.get((t, s)) == "ok", (t, s, stages.get((t, s)))


def test_release_cycle_rerun_resumes_without_new_log_rows(spark, root):
    from standin.plans import pipelines as P
    from standin.sources.storage import fresh_dir

    work = fresh_dir(spark, "cycle-rerun")
    first = P.release_cycle(spark, root, root, work, J.CYCLE_RELEASE, 200, 3).collect()
    log_rows = spark.read.parquet(f"{work}/release_log").count()
    second = P.release_cycle(spark, root, root, work, J.CYCLE_RELEASE, 200, 3).collect()
    assert spark.read.parquet(f"{work}/release_log").count() == log_rows
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    given = spark.read.parquet(f"{root}/release_log.parquet").count()
    assert log_rows == given + len(SOURCE_TABLES)


def test_tables_of_one_seed_share_patients_but_not_records(spark, root):
    from standin.plans import pipelines as P

    profile = spark.read.parquet(f"{root}/field_profiles.parquet")
    specs = {s.table_name: s for s in P.specs_from_table(spark.read.parquet(f"{root}/table_specs.parquet"))}
    patterns = P.family_patterns(spark.read.parquet(f"{root}/id_patterns.parquet"), "apc")
    slices = profile.where(F.col("table_name").isin("apc_2021", "apc_2122"))
    guides = P.build_guides(slices)
    a, b = (P.generate_table(spark, slices, specs[t], patterns, 50, 7, guides).select("patient_id", "epikey").collect() for t in ("apc_2021", "apc_2122"))
    assert len({r["epikey"] for r in a} & {r["epikey"] for r in b}) <= 1
    assert len({r["patient_id"] for r in a} & {r["patient_id"] for r in b}) >= 10


def test_failed_stage_is_tried_again(spark, root, monkeypatch):
    from standin.plans import pipelines as P
    from standin.sources.storage import fresh_dir

    work = fresh_dir(spark, "cycle-retry")
    args = (spark, root, root, work, J.CYCLE_RELEASE, 200, 3)

    def broken(*_, **__):
        raise OSError("disk is full")

    # The release is logged, and the run stops before that is recorded.
    monkeypatch.setattr(P, "read_profile_store", broken)
    first = {(r["stage"], r["status"]) for r in P.release_cycle(*args).collect()}
    assert first == {("profile", "ok"), ("review", "failed")}
    assert "disk is full" in spark.read.parquet(f"{work}/cycle_state").where("status = 'failed'").first()["message"]
    monkeypatch.undo()
    monkeypatch.setattr(P, "generate_dataset", broken)
    assert ("generate", "failed") in {(r["stage"], r["status"]) for r in P.release_cycle(*args).collect()}
    monkeypatch.undo()
    assert {r["status"] for r in P.release_cycle(*args).collect()} == {"ok"}
    given = spark.read.parquet(f"{root}/release_log.parquet").count()
    assert spark.read.parquet(f"{work}/release_log").count() == given + len(SOURCE_TABLES)


def test_release_is_refused_on_findings_logged_once_and_clears_empty_tables(spark, root):
    import pytest

    from standin.operators.review import ReleaseBlocked
    from standin.schema import PROFILE_COLUMNS
    from standin.sources.storage import fresh_dir
    from standin.sources.store import release_profile, write_profile_slices
    from standin.sources.tables import read_profile_store

    work = fresh_dir(spark, "release")
    profile = spark.read.parquet(f"{root}/field_profiles.parquet").select(*PROFILE_COLUMNS)
    write_profile_slices(profile.where("table_name in ('ae_2122', 'op_2122')"), f"{work}/released")
    spark.read.parquet(f"{root}/release_log.parquet").write.parquet(f"{work}/log")
    before = spark.read.parquet(f"{work}/log").count()
    findings = spark.createDataFrame([("ae_2122",)], "table_name string")
    target = (f"{work}/released", f"{work}/log", ["ae_2122"], J.CYCLE_RELEASE)
    with pytest.raises(ReleaseBlocked):
        release_profile(spark, profile, *target, findings)
    emptied = profile.where("table_name = 'op_2122'")
    for _ in range(2):
        assert release_profile(spark, emptied, *target, findings.limit(0)).count() == 0
    assert spark.read.parquet(f"{work}/log").count() == before + 1
    assert read_profile_store(spark, f"{work}/released").count() == emptied.count()


def test_generated_table_has_as_many_patients_as_the_real_one(spark, root):
    count = F.countDistinct("patient_id")
    real = spark.read.parquet(f"{root}/inpatient_episodes.parquet").agg(count).first()[0]
    assert J.generated_inpatient_table(spark, root).agg(count).first()[0] == real != 2000


def test_round_trip_leaves_out_fields_without_weights(spark):
    from standin.plans.pipelines import roundtrip_fidelity
    from standin.schema import PROFILE_SCHEMA

    rows = [("t", f, "CATEGORICAL", v, None, None, None, None, w, None) for f, v, w in [("a", "x", 5.0), ("b", "y", 0.0), ("b", "z", None)]]
    found = roundtrip_fidelity(spark, spark.createDataFrame(rows, PROFILE_SCHEMA), "t", 100, 1).collect()
    assert [tuple(r) for r in found] == [("a", "x", 1.0, 1.0)]
