"""Schema migrations that are stopped part-way end well when started again."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from standin.sources import store
from standin.sources.storage import fresh_dir, list_children

TARGET = T.StructType([T.StructField("b", T.LongType()), T.StructField("a", T.StringType())])


class Stopped(Exception):
    pass


@pytest.fixture
def table(spark):
    path = f"{fresh_dir(spark, 'migration-test')}/profile"
    spark.range(50).selectExpr("CAST(id AS STRING) AS b", "'x' AS a", "1 AS extra").write.parquet(path)
    return path


def migrated(spark, path):
    df = spark.read.parquet(path)
    return df.schema == TARGET and sorted(df.toPandas()["b"]) == list(range(50))


def test_a_migration_leaves_no_backup_and_runs_once(spark, table):
    assert store.migrate_table(spark, table, TARGET)
    assert migrated(spark, table)
    assert list_children(spark, table.rpartition("/")[0]) == ["profile"]
    assert not store.migrate_table(spark, table, TARGET)


@pytest.mark.parametrize("step", ["rewriting", "rewritten"])
def test_a_run_stopped_before_a_recorded_step_can_be_repeated(spark, table, step, monkeypatch):
    mark = store.mark

    def stop(spark, folder, name):
        if name == step:
            raise Stopped
        mark(spark, folder, name)

    monkeypatch.setattr(store, "mark", stop)
    with pytest.raises(Stopped):
        store.migrate_table(spark, table, TARGET)
    monkeypatch.setattr(store, "mark", mark)
    store.migrate_table(spark, table, TARGET)
    assert migrated(spark, table)
    assert not store.migrate_table(spark, table, TARGET)


def test_a_half_written_table_is_written_anew(spark, table, monkeypatch):
    def half(df, schema):
        # Overwrites the table with a part of its rows, as a run stopped while writing may leave it.
        conform(df, schema).limit(7).write.mode("overwrite").parquet(table)
        raise Stopped

    conform = store.conform_schema
    monkeypatch.setattr(store, "conform_schema", half)
    with pytest.raises(Stopped):
        store.migrate_table(spark, table, TARGET)
    monkeypatch.setattr(store, "conform_schema", conform)
    assert spark.read.parquet(table).count() == 7
    assert store.migrate_table(spark, table, TARGET)
    assert migrated(spark, table)


def test_a_legacy_profile_is_finished_from_its_backup(spark, root, monkeypatch):
    folder = fresh_dir(spark, "legacy-test")
    path, backup = f"{folder}/profile", f"{folder}/saved"
    legacy = spark.read.parquet(f"{root}/legacy_profiles.parquet")
    legacy.write.parquet(path)
    flatten = store.flatten_legacy_profile

    def half(df):
        flatten(df).limit(3).write.mode("overwrite").parquet(path)
        raise Stopped

    monkeypatch.setattr(store, "flatten_legacy_profile", half)
    with pytest.raises(Stopped):
        store.migrate_legacy_profile(spark, path, backup)
    monkeypatch.setattr(store, "flatten_legacy_profile", flatten)
    assert store.migrate_legacy_profile(spark, path, backup)
    assert spark.read.parquet(path).count() == flatten(legacy).count()
    assert not store.migrate_legacy_profile(spark, path, backup)
