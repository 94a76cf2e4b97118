"""The end-to-end jobs over a folder of tables, each taking (spark, root).

Outputs are written under a new folder in the session's shared checkpoint
folder and read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.plans import pipelines as P
from standin.plans.entity_fidelity import entity_roundtrip_fidelity
from standin.plans.linked import generate_linked, store_overlap, summarise_entities
from standin.plans.presets import ENTITY_KEY, SOURCE_TABLES, table_spec
from standin.plans.recipes import apply_derivations
from standin.sources.storage import fresh_dir
from standin.sources.store import Release
from standin.sources.tables import read_profile_store, read_table

SEED = 20240401
ENTITIES_PER_TABLE = 2000
LINKED_PATIENTS = 10_000

# Episode tables that share patients: the source whose patients count, and the profile to generate from.
LINKED_TABLES = {
    "inpatient": ("inpatient_episodes", "apc_2122"),
    "outpatient": ("outpatient_appointments", "op_2122"),
    "emergency": ("emergency_attendances", "ae_2122"),
}

# Sign-off used by the scheduled cycle run; the names are role placeholders at
# a reserved domain, not people.
CYCLE_RELEASE = Release(
    released_at=dt.datetime(2024, 6, 3, 9, 30, 0),
    reviewer_name="Profile Reviewer",
    reviewer_email="reviewer@example.invalid",
    reviewed_on=dt.date(2024, 6, 1),
    approver_name="Release Approver",
    approver_email="approver@example.invalid",
    approved_on=dt.date(2024, 6, 2),
)


def episode_profile_store(spark: SparkSession, root: str) -> DataFrame:
    """Profile the three episode tables into a new store and read it back."""
    store = fresh_dir(spark, "profile-store")
    P.profile_dataset(spark, root, store, read_table(spark, root, "table_specs"), read_table(spark, root, "kind_overrides")).collect()
    return read_profile_store(spark, store).where(F.col("table_name").isin(list(SOURCE_TABLES)))


def generated_episode_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate every profiled table of the stored profile with 2,000 entities each; one status row per table."""
    profile = read_table(spark, root, "field_profiles")
    specs = P.specs_from_table(read_table(spark, root, "table_specs"))
    target = fresh_dir(spark, "generated")
    return P.generate_dataset(
        spark, profile, specs, read_table(spark, root, "id_patterns"), ENTITIES_PER_TABLE, SEED, target, "{table_name}"
    )


def generated_inpatient_table(spark: SparkSession, root: str) -> DataFrame:
    """One generated inpatient table of as many patients as the real one has, in its family's published schema."""
    patients = read_table(spark, root, "inpatient_episodes").agg(F.countDistinct("patient_id")).first()[0]
    profile = read_table(spark, root, "field_profiles").where(F.col("table_name") == "apc_2122")
    spec = next(s for s in P.specs_from_table(read_table(spark, root, "table_specs")) if s.table_name == "apc_2122")
    patterns = P.family_patterns(read_table(spark, root, "id_patterns"), spec.family)
    return P.generate_table(spark, profile, spec, patterns, patients, SEED)


def inpatient_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every inpatient episode with its ordered dates, ages, short and joined codes and code counts."""
    return apply_derivations(read_table(spark, root, "inpatient_episodes"), "apc")


def inpatient_roundtrip_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """Share drift between a stored inpatient profile and a profile of 100,000 rows generated from it."""
    return P.roundtrip_fidelity(spark, read_table(spark, root, "field_profiles"), "apc_2021", 100_000, SEED)


def inpatient_entity_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the per-patient inpatient fields between a stored profile and 10,000 patients generated from it, 100 records each."""
    profile = read_table(spark, root, "field_profiles")
    return entity_roundtrip_fidelity(spark, profile, "apc_2122", ["sex", "ethnos", "mydob"], 10_000, 100, SEED)


def linked_episode_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate inpatient, outpatient and emergency tables that share 10,000 patients; one row per patient sums them up.

    The sources are read once, for the profile of how their patients overlap, which is stored first.
    """
    sources = {name: read_table(spark, root, source) for name, (source, _) in LINKED_TABLES.items()}
    overlap = store_overlap(spark, sources, ENTITY_KEY, fresh_dir(spark, "overlap-profile"))
    table_specs, id_patterns = read_table(spark, root, "table_specs"), read_table(spark, root, "id_patterns")
    specs = {name: table_spec(table_specs, profiled) for name, (_, profiled) in LINKED_TABLES.items()}
    patterns = {s.family: P.family_patterns(id_patterns, s.family) for s in specs.values()}
    written = generate_linked(
        spark, overlap, read_table(spark, root, "field_profiles"), specs, patterns, ["sex", "ethnos"], specs["inpatient"].table_name,
        LINKED_PATIENTS, fresh_dir(spark, "linked"), SEED,
    )
    return summarise_entities({name: written[name] for name in LINKED_TABLES}, ENTITY_KEY, ["sex", "ethnos"])


def episode_release_cycle(spark: SparkSession, root: str) -> DataFrame:
    """The whole cycle over the episode tables, in a new work folder."""
    return P.release_cycle(spark, root, root, fresh_dir(spark, "cycle"), CYCLE_RELEASE, ENTITIES_PER_TABLE, SEED)


def categorical_cdf_bins(spark: SparkSession, root: str) -> DataFrame:
    """Running weight, total and unit-interval bin of every categorical value of the stored profile."""
    from standin.operators.sampling import cdf_bins

    rows = read_table(spark, root, "field_profiles").where(F.col("value_type") == "CATEGORICAL")
    out = cdf_bins(rows, ["table_name", "field_name"], ["value_string"])
    return out.select("table_name", "field_name", "value_string", "weight", "cum_weight", "total", "lower", "upper")


def inpatient_children_spine(spark: SparkSession, root: str) -> DataFrame:
    """Entity-record spine for 10,000 patients drawn from a stored inpatient episode-count profile."""
    from standin.operators.generate import generate_children, relationship_guide

    profile = read_table(spark, root, "field_profiles").where(F.col("table_name") == "apc_2122")
    guide = relationship_guide(profile, "epikey")
    return generate_children(spark, 10_000, guide, "apc_2122", "epikey", SEED, cap=100)


CATEGORICAL_CDF_BINS_SQL = """
WITH merged AS (
  SELECT table_name, field_name, value_string, SUM(weight) AS weight FROM field_profiles
  WHERE value_type = 'CATEGORICAL' AND weight IS NOT NULL GROUP BY ALL
), run AS (
  SELECT *, SUM(weight) OVER (PARTITION BY table_name, field_name ORDER BY weight, value_string NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_weight,
         SUM(weight) OVER (PARTITION BY table_name, field_name) AS total
  FROM merged
)
SELECT table_name, field_name, value_string, weight, cum_weight, total,
       CASE WHEN total <> 0 THEN (cum_weight - weight) / total END AS lower,
       CASE WHEN total <> 0 THEN cum_weight / total END AS upper
FROM run
"""
