"""Stand-in episode tables that share their patients.

Tables generated one by one each have patients of their own. Here the patients come
first: which tables each occurs in follows from a profile of that overlap, and a patient
has one identifier, one sex mix and one ethnicity mix wherever it appears, so the tables
join as the real ones do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standin.functions.draws import uniform
from standin.functions.keys import unique_key
from standin.operators import generate as G
from standin.operators.profile import TableSpec, safe_counts
from standin.operators.sampling import build_guide, lookup
from standin.plans.pipelines import build_guides, fill_records
from standin.plans.related import unfold
from standin.schema import DEMOGRAPHIC_CATEGORICAL, RELATIONSHIP, to_profile
from standin.sources.store import write_profile_slices
from standin.sources.tables import read_profile_store, table_path, write_table

#: Name under which the overlap is kept in a profile store.
OVERLAP = "table_overlap"


def profile_overlap(tables: Mapping[str, DataFrame], entity_key: str, minimum: int = 5, rounding: int = 5) -> DataFrame:
    """How many entities occur in exactly each set of ``tables``, small counts left out and the rest rounded.

    Returns profile rows whose ``value_string_array`` is the sorted set of table names. No key value is
    output; rows without a key don't count.
    """
    names = sorted(tables)
    seen = None
    for name in names:
        own = tables[name].where(F.col(entity_key).isNotNull()).select(F.col(entity_key).alias("_entity"), F.lit(name).alias("_in"))
        seen = own if seen is None else seen.union(own)
    # One flag per table is combined within tasks first, so an entity with many records costs no more than others.
    flags = seen.groupBy("_entity").agg(*[F.max(F.when(F.col("_in") == n, n)).alias(f"_t{i}") for i, n in enumerate(names)])
    sets = flags.select(F.array_compact(F.array(*[f"_t{i}" for i in range(len(names))])).alias("value_string_array"))
    counted = safe_counts(sets, ["value_string_array"], minimum, rounding)
    return to_profile(counted, table_name=OVERLAP, field_name=entity_key, value_type=DEMOGRAPHIC_CATEGORICAL)


def store_overlap(spark: SparkSession, tables: Mapping[str, DataFrame], entity_key: str, store_path: str) -> DataFrame:
    """Profile the overlap into a store and return it as read back, free of the source rows."""
    write_profile_slices(profile_overlap(tables, entity_key), store_path, [OVERLAP])
    return read_profile_store(spark, store_path).where(F.col("table_name") == OVERLAP)


def generate_linked(
    spark: SparkSession,
    overlap: DataFrame,
    profile: DataFrame,
    specs: Mapping[str, TableSpec],
    patterns: Mapping[str, Sequence[tuple[str, str, bool]]],
    shared_mixes: Sequence[str],
    mixes_from: str,
    n_entities: int,
    target: str,
    seed: int,
) -> dict[str, DataFrame]:
    """Generate and write one table for each of ``specs`` (by the names that the overlap uses) from profiles alone.

    Each entity draws the set of tables that it occurs in and, for each, a number of records of at least
    one, with no upper limit. ``shared_mixes`` are per-entity fields drawn once from the profile of table
    ``mixes_from`` and used in every table. All else comes from each table's own profile. The entity's key follows its
    pattern and is never given twice. Every value depends on the seed and its place alone.
    """
    own = [s.table_name for s in specs.values()]
    profile = profile.where(F.col("table_name").isin([*own, mixes_from]))
    guides = build_guides(profile)
    sets = build_guide(overlap, ["table_name"], ["value_string_array"])
    some = profile.where((F.col("value_type") == RELATIONSHIP) & (F.col("value_numeric") >= 1))
    counts = build_guide(some, ["table_name", "field_name"], ["value_numeric"])
    parts = max(spark.sparkContext.defaultParallelism, -(-n_entities // G.ENTITIES_PER_PARTITION))
    entities = spark.range(0, n_entities, 1, parts).withColumnRenamed("id", "entity_id")
    entities = lookup(entities, sets, {"table_name": OVERLAP}, uniform(seed, "overlap", ["entity_id"]), {"value_string_array": "_tables"})
    written = {}
    for place, (name, spec) in enumerate(sorted(specs.items())):
        shape = {field: pattern for field, pattern, _ in patterns[spec.family]}[spec.entity_key]
        wanted = {"table_name": spec.table_name, "field_name": spec.primary_key}
        u = uniform(seed, f"linked-records:{spec.table_name}", ["entity_id"])
        drawn = lookup(entities.where(F.array_contains("_tables", name)), counts, wanted, u, {"value_numeric": "_n"})
        spine = unfold(drawn, "_n", ["entity_id"], "record_id")
        # Records are numbered across tables here, so that each takes a value of its own from the shared mix.
        spine = spine.withColumn("_record", F.col("record_id") * len(specs) + place)
        for field in shared_mixes:
            spine = G.generate_entity_mix(spine, guides.mixes, mixes_from, field, seed, record_col="_record")
        spine = spine.drop("_record").withColumn(spec.entity_key, unique_key(shape, ["entity_id"], seed, "linked-entity"))
        rows = fill_records(spark, spine, profile, spec, patterns[spec.family], seed, guides)
        written[name] = write_table(rows, table_path(target, spec.table_name))
    return written


def summarise_entities(tables: Mapping[str, DataFrame], entity_key: str, fields: Sequence[str]) -> DataFrame:
    """One row per entity: its records in each table (``n_<name>``) and the distinct values of ``fields`` over all of them.

    Values ascend with NULL first.
    """
    rows = None
    for name, df in tables.items():
        own = df.select(entity_key, *fields, F.lit(name).alias("_in"))
        rows = own if rows is None else rows.unionByName(own)

    def values(field: str):
        found = F.sort_array(F.collect_set(F.struct(F.col(field).isNotNull().alias("known"), F.col(field).alias("value"))))
        return F.transform(found, lambda x: x["value"]).alias(field)

    return rows.groupBy(entity_key).agg(*[F.count_if(F.col("_in") == n).alias(f"n_{n}") for n in tables], *[values(f) for f in fields])
