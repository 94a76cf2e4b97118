"""How well generated per-entity fields keep what their profile says.

Entities are generated from a stored profile and profiled again. The report sets both
sides next to each other: how common each mix of values is, each value's share within
its mix, and how steadily entities keep their most common value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standin.operators import generate as G
from standin.operators.profile import entity_value_counts, profile_entity_mode
from standin.schema import DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE

_KEY = ["field_name", "mix", "value"]


def _per_mix(mixes: DataFrame) -> DataFrame:
    """Share of entities with each mix, and each value's mean share of their records.

    Takes ``field_name``, ``weight`` (entities) and ``parts``, an array of (known, value, share). A mix is the
    sorted set of values with a positive share, or all of them if every share is 0, each then counting the same.
    """
    some = F.exists("parts", lambda p: p["share"] > 0)
    level = F.when(some, F.filter("parts", lambda p: p["share"] > 0)).otherwise(
        F.transform("parts", lambda p: F.struct(p["known"].alias("known"), p["value"].alias("value"), F.lit(1.0).alias("share")))
    )
    mixes = mixes.withColumn("parts", level).withColumn("_sum", F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["share"]))
    known = F.array_sort(F.array_distinct(F.transform("parts", lambda p: F.struct(p["known"].alias("known"), p["value"].alias("value")))))
    mixes = mixes.withColumn("mix", F.transform(known, lambda p: p["value"]))
    entities = mixes.groupBy("field_name", "mix").agg(F.sum("weight").alias("_entities"))
    entities = entities.withColumn("entity_share", F.col("_entities") / F.sum("_entities").over(Window.partitionBy("field_name")))
    values = mixes.select("field_name", "mix", "weight", "_sum", F.inline("parts"))
    values = values.groupBy(*_KEY).agg(F.sum(F.col("weight") * F.col("share") / F.col("_sum")).alias("_records"))
    both = values.join(entities, ["field_name", "mix"])
    return both.select(*_KEY, "entity_share", (F.col("_records") / F.col("_entities")).alias("value_share"))


def _per_mode(modes: DataFrame) -> DataFrame:
    """Share of entities with each most common value, and that value's mean share of their records."""
    merged = modes.groupBy("field_name", F.col("value_string").alias("value")).agg(
        F.sum("weight").alias("_entities"), (F.sum(F.col("weight") * F.col("value_numeric")) / F.sum("weight")).alias("value_share")
    )
    share = F.col("_entities") / F.sum("_entities").over(Window.partitionBy("field_name"))
    return merged.select("field_name", F.lit(None).cast("array<string>").alias("mix"), "value", share.alias("entity_share"), "value_share")


def entity_roundtrip_fidelity(
    spark: SparkSession, profile: DataFrame, table_name: str, fields: Sequence[str], n_entities: int, n_records: int, seed: int
) -> DataFrame:
    """Generate ``n_entities`` with ``n_records`` each from the per-entity profile rows of ``fields`` and compare both sides.

    One row per field, mix and value found on either side; what a side lacks is 0 there. For fields profiled by
    their most common value, ``mix`` is NULL and the value's share is its incidence. Profile rows without a weight, a mix
    or shares are left out on both sides, and repeated rows add up.
    """
    own = profile.where((F.col("table_name") == table_name) & F.col("field_name").isin(list(fields)) & (F.col("weight") > 0))
    complete = F.col("value_string_array").isNotNull() & F.col("weight_array").isNotNull() & (F.size("value_string_array") > 0)
    mixes = own.where((F.col("value_type") == DEMOGRAPHIC_CATEGORICAL) & complete)
    modes = own.where((F.col("value_type") == DEMOGRAPHIC_DATE) & F.col("value_numeric").isNotNull())
    by_mix = [f for f, _ in G.profile_fields_by_kind(mixes, table_name, [DEMOGRAPHIC_CATEGORICAL])]
    by_mode = [f for f, _ in G.profile_fields_by_kind(modes, table_name, [DEMOGRAPHIC_DATE])]

    parts = max(spark.sparkContext.defaultParallelism, -(-n_entities // G.ENTITIES_PER_PARTITION))
    records = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_records - 1).cast("long"))).alias("record_id")
    made = spark.range(0, n_entities, 1, parts).select(F.col("id").alias("entity_id"), records)
    mix_guide, mode_guide = G.mix_guide(mixes), G.mode_guide(modes)
    for field in by_mix:
        made = G.generate_entity_mix(made, mix_guide, table_name, field, seed)
    for field in by_mode:
        made = G.generate_entity_mode(made, mode_guide, table_name, field, seed)

    def part(value: Column, share: Column) -> Column:
        return F.struct(value.isNotNull().alias("known"), value.alias("value"), share.cast("double").alias("share"))

    zipped = F.transform(F.arrays_zip("value_string_array", "weight_array"), lambda x: part(x["value_string_array"], F.coalesce(x["weight_array"], F.lit(0.0))))
    sides = {"source": [_per_mix(mixes.select("field_name", "weight", zipped.alias("parts"))), _per_mode(modes)], "generated": []}
    if by_mix:
        # Shares are exact here: stored profiles round them to a tenth, which would hide rare values.
        seen = entity_value_counts(made, "entity_id", by_mix, DEMOGRAPHIC_CATEGORICAL).groupBy("_entity", "field_name")
        seen = seen.agg(F.collect_list(part(F.col("value"), F.col("_c"))).alias("parts"))
        sides["generated"].append(_per_mix(seen.select("field_name", F.lit(1.0).alias("weight"), "parts")))
    if by_mode:
        sides["generated"].append(_per_mode(profile_entity_mode(made, "entity_id", by_mode, table_name, minimum=1, rounding=1)))

    rows = None
    for side, found in sides.items():
        for df in found:
            figures = [(F.col(c) if s == side else F.lit(0.0)).alias(f"{s}_{c}") for c in ("entity_share", "value_share") for s in sides]
            df = df.select(*_KEY, *figures)
            rows = df if rows is None else rows.unionByName(df)
    columns = [f"{s}_{c}" for c in ("entity_share", "value_share") for s in sides]
    return rows.groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in columns])
