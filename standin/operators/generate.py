"""Generation from a profile alone: spines, per-field draws, per-entity draws, identifiers.

Generation never reads a source table. A spine of entity and record indexes
comes from ``spark.range`` and an explode of drawn child counts; every value
is a keyed draw joined from a small, broadcast guide table, so the spine is
never shuffled and the output does not depend on partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.functions.draws import uniform
from standin.functions.patterns import fill_pattern
from standin.operators.common import broadcast_if_small
from standin.operators.sampling import Guide, build_guide, distribution_bins, lookup
from standin.schema import (
    CATEGORICAL,
    CONTINUOUS,
    DATE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    DISCRETE,
    RELATIONSHIP,
)

_SLOT = {CATEGORICAL: "value_string", DISCRETE: "value_numeric", DATE: "value_date"}
_PLAIN_VALUE_COLS = ("value_string", "value_numeric", "value_date")

# Entities per spine partition (at least one partition per core); each entity
# then fans out to its drawn number of records in the same task.
ENTITIES_PER_PARTITION = 10_000


def _tag(name: str) -> str:
    return re.sub(r"\W", "_", name)


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


# --------------------------------------------------------------------------- long form: one row per (row, field)


def plain_guide(profile: DataFrame, kinds: Sequence[str] = (CATEGORICAL, DISCRETE, DATE)) -> Guide:
    """Guide over the value-count kinds of a profile, one distribution per (table, field, kind)."""
    rows = profile.where(F.col("value_type").isin(list(kinds)))
    return build_guide(rows, ["table_name", "field_name", "value_type"], list(_PLAIN_VALUE_COLS))


def generate_values(
    grid: DataFrame, guide: Guide, row_keys: Sequence[str], seed: int, take: Sequence[str] = _PLAIN_VALUE_COLS
) -> DataFrame:
    """For each (row, distribution) of ``grid``, draw one value with probability proportional to weight.

    ``grid`` holds the row keys plus ``table_name``, ``field_name`` and
    ``value_type``. Each draw depends on (seed, field, row key); a
    distribution with nothing to draw gives no rows.
    """
    u = F.xxhash64(F.lit(seed), F.col("table_name"), F.col("field_name"), *_keys(row_keys))
    u = F.shiftrightunsigned(u, 11).cast("double") / F.lit(float(2**53))
    dist = {c: F.col(c) for c in guide.dist_cols}
    return lookup(grid, guide, dist, u, {c: c for c in take})


def generate_continuous(
    grid: DataFrame, profile: DataFrame, row_keys: Sequence[str], seed: int, value_name: str = "value"
) -> DataFrame:
    """Draw from stored percentiles: a uniform gap between adjacent percentiles, then a uniform point in it.

    Values stay within the first and last percentile; a field whose array is
    NULL or has fewer than two entries gives no rows.
    """
    arrays = (
        profile.where((F.col("value_type") == CONTINUOUS) & (F.size("value_numeric_array") >= 2))
        .groupBy("table_name", "field_name")
        .agg(F.first("value_numeric_array").alias("_q"))
    )
    joined = grid.join(broadcast_if_small(arrays), ["table_name", "field_name"])
    return joined.withColumn(value_name, _point_in_gap(F.col("_q"), row_keys, seed)).drop("_q")


def _point_in_gap(q: Column, row_keys: Sequence[str], seed: int, field: Column | None = None) -> Column:
    fld = field if field is not None else F.col("field_name")
    k = [fld, *_keys(row_keys)]
    gaps = F.size(q) - F.lit(1)
    u_gap = uniform(seed, "continuous:gap", k)
    u_pos = uniform(seed, "continuous:point", k)
    i = F.least(F.floor(u_gap * gaps), gaps - F.lit(1)).cast("int")
    a = F.get(q, i)
    b = F.get(q, i + F.lit(1))
    return a + u_pos * (b - a)


# --------------------------------------------------------------------------- spine


def relationship_guide(profile: DataFrame, child_field: str) -> Guide:
    """Guide over child counts of ``child_field`` (RELATIONSHIP rows), one distribution per table."""
    rows = profile.where((F.col("value_type") == RELATIONSHIP) & (F.col("field_name") == child_field))
    return build_guide(rows, ["table_name", "field_name"], ["value_numeric"])


def generate_children(
    spark: SparkSession,
    n_parents: int,
    guide: Guide,
    table_name: str,
    child_field: str,
    seed: int,
    cap: int | None = None,
    entity_col: str = "entity_id",
    record_col: str = "record_id",
) -> DataFrame:
    """The entity-record spine: each parent draws a child count n and emits records 0 .. n - 1.

    A count of 0 or NULL emits nothing. ``cap``, when given, keeps only a
    parent's first ``cap`` records.
    """
    parts = max(spark.sparkContext.defaultParallelism, -(-n_parents // ENTITIES_PER_PARTITION))
    parents = spark.range(0, n_parents, 1, parts).withColumnRenamed("id", entity_col)
    u = uniform(seed, f"children:{table_name}:{child_field}", [F.col(entity_col)])
    drawn = lookup(parents, guide, {"table_name": table_name, "field_name": child_field}, u, {"value_numeric": "_n"})
    # least() skips NULL, so a NULL count must go before the cap applies.
    drawn = drawn.where(F.col("_n") > 0)
    k = (F.col("_n") if cap is None else F.least(F.col("_n"), F.lit(cap))).cast("long")
    return drawn.where(k > 0).select(entity_col, F.explode(F.sequence(F.lit(0).cast("long"), k - 1)).alias(record_col))


# --------------------------------------------------------------------------- per-entity fields


def mix_guide(profile: DataFrame) -> Guide:
    """Guide over stored mixes (DEMOGRAPHIC_CATEGORICAL rows): each row is one drawable mix."""
    rows = profile.where(F.col("value_type") == DEMOGRAPHIC_CATEGORICAL)
    return build_guide(rows, ["table_name", "field_name"], ["value_string_array", "weight_array"])


def pick_from_mix(values: Column, shares: Column, u: Column) -> Column:
    """One element of ``values``, chosen with probability share / total of shares (uniform if all are 0)."""
    clean = F.transform(shares, lambda s: F.greatest(F.coalesce(s, F.lit(0.0)), F.lit(0.0)))
    cums = F.transform(clean, lambda _, i: F.aggregate(F.slice(clean, 1, i + 1), F.lit(0.0), lambda a, y: a + y))
    total = F.element_at(cums, -1)
    n = F.size(values)
    by_share = F.size(F.filter(cums, lambda c: c <= u * total))
    uniform_pick = F.floor(u * n).cast("int")
    idx = F.least(F.when(total > 0, by_share).otherwise(uniform_pick), n - F.lit(1))
    return F.get(values, idx)


def generate_entity_mix(
    spine: DataFrame,
    guide: Guide,
    table_name: str,
    field: str,
    seed: int,
    entity_col: str = "entity_id",
    record_col: str = "record_id",
    out: str | None = None,
) -> DataFrame:
    """Each entity draws one stored mix; each of its records draws one value from that mix."""
    out = out or field
    u_entity = uniform(seed, f"mix:{table_name}:{field}", [F.col(entity_col)])
    drawn = lookup(
        spine,
        guide,
        {"table_name": table_name, "field_name": field},
        u_entity,
        {"value_string_array": "_vals", "weight_array": "_shares"},
        how="left",
        prefix=f"_m_{_tag(field)}_",
    )
    u_record = uniform(seed, f"mix-value:{table_name}:{field}", [F.col(entity_col), F.col(record_col)])
    return drawn.withColumn(out, pick_from_mix(F.col("_vals"), F.col("_shares"), u_record)).drop("_vals", "_shares")


def mode_guide(profile: DataFrame) -> Guide:
    """Guide over per-entity modes (DEMOGRAPHIC_DATE rows), carrying each value's incidence.

    A value stored in several rows keeps the weight-weighted mean of their
    incidences (NULL counts as 0), the incidence of the merged group.
    """
    rows = profile.where(F.col("value_type") == DEMOGRAPHIC_DATE)
    weighted = F.sum(F.col("weight") * F.coalesce(F.col("value_numeric"), F.lit(0.0))) / F.sum("weight")
    return build_guide(rows, ["table_name", "field_name"], ["value_string"], extra={"incidence": weighted})


def generate_entity_mode(
    spine: DataFrame,
    guide: Guide,
    table_name: str,
    field: str,
    seed: int,
    entity_col: str = "entity_id",
    record_col: str = "record_id",
    out: str | None = None,
) -> DataFrame:
    """One true value per entity; record 0 keeps it, other records keep it with its incidence.

    A record that does not keep it draws from the field's distribution with
    the true value's bin cut out (so it always differs); if there is no other
    value, it keeps the true one.
    """
    out = out or field
    tag = f"_d_{_tag(field)}_"
    dist = {"table_name": table_name, "field_name": field}
    u_true = uniform(seed, f"mode:{table_name}:{field}", [F.col(entity_col)])
    with_true = lookup(
        spine, guide, dist, u_true,
        {"value_string": f"{tag}true", "incidence": f"{tag}inc", "_lo": f"{tag}lo", "_hi": f"{tag}hi"},
        how="left", prefix=f"{tag}a",
    )
    rec = [F.col(entity_col), F.col(record_col)]
    width = F.col(f"{tag}hi") - F.col(f"{tag}lo")
    keep = (F.col(record_col) == 0) | (
        uniform(seed, f"mode-keep:{table_name}:{field}", rec) < F.coalesce(F.col(f"{tag}inc"), F.lit(0.0))
    ) | (width >= F.lit(1.0))
    v = uniform(seed, f"mode-other:{table_name}:{field}", rec) * (F.lit(1.0) - width)
    shifted = F.when(v >= F.col(f"{tag}lo"), F.greatest(v + width, F.col(f"{tag}hi"))).otherwise(v)
    u_other = F.least(shifted, F.lit(1.0 - 2.0**-53))
    with_other = lookup(with_true, guide, dist, u_other, {"value_string": f"{tag}other"}, how="left", prefix=f"{tag}b")
    value = F.when(keep, F.col(f"{tag}true")).otherwise(F.col(f"{tag}other"))
    return with_other.withColumn(out, value).drop(f"{tag}true", f"{tag}inc", f"{tag}lo", f"{tag}hi", f"{tag}other")


# --------------------------------------------------------------------------- wide form


def profile_fields_by_kind(profile: DataFrame, table_name: str, kinds: Sequence[str]) -> list[tuple[str, str]]:
    """(field, kind) pairs present for a table, sorted; bounded by the table's width."""
    rows = (
        profile.where((F.col("table_name") == table_name) & F.col("value_type").isin(list(kinds)))
        .select("field_name", "value_type")
        .distinct()
        .orderBy("field_name", "value_type")
        .collect()
    )
    return [(r["field_name"], r["value_type"]) for r in rows]


# Most values of one table's fields that are held in memory, the smallest fields
# first. Fields beyond it are drawn by a join. Both ways find the same value for
# the same random number, so the limit bears on speed alone.
VALUES_IN_MEMORY = 2_000_000


@dataclass(frozen=True)
class FieldTables:
    """Bins and values of every plain field of a profile, written once and read per table."""

    bins: DataFrame
    percentiles: DataFrame
    sizes: dict[tuple[str, str, str], int]


def field_tables(profile: DataFrame) -> FieldTables:
    """Bins of all value-count fields and the percentile arrays of continuous ones, for ``generate_fields``."""
    dist = ["table_name", "field_name", "value_type"]
    bins = distribution_bins(profile.where(F.col("value_type").isin(list(_SLOT))), dist, list(_PLAIN_VALUE_COLS))
    bins = bins.select(*dist, *_PLAIN_VALUE_COLS, "_idx", "_lo", "_hi", "_k").checkpoint(eager=True)
    cont = profile.where((F.col("value_type") == CONTINUOUS) & (F.size("value_numeric_array") >= 2))
    cont = cont.groupBy("table_name", "field_name").agg(F.first("value_numeric_array").alias("_q")).checkpoint(eager=True)
    sizes = {tuple(r)[:3]: int(r["_k"]) for r in bins.groupBy(*dist).agg(F.first("_k").alias("_k")).collect()}
    return FieldTables(bins, cont, sizes)


def generate_fields(
    spine: DataFrame,
    profile: DataFrame,
    table_name: str,
    row_keys: Sequence[str],
    seed: int,
    fields: Sequence[tuple[str, str]] | None = None,
    tables: FieldTables | None = None,
) -> DataFrame:
    """One column per plain-kind field of ``table_name``, each drawn independently, added to the spine.

    Text fields give string columns, discrete and continuous fields doubles,
    date fields dates. Each field gets one keyed random number per row; the
    value whose bin holds it is found by binary search in arrays that every
    worker holds once, so a row costs the same however large the profile is and
    the spine is never shuffled. Fields that don't fit in memory find the same
    value through a join with their bins.
    """
    fields = fields if fields is not None else profile_fields_by_kind(profile, table_name, (CATEGORICAL, DISCRETE, DATE, CONTINUOUS))
    tables = tables or field_tables(profile.where(F.col("table_name") == table_name))
    room, held = VALUES_IN_MEMORY, set()
    for key in sorted((k for k in tables.sizes if k[0] == table_name and k[1:] in fields), key=lambda k: (tables.sizes[k], k)):
        room -= tables.sizes[key]
        if room >= 0:
            held.add(key[1:])
    arrays = _value_arrays(tables, table_name, held)
    percentiles = {r["field_name"]: r["_q"] for r in tables.percentiles.where(F.col("table_name") == table_name).collect()}
    known = [(f, k) for f, k in fields if (k == CONTINUOUS and f in percentiles) or (table_name, f, k) in tables.sizes]

    def number(field: str, kind: str) -> Column:
        return uniform(seed, f"field:{table_name}:{field}:{kind}", _keys(row_keys))

    drawn = {f: _point_in_gap(F.lit(percentiles[f]), row_keys, seed, F.lit(f)) for f, k in known if k == CONTINUOUS}
    drawn |= {f: number(f, k) for f, k in known if (f, k) in held}
    out = spine.select(*spine.columns, *[c.alias(f) for f, c in drawn.items()])
    if held:
        kinds = {CATEGORICAL: T.StringType(), DISCRETE: T.DoubleType(), DATE: T.DateType()}
        types = {f: kinds[k] for f, k in held}
        schema = T.StructType([T.StructField(c.name, types.get(c.name, c.dataType)) for c in out.schema.fields])
        values = spine.sparkSession.sparkContext.broadcast(arrays)
        out = out.mapInArrow(_find_values(values), schema)
    joined = [(f, k) for f, k in known if k != CONTINUOUS and (f, k) not in held]
    if joined:
        guide = plain_guide(profile.where((F.col("table_name") == table_name) & F.col("field_name").isin([f for f, _ in joined])))
        for i, (f, k) in enumerate(joined):
            dist = {"table_name": table_name, "field_name": f, "value_type": k}
            out = lookup(out, guide, dist, number(f, k), {_SLOT[k]: f}, how="left", prefix=f"_f{i}_")
    return out.select(*spine.columns, *[f for f, _ in known])


def _value_arrays(tables: FieldTables, table_name: str, held: set[tuple[str, str]]) -> dict:
    """Per field its bins' upper bounds and its values; at most ``VALUES_IN_MEMORY`` in all."""
    if not held:
        return {}
    rows = tables.bins.where((F.col("table_name") == table_name) & F.concat_ws("|", "field_name", "value_type").isin(["|".join(k) for k in held]))
    found = rows.select("field_name", "value_type", "_idx", "_hi", *_PLAIN_VALUE_COLS).orderBy("field_name", "value_type", "_idx").toArrow().combine_chunks()
    names, kinds = found["field_name"].to_pylist(), found["value_type"].to_pylist()
    out, first = {}, 0
    for i in range(1, len(names) + 1):
        if i == len(names) or (names[i], kinds[i]) != (names[first], kinds[first]):
            own = found.slice(first, i - first)
            out[names[first]] = (own["_hi"].to_numpy(), own[_SLOT[kinds[first]]].combine_chunks())
            first = i
    return out


def _find_values(values):
    """Replace each field's random number by the value whose bin holds it."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            columns = []
            for name, column in zip(batch.schema.names, batch.columns):
                if name in values.value:
                    until, own = values.value[name]
                    column = own.take(pa.array(np.searchsorted(until[:-1], column.to_numpy(), "right")))
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


# --------------------------------------------------------------------------- identifiers


def add_identifiers(
    spine: DataFrame,
    patterns: Sequence[tuple[str, str, bool]],
    seed: int,
    entity_col: str = "entity_id",
    record_col: str = "record_id",
    drop_indexes: bool = True,
) -> DataFrame:
    """Add pattern-shaped identifier columns: (field, regex, per_entity).

    Per-entity identifiers are keyed on the entity alone, so all of an
    entity's records share them without a window; the rest are keyed on the
    record. No uniqueness is promised: identifiers are independent draws.
    """
    cols = {}
    for field, pattern, per_entity in patterns:
        keys = [F.col(entity_col)] if per_entity else [F.col(entity_col), F.col(record_col)]
        cols[field] = fill_pattern(pattern, keys, seed, f"id:{field}")
    out = spine.withColumns(cols)
    return out.drop(entity_col, record_col) if drop_indexes else out
