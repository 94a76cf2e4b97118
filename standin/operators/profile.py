"""Profiling: safe aggregates of each column, by kind, in the fixed profile layout.

Every count that could reveal a small group goes through ``safe_counts``:
groups whose raw count is below a minimum are dropped and the rest are rounded
half up to a multiple of a rounding unit (a result of 0 is dropped too).
Aggregations are plain ``groupBy`` plans, so Spark combines partial counts on
the map side before any shuffle; a hot key (one provider or patient holding a
third of all rows) is reduced to a handful of partial rows per task before it
moves.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators.common import round_half_up_multiple, running_totals
from standin.operators.reshape import NUMERIC_TYPES, TIMESTAMP_TYPES, exclude_fields
from standin.schema import (
    CATEGORICAL,
    CONTINUOUS,
    DATE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    DISCRETE,
    ID,
    PROFILE_SCHEMA,
    RELATIONSHIP,
    to_profile,
)

# Percentiles stored for a continuous field: 2 to 99, as fractions.
PERCENTILES = [p / 100 for p in range(2, 100)]


def apply_disclosure_rule(counted: DataFrame, count_col: str, minimum: int, rounding: int) -> DataFrame:
    """Suppress raw counts below ``minimum``, round the rest half up to ``rounding``, drop zeros.

    Adds ``weight`` (double) and removes ``count_col``.
    """
    if minimum % rounding != 0:
        warnings.warn(
            f"minimum {minimum} is not a multiple of rounding {rounding}; audits may flag rounded counts",
            stacklevel=2,
        )
    rounded = round_half_up_multiple(F.col(count_col), rounding)
    return (
        counted.where(F.col(count_col) >= F.lit(minimum))
        .withColumn("weight", rounded.cast("double"))
        .where(F.col("weight") > 0)
        .drop(count_col)
    )


def safe_counts(df: DataFrame, group_cols: Sequence[str], minimum: int = 5, rounding: int = 5) -> DataFrame:
    """Count rows per group (NULL is a group), then apply the disclosure rule."""
    counted = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return apply_disclosure_rule(counted, "_n", minimum, rounding)


# --------------------------------------------------------------------------- reading a column as a kind


def read_as(name: str, dtype: T.DataType, kind: str) -> Column:
    """Read column ``name`` straight into the value slot of ``kind``.

    A number declared CATEGORICAL is profiled as its text, text declared
    DISCRETE as its number; values that do not read become NULL.
    """
    c = F.col(name)
    if kind in (CATEGORICAL, DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE):
        if isinstance(dtype, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")
    if kind in (DISCRETE, CONTINUOUS):
        if isinstance(dtype, T.StringType):
            return F.trim(c).try_cast("double")
        if isinstance(dtype, NUMERIC_TYPES):
            return c.cast("double")
        return c.try_cast("double")
    if kind == DATE:
        if isinstance(dtype, T.DateType):
            return c
        if isinstance(dtype, TIMESTAMP_TYPES):
            return F.to_date(c)
        if isinstance(dtype, T.StringType):
            return F.try_to_date(c)
        return F.lit(None).cast("date")
    raise ValueError(f"no value slot for kind {kind!r}")


def _slot(kind: str) -> str:
    return {CATEGORICAL: "value_string", DISCRETE: "value_numeric", DATE: "value_date"}[kind]


# --------------------------------------------------------------------------- value counts (three kinds)


def profile_values(
    df: DataFrame,
    kinds: Mapping[str, str],
    table_name: str,
    minimum: int = 5,
    rounding: int = 5,
) -> DataFrame:
    """Safe counts per (field, value) for CATEGORICAL, DISCRETE and DATE fields, in one scan.

    Each row is expanded to one (field, kind, slots) struct per profiled
    column and counted in a single aggregation; NULL is a value of its own.
    """
    chosen = [(f, k) for f, k in kinds.items() if k in (CATEGORICAL, DISCRETE, DATE)]
    if not chosen:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for name, kind in chosen:
        v = read_as(name, types[name], kind)
        structs.append(
            F.struct(
                F.lit(name).alias("field_name"),
                F.lit(kind).alias("value_type"),
                (v if kind == CATEGORICAL else F.lit(None).cast("string")).alias("value_string"),
                (v if kind == DISCRETE else F.lit(None).cast("double")).alias("value_numeric"),
                (v if kind == DATE else F.lit(None).cast("date")).alias("value_date"),
            )
        )
    long_df = df.select(F.inline(F.array(*structs)))
    counted = safe_counts(
        long_df, ["field_name", "value_type", "value_string", "value_numeric", "value_date"], minimum, rounding
    )
    return to_profile(counted, table_name=table_name)


def profile_categorical(df: DataFrame, fields: Sequence[str], table_name: str, minimum: int = 5, rounding: int = 5) -> DataFrame:
    """One row per (field, text value) with a suppressed, rounded record count."""
    return profile_values(df, {f: CATEGORICAL for f in fields}, table_name, minimum, rounding)


def profile_discrete(df: DataFrame, fields: Sequence[str], table_name: str, minimum: int = 5, rounding: int = 5) -> DataFrame:
    """One row per (field, number) with a suppressed, rounded record count."""
    return profile_values(df, {f: DISCRETE for f in fields}, table_name, minimum, rounding)


def profile_date(df: DataFrame, fields: Sequence[str], table_name: str, minimum: int = 5, rounding: int = 5) -> DataFrame:
    """One row per (field, day) with a suppressed, rounded record count."""
    return profile_values(df, {f: DATE for f in fields}, table_name, minimum, rounding)


# --------------------------------------------------------------------------- percentiles


def profile_continuous(
    df: DataFrame,
    fields: Sequence[str],
    table_name: str,
    accuracy: int = 10_000,
    exact: bool = False,
    minimum: int | None = None,
) -> DataFrame:
    """One row per numeric field holding its 2nd to 99th percentiles (NULLs ignored, no weight).

    The default is one mergeable quantile sketch per field (``percentile_approx``
    with all 98 probabilities at once): each value reported is a real value
    whose rank is within ``n / accuracy`` of the exact rank. ``exact`` takes
    the value at rank ceil(p * n) from per-value counts instead. Percentiles
    are real values and are not suppressed; ``minimum`` optionally drops
    fields with fewer non-NULL values.
    """
    if not fields:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = F.array(
        *[F.struct(F.lit(f).alias("field_name"), read_as(f, types[f], CONTINUOUS).alias("v")) for f in fields]
    )
    long_df = df.select(F.inline(structs)).where(F.col("v").isNotNull())
    if exact:
        counts = long_df.groupBy("field_name", "v").agg(F.count(F.lit(1)).alias("c"))
        # Running totals are summed over range partitions, so no field is ever sorted in one task.
        cum = running_totals(counts, ["field_name"], [F.col("v")], "c")
        picks = [
            F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * F.col("_total") - F.lit(1e-9)), F.col("v"))) for p in PERCENTILES
        ]
        out = cum.groupBy("field_name").agg(F.array(*picks).alias("value_numeric_array"), F.max("_total").alias("n"))
    else:
        out = long_df.groupBy("field_name").agg(
            F.percentile_approx("v", PERCENTILES, accuracy).alias("value_numeric_array"),
            F.count(F.lit(1)).alias("n"),
        )
    if minimum is not None:
        out = out.where(F.col("n") >= F.lit(minimum))
    return to_profile(out, table_name=table_name, value_type=CONTINUOUS)


# --------------------------------------------------------------------------- parent-child counts


def profile_relationship(
    df: DataFrame, child_key: str | Sequence[str], parent_key: str, table_name: str, min_parents: int | None = None
) -> DataFrame:
    """How many parents have each number of distinct children, with no key value output.

    A child may be named by several columns; the last one names the field, and a child with a NULL in any doesn't count.

    NULL parent keys are dropped; a parent whose child keys are all NULL counts
    0. Counts are exact (``count_distinct``, which Spark plans as a partial
    aggregation on (parent, child) before grouping by parent, so a hot parent
    is spread over the child keys first). Weights are neither suppressed nor
    rounded unless ``min_parents`` is given.
    """
    child = [child_key] if isinstance(child_key, str) else list(child_key)
    per_parent = df.where(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(
        F.count_distinct(*[F.col(c) for c in child]).alias("_children")
    )
    per_count = per_parent.groupBy("_children").agg(F.count(F.lit(1)).alias("_parents"))
    if min_parents is not None:
        per_count = per_count.where(F.col("_parents") >= F.lit(min_parents))
    out = per_count.select(
        F.col("_children").cast("double").alias("value_numeric"), F.col("_parents").cast("double").alias("weight")
    )
    return to_profile(
        out, table_name=table_name, field_name=child[-1], value_type=RELATIONSHIP, value_string=parent_key
    )


# --------------------------------------------------------------------------- per-entity kinds


def entity_value_counts(df: DataFrame, entity_key: str, fields: Sequence[str], kind: str) -> DataFrame:
    """Records per (entity, field, value), computed in one scan for all ``fields``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = F.array(
        *[F.struct(F.lit(f).alias("field_name"), read_as(f, types[f], kind).alias("value")) for f in fields]
    )
    long_df = df.where(F.col(entity_key).isNotNull()).select(F.col(entity_key).alias("_entity"), F.inline(structs))
    return long_df.groupBy("_entity", "field_name", "value").agg(F.count(F.lit(1)).alias("_c"))


def profile_entity_mix(
    df: DataFrame, entity_key: str, fields: Sequence[str], table_name: str, minimum: int = 5, rounding: int = 5
) -> DataFrame:
    """Per entity, the set of values it shows and each one's share; then safe counts of entities per mix.

    Values are sorted with NULL first, then ascending; shares are rounded half
    up to one decimal on the exact fraction (1/4 gives 0.3). Only each
    entity's distinct values are collected, which the field's domain bounds.
    """
    if not fields:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    counts = entity_value_counts(df, entity_key, fields, DEMOGRAPHIC_CATEGORICAL)
    per_entity = counts.groupBy("_entity", "field_name").agg(
        F.sort_array(F.collect_list(F.struct(F.col("value").isNotNull().alias("nn"), "value", "_c"))).alias("arr"),
        F.sum("_c").alias("_total"),
    )
    total = F.col("_total")
    mixes = per_entity.select(
        "field_name",
        F.transform("arr", lambda x: x["value"]).alias("value_string_array"),
        F.transform(
            "arr",
            lambda x: (F.floor((F.lit(20) * x["_c"] + total) / (F.lit(2) * total)) / F.lit(10.0)).cast("double"),
        ).alias("weight_array"),
    )
    counted = safe_counts(mixes, ["field_name", "value_string_array", "weight_array"], minimum, rounding)
    return to_profile(counted, table_name=table_name, value_type=DEMOGRAPHIC_CATEGORICAL)


def profile_entity_mode(
    df: DataFrame, entity_key: str, fields: Sequence[str], table_name: str, minimum: int = 5, rounding: int = 5
) -> DataFrame:
    """Per entity, its most common value and that value's share of its records; then safe counts per value.

    Ties go to the smallest value and NULL loses every tie. The mean share
    over the entities with a given value (taken before suppression) is stored
    as ``value_numeric``, the value's incidence.
    """
    if not fields:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    counts = entity_value_counts(df, entity_key, fields, DEMOGRAPHIC_DATE)
    per_entity = counts.groupBy("_entity", "field_name").agg(
        F.min(F.struct((-F.col("_c")).alias("neg"), F.col("value").isNull().alias("isnull"), "value")).alias("best"),
        F.sum("_c").alias("_total"),
    )
    modes = per_entity.select(
        "field_name",
        F.col("best.value").alias("value_string"),
        (-F.col("best.neg") / F.col("_total")).alias("share"),
    )
    grouped = modes.groupBy("field_name", "value_string").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("share").alias("value_numeric")
    )
    safe = apply_disclosure_rule(grouped, "_n", minimum, rounding)
    return to_profile(safe, table_name=table_name, value_type=DEMOGRAPHIC_DATE)


# --------------------------------------------------------------------------- user-defined summaries


@dataclass(frozen=True)
class Stage:
    """One step of a custom summary: ``group`` (columns), ``aggregate`` (expressions,
    applied to the last grouping), ``derive`` (name to expression) or ``filter`` (condition)."""

    op: str
    args: tuple = field(default_factory=tuple)


def custom_summary(kind: str, stages: Sequence[Stage]) -> Callable[[DataFrame, str], DataFrame]:
    """Build a summary for ``kind`` from chained group, aggregate, derive and filter stages.

    The returned callable takes a long frame (``field_name`` plus value slots)
    and a table name, and returns rows conformed to the profile layout.
    """

    def run(long_df: DataFrame, table_name: str) -> DataFrame:
        out = long_df
        grouping: tuple = ()
        for st in stages:
            if st.op == "group":
                grouping = tuple(st.args)
            elif st.op == "aggregate":
                out = out.groupBy(*grouping).agg(*st.args)
            elif st.op == "derive":
                for name, expr in st.args:
                    out = out.withColumn(name, expr)
            elif st.op == "filter":
                out = out.where(st.args[0])
            else:
                raise ValueError(f"unknown summary stage {st.op!r}")
        return to_profile(out, table_name=table_name, value_type=kind)

    return run


def long_values(df: DataFrame, fields: Sequence[str], kind: str = DISCRETE) -> DataFrame:
    """(field_name, value) rows for ``fields``, read into the value slot of ``kind``: the input of a custom summary."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = F.array(*[F.struct(F.lit(f).alias("field_name"), read_as(f, types[f], kind).alias(_slot(kind))) for f in fields])
    return df.select(F.inline(structs))


def month_summary(minimum: int = 5, rounding: int = 5) -> Callable[[DataFrame, str], DataFrame]:
    """A ready-made custom summary, kind MONTH: safe counts per calendar month, named by its first day; NULL is a month."""

    def run(long_df: DataFrame, table_name: str) -> DataFrame:
        months = long_df.withColumn("value_date", F.trunc("value_date", "month"))
        return to_profile(safe_counts(months, ["field_name", "value_date"], minimum, rounding), table_name=table_name, value_type="MONTH")

    run.reads = DATE
    return run


def range_summary(min_count: int = 5) -> Callable[[DataFrame, str], DataFrame]:
    """A ready-made custom summary, kind RANGE: [minimum, maximum] and count of non-NULL values per field."""
    return custom_summary(
        "RANGE",
        [
            Stage("group", ("field_name",)),
            Stage(
                "aggregate",
                (
                    F.count("value_numeric").alias("n"),
                    F.min("value_numeric").alias("lo"),
                    F.max("value_numeric").alias("hi"),
                ),
            ),
            Stage(
                "derive",
                (
                    ("value_numeric_array", F.array(F.col("lo").cast("double"), F.col("hi").cast("double"))),
                    ("weight", F.col("n").cast("double")),
                ),
            ),
            Stage("filter", (F.col("n") >= F.lit(min_count),)),
        ],
    )


# --------------------------------------------------------------------------- whole tables


def profile_fields(
    df: DataFrame,
    kinds: Mapping[str, str],
    table_name: str,
    entity_key: str | None = None,
    minimum: int = 5,
    rounding: int = 5,
    custom: Mapping[str, Callable[[DataFrame, str], DataFrame]] | None = None,
    percentile_accuracy: int = 10_000,
) -> DataFrame:
    """Profile every column of a prepared table by its kind and union the results.

    ``kinds`` maps column to kind; the entity key and ID columns give no rows.
    Plain kinds share one scan and one aggregation; continuous fields share
    one sketch aggregation; per-entity kinds share one count per (entity,
    field, value). ``custom`` maps a kind to a summary built with
    ``custom_summary``, fed a long frame of that kind's columns; its attribute ``reads`` may name the
    kind whose slot holds them (numbers, if it has none).
    """
    custom = dict(custom or {})
    kinds = {f: k for f, k in kinds.items() if f != entity_key and k != ID}
    by_kind: dict[str, list[str]] = {}
    for f, k in kinds.items():
        by_kind.setdefault(k, []).append(f)
    parts = [profile_values(df, {f: k for f, k in kinds.items() if k in (CATEGORICAL, DISCRETE, DATE)}, table_name, minimum, rounding)]
    if by_kind.get(CONTINUOUS):
        parts.append(profile_continuous(df, by_kind[CONTINUOUS], table_name, accuracy=percentile_accuracy))
    per_entity = sorted(f for k in (DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE) for f in by_kind.get(k, []))
    if entity_key is None and per_entity:
        raise ValueError(f"fields {per_entity} are profiled per entity, which needs entity_key")
    if entity_key is not None:
        if by_kind.get(DEMOGRAPHIC_CATEGORICAL):
            parts.append(profile_entity_mix(df, entity_key, by_kind[DEMOGRAPHIC_CATEGORICAL], table_name, minimum, rounding))
        if by_kind.get(DEMOGRAPHIC_DATE):
            parts.append(profile_entity_mode(df, entity_key, by_kind[DEMOGRAPHIC_DATE], table_name, minimum, rounding))
    for kind, summary in custom.items():
        if by_kind.get(kind):
            parts.append(summary(long_values(df, by_kind[kind], getattr(summary, "reads", DISCRETE)), table_name))
    known = {CATEGORICAL, DISCRETE, DATE, CONTINUOUS, DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE, *custom}
    unknown = sorted(set(by_kind) - known)
    if unknown:
        raise ValueError(f"no summary for kinds {unknown}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class TableSpec:
    """What profiling and generation need to know about one table."""

    table_name: str
    family: str
    primary_key: str
    entity_key: str
    foreign_key: str
    excluded_fields: tuple[str, ...] = ()
    other_foreign_keys: tuple[str, ...] = ()


def profile_table(
    df: DataFrame,
    spec: TableSpec,
    kinds: Mapping[str, str],
    table_name: str | None = None,
    minimum: int = 5,
    rounding: int = 5,
    custom: Mapping[str, Callable[[DataFrame, str], DataFrame]] | None = None,
    included_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Field profile of the table after exclusions, plus its parent-child counts for every foreign key.

    Keys are always kind ID, so a numeric key can never be profiled by value.
    ``included_fields``, when given, limits the field profile to those
    columns (exclusions still apply).
    """
    name = table_name or spec.table_name
    kept = exclude_fields(df, spec.excluded_fields, keep=[spec.entity_key])
    if included_fields is not None:
        wanted = set(included_fields) | {spec.entity_key}
        kept = kept.select(*[c for c in kept.columns if c in wanted])
    kinds = dict(kinds)
    for key in (spec.primary_key, spec.entity_key, spec.foreign_key, *spec.other_foreign_keys):
        kinds[key] = ID
    kinds = {c: kinds.get(c, CATEGORICAL) for c in kept.columns}
    fields = profile_fields(kept, kinds, name, spec.entity_key, minimum, rounding, custom)
    for key in (spec.foreign_key, *spec.other_foreign_keys):
        fields = fields.unionByName(profile_relationship(df, spec.primary_key, key, name))
    return fields
