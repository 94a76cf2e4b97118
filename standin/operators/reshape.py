"""Projections, filters and reshaping between wide and long tables."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.schema import CATEGORICAL

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


def conform_schema(df: DataFrame, target: T.StructType, strict: bool = True) -> DataFrame:
    """Select, order and cast ``df`` to ``target`` in one projection.

    Extra columns are dropped, missing ones become NULL, and values that do not
    cast become NULL (``try_cast``). Text read as a whole number is trimmed
    first and goes through a decimal, so ``' 0930'`` gives 930 and ``'12.7'``
    is not silently lost. A missing column that ``target`` declares
    non-nullable raises when ``strict``, else only warns.
    """
    present = {f.name: f for f in df.schema.fields}
    cols: list[Column] = []
    for field in target.fields:
        if field.name not in present:
            if not field.nullable:
                msg = f"column {field.name!r} is missing and declared non-nullable"
                if strict:
                    raise ValueError(msg)
                warnings.warn(msg, stacklevel=2)
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cols.append(cast_value(F.col(field.name), present[field.name].dataType, field.dataType).alias(field.name))
    return df.select(*cols)


def cast_value(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one column, giving NULL instead of an error where a value does not fit."""
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.trim(c).try_cast("decimal(38,10)").try_cast(target)
    if isinstance(source, T.StringType) and isinstance(target, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.trim(c).try_cast(target)
    if isinstance(source, T.DateType) and isinstance(target, T.StringType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.try_cast(target)


def exclude_fields(df: DataFrame, excluded: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
    """Drop identifier, sensitive and derived columns before profiling.

    Columns named in ``keep`` (the entity key) stay for grouping even when
    excluded. Names compare exactly; names absent from ``df`` are ignored.
    Raises if an excluded column other than a kept one would remain.
    """
    drop = set(excluded) - set(keep)
    out = df.select(*[F.col(c) for c in df.columns if c not in drop])
    leaked = [c for c in out.columns if c in drop]
    if leaked:
        raise AssertionError(f"excluded fields still present: {leaked}")
    return out


def check_no_excluded(profile: DataFrame, excluded: Iterable[str]) -> None:
    """Fail if any profile row names an excluded field (one cheap ``isEmpty`` probe)."""
    names = sorted(set(excluded))
    if names and not profile.where(F.col("field_name").isin(names)).isEmpty():
        raise AssertionError("an excluded field reached the profile")


def _common_melt_type(types: Sequence[T.DataType]) -> T.DataType:
    if all(isinstance(t, T.DateType) for t in types):
        return T.DateType()
    if any(isinstance(t, (T.StringType, T.DateType)) for t in types):
        return T.StringType()
    if any(isinstance(t, T.DoubleType) for t in types):
        return T.DoubleType()
    return types[0]


def melt(
    df: DataFrame,
    value_fields: Sequence[str],
    variable_alias: str = "field_name",
    value_alias: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``value_fields`` into (name, value) rows, keeping NULL values and ``keep`` columns.

    The value type is date if all chosen columns are dates, else string if any
    is a string or a date, else double if any is a double, else the first
    column's type. Unknown columns raise; no chosen columns gives no rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in list(value_fields) + list(keep) if c not in types]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if not value_fields:
        schema = T.StructType(
            [T.StructField(k, types[k]) for k in keep]
            + [T.StructField(variable_alias, T.StringType()), T.StructField(value_alias, T.StringType())]
        )
        return df.sparkSession.createDataFrame([], schema)
    vtype = _common_melt_type([types[c] for c in value_fields])
    cast_df = df.select(*keep, *[cast_value(F.col(c), types[c], vtype).alias(c) for c in value_fields])
    return cast_df.unpivot(list(keep), list(value_fields), variable_alias, value_alias)


def _slot_struct(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    s = c.cast("string") if isinstance(dtype, T.StringType) or not isinstance(
        dtype, NUMERIC_TYPES + (T.DateType,) + TIMESTAMP_TYPES
    ) else F.lit(None).cast("string")
    n = c.cast("double") if isinstance(dtype, NUMERIC_TYPES) else F.lit(None).cast("double")
    d = c if isinstance(dtype, T.DateType) else F.lit(None).cast("date")
    ts = c.cast("timestamp_ntz") if isinstance(dtype, TIMESTAMP_TYPES) else F.lit(None).cast("timestamp_ntz")
    return F.struct(
        F.lit(name).alias("field_name"),
        s.alias("value_string"),
        n.alias("value_numeric"),
        d.alias("value_date"),
        ts.alias("value_timestamp"),
    )


def to_long(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot every column except ``keep`` into the typed slots of the long table.

    One scan: each row becomes an array of (field, slots) structs that is
    inlined. Strings land in ``value_string``, numbers in ``value_numeric`` as
    double, dates in ``value_date`` and timestamps in ``value_timestamp``;
    booleans and other scalars fall back to text. Arrays, maps and structs
    have no slot and raise.
    """
    fields = [f for f in df.schema.fields if f.name not in set(keep)]
    bad = [f.name for f in fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if bad:
        raise TypeError(f"columns without a long-table slot: {bad}")
    structs = F.array(*[_slot_struct(f.name, f.dataType) for f in fields])
    return df.select(*keep, F.inline(structs))


def assign_kinds(df: DataFrame, kind_overrides: DataFrame, default: str = CATEGORICAL) -> DataFrame:
    """Label every column of ``df`` with its declared kind, defaulting to CATEGORICAL.

    The column list comes from ``df``'s schema; declarations are matched on
    the exact name. If a name is declared with several kinds, the
    alphabetically smallest wins.
    """
    spark = df.sparkSession
    cols = spark.createDataFrame([(c,) for c in df.columns], "field_name string")
    declared = kind_overrides.groupBy("field_name").agg(F.min("value_type").alias("declared"))
    return cols.join(declared, "field_name", "left").select(
        "field_name", F.coalesce("declared", F.lit(default)).alias("value_type")
    )


def kinds_for(df: DataFrame, kind_overrides: DataFrame, default: str = CATEGORICAL) -> dict[str, str]:
    """``assign_kinds`` as a dict, for building per-column expressions.

    The result has one entry per column of ``df``, so it is bounded by the
    table's width, not by its row count.
    """
    return {r["field_name"]: r["value_type"] for r in assign_kinds(df, kind_overrides, default).collect()}


def to_wide(long_df: DataFrame, keys: Sequence[str], field_col: str, value_col: str, fields: Sequence[str]) -> DataFrame:
    """Pivot long rows to one row per key and one column per field (first value per key).

    ``fields`` are the pivot values; passing them avoids a job that would
    collect them. ``first`` over a group makes the pick for repeated keys
    arbitrary but keeps NULLs as values.
    """
    return long_df.groupBy(*keys).pivot(field_col, list(fields)).agg(F.first(value_col, ignorenulls=False))


def derive_columns(
    df: DataFrame,
    derived: Sequence[tuple[str, Column | Callable[[DataFrame], Column]]],
    skip_missing: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Apply named expressions in order; each may use the ones before it.

    A failing expression raises, unless ``skip_missing`` is set, in which case
    it is left out and its name returned in the list of skipped derivations.
    """
    skipped: list[str] = []
    out = df
    for name, expr in derived:
        try:
            col = expr(out) if callable(expr) and not isinstance(expr, Column) else expr
            candidate = out.withColumn(name, col)
            candidate.schema  # resolve now, so a bad reference fails here
        except AnalysisException:
            if not skip_missing:
                raise
            skipped.append(name)
            continue
        out = candidate
    return out, skipped


def filter_matches(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``pattern`` finds a non-empty match anywhere in ``column``."""
    return df.where(F.regexp_extract(F.col(column), pattern, 0) != F.lit(""))
