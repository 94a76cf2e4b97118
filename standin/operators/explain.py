"""Check generated values one by one against the profile they should come from.

A table is published only if a released profile could have produced each of its values.
Patterns, intervals and NULLs are tested and counted on the spot. Only values that have to
be looked up leave their row; they are counted per field first, so that each distinct one
is looked up once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators.profile import read_as
from standin.schema import CATEGORICAL, CONTINUOUS, DATE, DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE, DISCRETE

WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Stands for all date fields of a profile: generation puts a row's dates in order, so each column can hold any field's days.
ANY_DATE = "*"
_AUDIT = "table_name string, field_name string, n_rows bigint, n_unexplained bigint"


@dataclass(frozen=True)
class _Source:
    """What a profile holds for one field besides its values."""

    has_null: bool
    #: Which kinds of values there are to look up.
    has_text: bool
    has_number: bool
    #: First and last percentile of each stored array.
    intervals: tuple[tuple[float, float], ...]


def _known_values(profile: DataFrame) -> DataFrame:
    """Every value that a profile can produce by its weight: one row per field with the slot it fills; all NULL is a profiled NULL."""
    kind, text = F.col("value_type"), F.lit(None).cast("string")
    number, day = F.lit(None).cast("double"), F.lit(None).cast("date")

    def slots(t: Column = text, n: Column = number, d: Column = day) -> Column:
        return F.struct(t.alias("text"), n.alias("number"), d.alias("day"))

    values = (
        F.when(kind == DEMOGRAPHIC_CATEGORICAL, F.transform("value_string_array", lambda v: slots(v)))
        .when(kind.isin(CATEGORICAL, DEMOGRAPHIC_DATE), F.array(slots(F.col("value_string"))))
        .when(kind == DISCRETE, F.array(slots(n=F.col("value_numeric"))))
        .when(kind == DATE, F.array(slots(d=F.col("value_date"))))
    )
    field = F.when(kind == DATE, F.lit(ANY_DATE)).otherwise(F.col("field_name"))
    return profile.where(F.col("weight") > 0).select(field.alias("field"), F.inline(values)).distinct()


def _sources(profile: DataFrame, known: DataFrame) -> dict[str, _Source]:
    """Per profiled field whether it has a NULL, texts and numbers, and its intervals: a few rows per field."""
    empty = F.col("text").isNull() & F.col("number").isNull() & F.col("day").isNull()
    slots = [F.max(empty), F.max(F.col("text").isNotNull()), F.max(F.col("number").isNotNull())]
    held = {field: tuple(has) for field, *has in known.groupBy("field").agg(*slots).collect()}
    ends = F.struct(F.element_at("value_numeric_array", 1).alias("low"), F.element_at("value_numeric_array", -1).alias("high"))
    arrays = profile.where((F.col("value_type") == CONTINUOUS) & (F.size("value_numeric_array") > 0)).groupBy("field_name").agg(F.collect_set(ends).alias("ends"))
    intervals = {r["field_name"]: tuple((e["low"], e["high"]) for e in r["ends"]) for r in arrays.collect()}
    return {f: _Source(*held.get(f, (False, False, False)), intervals.get(f, ())) for f in {*held, *intervals}}


def unexplained_values(
    df: DataFrame, profile: DataFrame, table_name: str, patterns: Mapping[str, str], excluded: Sequence[str] = (), derived: Sequence[str] = ()
) -> DataFrame:
    """Count, per column of a generated table, the values that its profile can't have produced.

    ``profile`` is the table's slice of the released profile. A column in ``patterns`` must match
    its regular expression as a whole. Any other column, unless ``excluded`` from profiling, may hold its profiled
    values with a positive weight, any profiled day in a date column, and any number from the first to the last
    stored percentile, cut to a whole number in whole-number columns. NULL must be profiled too, but a column
    with no pattern and no usable profile rows may hold nothing but NULL. ``derived`` columns are left out.
    Returns ``table_name``, ``field_name``, ``n_rows`` and ``n_unexplained`` for every column, also of an empty table.
    """
    known = _known_values(profile)
    sources = _sources(profile, known)
    checked = [f for f in df.schema.fields if f.name not in set(derived)]
    spark = df.sparkSession
    if not checked:
        return spark.createDataFrame([], _AUDIT)
    wrong, cells = [], []
    for column in checked:
        name, value, whole = column.name, F.col(f"`{column.name}`"), isinstance(column.dataType, WHOLE_NUMBERS)
        is_date = isinstance(column.dataType, T.DateType)
        own = [] if name in set(excluded) else [sources[f] for f in (name, *([ANY_DATE] if is_date else [])) if f in sources]
        if name in patterns:
            wrong.append(~F.coalesce(value.cast("string").rlike(rf"\A(?:{patterns[name]})\z"), F.lit(False)))
            continue
        if not own:
            wrong.append(value.isNotNull())
            continue
        open_, number = value.isNotNull(), F.lit(None) if is_date else read_as(name, column.dataType, DISCRETE)
        for low, high in (i for s in own for i in s.intervals):
            # A whole-number column holds the drawn number without its fraction.
            low, high = (min(low, float(int(low))), max(high, float(int(high)))) if whole else (low, high)
            open_ = open_ & ~F.coalesce(number.between(low, high), F.lit(False))
        missing = F.lit(False) if any(s.has_null for s in own) else value.isNull()
        has_text, has_number = any(s.has_text for s in own), any(s.has_number for s in own)
        if not (has_text or has_number or is_date):
            wrong.append(missing | open_)
            continue
        wrong.append(missing)
        # A value is only turned into what its profile can be searched for.
        cells.append(F.struct(
            F.lit(name).alias("field_name"), open_.alias("open"), F.lit(ANY_DATE if is_date else name).alias("day_field"),
            (read_as(name, column.dataType, CATEGORICAL) if has_text else F.lit(None)).cast("string").alias("text"),
            (number if has_number else F.lit(None)).cast("double").alias("number"), (value if is_date else F.lit(None)).cast("date").alias("day"),
        ))
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(w).alias(f"_{i}") for i, w in enumerate(wrong)])
    fields = F.array(*[F.struct(F.lit(f.name).alias("field_name"), F.col("n_rows"), F.col(f"_{i}").alias("n_wrong")) for i, f in enumerate(checked)])
    found = counts.select(F.inline(fields)).withColumn("table_name", F.lit(table_name))
    if not cells:
        return found.select("table_name", "field_name", "n_rows", F.col("n_wrong").alias("n_unexplained"))
    looked_up = df.select(F.inline(F.array(*cells))).where("open").groupBy("field_name", "day_field", "text", "number", "day").agg(F.count(F.lit(1)).alias("n"))
    for slot, field in (("text", "field_name"), ("number", "field_name"), ("day", "day_field")):
        held = known.where(F.col(slot).isNotNull()).select(F.col("field").alias(field), slot, F.lit(True).alias(f"{slot}_known"))
        looked_up = looked_up.join(held, [field, slot], "left")
    unknown = looked_up.where(F.coalesce("text_known", "number_known", "day_known").isNull()).groupBy("field_name").agg(F.sum("n").alias("n_unknown"))
    n_unexplained = F.col("n_wrong") + F.coalesce("n_unknown", F.lit(0).cast("long"))
    return found.join(unknown, "field_name", "left").select("table_name", "field_name", "n_rows", n_unexplained.alias("n_unexplained"))
