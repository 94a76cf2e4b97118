"""Kind inference: label columns as DATE, CATEGORICAL or CONTINUOUS by fixed rules.

The rules ask whether *any* value qualifies or how many distinct values a
column has, so each is one aggregation over the table: the date and text
tests are ``bool_or`` flags for all columns in a single pass, and the
distinct count is one unpivot plus a two-level ``groupBy`` (distinct
(column, value) pairs first), which never gathers one column's values in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.operators.reshape import NUMERIC_TYPES, TIMESTAMP_TYPES
from standin.schema import CATEGORICAL, CONTINUOUS, DATE

# Text date formats recognised, each with the exact digit layout it must show.
DATE_FORMATS = [
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
    ("dd/MM/yy", r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("ddMMyy", r"^[0-9]{6}$"),
]

# A finite decimal with optional sign, point and exponent, blanks around allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _reads_as_date(c: Column, formats: Sequence[tuple[str, str]]) -> Column:
    # Cheap tests first (length 6 to 10, leading digit), then the shape of each
    # format, then the parse: most text never reaches the regex or the parser.
    tests = [F.when(c.rlike(rx), F.try_to_date(c, fmt).isNotNull()).otherwise(F.lit(False)) for fmt, rx in formats]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    plausible = F.length(c).between(6, 10) & F.substring(c, 1, 1).between("0", "9")
    return F.when(plausible, F.coalesce(out, F.lit(False))).otherwise(F.lit(False))


def _string_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(field_name, v) rows for the string ``columns``: one small test per row instead of one wide one."""
    structs = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(c).alias("v")) for c in columns])
    return df.select(F.inline(structs)).where(F.col("v").isNotNull())


def _date_text_flags(df: DataFrame, columns: Sequence[str], formats) -> dict[str, tuple[bool, bool]]:
    """Per string column: (any value reads as a date, any value is not a number), in one pass."""
    if not columns:
        return {}
    v = F.col("v")
    flags = (
        _string_values(df, columns)
        .groupBy("field_name")
        .agg(F.bool_or(_reads_as_date(v, formats)).alias("is_date"), F.bool_or(~v.rlike(NUMBER_PATTERN)).alias("is_text"))
        .collect()
    )
    return {r["field_name"]: (bool(r["is_date"]), bool(r["is_text"])) for r in flags}


def detect_date_columns(df: DataFrame, include_iso: bool = True) -> list[str]:
    """Date and timestamp columns, and text columns where any value is a real date in a known format."""
    formats = DATE_FORMATS if include_iso else DATE_FORMATS[1:]
    fields = df.schema.fields
    always = [f.name for f in fields if isinstance(f.dataType, (T.DateType,) + TIMESTAMP_TYPES)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    flags = _date_text_flags(df, text, formats)
    return [f.name for f in fields if f.name in always or flags.get(f.name, (False, False))[0]]


def detect_text_columns(df: DataFrame, date_columns: Sequence[str] = ()) -> list[str]:
    """String columns (other than ``date_columns``) with any non-NULL value that is not a number."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in set(date_columns)]
    flags = _date_text_flags(df, text, DATE_FORMATS[:1])
    return [c for c in text if flags.get(c, (False, False))[1]]


def numeric_candidates(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Columns that may hold numbers: numeric types, and text not already labelled."""
    return [
        f.name
        for f in df.schema.fields
        if f.name not in set(excluded) and isinstance(f.dataType, NUMERIC_TYPES + (T.StringType,))
    ]


def continuous_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct count and a has-fraction flag per column, read as numbers.

    Distinct (column, value) pairs are formed first with map-side
    deduplication, then counted per column.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "field_name string, n_distinct bigint, has_fraction boolean")
    types = {f.name: f.dataType for f in df.schema.fields}

    def as_number(c: str) -> Column:
        col = F.col(c)
        return F.trim(col).try_cast("double") if isinstance(types[c], T.StringType) else col.cast("double")

    long_df = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field_name"), as_number(c).alias("v")) for c in columns])))
    distinct_values = long_df.where(F.col("v").isNotNull()).distinct()
    return distinct_values.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_or(F.col("v") != F.floor(F.col("v"))).alias("has_fraction"),
    )


def detect_continuous_columns(df: DataFrame, columns: Sequence[str], threshold: int = 100) -> DataFrame:
    """Columns with more distinct numeric values than ``threshold``, or any fractional value."""
    stats = continuous_stats(df, columns)
    return stats.where((F.col("n_distinct") > F.lit(threshold)) | F.col("has_fraction")).select("field_name", "n_distinct")


def _date_and_text_columns(df: DataFrame, include_iso: bool) -> tuple[list[str], list[str]]:
    """The date and text tests for every string column in one pass."""
    formats = DATE_FORMATS if include_iso else DATE_FORMATS[1:]
    fields = df.schema.fields
    always = [f.name for f in fields if isinstance(f.dataType, (T.DateType,) + TIMESTAMP_TYPES)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    flags = _date_text_flags(df, strings, formats)
    dates = [f.name for f in fields if f.name in always or flags.get(f.name, (False, False))[0]]
    text = [c for c in strings if c not in dates and flags.get(c, (False, False))[1]]
    return dates, text


def infer_kinds(
    df: DataFrame,
    threshold: int = 100,
    sample_fraction: float = 0.01,
    seed: int = 42,
    include_iso_dates: bool = True,
) -> DataFrame:
    """One row per column with the first kind whose rule fires: DATE, CATEGORICAL (text), CONTINUOUS, else CATEGORICAL.

    Rows are sampled first (``sample_fraction`` of 1 reads the whole table).
    DISCRETE is never produced.
    """
    data = df if sample_fraction >= 1 else df.sample(fraction=sample_fraction, seed=seed)
    dates, text = _date_and_text_columns(data, include_iso_dates)
    candidates = numeric_candidates(data, dates + text)
    cont = {r["field_name"] for r in detect_continuous_columns(data, candidates, threshold).collect()}
    rows = []
    for c in df.columns:
        if c in dates:
            rows.append((c, DATE))
        elif c in text:
            rows.append((c, CATEGORICAL))
        elif c in cont:
            rows.append((c, CONTINUOUS))
        else:
            rows.append((c, CATEGORICAL))
    return df.sparkSession.createDataFrame(rows, "field_name string, value_type string")
