"""Fixed layouts shared by every stage: the profile table and the long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of profile rows. The kind says which value slots of a row are filled.
CATEGORICAL = "CATEGORICAL"
DISCRETE = "DISCRETE"
DATE = "DATE"
CONTINUOUS = "CONTINUOUS"
RELATIONSHIP = "RELATIONSHIP"
DEMOGRAPHIC_CATEGORICAL = "DEMOGRAPHIC_CATEGORICAL"
DEMOGRAPHIC_DATE = "DEMOGRAPHIC_DATE"
ID = "ID"

PLAIN_KINDS = (CATEGORICAL, DISCRETE, DATE, CONTINUOUS)
ENTITY_KINDS = (DEMOGRAPHIC_CATEGORICAL, DEMOGRAPHIC_DATE)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("value_string", T.StringType()),
        T.StructField("value_numeric", T.DoubleType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("value_string_array", T.ArrayType(T.StringType())),
        T.StructField("value_numeric_array", T.ArrayType(T.DoubleType())),
        T.StructField("weight", T.DoubleType()),
        T.StructField("weight_array", T.ArrayType(T.DoubleType())),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

LONG_VALUE_SLOTS = T.StructType(
    [
        T.StructField("value_string", T.StringType()),
        T.StructField("value_numeric", T.DoubleType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("value_timestamp", T.TimestampNTZType()),
    ]
)


def to_profile(df: DataFrame, **literals: object) -> DataFrame:
    """Project ``df`` onto the ten profile columns, in profile order.

    Columns missing from ``df`` become typed NULLs; keyword arguments give
    literal values for columns (``table_name="t"``).
    """
    cols: list[Column] = []
    present = set(df.columns)
    for field in PROFILE_SCHEMA.fields:
        if field.name in literals:
            c = F.lit(literals[field.name]).cast(field.dataType)
        elif field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
