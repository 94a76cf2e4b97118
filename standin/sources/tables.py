"""Scans and sinks: tagged reads, table writes, positional inserts, profile slices.

Tables lie in a folder of Parquet tables or in a database of the session's catalog.
Locations with a slash are paths (write ``./tables`` for a folder beside the program);
all others are names in the catalog.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.schema import PROFILE_COLUMNS, PROFILE_SCHEMA
from standin.sources.storage import list_children, path_exists


def is_path(location: str) -> bool:
    """Whether a location is a path rather than a name in the catalog."""
    return "/" in location


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables or in a database."""
    return f"{root.rstrip('/')}/{name}.parquet" if is_path(root) else f"{root}.{name}"


def table_exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a table at a path or under a name."""
    return path_exists(spark, location) if is_path(location) else spark.catalog.tableExists(location)


def open_table(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The table at a path or under a name, with its stored schema."""
    return spark.read.format(fmt).load(location) if is_path(location) else spark.table(location)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables in a folder of Parquet tables or in a database, sorted."""
    if not is_path(root):
        return sorted(t.name for t in spark.catalog.listTables(root) if not t.isTemporary)
    return sorted(n.removesuffix(".parquet") for n in list_children(spark, root) if not n.startswith(("_", ".")))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables or from a database, with its stored schema."""
    return open_table(spark, table_path(root, name))


def scan_tagged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a source table and tag every row with the table's name.

    The tag lets many tables flow through one union and be told apart later.
    """
    return read_table(spark, root, name).withColumn("table_name", F.lit(name))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write ``df`` to a path, or under a name in the catalog, and return it read back with ``df``'s schema.

    Reading back with the written schema keeps partition columns typed as they
    were (a NULL partition value comes back as NULL, not as a placeholder) and
    restores the original column order.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    spark = df.sparkSession
    if not is_path(path):
        writer.saveAsTable(path)
        return spark.table(path).select(*df.columns)
    writer.save(path)
    back = spark.read.format(fmt).schema(df.schema).load(path)
    return back.select(*df.columns)


def create_empty_table(spark: SparkSession, schema: T.StructType, path: str, fmt: str = "parquet") -> DataFrame:
    """Create a table holding no rows, only ``schema``."""
    return write_table(spark.createDataFrame([], schema), path, mode="overwrite", fmt=fmt)


def insert_rows(spark: SparkSession, df: DataFrame, path: str, overwrite: bool = False, fmt: str = "parquet") -> bool:
    """Append (or replace) the rows of an existing table, in the target's column order.

    Columns are picked from ``df`` by the target's names and cast to the
    target's types. Returns False, writing nothing, when the target is missing.
    """
    if not table_exists(spark, path):
        return False
    target = open_table(spark, path, fmt).schema
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    if not is_path(path):
        aligned.write.insertInto(path, overwrite=overwrite)
        return True
    aligned.write.mode("overwrite" if overwrite else "append").format(fmt).save(path)
    return True


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile store with the fixed profile schema, in profile column order."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(path).select(*PROFILE_COLUMNS)


def load_profile(profile: DataFrame, table_name: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """One table's slice of a profile store, optionally limited to some kinds.

    The filter sits on ``table_name`` (the store's partition column), so a
    store written by ``standin`` is pruned to one folder. Warns when empty.
    """
    out = profile.where(F.col("table_name") == F.lit(table_name))
    if kinds:
        out = out.where(F.col("value_type").isin(list(kinds)))
    if out.isEmpty():
        warnings.warn(f"profile slice for table {table_name!r} is empty", stacklevel=2)
    return out
