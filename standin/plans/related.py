"""Profile and generate tables that refer to one another, without a preset.

The caller declares each table's keys and the kinds of its fields. Tables are read from
and written to a database of the catalog, or a folder of Parquet tables. Generated
tables join as the real ones do: a child row holds the key of the row that it was drawn for.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from standin.functions.draws import uniform
from standin.functions.keys import unique_key
from standin.operators.generate import FieldTables, field_tables, generate_fields, profile_fields_by_kind
from standin.operators.profile import profile_fields, profile_relationship
from standin.operators.reshape import conform_schema
from standin.operators.sampling import Guide, build_guide, lookup
from standin.schema import PLAIN_KINDS, RELATIONSHIP
from standin.sources.store import write_profile_slices
from standin.sources.tables import read_profile_store, read_table, table_path, write_table

#: Rows that one parent's children are made in at a time.
STEP = 10_000


@dataclass(frozen=True)
class RelatedTable:
    """One table of a database: its keys and the kinds of its fields."""

    name: str
    #: Columns that name a row, the row's own one last.
    key: tuple[str, ...]
    kinds: Mapping[str, str]
    #: Columns that refer to other rows.
    foreign_keys: tuple[str, ...] = ()
    #: The foreign key along which rows are generated, and its table; none for the tables at the top.
    parent_key: str | None = None
    parent: str | None = None
    #: Shape of generated keys; without one, rows are numbered from 1 within their parent.
    key_pattern: str | None = None
    #: Columns and types of the generated table, as in CREATE TABLE.
    schema: str = ""


def profile_related(
    spark: SparkSession,
    source: str,
    tables: Sequence[RelatedTable],
    store_path: str,
    summaries: Mapping[str, Callable[[DataFrame, str], DataFrame]] | None = None,
    minimum: int = 5,
    rounding: int = 5,
) -> DataFrame:
    """Profile all tables into one store: the declared fields by kind, and children per parent for every foreign key.

    ``summaries`` holds the caller's own kinds. Undeclared columns give no rows, and keys can't be declared, so no key
    value is ever profiled. Returns the store read back.
    """
    found = None
    for table in tables:
        keys = {*table.key, *table.foreign_keys} & set(table.kinds)
        if keys:
            raise ValueError(f"{table.name}: keys {sorted(keys)} can't be profiled by value")
        df = read_table(spark, source, table.name)
        parts = [profile_fields(df.select(*table.kinds), table.kinds, table.name, None, minimum, rounding, summaries)]
        parts += [profile_relationship(df, table.key, parent, table.name) for parent in table.foreign_keys]
        for part in parts:
            found = part if found is None else found.unionByName(part)
    write_profile_slices(found, store_path, [t.name for t in tables])
    return read_profile_store(spark, store_path).where(F.col("table_name").isin([t.name for t in tables]))


def unfold(df: DataFrame, count: str, keep: Sequence[str], number: str) -> DataFrame:
    """Repeat each row as often as its ``count`` says, numbered from 0; rows with none or NULL go.

    A large count is unfolded in two steps, so it is never held as one list.
    """
    counted = df.where(F.col(count) > 0).withColumn(count, F.col(count).cast("long"))
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(STEP).cast("long"))).alias("_from"))
    return blocks.select(*keep, F.explode(F.sequence("_from", F.least(F.col("_from") + STEP, count) - 1)).alias(number))


def _with_children(spine: DataFrame, children: Guide, table: RelatedTable, indexes: Sequence[str], seed: int) -> DataFrame:
    """One row per child: each row of the spine draws how many it has and numbers them from 0. There is no upper limit."""
    u = uniform(seed, f"children:{table.name}:{table.parent_key}", list(indexes))
    wanted = {"table_name": table.name, "field_name": table.key[-1], "value_string": table.parent_key}
    drawn = lookup(spine, children, wanted, u, {"value_numeric": "_n"})
    return unfold(drawn, "_n", indexes, f"_i{len(indexes)}")


def generate_related(
    spark: SparkSession,
    profile: DataFrame,
    tables: Sequence[RelatedTable],
    n_top: int,
    target: str,
    seed: int,
    as_kinds: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Generate and write all tables from their profile alone; parents come before their children in ``tables``.

    A table at the top has ``n_top`` rows; each row of any table draws its number of rows in a child table, and every
    row is written, with children or without. Keys never repeat within a table, nor between a table and its
    ancestors of one pattern. Every value depends on the seed and the row's place in the hierarchy, so child tables repeat their
    parents' keys without a join, and rerunning gives the same rows however they are dealt out. ``as_kinds``
    names, for the caller's own kinds, the kind whose draws they follow. Fields without profile rows are NULL.
    """
    for own, known in (as_kinds or {}).items():
        profile = profile.withColumn("value_type", F.when(F.col("value_type") == own, known).otherwise(F.col("value_type")))
    values: FieldTables = field_tables(profile)
    children = build_guide(profile.where(F.col("value_type") == RELATIONSHIP), ["table_name", "field_name", "value_string"], ["value_numeric"])
    spines: dict[str, tuple[DataFrame, list[str]]] = {}
    patterns: dict[str, str | None] = {}
    written = {}
    for table in tables:
        if table.parent is None:
            spine, indexes = spark.range(n_top).withColumnRenamed("id", "_i0"), ["_i0"]
        else:
            above, indexes = spines[table.parent]
            spine, indexes = _with_children(above, children, table, indexes, seed), [*indexes, f"_i{len(indexes)}"]
        spines[table.name], patterns[table.name] = (spine, indexes), table.key_pattern

        def key(name: str, places: Sequence[str]):
            if patterns[name] is None:
                return F.col(places[-1]) + 1
            # A top row counts as child -1 of itself, so its key differs from all its children's.
            numbers = [F.col(places[0]), *(F.col(p) + 1 for p in places[1:])] if len(places) > 1 else [F.col(places[0]), F.lit(0).cast("long")]
            return unique_key(patterns[name], numbers, seed, "key")

        rows = spine.withColumn(table.key[-1], key(table.name, indexes))
        if table.parent is not None:
            rows = rows.withColumn(table.parent_key, key(table.parent, indexes[:-1]))
        fields = profile_fields_by_kind(profile, table.name, PLAIN_KINDS)
        rows = generate_fields(rows, profile, table.name, indexes, seed, fields=fields, tables=values)
        written[table.name] = write_table(conform_schema(rows, T.StructType.fromDDL(table.schema)), table_path(target, table.name))
    return written
