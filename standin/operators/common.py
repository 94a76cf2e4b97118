"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on rows for a side that may be broadcast. A broadcast copy goes
# to every executor, so only frames whose size was counted and found below
# this bound are hinted; anything larger takes a shuffled join instead.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting ``df`` and finding it under ``limit`` rows.

    Used for profile-sized frames (distributions, key lists, configuration),
    which are aggregates and stay small, but are counted to prove it.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def round_half_up_multiple(n: Column, rounding: int) -> Column:
    """Round a whole count half up to a multiple of ``rounding`` (7 -> 5, 8 -> 10 at 5)."""
    r = F.lit(int(rounding)).cast("long")
    return F.floor((F.lit(2) * n.cast("long") + r) / (F.lit(2) * r)).cast("long") * r


def _sorted_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned and sorted, with its partition number and place in it, written once.

    Later steps read the checkpoint: a second sort could split equal rows at another place.
    """
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id packs (partition id << 33) + position in partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return placed.withColumn("_local", local).drop("_mid").checkpoint(eager=True)


def row_positions(df: DataFrame, order: Sequence[Column | str], name: str = "_pos") -> DataFrame:
    """Add a 0-based position in a total order, computed without a single-task window.

    The rows are range-partitioned and sorted by ``order``; each partition's
    offset is the count of rows in the partitions before it. Only the
    per-partition counts (one row per partition) are combined in one place.
    """
    placed = _sorted_once(df, [F.col(c) if isinstance(c, str) else c for c in order])
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    out = placed.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Add, per group, ``_cum`` (running sum of ``value``), ``_total``, ``_k`` (rows) and ``_idx`` (0-based place).

    A large group is spread over many range partitions: each sums its own part, and the
    parts' sums, one row per partition and group, give the offsets.
    """
    placed = _sorted_once(df, [*[F.col(c) for c in groups], *order])
    parts = placed.groupBy("_pid", *groups).agg(F.sum(value).alias("_part"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_pid").alias("_p"),
        *[F.col(c).alias(f"_g_{c}") for c in groups],
        F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_skip"),
        F.sum("_part").over(whole).alias("_total"),
        F.sum("_rows").over(whole).alias("_k"),
    )
    own = Window.partitionBy("_pid", *groups).orderBy("_local")
    local = placed.withColumn("_own", F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_at", F.row_number().over(own))
    cond = F.col("_pid") == F.col("_p")
    for c in groups:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return local.join(parts, cond).select(
        *df.columns, (F.col("_before") + F.col("_own")).alias("_cum"), "_total", "_k", (F.col("_skip") + F.col("_at") - 1).cast("int").alias("_idx")
    )
