"""Weighted sampling by inversion of cumulative weights, as joins.

A distribution's values are ordered (weight ascending, then value, NULL
first) and each gets a bin [lower, upper) of the unit interval proportional to
its weight. A draw ``u`` in [0, 1) picks the value whose bin holds it.

Finding the bin is a range join, which Spark has no operator for. Instead the
unit interval is cut into ``B`` equal buckets (B a power of two, so ``u * B``
is exact), each bin is copied to the buckets it overlaps (a guide table, as in
Devroye's *Non-Uniform Random Variate Generation*, 1986), and a draw becomes
an equi-join on (distribution, bucket) plus a bounds check on a handful of
candidates. The guide is profile-sized, so it is broadcast after a size check
and the spine is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.operators.common import BROADCAST_ROW_LIMIT, broadcast_if_small, running_totals

MAX_BUCKETS = 1 << 16


def merge_values(profile: DataFrame, dist_cols: Sequence[str], value_cols: Sequence[str], weight_col: str = "weight") -> DataFrame:
    """Sum the weights of repeated (distribution, value) rows; NULL weights are left out."""
    return (
        profile.where(F.col(weight_col).isNotNull())
        .groupBy(*dist_cols, *value_cols)
        .agg(F.sum(weight_col).alias("weight"))
    )


def _order(value_cols: Sequence[str]) -> list[Column]:
    return [F.col("weight").asc()] + [F.col(c).asc_nulls_first() for c in value_cols]


def cdf_bins(profile: DataFrame, dist_cols: Sequence[str], value_cols: Sequence[str], weight_col: str = "weight") -> DataFrame:
    """Running weight, distribution total and unit-interval bin of each merged value.

    Rows are ordered by weight, then value (NULL first), in a ROWS frame, so
    equal weights still get distinct bins. Zero weights get empty bins; a
    distribution whose total is 0 gets NULL bounds.
    """
    merged = merge_values(profile, dist_cols, value_cols, weight_col)
    out = running_totals(merged, dist_cols, _order(value_cols), "weight").drop("_k", "_idx")
    out = out.withColumnsRenamed({"_cum": "cum_weight", "_total": "total"})
    nonzero = F.col("total") != 0
    return out.withColumn(
        "lower", F.when(nonzero, (F.col("cum_weight") - F.col("weight")) / F.col("total"))
    ).withColumn("upper", F.when(nonzero, F.col("cum_weight") / F.col("total")))


def distribution_bins(
    profile: DataFrame,
    dist_cols: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str = "weight",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merged positive-weight values with their 0-based index, bin [_lo, _hi) and distribution size _k.

    The bins of a distribution tile [0, 1) exactly: each begins where the one before ends.
    """
    rows = profile.where(F.col(weight_col).isNotNull() & (F.col(weight_col) > 0))
    aggs = [F.sum(weight_col).alias("weight")] + [e.alias(n) for n, e in (extra or {}).items()]
    merged = rows.groupBy(*dist_cols, *value_cols).agg(*aggs)
    out = running_totals(merged, dist_cols, _order(value_cols), "weight")
    # The bin before ends at the running sum without this weight; weights are counts, so the difference is exact.
    out = out.withColumn("_lo", (F.col("_cum") - F.col("weight")) / F.col("_total"))
    return out.withColumn("_hi", F.when(F.col("_idx") == F.col("_k") - 1, F.lit(1.0)).otherwise(F.col("_cum") / F.col("_total")))


@dataclass(frozen=True)
class Guide:
    """A bucketed lookup table for weighted draws from many distributions at once.

    ``buckets`` maps each distribution (a tuple of its names) to its own number of buckets.
    """

    df: DataFrame
    dist_cols: tuple[str, ...]
    value_cols: tuple[str, ...]
    buckets: dict[tuple, int]
    rows: int


def build_guide(
    profile: DataFrame,
    dist_cols: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str = "weight",
    extra: Mapping[str, Column] | None = None,
) -> Guide:
    """Guide table over the distributions in ``profile``; only positive weights can be drawn.

    A distribution has as many buckets as values, rounded up to a power of two, so a
    large one doesn't enlarge the others. ``extra`` adds per-value columns carried
    through the merge (aggregate expressions, e.g. an incidence). The guide is
    checkpointed into the shared folder, which cuts the lineage back to the profile
    and lets every later join reuse the same small table.
    """
    binned = distribution_bins(profile, dist_cols, value_cols, weight_col, extra)
    wanted = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("_k").cast("double"))))
    binned = binned.withColumn("_buckets", F.least(wanted, F.lit(float(MAX_BUCKETS))))
    lo_b = F.floor(F.col("_lo") * F.col("_buckets")).cast("int")
    hi_b = F.greatest(F.ceil(F.col("_hi") * F.col("_buckets")).cast("int") - 1, lo_b)
    guide = binned.withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b))).select(
        *dist_cols, *value_cols, *(extra or {}).keys(), "weight", "_lo", "_hi", "_bucket", "_buckets"
    )
    guide = guide.checkpoint(eager=True)
    # One row per distribution: as many as there are profiled fields.
    sizes = guide.groupBy(*dist_cols).agg(F.first("_buckets").alias("_b"), F.count("*").alias("_n")).collect()
    return Guide(guide, tuple(dist_cols), tuple(value_cols), {tuple(r)[:-2]: int(r["_b"]) for r in sizes}, sum(r["_n"] for r in sizes))


def lookup(
    df: DataFrame,
    guide: Guide,
    dist: Mapping[str, object],
    u: Column,
    take: Mapping[str, str],
    how: str = "inner",
    prefix: str = "_g",
) -> DataFrame:
    """Attach the value whose bin holds ``u`` for the distribution named by ``dist``.

    ``dist`` maps each guide distribution column to a column of ``df`` or to a
    plain Python value naming one fixed distribution; ``take`` maps guide columns to output names. ``how="left"`` keeps
    rows whose distribution has nothing to draw, with NULL values.
    """
    g = guide.df.select(*[F.col(c).alias(f"{prefix}{c}") for c in guide.df.columns])
    named = [v for v in dist.values() if isinstance(v, Column)]
    if named:
        # The distributions differ by row: their bucket counts come from a map of a few hundred names at most.
        fixed = {k: v for k, v in dist.items() if not isinstance(v, Column)}
        own = {t: n for t, n in guide.buckets.items() if all(t[guide.dist_cols.index(k)] == v for k, v in fixed.items())}
        places = [guide.dist_cols.index(k) for k, v in dist.items() if isinstance(v, Column)]
        pairs = [F.lit(x) for t, n in own.items() for x in ("\x1f".join(str(t[i]) for i in places), float(n))]
        buckets = F.create_map(*pairs)[F.concat_ws("\x1f", *named)] if pairs else F.lit(None).cast("double")
    else:
        buckets = F.lit(float(guide.buckets.get(tuple(dist[c] for c in guide.dist_cols), 1)))
    left = df.withColumn(f"{prefix}u", u).withColumn(f"{prefix}b", F.floor(F.col(f"{prefix}u") * buckets).cast("int"))
    cond = F.col(f"{prefix}_bucket") == F.col(f"{prefix}b")
    for k, v in dist.items():
        if isinstance(v, Column):
            cond = cond & (F.col(f"{prefix}{k}") == v)
        else:
            # A fixed distribution: filter the guide so only its rows are broadcast.
            g = g.where(F.col(f"{prefix}{k}") == F.lit(v))
    cond = cond & (F.col(f"{prefix}_lo") <= F.col(f"{prefix}u")) & (F.col(f"{prefix}u") < F.col(f"{prefix}_hi"))
    # The guide was counted when built; only a guide under the bound is broadcast.
    g = F.broadcast(g) if guide.rows <= BROADCAST_ROW_LIMIT else g
    joined = left.join(g, cond, how)
    out = joined.select(
        *[F.col(c) for c in left.columns if c not in (f"{prefix}u", f"{prefix}b")],
        *[F.col(f"{prefix}{src}").alias(dst) for src, dst in take.items()],
    )
    return out


def sample_grid(spine: DataFrame, profile: DataFrame, dist_cols: Sequence[str]) -> DataFrame:
    """Pair every spine row with every distinct distribution of ``profile``.

    The distinct distributions are a handful of names per table; they are
    counted before being broadcast.
    """
    fields = profile.select(*dist_cols).distinct()
    return spine.crossJoin(broadcast_if_small(fields))
