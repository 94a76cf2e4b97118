"""Derived columns of episode tables: ages, code families and date ordering.

All are single native expressions over a row, so a recipe of dozens of them is
one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Infant age bands: (largest number of days in the band, fractional age, age code).
# Below one day (negatives too) is the first band; 365 days and over count years.
INFANT_BANDS = [
    (0, 0.002, 7001),
    (6, 0.010, 7002),
    (28, 0.048, 7003),
    (90, 0.167, 7004),
    (181, 0.375, 7005),
    (272, 0.625, 7006),
    (364, 0.875, 7007),
]
# Ages from this many days on are reported as 120 years.
OLDEST_DAYS = 43_800
OLDEST_AGE = 120


def month_of_birth(mmyyyy: Column) -> Column:
    """The first day of the month named by ``MMyyyy`` text; NULL if missing, malformed or impossible."""
    ok = mmyyyy.rlike(r"^[0-9]{6}$")
    return F.when(ok, F.try_to_date(F.concat(F.lit("01"), mmyyyy), "ddMMyyyy"))


def _days(ref_date: Column, birth: Column) -> Column:
    return F.datediff(ref_date, birth)


def fractional_age(ref_date: Column, birth: Column) -> Column:
    """Age in years as a double, with fixed fractions for infant bands and 120 for the oldest."""
    d = _days(ref_date, birth)
    expr = None
    for top, frac, _code in INFANT_BANDS:
        cond = d <= F.lit(top)
        expr = F.when(cond, F.lit(frac)) if expr is None else expr.when(cond, F.lit(frac))
    expr = expr.when(d < F.lit(OLDEST_DAYS), d / F.lit(365.0)).otherwise(F.lit(float(OLDEST_AGE)))
    return F.when(d.isNotNull(), expr)


def age_code(ref_date: Column, birth: Column) -> Column:
    """Age as an integer code: 7001 to 7007 for infant bands, whole years (half up) to 120."""
    d = _days(ref_date, birth)
    expr = None
    for top, _frac, code in INFANT_BANDS:
        cond = d <= F.lit(top)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    years = F.floor((F.lit(2) * d + F.lit(365)) / F.lit(730)).cast("int")
    expr = expr.when(d < F.lit(OLDEST_DAYS), years).otherwise(F.lit(OLDEST_AGE))
    return F.when(d.isNotNull(), expr).cast("int")


def decode_age_code(code: Column) -> Column:
    """Infant codes 7001 to 7007 to their band fractions; any other value unchanged, as a double."""
    expr = None
    for _top, frac, c in INFANT_BANDS:
        cond = code == F.lit(c)
        expr = F.when(cond, F.lit(frac)) if expr is None else expr.when(cond, F.lit(frac))
    return expr.otherwise(code.cast("double"))


def truncate_codes(df: DataFrame, sources: Sequence[str], targets: Sequence[str], width: int = 3) -> DataFrame:
    """Add ``targets[i]`` = first ``width`` characters of ``sources[i]``, as stored."""
    return df.withColumns({t: F.substring(F.col(s), 1, width) for s, t in zip(sources, targets)})


def concat_codes(cols: Sequence[Column]) -> Column:
    """Comma-join a code family in order; NULL leaves an empty position; trailing commas go."""
    joined = F.array_join(F.array(*[F.coalesce(c, F.lit("")) for c in cols]), ",")
    return F.regexp_replace(joined, ",+$", "")


PLACEHOLDER_CODES = ("&", "-")
MAX_CODE_COUNT = 24


def count_codes(cols: Sequence[Column], cap: int = MAX_CODE_COUNT) -> Column:
    """Count codes that are not NULL and not a placeholder ('&' or '-'), capped; 0 becomes NULL."""
    total = None
    for c in cols:
        one = F.when(c.isNotNull() & ~c.isin(*PLACEHOLDER_CODES), F.lit(1)).otherwise(F.lit(0))
        total = one if total is None else total + one
    n = F.least(total, F.lit(cap)).cast("int")
    return F.when(n > 0, n)


def order_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort the values of ``cols`` within each row, ascending, NULLs last, all assigned at once."""
    if not cols:
        return df
    # Sorting (is NULL, value) pairs puts NULLs last with the built-in sort.
    pairs = F.sort_array(F.array(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in cols]))
    tmp = "_ordered_values"
    out = df.withColumn(tmp, pairs)
    return out.withColumns({c: F.get(F.col(tmp), i)["v"] for i, c in enumerate(cols)}).drop(tmp)
