"""A compact test that keeps large rows out of shuffles they have no part in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The test has 2**BITS places, held by at most 2**(BITS - 6) rows of 64: a few megabytes, however many ids there are.
BITS = 24


def _place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value.cast("long")), F.lit(1 << BITS))


def split_by_membership(rows: DataFrame, column: str, ids: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Divide rows in two: those whose long id in ``column`` may be in column ``name`` of ``ids``, and those whose id is not there.

    Join the first part alone. Neither part is shuffled. With tens of millions of ids the
    test fills up and puts most rows in the first part, which costs time but changes no result.
    """
    taken = ids.select(_place(F.col(name)).alias("_place")).groupBy((F.col("_place") / 64).cast("int").alias("_word"))
    words = F.broadcast(taken.agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_bits")))
    place = _place(rows[column])
    is_set = words["_bits"].bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))) != 0
    held = ((place / 64).cast("int") == words["_word"]) & is_set
    return rows.join(words, held, "left_semi"), rows.join(words, held, "left_anti")
