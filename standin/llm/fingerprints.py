"""SimHash fingerprints of texts, and the search for those that differ in few bits.

Every pair of neighbouring words is hashed to ``BITS`` bits and votes with its weight on each bit
of the text's fingerprint, so texts that share most of their pairs agree in most bits.
Everything is built-in expressions: one pass over the words, in the task that read the text where
the rows are already dealt out by ``keys``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 256
WORDS = BITS // 64
#: A word with the one after it; the last word stands alone. White space is ASCII.
TERM = r"(?=(\S+(?:\s+\S+)?))\S+"
#: Longer pairs of words are rarer and say more about a text, so length is a term's weight, up to this one.
HEAVIEST = 32
#: Picks bit k and bit k + 32 of a hash into two counters of 32 bits each.
LANES = (1 << 32) + 1


def fingerprints(texts: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The fingerprint of each text, as ``keys`` and ``fingerprint`` (64 hexadecimal digits).

    A-Z and other capitals are lower-cased, so texts that differ in case alone have equal
    fingerprints. A null text, or one without words, has all bits 0. Rows that share their keys
    count as one text. A text's weights may add up to 2**31, some 100 million words.
    """
    terms = texts.select(*keys, F.explode_outer(F.regexp_extract_all(F.lower(F.col(text).cast("string")), F.lit(TERM), F.lit(1))).alias("_term"))
    terms = terms.select(*keys, F.least(F.coalesce(F.length("_term"), F.lit(0)), F.lit(HEAVIEST)).cast("long").alias("_weight"), F.xxhash64("_term").alias("_h0"))
    for w in range(1, WORDS):
        terms = terms.withColumn(f"_h{w}", F.xxhash64(f"_h{w - 1}"))
    votes = [F.sum(F.shiftrightunsigned(f"_h{w}", k).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_v{w}_{k}") for w in range(WORDS) for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *votes)

    def word(w: int) -> Column:
        """Bits on which more than half of the weight voted 1."""
        sums = F.array(*[F.col(f"_v{w}_{k}") for k in range(32)])
        low = F.transform(sums, lambda v: v.bitwiseAND(F.lit((1 << 32) - 1)))
        both = F.concat(low, F.transform(sums, lambda v: F.shiftrightunsigned(v, 32)))
        bits = F.transform(both, lambda v: F.when(v * 2 > F.col("_total"), F.lit("1")).otherwise(F.lit("0")))
        return F.lpad(F.conv(F.array_join(bits, ""), 2, 16), 16, "0")

    return counted.select(*keys, F.lower(F.concat(*[word(w) for w in range(WORDS)])).alias("fingerprint"))


def _word(fingerprint: Column, w: int) -> Column:
    """64 bits of a fingerprint as a long."""
    half = [F.conv(F.substring(fingerprint, 16 * w + 8 * i + 1, 8), 16, 10).cast("long") for i in (0, 1)]
    return F.shiftleft(half[0], 32).bitwiseOR(half[1])


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(_word(a, w).bitwiseXOR(_word(b, w))) for w in range(WORDS)])


def likeness(a: Column, b: Column) -> Column:
    """What two fingerprints tell about the share of weight that their texts have in common: 1 for equal ones, about 0 for unlike texts."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def fingerprints_within(queries: DataFrame, stored: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint``. Fingerprints are cut into ``radius`` + 1 blocks; of two that
    differ in fewer bits than there are blocks, one block is equal. So the stored ones are kept in one table for
    each block, keyed by it, and a query meets only those that share a block with it. Each distinct fingerprint
    is searched once: returns ``query``, ``found`` and ``distance``, without repeats; join them with the rows that
    hold them. The result has as many rows as there are such pairs, which can be many where thousands of
    different fingerprints lie close together. Null fingerprints are not found. ``radius`` is at most 31.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be from 0 to 31")
    digits = BITS // 4
    cuts = [digits * i // (radius + 1) for i in range(radius + 2)]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        fingerprint = F.col("fingerprint")
        blocks = F.array(*[F.substring(fingerprint, a + 1, b - a) for a, b in zip(cuts, cuts[1:])])
        distinct = frame.select("fingerprint").filter("fingerprint is not null").distinct()
        return distinct.select(fingerprint.alias(name), F.posexplode(blocks).alias("_table", "_block"))

    pairs = tables(queries, "query").join(tables(stored, "found"), ["_table", "_block"])
    # A pair that shares several blocks is kept in the first of their tables.
    earlier = [F.substring("query", a + 1, b - a) == F.substring("found", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    first = reduce(lambda rest, i: F.when(earlier[i], F.lit(i)).otherwise(rest), reversed(range(len(earlier))), F.lit(len(earlier)))
    pairs = pairs.filter(first == F.col("_table")).withColumn("distance", distance(F.col("query"), F.col("found")))
    return pairs.filter(F.col("distance") <= radius).select("query", "found", "distance")
