"""Keyed, repeatable random draws.

``rand(seed)`` depends on how rows are partitioned, so it cannot give the same
rows on a re-run or after a lost executor recomputes a partition. Every draw
here is instead a pure function of (seed, stream name, row key), in the manner
of counter-based generators: a 64-bit hash of those parts, of which the top 53
bits become a double in [0, 1). Keying on an entity makes a value constant over
all of the entity's records without a window or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = "Column | str"

_TWO_53 = float(2**53)


def _sql_literal(v: object) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"{v}L"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_key(k: object) -> str:
    if isinstance(k, str):
        return "`" + k.replace("`", "``") + "`"
    if isinstance(k, Literal):
        return _sql_literal(k.value)
    raise TypeError(k)


class Literal:
    """A constant draw-key part, written into the expression text."""

    def __init__(self, value: object):
        self.value = value


def uniform_sql(seed: int, stream: str, keys: Sequence[object]) -> str:
    """SQL text of ``uniform`` for keys given as column names or ``Literal`` parts."""
    parts = ", ".join([_sql_literal(int(seed)), _sql_literal(str(stream))] + [_sql_key(k) for k in keys])
    return f"(CAST(shiftrightunsigned(xxhash64({parts}), 11) AS DOUBLE) / 9007199254740992D)"


def _as_cols(keys: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(keys, (Column, str)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw_hash(seed: int, stream: str, keys: Sequence[Column | str] | Column | str) -> Column:
    """A 64-bit hash of the seed, the stream name and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(str(stream)), *_as_cols(keys))


def uniform(seed: int, stream: str, keys: Sequence[Column | str] | Column | str) -> Column:
    """A uniform double in [0, 1) that depends only on seed, stream and keys.

    Keys given as column names (or ``Literal`` parts) are written as one SQL
    expression, which builds far faster than composing Column objects.
    """
    if isinstance(keys, (str, Literal)):
        keys = [keys]
    if not isinstance(keys, Column) and all(isinstance(k, (str, Literal)) for k in keys):
        return F.expr(uniform_sql(seed, stream, keys))
    keys = [k.value if isinstance(k, Literal) else k for k in keys] if not isinstance(keys, Column) else keys
    keys = [F.lit(k) if not isinstance(k, (Column, str)) else k for k in keys] if not isinstance(keys, Column) else keys
    h = draw_hash(seed, stream, keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_index(u: Column, n: Column | int) -> Column:
    """Map a uniform ``u`` in [0, 1) to a whole number in [0, n)."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.least(F.floor(u * n_col), n_col - 1).cast("long")
