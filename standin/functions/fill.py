"""Columns filled by keyed draws: choices, bounded integers and alphabet strings.

Each builder returns a native Column, so filling a billion-row table is one
projection inside whole-stage code generation, with no Python per row. A
value depends only on (seed, stream, row key): rows sharing a key get the same
value, and re-running a lost task gives the same rows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from standin.functions.draws import uniform, uniform_index

# Named alphabets for random strings. These are the usual character sets of
# Python's ``string`` module and a few common combinations of them.
ALPHABETS = {
    "printable": string.printable,
    "letters": string.ascii_letters,
    "uppercase": string.ascii_uppercase,
    "lowercase": string.ascii_lowercase,
    "digits": string.digits,
    "punctuation": string.punctuation,
    "nondigits": string.ascii_letters + string.punctuation,
    "nonletters": string.digits + string.punctuation,
    "whitespace": string.whitespace,
    "nonwhitespace": string.printable.strip(),
    "normal": string.ascii_letters + string.digits + " ",
    "word": string.ascii_letters + string.digits + "_",
    "nonword": "".join(c for c in string.printable if c not in string.ascii_letters + string.digits + "_"),
    "unambiguous": "".join(c for c in string.ascii_letters + string.digits if c not in "0O1lI"),
    "postalsafe": string.ascii_letters + string.digits + " .-#/",
    "urlsafe": string.ascii_letters + string.digits + "-._~",
    "domainsafe": string.ascii_letters + string.digits + "-",
}


def resolve_alphabet(alphabet: str, exclude: str = "") -> str:
    """A named alphabet (or the given characters), minus ``exclude``, duplicates removed."""
    chars = ALPHABETS.get(alphabet, alphabet)
    seen: dict[str, None] = {}
    for c in chars:
        if c not in exclude:
            seen.setdefault(c, None)
    out = "".join(seen)
    if not out:
        raise ValueError("alphabet is empty after exclusions")
    return out


def fill_choice(
    values: Sequence[object],
    keys: Sequence[Column | str],
    seed: int,
    stream: str,
    weights: Sequence[float] | None = None,
) -> Column:
    """One of ``values``, weighted by ``weights`` or uniform, drawn per row key."""
    if not values:
        raise ValueError("no values to choose from")
    w = [float(x) for x in (weights or [1.0] * len(values))]
    if len(w) != len(values) or any(x < 0 for x in w) or sum(w) <= 0:
        raise ValueError("weights must be non-negative, one per value, with a positive total")
    total = sum(w)
    r = uniform(seed, stream, keys) * F.lit(total)
    cum = 0.0
    expr = None
    last = max(i for i, x in enumerate(w) if x > 0)
    for i, (v, x) in enumerate(zip(values, w)):
        if x <= 0:
            continue
        cum += x
        if i == last:
            expr = F.lit(v) if expr is None else expr.otherwise(F.lit(v))
            break
        expr = (F.when if expr is None else expr.when)(r < F.lit(cum), F.lit(v))
    return expr


def fill_integer(lower: Column | int, upper: Column | int, keys: Sequence[Column | str], seed: int, stream: str) -> Column:
    """A uniform whole number in [lower, upper], both inclusive; NULL if a bound is NULL or upper < lower."""
    lo = (F.lit(lower) if isinstance(lower, int) else lower).cast("long")
    hi = (F.lit(upper) if isinstance(upper, int) else upper).cast("long")
    span = hi - lo + F.lit(1)
    value = lo + uniform_index(uniform(seed, stream, keys), span)
    return F.when(hi >= lo, value)


def _shuffle_chars(chars: Column, keys: list[Column], seed: int, stream: str) -> Column:
    """Shuffle an array of characters by sorting on a keyed hash of each position."""
    tagged = F.transform(
        chars, lambda x, i: F.struct(F.xxhash64(F.lit(seed), F.lit(stream + ":shuffle"), *keys, i).alias("h"), x.alias("c"))
    )
    return F.transform(F.array_sort(tagged), lambda s: s["c"])


def fill_alphabet(
    keys: Sequence[Column | str],
    seed: int,
    stream: str,
    alphabet: str = "printable",
    min_length: int = 1,
    max_length: int = 10,
    include: str = "",
    exclude: str = "",
) -> Column:
    """A random string over a named or custom alphabet, length in [min_length, max_length].

    ``include`` characters are part of every string, count toward its length
    and sit at random positions; ``exclude`` characters never appear.
    """
    if max_length < min_length or max_length < len(include):
        raise ValueError("length range cannot hold the included characters")
    chars = resolve_alphabet(alphabet, exclude)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if min_length == max_length:
        length = F.lit(min_length)
    else:
        length = F.lit(min_length) + uniform_index(uniform(seed, stream + ":length", key_cols), max_length - min_length + 1)
    body_len = F.greatest(length - F.lit(len(include)), F.lit(0)).cast("int")
    positions = F.slice(F.sequence(F.lit(0), F.lit(max_length)), 1, body_len)
    n = len(chars)
    body = F.transform(
        positions,
        lambda i: F.substring(
            F.lit(chars),
            (uniform_index(uniform(seed, stream + ":char", key_cols + [i]), n) + F.lit(1)).cast("int"),
            1,
        ),
    )
    if include:
        body = _shuffle_chars(F.concat(body, F.array(*[F.lit(c) for c in include])), key_cols, seed, stream)
    return F.array_join(body, "")
