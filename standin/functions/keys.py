"""Random-looking keys that never repeat.

Each key spells out the row's number, shuffled by a keyed permutation, in the characters
that a pattern allows. Different numbers give different keys, so no join or check for
repeats is needed, and the numbers can't be read off without the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from standin.functions.draws import uniform, uniform_index
from standin.functions.patterns import UnsupportedPattern, fixed_classes

#: Numbers have two halves of so many bits; four rounds mix one half into the other.
HALF = 31
ROUNDS = 4
NUMBERS = 1 << (2 * HALF)


def permuted(number: Column, seed: int, stream: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to 2**62 - 1."""
    mask = F.lit((1 << HALF) - 1)
    left, right = F.shiftright(number, HALF), number.bitwiseAND(mask)
    for i in range(ROUNDS):
        mixed = F.xxhash64(F.lit(seed), F.lit(f"{stream}:{i}"), right).bitwiseAND(mask)
        left, right = right, left.bitwiseXOR(mixed)
    return F.shiftleft(left, HALF).bitwiseOR(right)


def unique_key(pattern: str, numbers: Sequence[Column | str], seed: int, stream: str) -> Column:
    """A text that fully matches ``pattern`` and differs for every combination of ``numbers`` (longs from 0 to 2**62 - 1).

    The pattern may hold literals and character classes, repeated a fixed number of times. It must
    have room for all numbers: 62 letters and digits take 11 places for each. Places that are left over
    are filled at random.
    """
    columns = [F.col(n) if isinstance(n, str) else n for n in numbers]
    classes = fixed_classes(pattern)
    parts, waiting = [], list(enumerate(columns))
    number, room = None, NUMBERS
    for place, chars in enumerate(classes):
        if len(chars) == 1:
            parts.append(F.lit(chars))
            continue
        if room >= NUMBERS and waiting:
            i, column = waiting.pop(0)
            number, room = permuted(column.cast("long"), seed, f"{stream}:{i}"), 1
        if room < NUMBERS:
            digit = F.call_function("div", number, F.lit(room))
            room *= len(chars)
        else:
            digit = uniform_index(uniform(seed, f"{stream}:fill:{place}", columns), len(chars))
        parts.append(F.substring(F.lit(chars), (digit % len(chars)).cast("int") + 1, 1))
    if waiting or room < NUMBERS:
        raise UnsupportedPattern(f"{pattern!r} has too few places for keys that never repeat")
    return F.concat(*parts)
