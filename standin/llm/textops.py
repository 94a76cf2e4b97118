"""Array operations on whole columns of text.

An Arrow string column is one run of bytes plus offsets. These helpers cut it
into blocks of whole texts and find and hash words for a block at once, so no
Python string is made per word. Blocks hold half a megabyte; a longer text
forms a block of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Bytes that separate words: space and the controls 09 to 0D.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240229)
BYTE_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = int(_RNG.integers(1, 1 << 60)) * 8 + 5
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PLACE = _RNG.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
    # Workers stay on for later tasks; what they no longer use goes back to the system.
    pa.default_memory_pool().release_unused()


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: element i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; equal bytes give equal hashes wherever they stand."""
    h = (prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(prefix))[starts]
    return mix(h + (ends - starts).astype(np.uint64) * PLACE[7])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in a block (A-Z lower-cased), its start, and word offsets per text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts] = True
    last[cuts] = True
    starts, ends = np.flatnonzero(first[: len(data)]), np.flatnonzero(last)
    return span_hash(prefix_hash(LOWER[data]), starts, ends), starts, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes) for every text of a column.

    A text with fewer than ``size`` words is one shingle of all its words; a text
    without words has none.
    """
    for row, _end, data, offsets in text_blocks(column):
        w, _, bounds = words(data, offsets)
        runs = np.zeros(max(0, len(w) - size + 1), np.uint64)
        for k in range(size):
            runs += w[k : k + len(runs)] * PLACE[k]
        runs = mix(runs)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b - a >= size:
                s = np.sort(runs[a : b - size + 1])
                yield row + i, s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif b > a:
                yield row + i, mix((w[a:b] * PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield row + i, w[:0]


def fixed_bytes(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All values of a binary column without nulls end to end, as numbers of one kind, without a copy where it is one piece."""
    parts = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if len(chunk) and data is not None else np.zeros(0, np.uint8))
    return (parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint8), *parts])).view(kind)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1 << 16) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream sorted by long columns into tables of whole groups.

    Yields (table, bounds of its groups); a table has about ``rows`` rows, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < rows:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table[k].to_numpy() for k in keys]
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        bounds = np.flatnonzero(new)
        if batch is None:
            if table.num_rows:
                yield table, np.append(bounds, table.num_rows)
            return
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), bounds
            table = table.slice(bounds[-1])
        held = table.to_batches()
