"""Whitening of embeddings along the leading axes of their covariance.

The covariance is summed by tasks; only its d x d entries reach the driver. There
each leading eigenvalue is isolated by slicing the spectrum: the signs of the pivots
of an LDLᵀ factorisation of the covariance, shifted by x, tell how many eigenvalues
exceed x. Once an interval holds one eigenvalue, Rayleigh quotient iteration finds it
with its axis, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that a task handles at a time.
CHUNK = 1 << 20
#: Pivots smaller than this share of the largest entry beside them are taken in pairs.
PIVOT = (1 + 17**0.5) / 8


# --------------------------------------------------------------------------- spectrum of one matrix


def count_above(a: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of the symmetric matrix ``a`` above ``shift``: the positive pivots of an LDLᵀ factorisation.

    Each step eliminates the largest diagonal entry or, where that one is small, the pair
    of rows around the largest other entry; such a pair has one eigenvalue of either sign.
    """
    a = a - shift * np.eye(len(a))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        off = np.abs(a)
        np.fill_diagonal(off, 0)
        j, k = divmod(int(off.argmax()), len(a))
        if not diagonal[i] and not off[j, k]:
            return above
        if diagonal[i] >= PIVOT * off[j, k]:
            own, above = [i], above + int(a[i, i] > 0)
        else:
            own, above = [j, k], above + 1
        rest = np.delete(np.arange(len(a)), own)
        beside = a[np.ix_(rest, own)]
        a = a[np.ix_(rest, rest)] - beside @ np.linalg.solve(a[np.ix_(own, own)], beside.T)
    return above


def _solve(a: np.ndarray, shift: float, x: np.ndarray, step: float) -> np.ndarray:
    """(a - shift)⁻¹ x as a unit vector; a shift that hits an eigenvalue exactly moves by ``step``."""
    for k in range(3):
        try:
            y = np.linalg.solve(a - (shift + k * step) * np.eye(len(a)), x)
        except np.linalg.LinAlgError:
            continue
        if np.isfinite(y).all():
            return y / np.linalg.norm(y)
    return x


def leading_axes(a: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding can't tell from 0 are left out. Axes of equal eigenvalues
    are any orthonormal ones of their space.
    """
    d = len(a)
    size = float(np.abs(a).sum(1).max(initial=0.0))
    step = 4 * np.finfo(float).eps * size
    counts = {size + step: 0, d * step: count_above(a, d * step)} if size else {0.0: 0}
    n = min(n, max(counts.values()))
    values, axes = np.zeros(n), np.zeros((n, d))
    start = np.random.default_rng(7).normal(size=(n, d))
    for k in range(n):
        low, high = max(x for x, c in counts.items() if c > k), min(x for x, c in counts.items() if c <= k)

        def halve(low: float, high: float) -> tuple[float, float]:
            middle = (low + high) / 2
            counts[middle] = count_above(a, middle)
            return (middle, high) if counts[middle] > k else (low, middle)

        while True:
            # An interval that holds several eigenvalues is cut until rounding can't part them.
            while counts[low] - counts[high] > 1 and high - low > 8 * step:
                low, high = halve(low, high)
            x, value = start[k] - axes[:k].T @ (axes[:k] @ start[k]), (low + high) / 2
            for _ in range(12):
                x = _solve(a, value, x, step)
                x -= axes[:k].T @ (axes[:k] @ x)
                x /= np.linalg.norm(x)
                value = min(max(float(x @ a @ x), low), high)
                if np.linalg.norm(a @ x - value * x) <= 2 * step:
                    break
            # The counts on either side certify that this is eigenvalue number k + 1.
            if high - low <= 8 * step or (count_above(a, value - 8 * step) > k >= count_above(a, value + 8 * step)):
                values[k], axes[k] = value, x
                break
            low, high = halve(low, high)
    return values, axes


# --------------------------------------------------------------------------- vectors


@dataclass(frozen=True)
class Axes:
    """What whitening needs to know of all vectors of one length."""

    n: int
    #: Sum of the vectors.
    total: np.ndarray
    #: Variances along the leading axes, falling, and the axes as unit rows.
    variances: np.ndarray
    directions: np.ndarray
    #: Sum of all variances.
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.n

    @property
    def scaled(self) -> np.ndarray:
        """Axes over their standard deviations: they turn centred vectors into whitened ones."""
        return self.directions / np.sqrt(self.variances)[:, None]


def _matrices(column: pa.Array):
    """Cut an array column without nulls into (rows, matrix) by length of the vectors, in chunks."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(float)
    sizes = np.diff(offsets)
    for d in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == d)
        many = max(1, CHUNK // d)
        for i in range(0, len(rows), many):
            own = rows[i : i + many]
            yield own, flat[offsets[own][:, None] + np.arange(d)]


def _totals(vectors: DataFrame, column: str, rows_of: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """By length of the vectors, the sum over all chunks of the matrix that ``rows_of`` makes of each.

    Tasks send one matrix each, row by row, so neither a task nor the driver holds more than a few matrices.
    """

    def summed(pairs):
        found: dict = {}
        for key, values in pairs:
            found[key] = found[key] + values if key in found else values
        keys = list(found)
        columns = [pa.array([k[c] for k in keys], pa.int64()) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([found[k] for k in keys], pa.list_(pa.float64()))], ["size", "place", "sums"])

    def by_task(batches):
        def matrices():
            for batch in batches:
                for _, chunk in _matrices(batch[column]):
                    for i, row in enumerate(rows_of(chunk)):
                        yield (chunk.shape[1], i), row

        return summed(matrices())

    def by_place(batches):
        return summed(((s, p), v.values.to_numpy()) for b in batches for s, p, v in zip(b["size"].to_pylist(), b["place"].to_pylist(), b["sums"]))

    schema = "size long, place long, sums array<double>"
    rows = vectors.select(column).mapInArrow(by_task, schema).repartition("size", "place").mapInArrow(by_place, schema).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["size"], r["place"])):
        found.setdefault(r["size"], []).append(r["sums"])
    return {size: np.array(matrix) for size, matrix in found.items()}


def usable(column: str) -> F.Column:
    """Whether a vector is there and holds numbers alone: no nulls, NaN or infinities."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.col(column).isNotNull() & ~bad


def leading_variation(vectors: DataFrame, column: str = "embedding", components: int = 8) -> dict[int, Axes]:
    """Mean and leading axes of all vectors, by length of the vectors.

    Vectors are centred before they are multiplied. Vectors that are null or hold nulls or
    non-finite numbers don't count. Vectors of each length have axes of their own; there are
    fewer than ``components`` where the vectors vary in fewer directions, and none without vectors.
    """
    vectors = vectors.filter(usable(column))
    sums = _totals(vectors, column, lambda x: np.append(x.sum(0), len(x))[None])
    n, total = {d: int(s[0, -1]) for d, s in sums.items()}, {d: s[0, :-1] for d, s in sums.items()}
    means = {d: total[d] / n[d] for d in n}

    def products(x: np.ndarray) -> np.ndarray:
        x = x - means[x.shape[1]]
        return x.T @ x

    found = {}
    for d, matrix in _totals(vectors, column, products).items():
        covariance = (matrix + matrix.T) / 2 / n[d]
        found[d] = Axes(n[d], total[d], *leading_axes(covariance, components), float(np.trace(covariance)))
    return found


def whitened(vectors: DataFrame, axes: dict[int, Axes], key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the leading axes, scaled to variance 1.

    Returns ``key``, ``component`` (from 1), ``whitened``, ``n`` (vectors that the axes come from) and ``explained``
    (the axis's share of all variance). Vectors that are null or hold nulls or non-finite numbers, and those of a length without axes, give no rows.
    """

    def run(batches):
        for batch in batches:
            for rows, x in _matrices(batch[column]):
                own = axes.get(x.shape[1])
                if own is None or not len(own.variances):
                    continue
                z = (x - own.mean) @ own.scaled.T
                number = np.tile(np.arange(1, z.shape[1] + 1, dtype=np.int32), len(z))
                ids = batch[key].take(pa.array(np.repeat(rows, z.shape[1])))
                facts = pa.array(np.full(z.size, own.n)), pa.array(np.tile(own.variances / own.trace, len(z)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(z.ravel()), *facts], [key, "component", "whitened", "n", "explained"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.filter(usable(column)).select(key, column).mapInArrow(run, f"{key} {kind}, component int, whitened double, n long, explained double")


def identity_error(vectors: DataFrame, axes: dict[int, Axes], column: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors, taken over all of them, and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        own = axes[x.shape[1]]
        z = (x - own.mean) @ own.scaled.T
        return np.vstack((z.sum(0), z.T @ z))

    worst = 0.0
    for d, sums in _totals(vectors.filter(usable(column)), column, products).items():
        mean, n = sums[0] / axes[d].n, axes[d].n
        worst = max(worst, float(np.abs(sums[1:] / n - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0.0)))
    return worst
