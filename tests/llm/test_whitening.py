"""Whitening against numpy's eigenvectors, on tables with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from standin.llm.whitening import count_above, identity_error, leading_axes, leading_variation, whitened

NAN, INFINITE = float("nan"), float("inf")


@pytest.mark.parametrize(
    "matrix",
    [np.diag([3.0, 3, 3, 1, 0]), np.ones((6, 6)), np.diag([5, 5 - 1e-9, 5 - 2e-9, 1]), np.zeros((3, 3)), np.array([[0.0, 1], [1, 0]]),
     np.cov(np.random.default_rng(3).normal(size=(40, 200))), np.cov(np.random.default_rng(4).normal(size=(12, 5)))],
)
def test_leading_axes(matrix):
    want = np.linalg.eigvalsh(matrix)[::-1]
    size = max(1.0, np.abs(matrix).max())
    values, axes = leading_axes(matrix, 8)
    assert len(values) == min(8, (want > 1e-12 * size).sum())
    assert np.allclose(values, want[: len(values)], atol=1e-13 * size)
    assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(axes @ matrix, values[:, None] * axes, atol=1e-12 * size)
    for shift in (-0.5, 0.37, 1.7, 4.9):
        assert count_above(matrix, shift) == (want > shift).sum()


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(5)
    x = r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) + 1000
    return x, [(i % 250, v.tolist(), None, i) for i, v in enumerate(x)]


def test_whitened_vectors(spark, rows):
    x, own = rows
    odd = [(900, None, None, 0), (901, [NAN] * 6, None, 0), (902, [1.0, None, 3.0, 1.0, 1.0, 1.0], None, 0), (903, [INFINITE] * 6, None, 0), (904, [], None, 0),
           (None, [1.0, 2.0], None, 0), (906, [2.0, 4.0], None, 0)]
    vectors = spark.createDataFrame(own + odd, "vec_id long, embedding array<double>, component int, n long").repartition(7)
    axes = leading_variation(vectors, components=4)
    got = whitened(vectors, axes).toPandas()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    z = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    six = got[got["n"] == 300]
    assert len(six) == 1200 and sorted(axes) == [2, 6] and identity_error(vectors, axes) < 1e-9
    for k in range(4):
        own = six[six["component"] == k + 1]
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(z[:, k])), atol=1e-9)
        assert np.allclose(own["explained"], values[::-1][k] / values.sum())
    # Two vectors of another length vary along one axis of their own.
    two = got[got["n"] == 2]
    assert len(two) == 2 and np.allclose(sorted(two["whitened"]), [-1, 1]) and two["vec_id"].isna().sum() == 1


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert leading_variation(empty) == {} and whitened(empty, {}).count() == 0 and identity_error(empty, {}) == 0
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<float>")
    assert whitened(same, leading_variation(same)).count() == 0
