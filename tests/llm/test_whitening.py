"""Whitening against NumPy and exact arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from salescope.llm.whitening import eigenvectors, fit, identity_error, usable, whiten

SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40),
        1 + 1e-9 * np.arange(40),
        np.repeat([1.0, 1.0 + 1e-7, 5.0, 5.0], 10) + 1e-11 * np.arange(40),
        np.ones(40),
        np.r_[np.zeros(30), np.geomspace(1e-6, 1e30, 10)],
    ],
)
def test_eigenvectors(values):
    turned = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0]
    matrix = turned * values @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=1e-13, atol=1e-15 * values.max() * 40)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15 * 10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * values.max()


def test_close_eigenvalues_are_told_apart():
    """The vectors of a diagonal matrix are known exactly, however close its entries are."""
    values = 1 + np.arange(12) * 1e-12
    mixed = np.eye(12) * values
    found, vectors = eigenvectors(mixed)
    assert np.allclose(np.abs(vectors), np.eye(12)[:, ::-1], atol=1e-12)
    assert (np.diff(found) < 0).all()


def test_far_from_zero(table):
    x = np.random.default_rng(1).normal(size=(500, 6)) * [1, 2, 3, 4, 5, 6] * 20
    x = x.astype(int) + 1_000_000_000
    vectors = table([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA).repartition(5)
    by = fit(vectors, "vector", 4)
    rows = whiten(vectors, "vec_id", "vector", by).orderBy("vec_id").collect()
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    white = np.array([r.whitened for r in rows])
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-11)
    assert identity_error(vectors, "vector", by) < 1e-12
    total = x.sum(axis=0).tolist()
    exact = [sum((len(x) * c - s) ** 2 for c, s in zip(v, total)) for v in x.tolist()]
    assert [int(r.deviation) for r in rows] == exact


def test_unusable_and_repeated_vectors(table):
    """Null and unfinished vectors go; repeated ones count each time; a constant dimension adds no component."""
    rows = [(1, [0, 7, 0]), (1, [0, 7, 0]), (2, [4, 7, 0]), (None, [0, 7, 2]), (3, None), (4, [1, None, 2])]
    vectors = table([(*r, 5, 6) for r in rows], SCHEMA + ", n int, key int")
    by = fit(vectors, "vector")
    assert (by.n, by.sums, len(by.variances)) == (4, [4, 28, 2], 2)
    assert sorted(map(str, (r.vec_id for r in whiten(vectors, "vec_id", "vector", by).collect()))) == ["1", "1", "2", "None"]
    odd = table([(1, [1.0, float("nan")]), (2, [float("-inf"), 1.0]), (3, [0.0, -2.0])], "i int, vector array<float>")
    assert [r.i for r in usable(odd, "vector").collect()] == [3]


def test_equal_vectors_have_no_component(table):
    vectors = table([(i, [3, 4]) for i in range(5)], SCHEMA)
    by = fit(vectors, "vector")
    assert {tuple(r.whitened) for r in whiten(vectors, "vec_id", "vector", by).collect()} == {()}
    assert identity_error(vectors, "vector", by) == 0


def test_no_vectors_and_uneven_ones(table):
    assert fit(table([(1, None)], SCHEMA), "vector") is None
    with pytest.raises(Exception, match="differ in length"):
        fit(table([(1, [1, 2]), (2, [1])], SCHEMA), "vector")
