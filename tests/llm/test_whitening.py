"""Whitened vectors against numpy over all rows at once, and eigenvectors against matrices made from known ones."""

import numpy as np
import pytest

from opsflow.llm.whitening import fit_whitening, identity_error, precise_eigenvectors, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 20, 40),
    np.repeat([3.0, 5.0, 9.0], 10),
    np.concatenate([1 + 1e-7 * np.arange(10), 2 + 1e-5 * np.arange(10), [1e-9, 1e-6, 50]]),
    np.array([4.0]),
])
def test_known_eigenvectors_return(values):
    rng = np.random.default_rng(3)
    size = len(values)
    known, _ = np.linalg.qr(rng.normal(size=(size, size)))
    known = known.astype(np.longdouble)
    for _ in range(4):  # orthogonal beyond double precision, so that the matrix has just these eigenvectors
        known = known @ (1.5 * np.eye(size) - 0.5 * known.T @ known)
    found_values, found = precise_eigenvectors((known * values) @ known.T)
    order = np.argsort(-values, kind="stable")
    assert np.allclose(found_values, values[order], rtol=0, atol=1e-15 * values.max())
    assert np.abs(found.T @ found - np.eye(size)).max() < 1e-15
    for i, at in enumerate(order):
        same = np.abs(values - values[at]) < 1e-12
        assert abs(np.linalg.norm(known[:, same].T @ found[:, i]) - 1) < 1e-14


def test_zero_matrix():
    values, vectors = precise_eigenvectors(np.zeros((3, 3)))
    assert not values.any() and np.array_equal(vectors, np.eye(3))


def odd_vectors(spark, n=300, size=6):
    """Correlated vectors far from zero, with repeated rows and ones that can't be used."""
    rng = np.random.default_rng(1)
    good = np.floor(rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 50) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "again")]
    bad = [None, [], [1.0], [1.0] * 7, [None] * 6, [float("nan")] + [1.0] * 5, [float("-inf")] * 6, [1e200] * 6]
    table = spark.createDataFrame(rows + [(1000 + i, v, "bad") for i, v in enumerate(bad)],
                                  "vec_id long, vector array<double>, whitened string")
    return table.repartition(5), np.vstack([good, good[:1]])


def test_equals_numpy(spark):
    table, good = odd_vectors(spark)
    fitted = fit_whitening(table, components=4)
    assert fitted.n == len(good) and np.array_equal(fitted.sums, good.sum(axis=0))
    centred = good - good.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(good))
    assert np.allclose(fitted.eigenvalues, values[::-1][:4], rtol=1e-10)
    assert abs(fitted.trace / values.sum() - 1) < 1e-12
    rows = whiten(table, fitted).collect()
    assert sorted(r.vec_id for r in rows) == sorted([*range(300), 0])
    expected = centred @ (directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    for row in rows:
        assert np.allclose(np.abs(row.whitened), np.abs(expected[row.vec_id]), atol=1e-7)
    assert identity_error(whiten(table, fitted), fitted) < 1e-9


def test_few_or_no_vectors(spark):
    table, _ = odd_vectors(spark)
    assert fit_whitening(table.where("vec_id >= 1004")) is None
    assert fit_whitening(table.limit(0)) is None
    two = fit_whitening(table.where("vec_id < 2"))
    assert len(two.eigenvalues) == 1
    one = fit_whitening(table.where("vec_id = 1"))
    assert len(one.eigenvalues) == 0
    assert [r.whitened for r in whiten(table.where("vec_id = 1"), one).collect()] == [[]]
