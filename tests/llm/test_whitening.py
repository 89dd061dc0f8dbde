"""Whitening against the eigenvectors of a numerical library and exact integer sums."""

import numpy as np
import pytest

from wattrail.llm import whitening


@pytest.mark.parametrize("covariance", [
    np.diag([1.0, 1, 2, 2, 3, 3, 0, 0]), np.eye(5), np.zeros((3, 3)), np.diag([1, 1 + 1e-9, 1 + 2e-9, 5]), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).standard_normal((60, 500))), np.cov(np.random.default_rng(2).standard_normal((40, 9))),
])
def test_components_diagonalise_the_covariance(covariance):
    values, vectors = whitening.components(covariance)
    size = np.abs(covariance).max() + 1e-300
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1], atol=1e-13 * size, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(vectors.T @ covariance @ vectors - np.diag(values)).max() <= 1e-13 * size


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 10**6
    x[100:300] = x[100]
    rows = [(i, v.tolist(), 7) for i, v in enumerate(x)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, v array<long>, n int").repartition(3), 4).toPandas()
    assert len(found) == 500 * 4 and set(found["n"]) == {500} and found["identity_error"].max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for number, own in found.sort_values("vec_id").groupby("component"):
        want = (x - x.mean(axis=0)) @ vectors[:, -number] / np.sqrt(values[-number])
        assert min(np.abs(own["whitened"] - want).max(), np.abs(own["whitened"] + want).max()) < 1e-9
        assert np.allclose(own["explained"], values[-number] / values.sum())
        assert own["deviation"].tolist() == [sum((500 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]


def test_odd_vectors(spark):
    make = lambda *vs: whitening.whiten(spark.createDataFrame(list(enumerate(vs)), "vec_id long, v array<long>"))
    flat = make([1, 2], [3, 2]).collect()
    assert sorted((r["vec_id"], r["component"], r["deviation"]) for r in flat) == [(0, 1, 4), (0, 2, 4), (1, 1, 4), (1, 2, 4)]
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in flat)
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in make([5]).collect()] == [(None, None, 0)]
    assert {r["deviation"] for r in make([2, 4], [2]).collect()} == {16}
    assert {r["deviation"] for r in make([0], [4 * 10**9]).collect()} == {None}
    assert make().count() == 0
