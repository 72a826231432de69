"""Eigenvectors against numpy's, and whitened vectors against exact sums."""

import numpy as np
import pytest

from tableguard.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.r_[np.full(5, 7.0), np.full(4, 7.0 + 1e-9), np.linspace(0, 3, 20)], np.r_[1e12, 1e-3, np.zeros(8)],
    np.ones(1), np.r_[3.0, 2.0], np.zeros(6), 2.0 ** -np.arange(30)], ids=["apart", "clusters", "low rank", "one", "two", "none", "steep"])
def test_components_are_leading_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))
    made = turn * values @ turn.T
    made = (made + made.T) / 2
    got, vectors = whitening.leading_components(made, 16)
    true = np.linalg.eigvalsh(made)[::-1][:16]
    assert np.allclose(got, true[: len(got)], rtol=0, atol=1e-13 * max(values.max(), 1e-300) * len(values))
    assert len(got) >= min(16, (values > 1e-9 * values.max()).sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.allclose(made @ vectors, vectors * got, atol=1e-13 * values.max() * len(values))


def test_a_diagonal_matrix_has_its_axes():
    values, vectors = whitening.leading_components(np.diag([2.0, 5.0, 3.0]), 2)
    assert np.allclose(values, [5, 3]) and np.allclose(np.abs(vectors), [[0, 0], [1, 0], [0, 1]])


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(2)
    made = (draw.normal(size=(600, 20)) @ draw.normal(size=(20, 20))).round(2)
    made[100:300] = made[7]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(made)] + [(5, made[5].tolist(), 1), (900, None, 1), (901, [float("nan")] * 20, 1), (902, [None] * 20, 1)]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(3)).collect()
    x = np.floor(made * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 601 * 16 and {r.n for r in got} == {n}
    found = np.zeros((600, 16))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    true = (x - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert np.allclose(np.abs(found), np.abs(true), atol=1e-7)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    got = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in got) == [(1, 1, 128**2, 1), (2, 1, 128**2, 1)]


def test_deviations_beyond_64_bits_stay_exact():
    x, sums = np.array([[2**40, 0], [0, 2**40]]), np.array([2**40, 2**40])
    apart = whitening.deviations(x, 2, sums)
    assert (apart * apart).sum(1).tolist() == [2**81, 2**81]
