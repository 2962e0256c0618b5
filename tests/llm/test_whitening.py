"""Whitening against a dense eigendecomposition; all vectors are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.llm.whitening import leading_eigenpairs, minres, whitened

COLUMNS = "vec_id long, embedding array<float>, x string, component string"


@pytest.mark.parametrize("size,wanted", [(1, 16), (5, 2), (64, 16), (400, 6)])
def test_leading_eigenpairs(size, wanted):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(rng.random(size) ** 4)[::-1] * 1e6
    values[1:3] = values[1:2]  # a tie
    matrix = turn * values @ turn.T
    found, axes = leading_eigenpairs(lambda x: matrix @ x, size, wanted)
    k = min(size, wanted)
    assert np.allclose(found, values[:k], rtol=1e-11)
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-12 * values[0]
    assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-13


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(12, 12))
    matrix = matrix + matrix.T
    right = np.hstack([rng.normal(size=(12, 3)), np.zeros((12, 1)), np.linalg.eigh(matrix)[1][:, :1]])
    assert np.abs(matrix @ minres(lambda x: matrix @ x, right, 14) - right).max() < 1e-8


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(k, vectors[0].tolist()) for k in (0, 0, 900, None)]
    odd = [(901, None), (902, [1.0] * 19 + [None]), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (905, [1.0]), (906, []), (907, [3e38] * 20)]
    frame = spark.createDataFrame([(k, v, "a", "b") for k, v in rows + odd], COLUMNS).repartition(4)
    got = whitened(frame).collect()

    x = np.floor(64 * np.array([v for _, v in rows], np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    y = (n * fit - sums) / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = {}
    for (k, _), row in zip(rows, x):
        want.setdefault(k, (int(((n * row - sums) ** 2).sum()), (n * row - sums) / n @ axes[:, :16] / np.sqrt(values[:16])))
    assert len(got) == 16 * len(rows)
    sign = {r.component: np.sign(r.whitened * want[5][1][r.component - 1]) for r in got if r.vec_id == 5}
    for r in got:
        assert (r.n, r.deviation) == (n, want[r.vec_id][0])
        assert abs(r.whitened * sign[r.component] - want[r.vec_id][1][r.component - 1]) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-12


def test_no_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitened(frame).count() == 0
    assert whitened(frame.where("false")).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitened(line).collect()} == {1}
