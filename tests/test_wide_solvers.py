"""Fits from products with the cross-product matrix against dense ones."""

import gc
import time
import weakref

import numpy as np
import pandas as pd
import pytest

from regressa.functions import wide_solvers
from regressa.functions.wide_moments import Cells, WideMoments


def wide_moments(spark, x, y, local_cells=None):
    rows = np.column_stack([np.ones(len(x)), x, y])
    g = np.triu(rows.T @ rows)
    i, j = np.nonzero(g)
    table = spark.createDataFrame(pd.DataFrame({"g": 0, "i": i, "j": j, "value": g[i, j]}))
    return WideMoments(Cells(table, rows.shape[1], local_cells), [0])


@pytest.fixture(scope="module")
def rows():
    """Two numbers and the dummies of two questions; the last answers to both always come together."""
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 9, 500), rng.integers(0, 14, 500)
    a[:7], b[:7] = 9, 14
    x = np.column_stack([rng.standard_normal((500, 2)), *[a == k for k in range(1, 10)], *[b == k for k in range(1, 15)]]).astype(float)
    return x, x @ rng.standard_normal(x.shape[1]) + rng.standard_normal(500)


@pytest.mark.parametrize("local_cells", [None, 0])
def test_least_squares_of_least_norm(spark, rows, local_cells):
    x, y = rows
    design = np.column_stack([np.ones(len(x)), x])
    assert np.linalg.matrix_rank(design) == design.shape[1] - 1
    assert np.allclose(wide_solvers.least_squares(wide_moments(spark, x, y, local_cells)), np.linalg.lstsq(design, y, rcond=None)[0], atol=1e-8)


def test_ridge(spark, rows):
    x, y = rows
    xc, yc = x - x.mean(0), y - y.mean()
    got = wide_solvers.ridge(wide_moments(spark, x, y), [0.5, 40.0, -1.0])
    for lam, coef in zip((0.5, 40.0), got):
        want = np.linalg.solve(xc.T @ xc + lam * np.eye(x.shape[1]), xc.T @ yc)
        assert np.allclose(coef[1:], want, atol=1e-9) and np.isclose(coef[0], y.mean() - x.mean(0) @ want)
    assert np.isnan(got[2]).all()


def test_elastic_net_is_optimal_for_every_feature(spark, rows, monkeypatch):
    x, y = rows
    monkeypatch.setattr(wide_solvers, "JOINING", 3)
    xc, yc = x - x.mean(0), y - y.mean()
    lam1, lam2 = np.array([5.0, 60.0, 1e9]), np.array([0.0, 20.0, 0.0])
    for coef, l1, l2 in zip(wide_solvers.elastic_net(wide_moments(spark, x, y), lam1, lam2), lam1, lam2):
        b = coef[1:]
        gradient = xc.T @ (yc - xc @ b) - l2 * b
        assert np.all(np.abs(gradient[b == 0]) <= l1 / 2 + 1e-6) and np.allclose(gradient[b != 0], l1 / 2 * np.sign(b[b != 0]), atol=1e-6)
        assert (l1 < 1e9) == bool(np.any(b))


def test_inverse_by_blocks_equals_the_dense_one(spark, rows, monkeypatch):
    x, y = rows
    design = np.column_stack([np.ones(len(x)), x])
    want = np.diag(np.linalg.pinv(design.T @ design))
    for dense_width, left in ((2000, 6000), (0, 6000), (0, 1)):
        monkeypatch.setattr(wide_solvers, "MOST_LEFT", left)
        got, rank = wide_solvers.inverse_diagonal(wide_moments(spark, x, y), dense_width)
        assert np.allclose(got, want, rtol=1e-5) and rank == design.shape[1] - 1


def test_elimination_of_features_that_never_meet(spark, rows):
    x, y = rows
    design, m = np.column_stack([np.ones(len(x)), x]), wide_moments(spark, x, y)
    assert len(wide_solvers.Elimination(m).apart) >= 14
    assert np.allclose(wide_solvers.least_squares(m, 0), np.linalg.lstsq(design, y, rcond=None)[0], atol=1e-9)
    assert np.allclose(wide_solvers.ridge(m, [0.0, 0.5, 40.0, -1.0], 0), wide_solvers.ridge(m, [0.0, 0.5, 40.0, -1.0]), atol=1e-8, equal_nan=True)


def test_a_question_with_thousands_of_answers(spark):
    """Most answers are given once or twice, as free text is; the fit must not take a pass for each."""
    rng = np.random.default_rng(3)
    n, rare = 9000, 4000
    a, b = rng.integers(0, rare, n), rng.integers(0, 6, n)
    y = rng.standard_normal(n) + b
    at = np.column_stack([np.zeros(n, int), 1 + a, 1 + rare + b, np.full(n, rare + 7)])
    value = np.column_stack([np.ones((n, 3)), y])
    i, j = np.triu_indices(4)
    sums = pd.DataFrame({"g": 0, "i": at[:, i].ravel(), "j": at[:, j].ravel(), "value": (value[:, i] * value[:, j]).ravel()})
    m = WideMoments(Cells(spark.createDataFrame(sums.groupby(["g", "i", "j"], as_index=False).sum()), rare + 8), [0])
    started = time.process_time()
    tests = wide_solvers.slope_tests(m)
    assert time.process_time() - started < 30
    assert tests[0] == n - len(np.unique(a)) - 5


def test_slope_tests(spark, rows):
    x, y = rows[0][:, :6], rows[1]
    design = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    dof = len(y) - 7
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * ((y - design @ coef) ** 2).sum() / dof)
    assert np.allclose(wide_solvers.slope_tests(wide_moments(spark, x, y)), [dof, *(coef / se)[1:]], rtol=1e-7)


def test_dropped_sums_free_their_memory_at_once(spark, rows):
    moments = wide_moments(spark, *rows)
    wide_solvers.ridge(moments, [10.0])
    kept = weakref.ref(moments.cells)
    gc.disable()
    try:
        del moments
        assert kept() is None
    finally:
        gc.enable()
