"""Least squares, ridge and L1 fits from moments against NumPy, on small seeded tables."""

import numpy as np
import pandas as pd
import pytest

from regressa.functions import solvers
from regressa.functions.moments import moments
from regressa.operators import linear


def _df(spark, x, y):
    cols = {f"x{i + 1}": x[:, i] for i in range(x.shape[1])}
    cols["y"] = y
    cols["id"] = np.arange(len(y))
    return spark.createDataFrame(pd.DataFrame(cols))


def _names(p):
    return [f"x{i + 1}" for i in range(p)]


def test_exact_line(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, (20, 1))
    sol = linear.ols_fit(_df(spark, x, 2 + 3 * x[:, 0]), ["x1"], "y")
    assert sol.success
    assert np.allclose(sol.coef, [2, 3], atol=1e-10)
    assert sol.rss < 1e-12


def test_noisy_plane_matches_lstsq_and_leverage(spark):
    rng = np.random.default_rng(42)
    x = rng.standard_normal((50, 2))
    y = 1 + 2 * x[:, 0] - x[:, 1] + 0.1 * rng.standard_normal(50)
    sol = linear.ols_fit(_df(spark, x, y), _names(2), "y")
    xd = np.column_stack([np.ones(50), x])
    ref, res, *_ = np.linalg.lstsq(xd, y, rcond=None)
    assert np.allclose(sol.coef, ref, atol=1e-10)
    assert np.isclose(sol.rss, res[0], rtol=1e-9)
    assert np.isclose(sol.sigma2, res[0] / 47, rtol=1e-9)
    h = np.einsum("ij,jk,ik->i", xd, sol.xtx_inv, xd)
    assert np.isclose(h.sum(), 3.0, atol=1e-9)
    assert np.allclose(np.diag(xd @ np.linalg.inv(xd.T @ xd) @ xd.T), h, atol=1e-12)
    r = y - xd @ sol.coef
    assert np.allclose(xd.T @ r, 0, atol=1e-8)


def test_singular_design_fails(spark):
    rng = np.random.default_rng(7)
    x1 = rng.standard_normal(10)
    sol = linear.ols_fit(_df(spark, np.column_stack([x1, x1]), np.arange(10.0)), _names(2), "y")
    assert not sol.success and sol.coef is None


def test_no_degrees_of_freedom_fails(spark):
    x = np.array([[1.0, 2.0], [2.0, 1.0], [3.0, 5.0]])
    sol = linear.ols_fit(_df(spark, x, np.array([1.0, 2.0, 4.0])), _names(2), "y")
    assert not sol.success


def test_inference_intervals_cover_truth(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 2))
    y = 3 + 1.5 * x[:, 0] - 0.8 * x[:, 1] + 0.5 * rng.standard_normal(60)
    sol = linear.ols_fit(_df(spark, x, y), _names(2), "y")
    inf = linear.inference_frame(spark, sol, level=0.99).toPandas()
    truth = [3, 1.5, -0.8]
    assert ((inf.ci_low < truth) & (inf.ci_high > truth)).all()
    xd = np.column_stack([np.ones(60), x])
    se = np.sqrt(np.diag(np.linalg.inv(xd.T @ xd)) * sol.sigma2)
    assert np.allclose(inf.std_error, se, rtol=1e-9)
    assert np.allclose(inf.t_stat, sol.coef / se, rtol=1e-9)


def test_ridge_zero_equals_ols_and_closed_form(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((60, 3))
    y = 2 + x @ np.array([3.0, -1.0, 0.5]) + 0.5 * rng.standard_normal(60)
    m = moments(_df(spark, x, y), _names(3) + ["y"])
    ols = solvers.ols(m, _names(3), "y")
    r0 = solvers.ridge(m, _names(3), "y", 0.0)
    assert np.allclose(ols.coef, r0.coef, atol=1e-10)
    lam = 7.0
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + lam * np.eye(3), xc.T @ yc)
    r = solvers.ridge(m, _names(3), "y", lam)
    assert np.allclose(r.coef[1:], beta, atol=1e-10)
    with pytest.raises(ValueError):
        solvers.ridge(m, _names(3), "y", -1.0)


def test_ridge_path_edf_and_gcv(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((80, 5))
    x[:, 1] = 0.95 * x[:, 0] + 0.05 * rng.standard_normal(80)
    y = x @ np.array([2, 3, 0, 1.5, 0]) + 0.7 * rng.standard_normal(80)
    m = moments(_df(spark, x, y), _names(5) + ["y"])
    lams = list(np.logspace(-2, 3, 40))
    path = solvers.ridge_path(m, _names(5), "y", lams)
    d = np.linalg.svd(x - x.mean(0), compute_uv=False)
    for p in path:
        edf = 1 + np.sum(d ** 2 / (d ** 2 + p["lam"]))
        assert np.isclose(p["edf"], edf, atol=1e-9)
        assert np.isclose(p["gcv"], (p["rss"] / 80) / (1 - edf / 80) ** 2, rtol=1e-12)
    best = int(np.argmin([p["gcv"] for p in path]))
    assert 0 < best < len(lams) - 1


def test_lasso_huge_penalty_zeroes_slopes_and_kkt(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((80, 3))
    y = 2 + 1.5 * x[:, 0] - x[:, 1] + 0.5 * rng.standard_normal(80)
    m = moments(_df(spark, x, y), _names(3) + ["y"])
    big = solvers.elastic_net(m, _names(3), "y", 1e6, 0.0)
    assert np.all(big.coef[1:] == 0.0) and np.isclose(big.coef[0], y.mean())
    lam = 20.0
    sol = solvers.elastic_net(m, _names(3), "y", lam, 0.0)
    xd = np.column_stack([np.ones(80), x])
    r = y - xd @ sol.coef
    g = x.T @ r
    for j in range(3):
        if sol.coef[j + 1] == 0:
            assert abs(g[j]) <= lam / 2 + 1e-7
        else:
            assert np.isclose(g[j], np.sign(sol.coef[j + 1]) * lam / 2, atol=1e-6)


def test_elastic_net_penalty_forms_agree(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((120, 5))
    y = x @ np.array([1.5, 2, 0, -1, 0.5]) + 0.1 * rng.standard_normal(120)
    m = moments(_df(spark, x, y), _names(5) + ["y"])
    for ratio in (1.0, 0.7):
        lam1, lam2 = solvers.enet_penalties(120, 0.02, ratio)
        a = solvers.elastic_net(m, _names(5), "y", lam1, lam2)
        # the same objective written per row: (1/2n)RSS + alpha*(ratio|b|_1 + (1-ratio)/2 |b|^2)
        b = a.coef[1:]
        xc, yc = x - x.mean(0), y - y.mean()
        grad = -(xc.T @ (yc - xc @ b)) / 120 + 0.02 * (1 - ratio) * b
        live = b != 0
        assert np.allclose(grad[live], -0.02 * ratio * np.sign(b[live]), atol=2e-4)
        assert np.all(np.abs(grad[~live]) <= 0.02 * ratio + 2e-4)
        assert a.extra["converged"]


def test_vif_flags(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((100, 3))
    m = moments(_df(spark, x, x[:, 0]), _names(3))
    for j in range(3):
        others = [c for c in _names(3) if c != f"x{j + 1}"]
        aux = solvers.ols(m, others, f"x{j + 1}")
        assert 1 / (aux.rss / m.cross[j, j]) < 2
    rng = np.random.default_rng(6)
    x1 = rng.standard_normal(100)
    x = np.column_stack([x1, 0.99 * x1 + 0.01 * rng.standard_normal(100)])
    m = moments(_df(spark, x, x1), _names(2))
    aux = solvers.ols(m, ["x2"], "x1")
    assert 1 / (aux.rss / m.cross[0, 0]) > 10
