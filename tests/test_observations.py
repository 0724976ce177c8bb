"""Jobs on the numeric observation table against NumPy on the same usable rows."""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from regressa.plans import observations as O
from regressa.plans.orders import ORDER_OBSERVATIONS_SQL, order_revenue_regression

XS = ["x1", "x2", "x3", "x4", "x5"]


@pytest.fixture(scope="module")
def usable(sf001):
    raw = pd.read_parquet(f"{sf001}/design_points.parquet")
    ok = np.isfinite(raw[XS + ["y"]].to_numpy(float)).all(axis=1)
    return raw[ok].drop_duplicates("obs_id").sort_values("obs_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def reference(usable):
    x = np.column_stack([np.ones(len(usable)), usable[XS].to_numpy()])
    y = usable.y.to_numpy()
    beta, res, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x, y, beta, float(res[0])


def test_ols_fit(spark, sf001, reference):
    x, y, beta, rss = reference
    got = O.ols_fit(spark, sf001).toPandas()
    assert np.allclose(got.coefficient, beta, rtol=1e-9, atol=1e-12)
    assert int(got.n[0]) == len(y) and np.isclose(got.rss[0], rss, rtol=1e-9)
    assert int(got.dof[0]) == len(y) - 6 and got.success.all()


def test_leverage_residuals_and_views(spark, sf001, reference):
    x, y, beta, _ = reference
    lev = O.leverage(spark, sf001).toPandas().sort_values("obs_id")
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    assert np.allclose(lev.leverage.to_numpy(), h, atol=1e-12) and np.isclose(lev.leverage.sum(), 6)
    rt = O.residual_table(spark, sf001).toPandas().sort_values("obs_id")
    r = y - x @ beta
    assert np.allclose(rt.residual, r, atol=1e-9)
    assert np.allclose(rt.std_residual, r / r.std(ddof=1), atol=1e-9)
    qq = O.qq_table(spark, sf001).toPandas().sort_values("position")
    assert np.all(np.diff(qq.std_residual) >= 0) and np.all(np.diff(qq.theoretical) > 0)
    assert qq.position.tolist() == list(range(1, len(y) + 1))
    b = O.binned_residuals(spark, sf001).toPandas().sort_values("bin")
    c = int(np.ceil(len(y) / 10))
    assert b.n.tolist()[:-1] == [c] * (len(b) - 1) and b.n.sum() == len(y)


def test_metrics_and_assumptions(spark, sf001, reference):
    x, y, beta, rss = reference
    m = O.model_metrics(spark, sf001).toPandas().iloc[0]
    tss = ((y - y.mean()) ** 2).sum()
    assert np.isclose(m.rss, rss, rtol=1e-9) and np.isclose(m.r2, 1 - rss / tss, rtol=1e-9)
    assert np.isclose(m.ess + m.rss, tss, rtol=1e-9) and 0 <= m.f_pvalue <= 1
    a = O.assumption_checks(spark, sf001).toPandas().iloc[0]
    assert a.full_rank and a.mean_ok and a.var_ok and pd.isna(a.linearity)
    s = O.residual_summary(spark, sf001).toPandas().iloc[0]
    assert abs(s["mean"]) <= 1e-8 * s["std"]


def test_autocorrelation_over_whole_order(spark, sf001, usable, reference):
    x, y, beta, _ = reference
    df = usable.assign(r=y - x @ beta).sort_values(["observed_at", "obs_id"])
    r = df.r.to_numpy()
    got = O.residual_autocorr(spark, sf001).toPandas().iloc[0]
    assert got.n_pairs == len(r) - 1 and np.isclose(got.r, np.corrcoef(r[1:], r[:-1])[0, 1], atol=1e-9)


def test_cross_validation_partitions(spark, sf001, reference):
    cv = O.cross_validate(spark, sf001).toPandas()
    n = len(reference[1])
    assert (cv.n_train + cv.n_test == n).all() and cv.n_test.sum() == n
    assert cv.n_test.max() - cv.n_test.min() <= 1
    folds = O.kfold_assign(spark, sf001).toPandas()
    sizes = folds.fold.value_counts().sort_index()
    assert sizes.iloc[0] >= sizes.iloc[-1] and len(folds) == n


def test_cv_test_metrics_equal_naive_refit(spark, sf001, usable, reference):
    x, y, _, _ = reference
    folds = O.kfold_assign(spark, sf001).toPandas().set_index("obs_id").fold
    f = folds.loc[usable.obs_id].to_numpy()
    cv = O.cross_validate(spark, sf001).toPandas().set_index("fold")
    for k in range(5):
        tr, te = f != k, f == k
        b = np.linalg.lstsq(x[tr], y[tr], rcond=None)[0]
        e = y[te] - x[te] @ b
        assert np.isclose(cv.loc[k, "test_mse"], (e ** 2).mean(), rtol=1e-9)
        assert np.isclose(cv.loc[k, "test_mae"], np.abs(e).mean(), rtol=1e-9)


def test_lasso_and_ridge_jobs(spark, sf001, reference):
    x, y, _, _ = reference
    n = len(y)
    la = O.lasso_fit(spark, sf001).toPandas()
    b = la.coefficient.to_numpy()
    g = x[:, 1:].T @ (y - x @ b)
    lam = 2 * n * 0.01
    for j in range(5):
        if b[j + 1] == 0:
            assert abs(g[j]) <= lam / 2 * (1 + 1e-6)
        else:
            assert np.isclose(g[j], np.sign(b[j + 1]) * lam / 2, rtol=1e-4)
    rf = O.ridge_fit(spark, sf001).toPandas()
    xc, yc = x[:, 1:] - x[:, 1:].mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 10 * np.eye(5), xc.T @ yc)
    assert np.allclose(rf.coefficient.to_numpy()[1:], beta, rtol=1e-9)


def test_segment_fits_independent(spark, sf001, usable):
    got = O.segment_ols(spark, sf001).toPandas()
    for seg, part in usable.groupby("segment"):
        x = np.column_stack([np.ones(len(part)), part[XS].to_numpy()])
        b = np.linalg.lstsq(x, part.y.to_numpy(), rcond=None)[0]
        mine = got[got.segment == seg].coefficient.to_numpy()
        assert np.allclose(mine, b, rtol=1e-7, atol=1e-10)


def test_order_revenue_regression(spark, sf001, duck):
    obs = duck(sf001).execute(ORDER_OBSERVATIONS_SQL).df()
    x = np.column_stack([np.ones(len(obs)), np.log1p(obs.n_lines), obs.avg_disc])
    beta = np.linalg.lstsq(x, np.log1p(obs.revenue), rcond=None)[0]
    got = order_revenue_regression(spark, sf001).toPandas()
    assert len(obs) == 14743
    assert np.allclose(got.coefficient, beta, rtol=1e-9)
    assert np.allclose(got.coefficient, [9.770177, 1.489283, -0.881065], atol=1e-6)


def test_order_revenue_leaves_out_unknown_values(spark, odd):
    lines = pd.read_parquet(f"{odd}/lineitem.parquet")
    orders = pd.read_parquet(f"{odd}/orders.parquet")
    lines = lines[lines.l_orderkey.isin(orders.o_orderkey)].astype({"l_discount": float, "l_extendedprice": float})
    lines["revenue"] = lines.l_extendedprice * (1 - lines.l_discount)
    obs = lines.groupby("l_orderkey").agg(n=("l_orderkey", "size"), disc=("l_discount", "mean"), revenue=("revenue", lambda v: v.sum(min_count=1))).dropna()
    x = np.column_stack([np.ones(len(obs)), np.log1p(obs.n), obs.disc])
    beta = np.linalg.lstsq(x, np.log1p(obs.revenue), rcond=None)[0]
    assert np.allclose(order_revenue_regression(spark, odd).toPandas().coefficient, beta, rtol=1e-6)


def test_residual_leverage_table(spark, sf001, usable, reference):
    x, y, beta, rss = reference
    r = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    got = O.residual_leverage_table(spark, sf001).toPandas().sort_values("obs_id")
    assert (got.obs_id.to_numpy() == usable.obs_id.to_numpy()).all()
    assert np.allclose(got.leverage, h, rtol=1e-6) and np.isclose(got.leverage.sum(), 6)
    assert np.allclose(got.std_residual, r / r.std(ddof=1), atol=1e-7)
    assert np.allclose(got.cooks_distance, r**2 * h / (6 * rss / (len(y) - 6) * (1 - h) ** 2), rtol=1e-5, atol=1e-12)
    assert (got.high_influence.to_numpy() == ((h > 12 / len(y)) & (abs(r / r.std(ddof=1)) > 3))).all()


@pytest.fixture(scope="module")
def folds(spark, sf001, usable):
    return O.kfold_assign(spark, sf001).toPandas().set_index("obs_id").fold.loc[usable.obs_id].to_numpy()


def _ridge(x, y, penalty):
    xc = x[:, 1:] - x[:, 1:].mean(0)
    slopes = np.linalg.solve(xc.T @ xc + penalty * np.eye(xc.shape[1]), xc.T @ (y - y.mean()))
    return np.append(y.mean() - x[:, 1:].mean(0) @ slopes, slopes)


def _over_folds(x, y, folds, fit, score, k=5):
    return [score(y[folds == f], x[folds == f] @ fit(x[folds != f], y[folds != f])) for f in range(k)]


def _r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def _rmse(y, p):
    return np.sqrt(((y - p) ** 2).mean())


def _lstsq(x, y):
    return np.linalg.lstsq(x, y, rcond=None)[0]


def test_selected_terms_are_refitted(spark, sf001, reference):
    x, y, beta, rss = reference
    t = beta / np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 6))
    p = np.array([math.erfc(abs(v) / math.sqrt(2)) for v in t])  # the normal tail, near enough for this many rows
    keep = [0, *[j for j in range(1, 6) if p[j] < 0.05]]
    got = O.ols_select(spark, sf001).toPandas().set_index("term").loc[["intercept", *XS]]
    assert np.allclose(got.p_full[1:], p[1:], atol=1e-4) and got.selected.to_numpy().nonzero()[0].tolist() == keep
    assert np.allclose(got.coefficient.to_numpy()[keep], _lstsq(x[:, keep], y), rtol=1e-8) and (got.coefficient[~got.selected] == 0).all()


def test_residual_normality_and_trend(spark, sf001, reference):
    x, y, beta, _ = reference
    r = y - x @ beta
    n, z = len(r), (r - r.mean()) / r.std()
    normal = [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    got = O.residual_normality(spark, sf001).toPandas().iloc[0]
    jb = n / 6 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4)
    assert np.isclose(got.w_prime, np.corrcoef(np.sort(r), normal)[0, 1] ** 2, rtol=1e-7) and np.isclose(got.jb, jb, rtol=1e-6)
    assert np.isclose(got.p_value, np.exp(-jb / 2)) and got.normal == (got.p_value > 0.05)
    trend = O.residual_trend(spark, sf001).toPandas().set_index("model")
    fitted = x @ _ridge(x, y, 10.0)
    assert np.allclose(trend.loc["ridge", ["slope", "intercept"]].astype(float), np.polyfit(fitted, y - fitted, 1), atol=1e-8)
    assert np.allclose(trend.loc["ols", ["slope", "intercept"]].astype(float), 0, atol=1e-8)


def test_metrics_per_segment(spark, sf001, usable, reference):
    x, y, beta, _ = reference
    got = O.regression_metrics(spark, sf001).toPandas().set_index("segment")
    for segment, part in usable.groupby("segment"):
        p = (x @ beta)[part.index]
        e, found = part.y - p, got.loc[segment]
        assert found.n == len(part) and np.allclose([found.mse, found.rmse, found.mae, found.r2], [(e**2).mean(), _rmse(part.y, p), abs(e).mean(), _r2(part.y, p)])


def test_tuning_and_selection_on_shared_folds(spark, sf001, reference, folds):
    x, y, _, _ = reference
    got = O.grid_search(spark, sf001).toPandas().sort_values("candidate_id")
    means = [np.mean(_over_folds(x, y, folds, lambda a, b, lam=lam: _ridge(a, b, lam), _r2)) for lam in got.alpha]
    assert np.allclose(got.mean_r2, means, rtol=1e-9) and got.best.sum() == 1 and got.mean_r2[got.best].iloc[0] == got.mean_r2.max()
    fits = {"ols": _lstsq, "ridge_0.1": lambda a, b: _ridge(a, b, 0.1), "ridge_1.0": lambda a, b: _ridge(a, b, 1.0)}
    models = O.model_selection(spark, sf001).toPandas().set_index("model")
    for name, fit in fits.items():
        errors = _over_folds(x, y, folds, fit, _rmse)
        assert np.allclose(models.loc[name, ["mean_rmse", "std_rmse"]].astype(float), [np.mean(errors), np.std(errors, ddof=1)], rtol=1e-8)
    assert models.mean_rmse.idxmin() == models.index[models.selected][0] and sorted(models["rank"]) == [1, 2, 3]


def test_given_folds(spark, sf001, usable, reference):
    x, y, _, _ = reference
    plan = pd.read_parquet(f"{sf001}/fold_plan.parquet").groupby("obs_id").fold.agg(["size", "min"])
    fold = usable.obs_id.map(plan[plan["size"] == 1]["min"]).to_numpy()
    placed = ~np.isnan(fold)
    got = O.explicit_fold_cv(spark, sf001).toPandas().sort_values("fold")
    assert (got.n_left_out == (~placed).sum()).all() and got.n_test.tolist() == [(fold == k).sum() for k in range(5)]
    assert np.allclose(got.test_rmse, _over_folds(x[placed], y[placed], fold[placed], _lstsq, _rmse), rtol=1e-8)


def test_polynomial_jobs(spark, sf001, usable, reference, folds):
    x, y, _, _ = reference
    products = lambda degree: np.column_stack([np.ones(len(x)), *[np.prod(x[:, 1:][:, list(c)], axis=1) for d in range(1, degree + 1)
                                                                  for c in combinations_with_replacement(range(5), d)]])
    long = O.polynomial_features(spark, sf001).where(f"obs_id in ({usable.obs_id[0]}, {usable.obs_id[9]})").toPandas().sort_values(["obs_id", "position"])
    assert np.allclose(long.value.to_numpy().reshape(2, 20), products(2)[[0, 9], 1:])
    got = O.polynomial_degree_select(spark, sf001).toPandas().set_index("degree")
    for degree in (2, 3):
        assert np.isclose(got.cv_r2_mean[degree], np.mean(_over_folds(products(degree), y, folds, _lstsq, _r2)), rtol=1e-6)
    assert got.cv_r2_mean.idxmax() == got.index[got.chosen][0]
    fit = O.polynomial_regression(spark, sf001).toPandas()
    b, alpha, ratio, design = fit.coefficient.to_numpy(), fit.alpha[0], fit.l1_ratio[0], products(2)
    gradient = (design - design.mean(0))[:, 1:].T @ (y - design @ b) - len(y) * alpha * (1 - ratio) * b[1:]
    bound, used = len(y) * alpha * ratio, b[1:] != 0
    assert np.allclose(gradient[used], np.sign(b[1:][used]) * bound, rtol=1e-3, atol=1e-4 * len(y)) and (abs(gradient[~used]) <= bound * (1 + 1e-6)).all()
