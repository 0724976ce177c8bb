"""Diagnostics and robust errors of a regression on any table, against NumPy."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from regressa.operators import linear
from regressa.plans import orders


def observations(folder):
    lines = pd.read_parquet(f"{folder}/lineitem.parquet").astype({"l_discount": float, "l_extendedprice": float})
    known = pd.read_parquet(f"{folder}/orders.parquet").groupby("o_orderkey").o_custkey.min()
    lines["revenue"] = lines.l_extendedprice * (1 - lines.l_discount)
    obs = lines[lines.l_orderkey.isin(known.index)].groupby("l_orderkey").agg(
        n=("l_orderkey", "size"), disc=("l_discount", "mean"), revenue=("revenue", lambda v: v.sum(min_count=1))).dropna()
    return np.column_stack([np.ones(len(obs)), np.log1p(obs.n), obs.disc]), np.log1p(obs.revenue).to_numpy(), obs.index.to_numpy(), known.loc[obs.index]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_outlying_orders(spark, table, request):
    folder = request.getfixturevalue(table)
    x, y, ids, _ = observations(folder)
    r = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    t = r / np.sqrt(((r**2).sum() - r**2 / (1 - h)) / (len(y) - 4) * (1 - h))
    got = orders.order_revenue_outliers(spark, folder).toPandas().sort_values("o_orderkey")
    assert got.o_orderkey.tolist() == ids.tolist()
    assert np.allclose(got.residual, r, atol=1e-7) and np.allclose(got.leverage, h, atol=1e-9) and np.allclose(got.deleted_t, t, rtol=1e-6, atol=1e-7)
    limit = NormalDist().inv_cdf(1 - 0.025 / len(y))  # close to the t quantile for this many rows
    clear = abs(abs(t) - limit) > 0.2
    assert (got.outlier.to_numpy() == (abs(t) > limit))[clear].all()


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_errors_for_like_orders_of_a_customer(spark, table, request):
    folder = request.getfixturevalue(table)
    x, y, ids, customer = observations(folder)
    n = len(y)
    e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    cluster = np.where(customer.isna(), [f"order {k}" for k in ids], customer.astype(str))
    u = pd.DataFrame(x * e[:, None]).groupby(cluster).sum().to_numpy()
    inverse, g = np.linalg.inv(x.T @ x), len(u)
    spread = inverse @ (u.T @ u) @ inverse * g / (g - 1) * (n - 1) / (n - 3)
    aux = e**2 - x @ np.linalg.lstsq(x, e**2, rcond=None)[0]
    bp = n * (1 - (aux**2).sum() / ((e**2 - (e**2).mean()) ** 2).sum())
    got = orders.revenue_robust_inference(spark, folder).toPandas()
    assert got.term.tolist() == ["intercept", "log1p_n_lines", "avg_disc"] and (got.n_clusters == g).all()
    assert np.allclose(got.clustered_error, np.sqrt(np.diag(spread)), rtol=1e-6)
    assert np.allclose(got.std_error, np.sqrt(np.diag(inverse) * (e**2).sum() / (n - 3)), rtol=1e-6)
    assert np.allclose(got.bp_stat, bp, rtol=1e-5, atol=1e-6) and np.allclose(got.bp_p_value, np.exp(-bp / 2), rtol=1e-4)


def test_rows_that_no_other_row_can_judge(spark):
    """Only one row has b = 1, so the fit meets it exactly; another one is far off."""
    a = np.arange(40.0)
    y = 2 * a + np.sin(a)
    y[7] += 50
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": (a == 20).astype(float), "y": y}))
    got = linear.outlying_rows(df, ["a", "b"], "y").toPandas().sort_values("a").reset_index()
    assert got.deleted_t.isna().to_numpy().nonzero()[0].tolist() == [20] and got.outlier.to_numpy().nonzero()[0].tolist() == [7]
    assert linear.outlying_rows(df.selectExpr("a", "a * 2 as b", "y"), ["a", "b"], "y").count() == 0
    assert linear.outlying_rows(df.where("a < 4"), ["a", "b"], "y").count() == 0
    assert linear.clustered_inference(df.selectExpr("*", "1 as c"), ["a"], "y", "c").count() == 0
