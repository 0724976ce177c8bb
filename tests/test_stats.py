"""Tail probabilities and quantiles evaluated on the JVM, against closed forms."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import functions as F

from regressa.functions.stats import f_upper_p, kolmogorov_p, normal_quantile, t_two_sided_p, with_t_quantile


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_t_two_sided_closed_forms(spark):
    ts = [0.0, 0.1, 1.96, 5.0, 50.0]
    p1 = _eval(spark, [(t,) for t in ts], "t double", t_two_sided_p(F.col("t"), F.lit(1)))
    p2 = _eval(spark, [(t,) for t in ts], "t double", t_two_sided_p(F.col("t"), F.lit(2)))
    for t, a, b in zip(ts, p1, p2):
        assert math.isclose(a, 1 - 2 * math.atan(t) / math.pi, rel_tol=1e-8)
        assert math.isclose(b, 1 - t / math.sqrt(2 + t * t), rel_tol=1e-8)


def test_t_large_dof_approaches_normal(spark):
    p = _eval(spark, [(1.96,)], "t double", t_two_sided_p(F.col("t"), F.lit(10 ** 7)))[0]
    assert math.isclose(p, 2 * (1 - NormalDist().cdf(1.96)), rel_tol=1e-5)


def test_t_invalid_inputs(spark):
    out = _eval(spark, [(None,), (float("inf"),)], "t double", t_two_sided_p(F.col("t"), F.lit(5)))
    assert out[0] is None and out[1] == 0.0


def test_f_upper_tail_closed_form(spark):
    # F(2, d2): P(F > f) = (1 + 2 f / d2) ** (-d2 / 2)
    for f in (0.0, 0.01, 1.0, 5.0, 1000.0):
        for d2 in (20, 100):
            p = _eval(spark, [(f,)], "f double", f_upper_p(F.col("f"), F.lit(2), F.lit(d2)))[0]
            assert math.isclose(p, (1 + 2 * f / d2) ** (-d2 / 2), rel_tol=1e-8)
    assert _eval(spark, [(float("inf"),)], "f double", f_upper_p(F.col("f"), F.lit(1), F.lit(3)))[0] == 0.0


def test_normal_quantile_both_tails(spark):
    ps = [1e-10, 0.001, 0.25, 0.5, 0.8, 0.999, 1 - 1e-10]
    got = _eval(spark, [(p,) for p in ps], "p double", normal_quantile(F.col("p")))
    for p, q in zip(ps, got):
        assert math.isclose(q, NormalDist().inv_cdf(p), rel_tol=1e-9, abs_tol=1e-12)


def test_t_quantile(spark):
    df = spark.createDataFrame([(1,), (2,), (30,), (10 ** 6,)], "dof int")
    got = [r["q"] for r in with_t_quantile(df, 0.975, "dof", "q").orderBy("dof").collect()]
    assert math.isclose(got[0], math.tan(math.pi * 0.475), rel_tol=1e-10)
    assert math.isclose(got[1], 0.95 / math.sqrt(2 * 0.975 * 0.025), rel_tol=1e-10)
    assert math.isclose(got[2], 2.0422724563012373, rel_tol=1e-9)
    assert math.isclose(got[3], NormalDist().inv_cdf(0.975), rel_tol=1e-5)


def test_kolmogorov_limits():
    assert kolmogorov_p(0.0, 100) == 1.0
    assert kolmogorov_p(1.0, 10000) == 0.0
    assert math.isclose(kolmogorov_p(1.36 / math.sqrt(100), 100), 0.0494, abs_tol=2e-4)
