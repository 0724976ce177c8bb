"""Linear model operators on DataFrames: fit from moments, score with column arithmetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions import solvers
from regressa.functions.moments import Moments, moments
from regressa.functions.solvers import LinearSolution
from regressa.functions.stats import chi_squared_upper_p, f_upper_p, t_two_sided_p, with_t_quantile


def fit_moments(df: DataFrame, xs, y, group_col: str | None = None):
    return moments(df, list(xs) + [y], group_col)


def ols_fit(df: DataFrame, xs, y) -> LinearSolution:
    return solvers.ols(fit_moments(df, xs, y), xs, y)


def linear_score(coef, xs) -> Column:
    """intercept + sum of coefficient * column, as one JVM expression."""
    expr = F.lit(float(coef[0]))
    for b, c in zip(coef[1:], xs):
        if b != 0.0:
            expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def coefficient_frame(spark: SparkSession, sol: LinearSolution, extra_cols: dict | None = None) -> DataFrame:
    """One row per term with its coefficient (NULL when the fit failed)."""
    rows = []
    for i, t in enumerate(sol.terms):
        coef = None if sol.coef is None else float(sol.coef[i])
        rows.append((t, coef))
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    for name, value in (extra_cols or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def inference_frame(spark: SparkSession, sol: LinearSolution, level: float = 0.95) -> DataFrame:
    """Standard errors, t statistics, two-sided p-values and confidence intervals per term."""
    rows = []
    for i, t in enumerate(sol.terms):
        if not sol.success:
            rows.append((t, None, None, i))
            continue
        var = sol.sigma2 * sol.xtx_inv[i, i]
        rows.append((t, float(sol.coef[i]), float(np.sqrt(max(var, 0.0))), i))
    schema = "term string, coefficient double, std_error double, _pos int"
    df = spark.createDataFrame(rows, schema).withColumn("_dof", F.lit(int(sol.dof)))
    df = df.withColumn("t_stat", F.when(F.col("std_error") != 0, F.col("coefficient") / F.col("std_error")))
    df = df.withColumn("p_value", t_two_sided_p(F.col("t_stat"), F.col("_dof")))
    df = with_t_quantile(df, 0.5 + level / 2.0, "_dof", "_tcrit")
    df = df.withColumn("ci_low", F.col("coefficient") - F.col("_tcrit") * F.col("std_error"))
    df = df.withColumn("ci_high", F.col("coefficient") + F.col("_tcrit") * F.col("std_error"))
    return df.orderBy("_pos").drop("_dof", "_tcrit", "_pos")


def slope_pvalues(sol: LinearSolution, spark: SparkSession) -> list:
    """Two-sided p-values of the slopes, computed on the JVM (Commons Math)."""
    inf = inference_frame(spark, sol).collect()
    return [r["p_value"] for r in inf[1:]]


def fit_statistics(df: DataFrame, sol: LinearSolution, y: str, xs) -> DataFrame:
    """Sums of squares, R-squared, adjusted R-squared, error variance and F test.

    The residual sum of squares comes from a residual pass rather than moments, so a
    near-perfect fit does not cancel.
    """
    p = len(xs)
    fitted = linear_score(sol.coef, xs)
    cnt = F.count(F.lit(1))
    res = df.select((F.col(y) - fitted).alias("r"), fitted.alias("f"), F.col(y).alias("y")).agg(
        cnt.alias("n"), F.sum(F.col("r") * F.col("r")).alias("rss"),
        (F.var_pop("y") * cnt).alias("tss"),
        (F.var_pop("f") * cnt + cnt * (F.avg("f") - F.avg("y")) ** 2).alias("ess"))
    n, dof = F.col("n"), F.col("n") - p - 1
    out = res.select(
        n.cast("long").alias("n"), F.lit(p).cast("int").alias("p"), "rss", "tss", "ess",
        F.when(F.col("tss") == 0, F.lit(0.0)).otherwise(1 - F.col("rss") / F.col("tss")).alias("r2"),
    )
    out = out.withColumn("adj_r2", 1 - (1 - F.col("r2")) * (n - 1) / F.when(dof > 0, dof))
    out = out.withColumn("sigma2", F.col("rss") / F.when(dof > 0, dof))
    out = out.withColumn("residual_se", F.sqrt("sigma2"))
    out = out.withColumn(
        "f_stat",
        F.when(F.col("rss") == 0, F.lit(float("inf"))).otherwise(
            (F.col("ess") / p) / (F.col("rss") / F.when(dof > 0, dof))),
    )
    out = out.withColumn("f_pvalue", f_upper_p(F.col("f_stat"), F.lit(p), dof))
    return out


def moments_of(m: Moments, names) -> Moments:
    return m.subset(names)


def variance_inflation(m: Moments, names) -> list:
    """(name, factor, over 10, over 5 up to 10, largest factor) of each column regressed on the others.

    The factor is NaN for a constant column and infinite for one that the others determine.
    """
    found = []
    for j, x in enumerate(names):
        spread = float(m.cross[j, j])
        if m.n == 0 or spread <= 1e-12 * (spread + m.n * m.mean[j] ** 2):
            found.append((x, float("nan")))
            continue
        fit = solvers.ols(m, [c for c in names if c != x], x)
        r2 = 1.0 - fit.rss / spread if fit.success else 1.0
        found.append((x, float("inf") if r2 >= 1 - 1e-12 else 1.0 / (1.0 - r2)))
    top = max((v for _, v in found if v == v), default=float("nan"))
    return [(x, float(v), bool(v > 10), bool(5 < v <= 10), float(top)) for x, v in found]


def leverage_expr(m: Moments, xs) -> Column:
    """Diagonal of the hat matrix of a fit on ``xs``, intercept included, from the moments of its rows."""
    at = [m.index(x) for x in xs]
    inverse = np.linalg.inv(m.cross[np.ix_(at, at)])
    centred = [F.col(x) - F.lit(float(m.mean[i])) for x, i in zip(xs, at)]
    h = F.lit(1.0 / m.n)
    for i, a in enumerate(centred):
        for j, b in enumerate(centred[:i + 1]):
            h = h + a * b * F.lit(float(inverse[i, j]) * (1 if i == j else 2))
    return h


def outlying_rows(df: DataFrame, xs, y: str, level: float = 0.05) -> DataFrame:
    """``df`` with the least-squares fit of ``y`` on ``xs`` and a test of each row against the fit of all others.

    Adds ``fitted``, ``residual``, ``leverage``, ``deleted_t`` and ``outlier``. ``outlier`` holds ``level`` for the
    whole table (Bonferroni). ``deleted_t`` is null for a row that alone determines a coefficient, and where
    the others fit exactly. Without a unique fit, or a degree of freedom beyond it, no row is returned.
    Values must be present and finite. ``df`` is read three times, so store it before.
    """
    xs = list(xs)
    m = fit_moments(df, xs, y)
    sol = solvers.ols(m, xs, y)
    dof = m.n - len(xs) - 2
    if not sol.success or sol.xtx_inv is None or dof <= 0:
        none = F.lit(None).cast("double")
        return df.select("*", *[none.alias(c) for c in ("fitted", "residual", "leverage", "deleted_t")], F.lit(False).alias("outlier")).limit(0)
    fitted = df.withColumn("fitted", linear_score(sol.coef, xs)).withColumn("residual", F.col(y) - F.col("fitted"))
    rss = fitted.agg(F.sum(F.col("residual") ** 2)).first()[0]
    rest = 1 - F.col("leverage")
    others = (F.lit(float(rss)) - F.col("residual") ** 2 / rest) / dof
    deleted = F.when((rest > 1e-10) & (others > 1e-12 * rss / m.n), F.col("residual") / F.sqrt(others * rest))
    tested = fitted.withColumn("leverage", leverage_expr(m, xs)).withColumn("deleted_t", deleted)
    return tested.withColumn("outlier", F.coalesce(t_two_sided_p("deleted_t", F.lit(int(dof))) < level / m.n, F.lit(False)))


def clustered_inference(df: DataFrame, xs, y: str, cluster: str) -> DataFrame:
    """Standard errors that hold when rows of one ``cluster`` are alike and the error variance is unequal.

    One row per term, with the usual error beside the clustered one and a Breusch-Pagan test of equal variance.
    Clusters are summed up before they meet, so one may hold any share of the rows. Without a unique fit, or
    with one cluster only, no row is returned. ``df`` is read three times, so store it before.
    """
    schema = "term string, coefficient double, std_error double, clustered_error double, n_clusters long, bp_stat double"
    xs, spark = list(xs), df.sparkSession
    sol = ols_fit(df, xs, y)
    terms = len(xs) + 1
    rows = []
    if sol.success and sol.xtx_inv is not None and sol.n > terms:
        e = F.col(y) - linear_score(sol.coef, xs)
        scores = df.groupBy(cluster).agg(*[F.sum(e * x).alias(f"u{i}") for i, x in enumerate([F.lit(1.0), *map(F.col, xs)])])
        pairs = [(i, j) for i in range(terms) for j in range(i + 1)]
        sums = scores.agg(F.count("*"), *[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i, j in pairs]).first()
        g, middle = sums[0], np.zeros((terms, terms))
        for (i, j), value in zip(pairs, sums[1:]):
            middle[i, j] = middle[j, i] = value
        if g > 1:
            spread = sol.xtx_inv @ middle @ sol.xtx_inv * (g / (g - 1) * (sol.n - 1) / (sol.n - terms))
            squares = df.withColumn("_squared", e * e)
            m = fit_moments(squares, xs, "_squared")
            total = float(m.cross[-1, -1])
            bp = sol.n * (1 - solvers.ols(m, xs, "_squared").rss / total) if total > 0 else 0.0
            error = lambda matrix, i: float(np.sqrt(max(matrix[i, i], 0.0)))
            rows = [(t, float(sol.coef[i]), error(sol.sigma2 * sol.xtx_inv, i), error(spread, i), int(g), float(bp)) for i, t in enumerate(["intercept", *xs])]
    out = spark.createDataFrame(rows, schema)
    t = F.when(F.col("clustered_error") > 0, F.col("coefficient") / F.col("clustered_error"))
    return out.select("term", "coefficient", "std_error", "clustered_error", t_two_sided_p(t, F.col("n_clusters") - 1).alias("p_value"), "n_clusters",
                      "bp_stat", chi_squared_upper_p("bp_stat", len(xs)).alias("bp_p_value"))
