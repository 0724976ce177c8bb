"""Jobs on the numeric observation table: fits, inference, diagnostics and validation.

Every job reads ``design_points`` below ``data_dir`` and keeps the distinct
observations whose predictors and response are present and finite. Each takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import itertools
import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions import solvers
from regressa.functions.moments import moments
from regressa.functions.ranking import DEFAULT_SEED, hash_rank, kfold, value_rank
from regressa.functions.stats import normal_quantile
from regressa.operators import linear, validation
from regressa.session import new_output_dir, read_table
from regressa.sources.observations import (
    GROUP_COL, ID_COL, ORDER_COL, PREDICTORS, RESPONSE, VALUE_COLUMNS, all_finite,
    is_finite, read_observations, unusable_reason, usable_observations,
)

log = logging.getLogger(__name__)

XS = PREDICTORS
Y = RESPONSE
TERMS = ["intercept"] + XS


# ---------------------------------------------------------------- shared pieces

def _distinct(spark, data_dir) -> DataFrame:
    return read_observations(spark, data_dir).dropDuplicates([ID_COL])


def _usable(spark, data_dir) -> DataFrame:
    return usable_observations(read_observations(spark, data_dir))


def _fit_all(spark, data_dir):
    """OLS over the usable observations; rows left out are counted in the same pass."""
    df = _distinct(spark, data_dir)
    m = moments(df, XS + [Y], valid=all_finite(VALUE_COLUMNS))
    sol = solvers.ols(m, XS, Y)
    sol.extra["left_out"] = m.left_out
    log.info("%d observations with missing or non-finite values left out", m.left_out)
    return m, sol


def _grid(spark, data_dir, model: str):
    from regressa.plans.survey_models import grid

    return grid(spark, data_dir, model)


def _frame(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _f(v):
    if v is None:
        return None
    v = float(v)
    return v


# ---------------------------------------------------------------- fits

def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred cross-products of [1, x1..x5, y] over the usable observations."""
    m, _ = _fit_all(spark, data_dir)
    g = m.raw_gram()
    names = TERMS + [Y]
    rows = [(a, b, float(g[i, j]), int(m.n)) for i, a in enumerate(names) for j, b in enumerate(names)]
    return _frame(spark, rows, "term_a string, term_b string, value double, n bigint")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of y on an intercept and x1..x5."""
    m, sol = _fit_all(spark, data_dir)
    rows = [(t, None if not sol.success else float(sol.coef[i]), int(m.n),
             _f(sol.rss) if sol.success else None, int(sol.dof),
             _f(sol.sigma2) if sol.success else None, bool(sol.success))
            for i, t in enumerate(sol.terms)]
    return _frame(spark, rows, "term string, coefficient double, n bigint, rss double, dof bigint, "
                               "sigma2 double, success boolean")


def coef_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, t, two-sided p and 95% intervals of the OLS coefficients."""
    _, sol = _fit_all(spark, data_dir)
    return linear.inference_frame(spark, sol)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-fit statistics and the overall F test, from a residual pass."""
    df = _usable(spark, data_dir)
    _, sol = _fit_all(spark, data_dir)
    if not sol.success:
        schema = ("n bigint, p int, rss double, tss double, ess double, r2 double, adj_r2 double, "
                  "sigma2 double, residual_se double, f_stat double, f_pvalue double")
        return _frame(spark, [(sol.n, len(XS)) + (None,) * 9], schema)
    return linear.fit_statistics(df, sol, Y, XS)


def ridge_fit(spark: SparkSession, data_dir: str, lam: float = 10.0) -> DataFrame:
    """Ridge at lambda 10 with an unpenalized intercept, with its losses."""
    m, _ = _fit_all(spark, data_dir)
    sol = solvers.ridge(m, XS, Y, lam)
    rows = [(t, _f(sol.coef[i]) if sol.success else None, _f(sol.rss),
             _f(sol.extra.get("penalty")), _f(sol.extra.get("loss"))) for i, t in enumerate(sol.terms)]
    return _frame(spark, rows, "term string, coefficient double, rss double, penalty double, loss double")


def _trace(spark, data_dir):
    m, _ = _fit_all(spark, data_dir)
    lams = sorted(float(r["alpha"]) for r in _grid(spark, data_dir, "ridge"))
    return m, solvers.ridge_path(m, XS, Y, lams)


def _best_gcv(path):
    ok = [p for p in path if p["gcv"] is not None]
    if not ok:
        return None
    return min(ok, key=lambda p: (p["gcv"], p["lam"]))


def ridge_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients, RSS, effective df and GCV for every lambda of the grid."""
    _, path = _trace(spark, data_dir)
    best = _best_gcv(path)
    rows = []
    for p in path:
        for i, t in enumerate(TERMS):
            rows.append((float(p["lam"]), t, None if p["coef"] is None else float(p["coef"][i]),
                         _f(p["rss"]), _f(p["edf"]), _f(p["gcv"]), best is not None and p is best))
    return _frame(spark, rows, "lam double, term string, coefficient double, rss double, edf double, "
                               "gcv double, best boolean")


def ridge_gcv_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge fit at the lambda of smallest GCV, chosen without refitting folds."""
    _, path = _trace(spark, data_dir)
    best = _best_gcv(path)
    lams = [p["lam"] for p in path]
    schema = ("term string, coefficient double, lam double, edf double, gcv double, rss double, "
              "chosen_at_edge boolean")
    if best is None:
        return _frame(spark, [], schema)
    edge = best["lam"] in (min(lams), max(lams))
    rows = [(t, float(best["coef"][i]), float(best["lam"]), float(best["edf"]), float(best["gcv"]),
             float(best["rss"]), bool(edge)) for i, t in enumerate(TERMS)]
    return _frame(spark, rows, schema)


def _l1_rows(sol):
    return [(t, float(sol.coef[i]), float(sol.rss), float(sol.extra["loss"]), sol.nonzero(),
             bool(sol.extra["converged"])) for i, t in enumerate(sol.terms)]


L1_SCHEMA = "term string, coefficient double, rss double, loss double, nonzero int, converged boolean"


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Lasso with lambda = 2 n alpha on the raw predictors."""
    m, _ = _fit_all(spark, data_dir)
    lam1, _ = solvers.enet_penalties(m.n, alpha, 1.0)
    sol = solvers.elastic_net(m, XS, Y, lam1, 0.0)
    return _frame(spark, _l1_rows(sol), L1_SCHEMA)


def elasticnet_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic net with lambda1 = 2 n alpha rho and lambda2 = n alpha (1 - rho)."""
    m, _ = _fit_all(spark, data_dir)
    lam1, lam2 = solvers.enet_penalties(m.n, alpha, l1_ratio)
    sol = solvers.elastic_net(m, XS, Y, lam1, lam2)
    return _frame(spark, _l1_rows(sol), L1_SCHEMA)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso along the grid's alphas, strongest penalty first, warm-started."""
    m, _ = _fit_all(spark, data_dir)
    alphas = sorted({float(r["alpha"]) for r in _grid(spark, data_dir, "lasso")}, reverse=True)
    rows, warm = [], None
    for a in alphas:
        lam1, _ = solvers.enet_penalties(m.n, a, 1.0)
        sol = solvers.elastic_net(m, XS, Y, lam1, 0.0, beta0=warm)
        warm = sol.coef[1:]
        for i, t in enumerate(sol.terms):
            rows.append((a, t, float(sol.coef[i]), float(sol.rss), float(sol.extra["loss"]), sol.nonzero()))
    return _frame(spark, rows, "alpha double, term string, coefficient double, rss double, loss double, "
                               "nonzero int")


def ols_select(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Keep slopes with p < 0.05 (else the best one), refit on the same moments."""
    m, sol = _fit_all(spark, data_dir)
    schema = "term string, p_full double, selected boolean, coefficient double"
    if not sol.success:
        return _frame(spark, [(t, None, t == "intercept", None) for t in TERMS], schema)
    pvals = linear.slope_pvalues(sol, spark)
    keep = [x for x, p in zip(XS, pvals) if p is not None and p < threshold]
    if not keep:
        order = [(p if p is not None else float("inf"), i) for i, p in enumerate(pvals)]
        keep = [XS[min(order)[1]]]
    refit = solvers.ols(m.subset(keep + [Y]), keep, Y)
    coef = {"intercept": float(refit.coef[0]) if refit.success else None}
    for i, x in enumerate(keep):
        coef[x] = float(refit.coef[i + 1]) if refit.success else None
    rows = [("intercept", None, True, coef["intercept"])]
    rows += [(x, _f(p), x in keep, coef.get(x, 0.0)) for x, p in zip(XS, pvals)]
    return _frame(spark, rows, schema)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factors of x1..x5, each regressed on the other four."""
    m = moments(_distinct(spark, data_dir), XS, valid=all_finite(XS))
    log.info("%d observations without usable predictors left out", m.left_out)
    return _frame(spark, linear.variance_inflation(m, XS), "term string, vif double, serious boolean, moderate boolean, max_vif double")


def segment_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate OLS fit per segment, from one grouped moments aggregate."""
    df = _usable(spark, data_dir)
    by_seg = moments(df, XS + [Y], group_col=GROUP_COL)
    rows = []
    for seg in sorted(k for k in by_seg if k is not None) + ([None] if None in by_seg else []):
        m = by_seg[seg]
        sol = solvers.ols(m, XS, Y)
        tss = float(m.cross[-1, -1]) if m.n else 0.0
        r2 = None
        if sol.success:
            r2 = 0.0 if tss == 0 else 1.0 - sol.rss / tss
        for i, t in enumerate(TERMS):
            rows.append((seg, t, _f(sol.coef[i]) if sol.success else None, int(m.n), r2, bool(sol.success)))
    return _frame(spark, rows, "segment string, term string, coefficient double, n bigint, r2 double, "
                               "success boolean")


# ---------------------------------------------------------------- residual views

def _residuals(spark, data_dir):
    df = _usable(spark, data_dir)
    _, sol = _fit_all(spark, data_dir)
    if not sol.success:
        raise RuntimeError(f"least-squares fit failed: {sol.message}")
    fitted = linear.linear_score(sol.coef, XS)
    res = df.select(ID_COL, ORDER_COL, GROUP_COL, Y, *XS, fitted.alias("fitted"))
    return res.withColumn("residual", F.col(Y) - F.col("fitted")), sol


def leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each observation's predictors pull the fit towards it."""
    df = _usable(spark, data_dir)
    m, sol = _fit_all(spark, data_dir)
    if not sol.success:
        raise RuntimeError(f"least-squares fit failed: {sol.message}")
    return df.select(ID_COL, linear.leverage_expr(m, XS).alias("leverage"))


def _std_residuals(spark, data_dir):
    res, sol = _residuals(spark, data_dir)
    s = res.agg(F.stddev_samp("residual").alias("s")).first()["s"]
    s = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
    return res.withColumn("std_residual", F.col("residual") / F.lit(s)), sol


def residual_leverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, standardized residual and Cook's distance of each observation; none if the fit fails.

    An observation has high influence if its leverage is over twice the mean and its residual over
    three standard deviations.
    """
    m, sol = _fit_all(spark, data_dir)
    if not sol.success:
        return _frame(spark, [], "obs_id bigint, leverage double, std_residual double, cooks_distance double, high_influence boolean")
    res, _ = _std_residuals(spark, data_dir)
    h, k = F.col("leverage"), len(XS) + 1
    cook = F.when((h < 1) & F.lit(sol.sigma2 > 0), F.col("residual") ** 2 * h / (F.lit(k * float(sol.sigma2)) * (1 - h) ** 2))
    return res.withColumn("leverage", linear.leverage_expr(m, XS)).select(
        ID_COL, "leverage", "std_residual", cook.alias("cooks_distance"),
        ((h > 2 * k / m.n) & (F.abs("std_residual") > 3)).alias("high_influence"))


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value, residual, standardized residual and its root absolute value per row."""
    res, _ = _std_residuals(spark, data_dir)
    return res.select(ID_COL, "fitted", "residual", "std_residual",
                      F.sqrt(F.abs("std_residual")).alias("sqrt_abs_std"))


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted standardized residuals against normal quantiles at i/(n + 1)."""
    res, _ = _std_residuals(spark, data_dir)
    res = res.select(ID_COL, "std_residual")
    ranked, n = value_rank(res, "std_residual", ID_COL, "rank")
    pos = F.col("rank") + 1
    return ranked.select(pos.cast("long").alias("position"), ID_COL, "std_residual",
                         normal_quantile(pos / F.lit(float(n + 1))).alias("theoretical"))


def binned_residuals(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean fitted and residual in consecutive chunks of ceil(n/bins) rows by fitted value."""
    res, _ = _residuals(spark, data_dir)
    res = res.select(ID_COL, "fitted", "residual")
    ranked, n = value_rank(res, "fitted", ID_COL, "rank")
    c = max(1, math.ceil(n / bins))
    b = (F.floor(F.col("rank") / c) + 1).cast("int")
    return ranked.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("fitted").alias("mean_fitted"),
        F.avg("residual").alias("mean_residual"))


def assumption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rank, zero mean residual and residual variance against the error variance."""
    m, sol = _fit_all(spark, data_dir)
    p = len(XS)
    cxx = m.cross[:p, :p]
    full_rank = solvers.design_rank(cxx, m.n, m.mean[:p]) == p + 1
    schema = ("full_rank boolean, residual_mean double, mean_ok boolean, residual_var double, "
              "var_ok boolean, residual_se double, linearity boolean")
    if not sol.success:
        return _frame(spark, [(bool(full_rank), None, None, None, None, None, None)], schema)
    res, _ = _residuals(spark, data_dir)
    dof = m.n - p - 1
    sigma2 = float(sol.sigma2)
    agg = res.agg(F.avg("residual").alias("mean"), (F.var_pop("residual") * F.count(F.lit(1))).alias("ss"))
    out = agg.select(
        F.lit(bool(full_rank)).alias("full_rank"),
        F.col("mean").alias("residual_mean"),
        (F.abs("mean") <= F.lit(1e-8 * math.sqrt(sigma2))).alias("mean_ok"),
        (F.col("ss") / F.lit(float(dof))).alias("residual_var"),
    )
    var_ok = F.lit(True) if sigma2 == 0 else (F.abs(F.col("residual_var") - sigma2) / sigma2 < 0.2)
    return out.select("full_rank", "residual_mean", "mean_ok", "residual_var", var_ok.alias("var_ok"),
                      F.sqrt("residual_var").alias("residual_se"), F.lit(None).cast("boolean").alias("linearity"))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    res, _ = _residuals(spark, data_dir)
    return res.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean"),
                   F.stddev_pop("residual").alias("std"), F.min("residual").alias("min"),
                   F.max("residual").alias("max"))


def residual_autocorr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-one correlation of residuals in (observed_at, obs_id) order over the whole table.

    The global order is a rank; each row meets its predecessor by an equi-join on
    rank, so no window or batch boundary breaks a pair.
    """
    res, _ = _residuals(spark, data_dir)
    res = res.select(ID_COL, F.col(ORDER_COL).cast("double").alias("_t"), "residual")
    ranked, _ = value_rank(res, "_t", ID_COL, "rank")
    cur = ranked.select("rank", F.col("residual").alias("r"))
    prev = ranked.select((F.col("rank") + 1).alias("rank"), F.col("residual").alias("r_prev"))
    pairs = cur.join(prev, "rank")
    agg = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.var_pop("r").alias("va"),
                    F.var_pop("r_prev").alias("vb"), F.covar_pop("r", "r_prev").alias("cv"))
    r = F.when((F.col("n_pairs") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0),
               F.col("cv") / F.sqrt(F.col("va") * F.col("vb")))
    return agg.select(F.col("n_pairs").cast("long"), r.alias("r"))


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Francia W' on all rows and a Jarque-Bera p-value with a verdict."""
    res, _ = _residuals(spark, data_dir)
    res = res.select(ID_COL, "residual")
    ranked, n = value_rank(res, "residual", ID_COL, "rank")
    blom = normal_quantile((F.col("rank") + 1 - 0.375) / F.lit(n + 0.25))
    scored = ranked.select("residual", blom.alias("m"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.corr("residual", "m").alias("rho"),
        F.skewness("residual").alias("skew"), (F.kurtosis("residual") + 3.0).alias("kurtosis"))
    jb = F.col("n") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)
    out = agg.select(F.col("n").cast("long"), (F.col("rho") ** 2).alias("w_prime"), "skew", "kurtosis",
                     jb.alias("jb"))
    out = out.withColumn("p_value", F.exp(-F.col("jb") / 2.0))
    return out.withColumn("normal", F.col("p_value") > 0.05)


def residual_trend(spark: SparkSession, data_dir: str, lam: float = 10.0) -> DataFrame:
    """Slope and intercept of residual on fitted value for OLS and ridge, in one pass."""
    df = _usable(spark, data_dir)
    m, sol = _fit_all(spark, data_dir)
    rid = solvers.ridge(m, XS, Y, lam)
    f1 = linear.linear_score(sol.coef, XS)
    f2 = linear.linear_score(rid.coef, XS)
    s = df.select(f1.alias("f1"), (F.col(Y) - f1).alias("r1"), f2.alias("f2"), (F.col(Y) - f2).alias("r2"))
    a = s.agg(F.regr_slope("r1", "f1").alias("s1"), F.regr_intercept("r1", "f1").alias("i1"),
              F.regr_slope("r2", "f2").alias("s2"), F.regr_intercept("r2", "f2").alias("i2"))
    return a.select(F.explode(F.array(
        F.struct(F.lit("ols").alias("model"), F.col("s1").alias("slope"), F.col("i1").alias("intercept")),
        F.struct(F.lit("ridge").alias("model"), F.col("s2").alias("slope"), F.col("i2").alias("intercept")),
    )).alias("t")).select("t.*")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R-squared of the in-sample OLS fit per segment."""
    res, _ = _residuals(spark, data_dir)
    cnt = F.count(F.lit(1))
    agg = res.groupBy(GROUP_COL).agg(
        cnt.alias("n"), F.avg(F.col("residual") ** 2).alias("mse"), F.avg(F.abs("residual")).alias("mae"),
        F.sum(F.col("residual") ** 2).alias("_sse"), (F.var_pop(Y) * cnt).alias("_tss"))
    r2 = F.when(F.col("_tss") == 0, F.lit(0.0)).otherwise(1 - F.col("_sse") / F.col("_tss"))
    return agg.select(GROUP_COL, F.col("n").cast("long"), "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


# ---------------------------------------------------------------- validation of inputs

def nonfinite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and infinity counts per column; quarantines unusable rows.

    Unusable rows go to a quarantine table with the reason and the usable distinct
    rows to a clean table, both below the shared folder.
    """
    raw = read_observations(spark, data_dir)
    reason = unusable_reason(VALUE_COLUMNS)
    out_dir = new_output_dir(spark, "nonfinite_audit")
    flagged = raw.withColumn("reason", reason)
    flagged.filter(F.col("reason") != "").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    usable_observations(raw).write.mode("overwrite").parquet(f"{out_dir}/usable")
    aggs = []
    for c in VALUE_COLUMNS:
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"{c}__null"), F.count_if(F.isnan(col)).alias(f"{c}__nan"),
                 F.count_if(col == float("inf")).alias(f"{c}__pinf"),
                 F.count_if(col == float("-inf")).alias(f"{c}__ninf")]
    counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), *aggs).first()
    ids = raw.select(ID_COL, all_finite(VALUE_COLUMNS).alias("ok")).groupBy(ID_COL).agg(F.max("ok").alias("ok"))
    idc = ids.agg(F.count(F.lit(1)).alias("d"), F.count_if("ok").alias("v")).first()
    rows = [(c, counts[f"{c}__null"], counts[f"{c}__nan"], counts[f"{c}__pinf"], counts[f"{c}__ninf"],
             counts["n_rows"], idc["d"], counts["n_rows"] - idc["d"], idc["v"]) for c in VALUE_COLUMNS]
    return _frame(spark, rows, "column string, n_null bigint, n_nan bigint, n_pos_inf bigint, n_neg_inf bigint, "
                               "n_rows bigint, n_distinct_ids bigint, n_repeated bigint, n_valid bigint")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded folds of near-equal size; the first n mod k folds take one extra row."""
    return kfold(_usable(spark, data_dir).select(ID_COL), ID_COL, k, seed).select(ID_COL, "fold")


def _fold_plan_counts(spark, data_dir):
    plan = read_table(spark, data_dir, "fold_plan")
    return plan.groupBy("obs_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("fold").alias("fold"))


def fold_audit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Checks caller folds: exactly k non-empty folds, every observation exactly once."""
    plan = read_table(spark, data_dir, "fold_plan")
    obs = read_observations(spark, data_dir).select(ID_COL).distinct().withColumn("_obs", F.lit(True))
    per_id = _fold_plan_counts(spark, data_dir)
    joined = obs.join(per_id, ID_COL, "full_outer")
    a = joined.agg(
        F.count_if(F.col("_obs") & F.col("n_rows").isNull()).alias("n_missing"),
        F.count_if(F.col("_obs") & (F.col("n_rows") >= 2)).alias("n_multi"),
        F.count_if(F.col("_obs").isNull()).alias("n_unknown")).first()
    folds = sorted(r["fold"] for r in plan.select("fold").distinct().collect())
    empty = sum(1 for f in range(k) if f not in folds)
    in_range = all(0 <= f < k for f in folds)
    valid = (len(folds) == k and in_range and empty == 0 and a["n_missing"] == 0 and a["n_multi"] == 0
             and a["n_unknown"] == 0)
    return _frame(spark, [(len(folds), empty, a["n_missing"], a["n_multi"], a["n_unknown"], bool(valid))],
                  "n_folds int, empty_folds int, n_missing bigint, n_multi bigint, n_unknown bigint, valid boolean")


def _with_folds(spark, data_dir, k=5, seed=DEFAULT_SEED):
    return kfold(_usable(spark, data_dir), ID_COL, k, seed)


def _cv_rows(df, total, by_fold, xs, fit):
    coefs, sols = {}, {}
    for f, mf in by_fold.items():
        sol = fit(total.minus(mf))
        sols[f] = sol
        coefs[f] = sol.coef if sol.success else None
    sums = validation.score_every_fold(df, "fold", coefs, xs, Y)
    return coefs, sums


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-fold CV of OLS: train and test metrics per fold, with means and spreads."""
    df = _with_folds(spark, data_dir, k).persist()
    total, by_fold = validation.fold_moments(df, XS + [Y])
    coefs, sums = _cv_rows(df, total, by_fold, XS, lambda m: solvers.ols(m, XS, Y))
    rows = []
    for f in sorted(by_fold):
        n_test = by_fold[f].n
        rec = {"fold": int(f), "n_train": int(total.n - n_test), "n_test": int(n_test)}
        for role in ("train", "test"):
            s = sums[(sums.model_fold == f) & (sums.role == role)]
            if coefs[f] is None or s.empty:
                met = dict(mse=None, rmse=None, mae=None, r2=None)
            else:
                r = s.iloc[0]
                met = validation.metrics_from_sums(int(r.n), float(r.sse), float(r.sae), float(r.tss))
            for key, v in met.items():
                rec[f"{role}_{key}"] = v
        rows.append(rec)
    mean, std_s, std_p = validation.summarize([r["test_r2"] for r in rows])
    df.unpersist()
    cols = ["fold", "n_train", "n_test", "train_mse", "train_rmse", "train_mae", "train_r2", "test_mse",
            "test_rmse", "test_mae", "test_r2"]
    out = [tuple(r[c] for c in cols) + (mean, std_s, std_p) for r in rows]
    return _frame(spark, out, "fold int, n_train bigint, n_test bigint, train_mse double, train_rmse double, "
                              "train_mae double, train_r2 double, test_mse double, test_rmse double, "
                              "test_mae double, test_r2 double, test_r2_mean double, test_r2_std_sample double, "
                              "test_r2_std_pop double")


def explicit_fold_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV of OLS on caller folds; observations the plan cannot place are left out."""
    audit = fold_audit(spark, data_dir).first()
    usable = _usable(spark, data_dir)
    placed = _fold_plan_counts(spark, data_dir).filter(F.col("n_rows") == 1).select(ID_COL, "fold")
    df = usable.join(placed, ID_COL, "inner").persist()
    n_usable = usable.count()
    total, by_fold = validation.fold_moments(df, XS + [Y])
    n_left_out = int(n_usable - (total.n if total else 0))
    coefs, sums = _cv_rows(df, total, by_fold, XS, lambda m: solvers.ols(m, XS, Y))
    rows = []
    for f in sorted(by_fold):
        s = sums[(sums.model_fold == f) & (sums.role == "test")]
        if coefs[f] is None or s.empty:
            met = dict(mse=None, rmse=None, mae=None, r2=None)
        else:
            r = s.iloc[0]
            met = validation.metrics_from_sums(int(r.n), float(r.sse), float(r.sae), float(r.tss))
        rows.append((int(f), int(total.n - by_fold[f].n), int(by_fold[f].n), met["mse"], met["rmse"],
                     met["mae"], met["r2"], n_left_out))
    df.unpersist()
    out = _frame(spark, rows, "fold int, n_train bigint, n_test bigint, test_mse double, test_rmse double, "
                              "test_mae double, test_r2 double, n_left_out bigint")
    out.audit = audit
    return out


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge lambda with the best mean test R-squared over shared folds, from moments only."""
    grid = _grid(spark, data_dir, "ridge")
    k = int(grid[0]["folds"]) if grid else 5
    df = _with_folds(spark, data_dir, k)
    total, by_fold = validation.fold_moments(df, XS + [Y])
    rows = []
    for r in grid:
        lam = float(r["alpha"])
        r2s = []
        for f, mf in by_fold.items():
            sol = solvers.ridge(total.minus(mf), XS, Y, lam)
            n, sse, tss = validation.squared_error_from_moments(mf, sol.coef if sol.success else None, XS, Y)
            r2s.append(None if sse is None else (0.0 if tss == 0 else 1 - sse / tss))
        mean, _, _ = validation.summarize(r2s)
        rows.append([int(r["candidate_id"]), lam, mean])
    ok = [x for x in rows if x[2] is not None]
    best = max(ok, key=lambda x: (x[2], -x[0]))[0] if ok else None
    return _frame(spark, [(c, a, m, c == best) for c, a, m in rows],
                  "candidate_id bigint, alpha double, mean_r2 double, best boolean")


def model_selection(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """OLS against ridge 0.1 and 1.0 by mean test RMSE on shared folds."""
    df = _with_folds(spark, data_dir, k)
    total, by_fold = validation.fold_moments(df, XS + [Y])
    models = [("ols", lambda m: solvers.ols(m, XS, Y)),
              ("ridge_0.1", lambda m: solvers.ridge(m, XS, Y, 0.1)),
              ("ridge_1.0", lambda m: solvers.ridge(m, XS, Y, 1.0))]
    stats = []
    for name, fit in models:
        rmses = []
        for f, mf in by_fold.items():
            sol = fit(total.minus(mf))
            n, sse, _ = validation.squared_error_from_moments(mf, sol.coef if sol.success else None, XS, Y)
            rmses.append(None if sse is None else math.sqrt(sse / n))
        mean, std_s, _ = validation.summarize(rmses)
        stats.append([name, mean, std_s])
    finite = [(s[1], i) for i, s in enumerate(stats) if s[1] is not None and math.isfinite(s[1])]
    if not finite:
        raise RuntimeError("no model has a finite mean RMSE")
    order = sorted(finite)
    rank = {i: pos + 1 for pos, (_, i) in enumerate(order)}
    rows = [(s[0], s[1], s[2], rank.get(i), rank.get(i) == 1) for i, s in enumerate(stats)]
    return _frame(spark, rows, "model string, mean_rmse double, std_rmse double, rank int, selected boolean")


# ---------------------------------------------------------------- polynomial designs

def monomials(names, degree):
    """Monomials of total degree 1..degree as (name, factor tuple), linear terms first."""
    out = []
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(names)), d):
            out.append((_monomial_name(names, combo), combo))
    return out


def _monomial_name(names, combo):
    parts = []
    for i in sorted(set(combo)):
        e = combo.count(i)
        parts.append(names[i] if e == 1 else f"{names[i]}^{e}")
    return " ".join(parts)


def degree_two_terms(names):
    """Linear terms, then products x_i x_j for i <= j in order."""
    terms = [(n, (i,)) for i, n in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            terms.append((f"{names[i]}^2" if i == j else f"{names[i]} {names[j]}", (i, j)))
    return terms


def _product(names, combo):
    expr = F.col(names[combo[0]])
    for i in combo[1:]:
        expr = expr * F.col(names[i])
    return expr


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two expansion of x1..x5, one row per observation and term."""
    df = usable_observations(read_observations(spark, data_dir), XS)
    terms = degree_two_terms(XS)
    arr = F.array(*[F.struct(F.lit(name).alias("term"), F.lit(pos + 1).alias("position"),
                             _product(XS, combo).alias("value")) for pos, (name, combo) in enumerate(terms)])
    return df.select(ID_COL, F.explode(arr).alias("t")).select(ID_COL, "t.term", "t.position", "t.value")


def _poly_frame(df, terms):
    cols = [_product(XS, combo).alias(f"p{i}") for i, (_, combo) in enumerate(terms)]
    return df.select(ID_COL, "fold", *cols, Y), [f"p{i}" for i in range(len(terms))]


def polynomial_degree_select(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Degree 2 or 3 for OLS on the numeric predictors by 5-fold CV R-squared."""
    base = _with_folds(spark, data_dir, k).persist()
    rows = []
    for degree in (2, 3):
        terms = monomials(XS, degree)
        df, cols = _poly_frame(base, terms)
        total, by_fold = validation.fold_moments(df, cols + [Y])
        r2s = []
        for f, mf in by_fold.items():
            sol = solvers.ols(total.minus(mf), cols, Y)
            n, sse, tss = validation.squared_error_from_moments(mf, sol.coef if sol.success else None, cols, Y)
            r2s.append(None if sse is None else (0.0 if tss == 0 else 1 - sse / tss))
        mean, _, std_p = validation.summarize(r2s)
        rows.append([degree, len(terms), mean, std_p])
    base.unpersist()
    m2, m3 = rows[0][2], rows[1][2]
    chosen = 3 if (m3 is not None and (m2 is None or m3 > m2)) else 2
    return _frame(spark, [(d, t, m, s, d == chosen) for d, t, m, s in rows],
                  "degree int, n_terms int, cv_r2_mean double, cv_r2_std double, chosen boolean")


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net on the degree-two design, tuned by 3-fold CV R-squared over the grid."""
    grid = _grid(spark, data_dir, "polynomial")
    k = int(grid[0]["folds"]) if grid else 3
    base = _with_folds(spark, data_dir, k)
    terms = degree_two_terms(XS)
    df, cols = _poly_frame(base, terms)
    total, by_fold = validation.fold_moments(df, cols + [Y])
    alphas = np.array([float(r["alpha"]) for r in grid])
    ratios = np.array([float(r["l1_ratio"]) for r in grid])
    scores = np.zeros((len(grid), len(by_fold)))
    for fi, (f, mf) in enumerate(sorted(by_fold.items())):
        train = total.minus(mf)
        coefs = _enet_many(train, cols, Y, alphas, ratios)
        for ci in range(len(grid)):
            n, sse, tss = validation.squared_error_from_moments(mf, coefs[ci], cols, Y)
            scores[ci, fi] = 0.0 if tss == 0 else 1 - sse / tss
    means = scores.mean(axis=1)
    best = max(range(len(grid)), key=lambda i: (means[i], -int(grid[i]["candidate_id"])))
    final = _enet_many(total, cols, Y, alphas[[best]], ratios[[best]])[0]
    names = ["intercept"] + [t for t, _ in terms]
    g = grid[best]
    rows = [(nm, float(final[i]), int(g["candidate_id"]), float(g["alpha"]), float(g["l1_ratio"]),
             float(means[best])) for i, nm in enumerate(names)]
    return _frame(spark, rows, "term string, coefficient double, candidate_id bigint, alpha double, "
                               "l1_ratio double, cv_r2 double")


def _enet_many(m, xs, y, alphas, ratios, tol=1e-10):
    """Elastic-net coefficients (intercept first) for many (alpha, l1_ratio) on one moments set."""
    xi = [m.index(c) for c in xs]
    yi = m.index(y)
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, yi]
    syy = float(m.cross[yi, yi])
    lam1 = 2.0 * m.n * alphas * ratios
    lam2 = m.n * alphas * (1.0 - ratios)
    b, _, _ = solvers.coordinate_descent(cxx, cxy, lam1, lam2, syy, tol=tol)
    out = []
    for k in range(b.shape[1]):
        beta = b[:, k]
        out.append(np.concatenate([[m.mean[yi] - m.mean[xi] @ beta], beta]))
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Reference SQL for tests: plain SQL over views named after the tables.

_USABLE_SQL = ("(SELECT * FROM design_points WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')) AND NOT isinf({c})" for c in VALUE_COLUMNS)
    + " QUALIFY row_number() OVER (PARTITION BY obs_id) = 1)")

_GRAM_TERMS = [("intercept", "1.0")] + [(c, c) for c in XS] + [(Y, Y)]
GRAM_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS term_a, '{b}' AS term_b, sum({ea} * {eb}) AS value, count(*) AS n FROM {_USABLE_SQL}"
    for a, ea in _GRAM_TERMS for b, eb in _GRAM_TERMS)

NONFINITE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL) AS n_null,
    count(*) FILTER (WHERE lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')) AS n_nan, count(*) FILTER (WHERE {c} = 'infinity'::DOUBLE) AS n_pos_inf,
    count(*) FILTER (WHERE {c} = '-infinity'::DOUBLE) AS n_neg_inf, count(*) AS n_rows,
    count(DISTINCT obs_id) AS n_distinct_ids, count(*) - count(DISTINCT obs_id) AS n_repeated,
    (SELECT count(*) FROM {_USABLE_SQL}) AS n_valid FROM design_points""" for c in VALUE_COLUMNS)

FOLD_AUDIT_SQL = """
WITH obs AS (SELECT DISTINCT obs_id FROM design_points),
per AS (SELECT obs_id, count(*) AS k FROM fold_plan GROUP BY obs_id),
folds AS (SELECT DISTINCT fold FROM fold_plan),
a AS (SELECT
  (SELECT count(*) FROM obs LEFT JOIN per USING (obs_id) WHERE per.k IS NULL) AS n_missing,
  (SELECT count(*) FROM obs JOIN per USING (obs_id) WHERE per.k >= 2) AS n_multi,
  (SELECT count(*) FROM per WHERE obs_id NOT IN (SELECT obs_id FROM obs)) AS n_unknown,
  (SELECT count(*) FROM folds) AS n_folds,
  (SELECT count(*) FROM range(5) r(f) WHERE f NOT IN (SELECT fold FROM folds)) AS empty_folds,
  (SELECT count(*) FROM folds WHERE fold < 0 OR fold >= 5) AS out_of_range)
SELECT CAST(n_folds AS INTEGER) AS n_folds, CAST(empty_folds AS INTEGER) AS empty_folds, n_missing, n_multi, n_unknown,
       n_folds = 5 AND out_of_range = 0 AND empty_folds = 0 AND n_missing = 0 AND n_multi = 0 AND n_unknown = 0 AS valid
FROM a
"""

_OBS_HASH_SQL = "CAST(('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 15)) AS BIGINT)"

KFOLD_ASSIGN_SQL = f"""
WITH u AS (SELECT obs_id FROM {_USABLE_SQL}),
r AS (SELECT obs_id, row_number() OVER (ORDER BY {_OBS_HASH_SQL}, obs_id) - 1 AS rk, count(*) OVER () AS n FROM u),
s AS (SELECT obs_id, rk, n // 5 AS q, n % 5 AS rem FROM r)
SELECT obs_id, CAST(CASE WHEN rk < (q + 1) * rem THEN rk // (q + 1) ELSE rem + (rk - (q + 1) * rem) // q END AS INTEGER)
       AS fold FROM s
"""
