"""Spending models on the survey design: least squares, penalized fits, explanations
and cross-validated tuning.

Every fit starts from one distributed pass of sparse cross-products over the
design (per fold or per cell when validating); solving happens on the driver at
the size of the design. Scoring many candidate models on the spending scale is
one more pass that returns only partial sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.functions import solvers, wide_solvers
from regressa.functions.moments import moments
from regressa.functions.ranking import DEFAULT_SEED, exact_quantiles, kfold
from regressa.operators.design import Design, design_moments, merge_all, score_many, spending_metrics, vector
from regressa.operators.preprocess import encode, fit_state, inverse_target, present
from regressa.operators.validation import squared_error_from_moments, summarize
from regressa.plans.survey_prep import split_forms, written_forms
from regressa.session import read_table, stored
from regressa.sources.survey import CATEGORICAL_FEATURES, FEATURES, ID_COL, NUMERIC_FEATURES, TARGET_COL, read_test

NONZERO = solvers.NONZERO_TOL


# Parameters each model's candidates must carry; rows lacking one cannot be fitted and are left out.
REQUIRED = {"ridge": ["alpha"], "lasso": ["alpha"], "elastic_net": ["alpha", "l1_ratio"],
            "polynomial": ["alpha", "l1_ratio"], "script_elastic_net": ["alpha", "l1_ratio"],
            "kernel_ridge": ["alpha", "gamma"]}


def grid(spark, data_dir, model):
    """Candidates of one model in grid order, keeping those whose parameters are usable."""
    df = read_table(spark, data_dir, "tuning_grid").filter(F.col("model") == model)
    for c in REQUIRED.get(model, ["alpha"]):
        df = df.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) >= 0))
    return [r.asDict() for r in df.orderBy("candidate_id").collect()]


def _fitted_design(spark, data_dir, degree=1):
    # State fitting, moments and scoring all start from the distinct labelled forms:
    # de-duplicate once, keep only the model's columns, and store them.
    return _design_of(written_forms(spark, data_dir), degree)


def _design_of(forms, degree=1):
    state = fit_state(forms)
    design = Design(state, degree)
    frame = stored(design.frame(encode(forms, state), keep=(ID_COL,)))
    return forms, state, design, frame


def _coef_enet(m, alpha, l1_ratio, tol=1e-9):
    lam1, lam2 = solvers.enet_penalties(m.n, alpha, l1_ratio)
    return wide_solvers.elastic_net(m, lam1, lam2, tol)[0]


def _score_frame(design, coef, frame):
    log_pred = design.linear_expr(coef)
    return frame.select(ID_COL, log_pred.alias("log_prediction")).withColumn(
        "prediction", inverse_target("log_prediction"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of log spending on all training forms, scoring every test form."""
    forms, state, design, frame = _fitted_design(spark, data_dir)
    m = design_moments(frame, design)[None]
    coef = wide_solvers.least_squares(m)
    test = design.frame(encode(read_test(spark, data_dir), state), keep=(ID_COL,))
    return _score_frame(design, coef, test)


def coef_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top terms by absolute coefficient for OLS and ridge (lambda 10), intercept included."""
    return top_terms(written_forms(spark, data_dir), top)


def top_terms(forms: DataFrame, top: int = 20) -> DataFrame:
    """:func:`coef_importance` of stored training forms."""
    spark = forms.sparkSession
    _, _, design, frame = _design_of(forms)
    m = design_moments(frame, design)[None]
    found = []
    for name, coef in (("ols", wide_solvers.least_squares(m)), ("ridge", wide_solvers.ridge(m, [10.0])[0])):
        order = np.lexsort((np.arange(len(coef)), -np.abs(coef)))[:top]
        found += [(name, rank + 1, int(i) - 1, float(coef[i])) for rank, i in enumerate(order)]
    names = design.feature_names(spark, [place for *_, place, _ in found]) | {-1: "intercept"}
    return spark.createDataFrame([(model, rank, names[place], value, abs(value)) for model, rank, place, value in found],
                                 "model string, rank int, term string, coefficient double, abs_coefficient double")


def coef_comparison(spark: SparkSession, data_dir: str, alpha: float = 0.00215, l1_ratio: float = 0.5) -> DataFrame:
    """OLS and elastic-net coefficients side by side, ordered by elastic-net magnitude."""
    _, _, design, frame = _fitted_design(spark, data_dir)
    m = design_moments(frame, design)[None]
    ols, enet = wide_solvers.least_squares(m)[1:], _coef_enet(m, alpha, l1_ratio)[1:]
    rank = np.empty(len(enet), dtype=np.int32)
    rank[np.lexsort((np.arange(len(enet)), -np.abs(enet)))] = np.arange(1, len(enet) + 1)
    fits = spark.createDataFrame(pd.DataFrame({"place": np.arange(len(enet), dtype=np.int32), "ols": ols, "enet": enet, "rank": rank}))
    return design.feature_table(spark).join(fits, "place").select(
        F.col("feature").alias("term"), "ols", "enet", (F.abs("enet") <= NONZERO).alias("dropped"), F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- explanations

def _shap_model(spark, data_dir, lam=100.0):
    forms, state, design, frame = _fitted_design(spark, data_dir)
    m = design_moments(frame, design, target="cost", shift=None)[None]
    coef = wide_solvers.ridge(m, [lam])[0]
    means = m.mean[:-1]
    base = float(coef[0] + coef[1:] @ means)
    return design, frame, coef, means, base, m


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form and feature: phi = beta_j (x_ij - background mean_j) of a ridge spending model."""
    design, frame, coef, means, base, _ = _shap_model(spark, data_dir)
    rows = design.values(frame.withColumn("prediction", design.linear_expr(coef)), ID_COL, "prediction")
    at = lambda values: F.get(vector(values), F.col("place"))
    return rows.select(ID_COL, "feature", (at(coef[1:]) * (F.col("value") - at(means))).alias("phi"), F.lit(base).alias("base_value"), "prediction")


def _mean_abs_phi(design, frame, coef, means, m):
    """mean |phi_j| = |beta_j| * mean |x_j - mean_j|; for a 0/1 dummy that mean is 2p(1 - p)."""
    q = design.n_dense
    mad = np.zeros(design.width)
    if q:
        r = frame.agg(*[F.avg(F.abs(F.col(f"d{k}") - F.lit(float(means[k])))).alias(f"a{k}") for k in range(q)]).first()
        for k in range(q):
            mad[k] = r[f"a{k}"]
    p = means[q:]
    mad[q:] = 2.0 * p * (1.0 - p)
    return np.abs(coef[1:]) * mad


def shap_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    design, frame, coef, means, base, m = _shap_model(spark, data_dir)
    score = _mean_abs_phi(design, frame, coef, means, m)
    order = sorted(range(len(score)), key=lambda i: (-score[i], i))[:top]
    names = design.feature_names(spark, order)
    return spark.createDataFrame([(r + 1, names[i], float(score[i])) for r, i in enumerate(order)],
                                 "rank int, feature string, mean_abs_phi double")


def shap_waterfall(spark: SparkSession, data_dir: str, top: int = 20, show: int = 10) -> DataFrame:
    """Breakdown of the lowest, median-nearest and highest prediction over the top features."""
    design, frame, coef, means, base, m = _shap_model(spark, data_dir)
    score = _mean_abs_phi(design, frame, coef, means, m)
    top_idx = sorted(range(len(score)), key=lambda i: (-score[i], i))[:top]
    scored = frame.withColumn("_pred", design.linear_expr(coef))
    med = exact_quantiles(scored, {"_pred": F.col("_pred")}, [0.5])["_pred"][0]
    picks = [("low", scored.orderBy(F.col("_pred").asc(), F.col(ID_COL).asc()).limit(1)),
             ("mid", scored.orderBy(F.abs(F.col("_pred") - F.lit(med)).asc(), F.col(ID_COL).asc()).limit(1)),
             ("high", scored.orderBy(F.col("_pred").desc(), F.col(ID_COL).asc()).limit(1))]
    rows = []
    q = design.n_dense
    offsets, names = design.state.offsets, design.feature_names(spark, top_idx)
    for which, df in picks:
        r = df.first()
        if r is None:
            continue
        x = np.zeros(design.width)
        for k in range(q):
            x[k] = r[f"d{k}"]
        for i in range(design.n_codes):
            pos = r[f"c{i}"]
            if pos is not None and pos >= 1:
                x[q + offsets[i] + pos - 1] = 1.0
        phi = coef[1:] * (x - means)
        chosen = sorted(top_idx, key=lambda j: (-abs(phi[j]), j))[:show]
        chosen = sorted(chosen, key=lambda j: (phi[j], j))
        run = base
        for pos, j in enumerate(chosen):
            run += phi[j]
            rows.append((which, r[ID_COL], pos + 1, names[j], float(phi[j]), float(run), base, float(r["_pred"])))
    return spark.createDataFrame(rows, "which string, ID string, position int, feature string, phi double, "
                                       "running double, base_value double, prediction double")


# ---------------------------------------------------------------- validation on dev forms

def dev_design(spark, data_dir, degree=1, seed=DEFAULT_SEED, k=5):
    """Dev forms (holdout_split), design learned on dev, seeded folds on dev."""
    forms = written_forms(spark, data_dir)
    split, _ = split_forms(forms, seed)
    dev = stored(split.filter(F.col("split") == "dev").drop("split"))
    state = fit_state(dev)
    design = Design(state, degree)
    folded = kfold(dev, ID_COL, k, seed, "fold")
    frame = stored(design.frame(encode(folded, state, keep=(ID_COL, "fold")), keep=(ID_COL, "fold")))
    return dev, state, design, frame


def ridge_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending-scale CV error of ridge for every lambda of the grid on dev forms."""
    cands = grid(spark, data_dir, "ridge")
    k = int(cands[0]["folds"]) if cands else 5
    _, state, design, frame = dev_design(spark, data_dir, k=k)
    by_fold = design_moments(frame, design, group_col="fold")
    total = merge_all(by_fold.values())
    lams = [float(c["alpha"]) for c in cands]
    models, assign = [], {}
    for f in sorted(by_fold):
        coefs = wide_solvers.ridge(total.minus(by_fold[f]), lams)
        assign[f] = list(range(len(models), len(models) + len(lams)))
        models.extend(coefs)
    sums = score_many(frame, design, np.array(models), assign, "fold")
    rows = []
    for ci, c in enumerate(cands):
        mets = [spending_metrics(sums.iloc[assign[f][ci]]) for f in sorted(by_fold)]
        rm, _, rs = summarize([x["rmse"] for x in mets])
        mm, _, _ = summarize([x["mae"] for x in mets])
        r2, _, _ = summarize([x["r2"] for x in mets])
        rows.append([int(c["candidate_id"]), float(c["alpha"]), rm, mm, r2, rs])
    ok = [r for r in rows if r[2] is not None]
    best = min(ok, key=lambda r: (r[2], r[0]))[0] if ok else None
    return spark.createDataFrame([tuple(r) + (r[0] == best,) for r in rows],
                                 "candidate_id bigint, alpha double, mean_rmse double, mean_mae double, mean_r2 double, "
                                 "std_rmse double, chosen boolean")


def label_coded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The stored forms with standardized features, answers by their position, and the names of the features."""
    forms = written_forms(spark, data_dir)
    state = fit_state(forms, log_numeric=False, scale=False)
    enc = encode(forms, state, keep=(ID_COL,))
    feats = NUMERIC_FEATURES + [f"{c}_enc" for c in CATEGORICAL_FEATURES]
    raw = stored(enc.select(ID_COL, *[F.col(f"n{i}").alias(c) for i, c in enumerate(NUMERIC_FEATURES)],
                            *[F.col(f"c{i}").cast("double").alias(f"{c}_enc") for i, c in enumerate(CATEGORICAL_FEATURES)], "z"))
    stats = raw.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(feats)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(feats)]).first()
    return raw.select(ID_COL, *[((F.col(c) - stats[f"m{i}"]) / (stats[f"s{i}"] or 1.0)).alias(c) for i, c in enumerate(feats)], "z"), feats


def enet_grid_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Elastic net on label-coded, standardized features over the large grid by 5-fold CV MSE."""
    return tuned_enet(*label_coded(spark, data_dir), grid(spark, data_dir, "script_elastic_net"), k)


def tuned_enet(scaled: DataFrame, feats: list[str], cands: list[dict], k: int = 5) -> DataFrame:
    """The best elastic net among ``cands`` on the forms of :func:`label_coded`, with its cross-validated R-squared."""
    k = int(cands[0]["folds"]) if cands else k
    folded = kfold(scaled, ID_COL, k, DEFAULT_SEED, "fold")
    by_fold = moments(folded, feats + ["z"], group_col="fold")
    folds = sorted(by_fold)
    total = merge_all([by_fold[f] for f in folds])
    alphas = np.array([float(c["alpha"]) for c in cands])
    ratios = np.array([float(c["l1_ratio"]) for c in cands])
    mse = np.zeros((len(cands), len(folds)))
    r2 = np.zeros_like(mse)
    for fi, f in enumerate(folds):
        train = total.minus(by_fold[f])
        lam1, lam2 = 2 * train.n * alphas * ratios, train.n * alphas * (1 - ratios)
        coefs, _ = solvers.enet_grid(train, feats, "z", lam1, lam2, tol=1e-8)
        for ci in range(len(cands)):
            n, sse, tss = squared_error_from_moments(by_fold[f], coefs[ci], feats, "z")
            mse[ci, fi] = sse / n
            r2[ci, fi] = 0.0 if tss == 0 else 1 - sse / tss
    mean_mse = mse.mean(axis=1)
    best = min(range(len(cands)), key=lambda i: (mean_mse[i], int(cands[i]["candidate_id"])))
    lam1, lam2 = solvers.enet_penalties(total.n, alphas[best], ratios[best])
    final, _ = solvers.enet_grid(total, feats, "z", [lam1], [lam2], tol=1e-10)
    coef = final[0]
    nz = int(np.sum(np.abs(coef[1:]) > NONZERO))
    c = cands[best]
    rows = [(f, float(coef[i + 1]), int(c["candidate_id"]), float(c["alpha"]), float(c["l1_ratio"]),
             float(r2[best].mean()), nz) for i, f in enumerate(feats)]
    return scaled.sparkSession.createDataFrame(rows, "term string, coefficient double, candidate_id bigint, alpha double, "
                                       "l1_ratio double, cv_r2 double, nonzero int")
