"""Cross-validation on shared folds from per-fold moments.

One aggregate gives the moments of every fold; the training part of fold f is
the total minus fold f. Squared-error metrics of any candidate on any fold follow
from the test fold's moments exactly, so the number of Spark jobs does not grow
with the grid. Absolute errors need one scoring pass, in which every row is
scored by every fold's model at once and only partial sums leave the executors.

Estimators that need the rows themselves, such as Spark ML pipelines, are fitted
once for each fold.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.functions.moments import Moments, moments
from regressa.operators.linear import linear_score


class Estimator(Protocol):
    """Learns from a table. The model it returns adds a prediction to another one by ``transform(df)``."""

    def fit(self, dataset: DataFrame) -> Any: ...


def fold_moments(df: DataFrame, names, fold_col: str = "fold"):
    """(total, {fold: moments}) over ``names``."""
    by_fold = moments(df, names, group_col=fold_col)
    folds = sorted(k for k in by_fold if k is not None)
    total = None
    for f in folds:
        total = by_fold[f] if total is None else total.merge(by_fold[f])
    return total, {f: by_fold[f] for f in folds}


def squared_error_from_moments(m: Moments, coef, xs, y):
    """(n, sse, tss) of the model ``coef`` over the rows summarized by ``m``."""
    if m.n == 0 or coef is None:
        return m.n, None, None
    xi = [m.index(c) for c in xs]
    yi = m.index(y)
    beta = np.asarray(coef[1:], dtype=float)
    b0 = float(coef[0])
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, yi]
    syy = float(m.cross[yi, yi])
    bias = float(m.mean[yi] - b0 - m.mean[xi] @ beta)
    sse = syy - 2 * float(beta @ cxy) + float(beta @ cxx @ beta) + m.n * bias * bias
    return m.n, max(sse, 0.0), syy


def metrics_from_sums(n, sse, sae=None, tss=None):
    if n == 0 or sse is None:
        return dict(mse=None, rmse=None, mae=None, r2=None)
    mse = sse / n
    r2 = 0.0 if not tss else 1.0 - sse / tss
    return dict(mse=mse, rmse=math.sqrt(mse), mae=None if sae is None else sae / n, r2=r2)


def score_every_fold(df: DataFrame, fold_col: str, coefs: dict, xs, y) -> pd.DataFrame:
    """Score each row with the model of every fold; sums per (model fold, role).

    ``coefs`` maps a fold to the coefficients fitted without it (or None). Role is
    'test' for rows of that fold and 'train' otherwise. Returns n, sse, sae and
    tss (sum of squares about the part's own mean) per fold and role.
    """
    folds = [f for f in sorted(coefs) if coefs[f] is not None]
    if not folds:
        return pd.DataFrame(columns=["model_fold", "role", "n", "sse", "sae", "tss"])
    preds = F.array(*[F.struct(F.lit(int(f)).alias("mf"), linear_score(coefs[f], xs).alias("pred"))
                      for f in folds])
    ex = df.select(F.col(fold_col).alias("_fold"), F.col(y).alias("_y"), F.explode(preds).alias("_p"))
    ex = ex.select("_fold", "_y", F.col("_p.mf").alias("model_fold"), (F.col("_y") - F.col("_p.pred")).alias("_r"))
    ex = ex.withColumn("role", F.when(F.col("_fold") == F.col("model_fold"), "test").otherwise("train"))
    cnt = F.count(F.lit(1))
    agg = ex.groupBy("model_fold", "role").agg(
        cnt.alias("n"), F.sum(F.col("_r") * F.col("_r")).alias("sse"),
        F.sum(F.abs("_r")).alias("sae"), (F.var_pop("_y") * cnt).alias("tss"))
    return agg.toPandas()


def summarize(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    if not vals:
        return None, None, None
    arr = np.array(vals, dtype=float)
    mean = float(arr.mean())
    std_pop = float(arr.std()) if len(arr) > 0 else None
    std_samp = float(arr.std(ddof=1)) if len(arr) > 1 else None
    return mean, std_samp, std_pop


def held_out_predictions(df: DataFrame, estimators: dict[str, Estimator], keep: list[str], fold_col: str = "fold",
                         prediction: str = "prediction") -> DataFrame:
    """``model``, ``fold``, ``keep`` and ``prediction`` of every row, predicted by models that were fitted on the other folds.

    Estimators see all columns of ``df`` but the fold, so a pipeline relearns its preprocessing every time. Rows
    without a fold take no part. NaN predictions become null. Fits read ``df`` again and again, so store it before.
    """
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect() if r[0] is not None)
    if len(folds) < 2:
        raise ValueError(f"cross-validation needs rows in at least two folds, found {len(folds)}")
    scored = []
    for fold in folds:
        train, test = (df.where(part).drop(fold_col) for part in (F.col(fold_col) != fold, F.col(fold_col) == fold))
        for name, estimator in estimators.items():
            value = F.nullif(F.col(prediction).cast("double"), F.lit(float("nan"))).alias("prediction")
            scored.append(estimator.fit(train).transform(test).select(F.lit(name).alias("model"), F.lit(fold).alias("fold"), *keep, value))
    return reduce(DataFrame.unionByName, scored)


def estimator_errors(df: DataFrame, estimators: dict[str, Estimator], label: str, fold_col: str = "fold") -> list[tuple]:
    """Model, fold, n_train, n_test, mae, rmse and r2 of each estimator on each fold, fitted on the other folds.

    Rows without a label take no part. Errors are null where a model leaves out rows of the fold or has no
    prediction for some.
    """
    df = df.where(F.col(label).isNotNull() & ~F.isnan(F.col(label).cast("double")))
    scored = held_out_predictions(df, estimators, [label], fold_col)
    y = F.col(label).cast("double")
    error = y - F.col("prediction")
    sums = scored.groupBy("model", "fold").agg(
        F.count("prediction").alias("n"), F.sum(error * error).alias("sse"), F.sum(F.abs(error)).alias("sae"),
        (F.var_pop(y) * F.count(y)).alias("tss")).collect()
    found = {(r["model"], r["fold"]): r for r in sums}
    sizes = {r[fold_col]: r["count"] for r in df.where(F.col(fold_col).isNotNull()).groupBy(fold_col).count().collect()}
    rows = []
    for name in estimators:
        for fold, n in sorted(sizes.items()):
            r = found.get((name, fold))
            whole = r is not None and r["n"] == n
            errors = metrics_from_sums(n, r["sse"], r["sae"], r["tss"]) if whole else metrics_from_sums(0, None)
            rows.append((name, fold, sum(sizes.values()) - n, n, errors["mae"], errors["rmse"], errors["r2"]))
    return rows


def choose_by_rmse(spark: SparkSession, rows: list[tuple], models: list[str]) -> DataFrame:
    """``rows`` as ``estimator_errors`` returns them, with the mean RMSE of each model and the lowest one chosen.

    Ties go to the model listed first. A model without errors on some fold is never chosen.
    """
    means = {}
    for name in models:
        found = [r[5] for r in rows if r[0] == name]
        means[name] = summarize(found)[0] if None not in found else None
    finite = [name for name in models if means[name] is not None and math.isfinite(means[name])]
    best = min(finite, key=means.get) if finite else None
    return spark.createDataFrame([(*r, means[r[0]], r[0] == best) for r in rows],
                                 "model string, fold int, n_train long, n_test long, mae double, rmse double, r2 double, "
                                 "mean_rmse double, chosen boolean")
