"""Composite reports: each runs the jobs of one study and returns their numbers as
one long table (section, item, metric, value), ready to print or store.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions import solvers
from regressa.functions.moments import moments
from regressa.functions.ranking import DEFAULT_SEED, kfold
from regressa.operators.validation import fold_moments, squared_error_from_moments, summarize
from regressa.plans import observations, survey_models, survey_profile
from regressa.plans.observations import monomials
from regressa.session import stored
from regressa.sources.survey import ID_COL, NUMERIC_FEATURES

REPORT_SCHEMA = "section string, item string, metric string, value double"


def as_report(section: str, df: DataFrame, keys) -> DataFrame:
    """Unpivot the numeric and boolean columns of a small result into report rows."""
    numeric = [f.name for f in df.schema.fields if f.name not in keys and isinstance(
        f.dataType, (T.DoubleType, T.LongType, T.IntegerType, T.FloatType, T.BooleanType))]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    arr = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numeric])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(arr).alias("t")).select(
        "section", "item", "t.metric", "t.value")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _materialized(spark, df: DataFrame) -> DataFrame:
    return spark.createDataFrame(df.collect(), df.schema)


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates, missing values, numeric summaries, outliers, target shape, correlations,
    train-test shift and collinearity of the survey's numeric features."""
    P = survey_profile
    parts = [
        as_report("duplicates", P.duplicate_audit(spark, data_dir), ["dataset"]),
        as_report("missing", P.missing_report(spark, data_dir), ["dataset", "column"]),
        as_report("numeric_profile", P.numeric_profile(spark, data_dir), ["column"]),
        as_report("iqr_outliers", P.iqr_outliers(spark, data_dir), ["column"]),
        as_report("zscore_outliers", P.zscore_outliers(spark, data_dir), ["column"]),
        as_report("target", P.target_profile(spark, data_dir), []),
        as_report("correlation", P.correlation_matrix(spark, data_dir), ["col_a", "col_b"]),
        as_report("target_correlation", P.target_correlation(spark, data_dir), ["feature"]),
        as_report("ks_shift", P.ks_shift(spark, data_dir), ["feature"]),
        as_report("collinearity", P.survey_vif(spark, data_dir), ["feature"]),
    ]
    return _materialized(spark, _union(parts))


def ols_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, inference, fit statistics, residual views and assumption checks of OLS."""
    O = observations
    parts = [
        as_report("fit", O.ols_fit(spark, data_dir), ["term"]),
        as_report("inference", O.coef_inference(spark, data_dir), ["term"]),
        as_report("fit_statistics", O.model_metrics(spark, data_dir), []),
        as_report("residual_summary", O.residual_summary(spark, data_dir), []),
        as_report("binned_residuals", O.binned_residuals(spark, data_dir), ["bin"]),
        as_report("normality", O.residual_normality(spark, data_dir), []),
        as_report("autocorrelation", O.residual_autocorr(spark, data_dir), []),
        as_report("assumptions", O.assumption_checks(spark, data_dir), []),
        as_report("collinearity", O.vif(spark, data_dir), ["term"]),
    ]
    return _materialized(spark, _union(parts))


def shap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge spending explanation: global importance and three typical breakdowns."""
    M = survey_models
    parts = [
        as_report("importance", M.shap_importance(spark, data_dir), ["rank", "feature"]),
        as_report("waterfall", M.shap_waterfall(spark, data_dir), ["which", "ID", "position", "feature"]),
    ]
    return _materialized(spark, _union(parts))


def elasticnet_polynomial_study(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Label-coded design: degree choice on the numerics by CV R-squared, the large
    elastic-net grid, OLS against elastic-net coefficients, and residual trends."""
    scaled, feats = survey_models.label_coded(spark, data_dir)
    folded = stored(kfold(scaled.select(ID_COL, *NUMERIC_FEATURES, "z"), ID_COL, k, DEFAULT_SEED, "fold"))
    rows = []
    for degree in (2, 3):
        terms = monomials(NUMERIC_FEATURES, degree)
        cols = []
        for i, (_, combo) in enumerate(terms):
            e = F.col(NUMERIC_FEATURES[combo[0]])
            for j in combo[1:]:
                e = e * F.col(NUMERIC_FEATURES[j])
            cols.append(e.alias(f"p{i}"))
        names = [f"p{i}" for i in range(len(terms))]
        total, by_fold = fold_moments(folded.select("fold", *cols, "z"), names + ["z"])
        r2 = []
        for f, mf in by_fold.items():
            sol = solvers.ols(total.minus(mf), names, "z")
            n, sse, tss = squared_error_from_moments(mf, sol.coef if sol.success else None, names, "z")
            r2.append(None if sse is None else 1 - sse / tss)
        mean, _, std = summarize(r2)
        rows += [("degree_select", f"degree={degree}", "cv_r2_mean", mean), ("degree_select", f"degree={degree}", "cv_r2_std", std)]
    grid_result = survey_models.tuned_enet(scaled, feats, survey_models.grid(spark, data_dir, "script_elastic_net")).collect()
    m = moments(scaled, feats + ["z"])
    ols = solvers.ols(m, feats, "z")
    enet = {r["term"]: r["coefficient"] for r in grid_result}
    for i, f in enumerate(feats):
        rows.append(("coef_comparison", f, "ols", float(ols.coef[i + 1]) if ols.success else None))
        rows.append(("coef_comparison", f, "enet", float(enet[f])))
    if grid_result:
        g = grid_result[0]
        rows += [("enet_grid", "winner", "candidate_id", float(g["candidate_id"])),
                 ("enet_grid", "winner", "alpha", g["alpha"]), ("enet_grid", "winner", "l1_ratio", g["l1_ratio"]),
                 ("enet_grid", "winner", "cv_r2", g["cv_r2"]), ("enet_grid", "winner", "nonzero", float(g["nonzero"]))]
    enet_coef = np.concatenate([[m.mean[-1] - m.mean[:-1] @ np.array([enet[f] for f in feats])],
                                [enet[f] for f in feats]])
    fits = {"ols": ols.coef, "elastic_net": enet_coef}
    sel = [F.col("z")]
    for name, coef in fits.items():
        if coef is None:
            continue
        fitted = F.lit(float(coef[0]))
        for b, f in zip(coef[1:], feats):
            fitted = fitted + F.lit(float(b)) * F.col(f)
        sel += [fitted.alias(f"{name}_f")]
    s = scaled.select(*sel)
    aggs = []
    for name in fits:
        r = F.col("z") - F.col(f"{name}_f")
        aggs += [F.regr_slope(r, F.col(f"{name}_f")).alias(f"{name}_slope"),
                 F.regr_intercept(r, F.col(f"{name}_f")).alias(f"{name}_intercept")]
    t = s.agg(*aggs).first()
    for name in fits:
        rows += [("residual_trend", name, "slope", t[f"{name}_slope"]),
                 ("residual_trend", name, "intercept", t[f"{name}_intercept"])]
    return spark.createDataFrame([(a, b, c, None if v is None else float(v)) for a, b, c, v in rows], REPORT_SCHEMA)
