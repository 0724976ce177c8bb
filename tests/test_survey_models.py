"""Survey models against dense NumPy fits on the same design, and the laws they obey."""

import numpy as np
import pandas as pd
import pytest
from regressa.operators.design import Design, design_moments, score_many, spending_metrics
from regressa.operators.preprocess import SurveyState, encode, fit_state
from regressa.plans import survey_models, survey_prep


def _dense(frame_pdf, design):
    cols = [frame_pdf[f"d{k}"].to_numpy() for k in range(design.n_dense)]
    for i, size in enumerate(design.sizes):
        for lvl in range(1, size):
            cols.append((frame_pdf[f"c{i}"] == lvl).astype(float).to_numpy())
    return np.column_stack(cols)


@pytest.fixture(scope="module")
def small(spark, sf0001):
    forms = survey_prep.train_forms(spark, sf0001)
    st = fit_state(forms)
    design = Design(st)
    frame = design.frame(encode(forms, st), keep=("ID",)).toPandas().sort_values("ID").reset_index(drop=True)
    return st, design, frame


def test_predict_matches_min_norm_lstsq(spark, sf0001, small):
    st, design, frame = small
    x = np.column_stack([np.ones(len(frame)), _dense(frame, design)])
    beta = np.linalg.lstsq(x, frame.z.to_numpy(), rcond=None)[0]
    test = design.frame(encode(survey_prep.read_test(spark, sf0001), st), keep=("ID",)).toPandas().sort_values("ID")
    xt = np.column_stack([np.ones(len(test)), _dense(test, design)])
    got = survey_models.predict(spark, sf0001).toPandas().sort_values("ID")
    assert np.allclose(got.log_prediction.to_numpy(), xt @ beta, atol=1e-6)
    assert (got.prediction >= 0).all() and np.isfinite(got.prediction).all()


def test_shap_additivity(spark, sf0001):
    sv = survey_models.shap_values(spark, sf0001).toPandas()
    per = sv.groupby("ID").agg(phi=("phi", "sum"), base=("base_value", "first"), pred=("prediction", "first"))
    assert np.allclose(per.base + per.phi, per.pred, rtol=1e-9, atol=1e-3)
    assert np.allclose(sv.groupby("feature").phi.mean(), 0, atol=1e-3)
    imp = survey_models.shap_importance(spark, sf0001).toPandas()
    direct = sv.assign(a=sv.phi.abs()).groupby("feature").a.mean()
    assert np.allclose(imp.mean_abs_phi.to_numpy(), direct.loc[imp.feature].to_numpy(), rtol=1e-8)
    assert len(imp) == 20 and imp["rank"].tolist() == list(range(1, 21))


def test_score_many_matches_direct(spark, small):
    st, design, frame = small
    sdf = spark.createDataFrame(frame.assign(g=np.arange(len(frame)) % 3))
    x = np.column_stack([np.ones(len(frame)), _dense(frame, design)])
    rng = np.random.default_rng(0)
    models = rng.normal(0, 0.01, (4, x.shape[1]))
    models[:, 0] = 13
    sums = score_many(sdf, design, models, {0: [0, 1], 1: [2], 2: [3, 0]}, "g")
    g = np.arange(len(frame)) % 3
    for k, rows in ((0, (g == 0) | (g == 2)), (2, g == 1)):
        spend = np.expm1(np.clip(x[rows] @ models[k], 0, 25))
        e = frame.cost.to_numpy()[rows] - spend
        met = spending_metrics(sums.iloc[k])
        assert met["n"] == rows.sum() and np.isclose(met["mae"], np.abs(e).mean(), rtol=1e-9)


def test_cross_products_match_the_dense_design(spark):
    """Sums per group equal those of the dense design, also where a question has more levels than a batch has pairs."""
    rng = np.random.default_rng(5)
    n, sizes = 400, [3, 350, 300]
    codes = np.column_stack([rng.integers(-1, size, n) for size in sizes])
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "d0": np.round(rng.standard_normal(n), 1), "z": rng.standard_normal(n), "cost": 1.0}
                       | {f"c{i}": codes[:, i] for i in range(3)})
    state = SurveyState(["x"], ["a", "b", "c"], {}, None, sizes, [0] * 3, {})
    found = design_moments(spark.createDataFrame(pdf), Design(state), "g", shift=0.5)
    design = np.hstack([np.ones((n, 1)), pdf[["d0"]]] + [(codes[:, [i]] == np.arange(1, size)).astype(float) for i, size in enumerate(sizes)])
    for g in range(3):
        x, z = design[pdf.g == g], pdf.z[pdf.g == g].to_numpy()
        assert found[g].n == len(x)
        assert np.allclose(found[g].raw_times(np.eye(x.shape[1])), x.T @ x, atol=1e-10)
        assert np.allclose(found[g].raw_xy, x.T @ z, atol=1e-10)
