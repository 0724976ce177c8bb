"""Profiling, preprocessing and model jobs on the survey against plain pandas."""

import numpy as np
import pandas as pd
import pytest

from regressa.functions.ranking import kfold
from regressa.plans import survey_models, survey_prep, survey_profile
from regressa.sources.survey import CATEGORICAL_FEATURES, NUMERIC_FEATURES, read_test, read_train


@pytest.fixture(scope="module")
def forms(spark, sf0001):
    return survey_prep.train_forms(spark, sf0001).toPandas().set_index("ID").sort_index()


@pytest.fixture(scope="module")
def scoring(spark, sf0001):
    return read_test(spark, sf0001).toPandas().set_index("ID").sort_index()


def design(train, other):
    """The features of ``other`` by name, with all state from ``train``."""
    cols = {}
    for c in NUMERIC_FEATURES:
        a, b = (np.log1p(d[c].astype(float).fillna(train[c].median()).clip(lower=0)) for d in (train, other))
        cols[c] = (b - a.mean()) / (a.std(ddof=0) or 1)
    for c in CATEGORICAL_FEATURES:
        for level in sorted(train[c].fillna("Unknown").unique())[1:]:
            cols[f"{c}_{level}"] = (other[c].fillna("Unknown") == level).astype(float)
    return pd.DataFrame(cols)


def ridge(x, z, penalty):
    mean = x.mean(axis=0)
    slopes = np.linalg.solve((x - mean).T @ (x - mean) + penalty * np.eye(x.shape[1]), (x - mean).T @ (z - z.mean()))
    return np.append(z.mean() - mean @ slopes, slopes)


def skew(v):
    z = (v - v.mean()) / v.std(ddof=0)
    return np.sqrt(len(v) * (len(v) - 1)) / (len(v) - 2) * (z**3).mean()


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_shape_of_spending_and_boxes(spark, table, request):
    folder = request.getfixturevalue(table)
    raw = read_train(spark, folder).toPandas()
    y = raw.total_cost.dropna()
    q1, median, q3 = y.quantile([0.25, 0.5, 0.75])
    got = survey_profile.target_profile(spark, folder).toPandas().iloc[0]
    assert np.allclose(got[["n", "min", "max", "mean", "median", "std", "q1", "q3", "skew", "skew_log"]].astype(float),
                       [len(y), y.min(), y.max(), y.mean(), median, y.std(), q1, q3, skew(y), skew(np.log1p(y))], rtol=1e-8)
    assert got.iqr_outliers == ((y < q1 - 1.5 * (q3 - q1)) | (y > q3 + 1.5 * (q3 - q1))).sum()
    assert got.z_outliers == (abs(y - y.mean()) > 3 * y.std(ddof=0)).sum()
    boxes = survey_profile.boxplot_stats(spark, folder).toPandas().set_index("column")
    for c in [*NUMERIC_FEATURES, "total_cost"]:
        v = raw[c].astype(float).dropna()
        q1, median, q3 = v.quantile([0.25, 0.5, 0.75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert np.allclose(boxes.loc[c].astype(float), [q1, median, q3, inside.min(), inside.max(), 1 - len(inside) / len(v)])


def test_designs_learn_from_training_forms_only(spark, sf0001, forms, scoring):
    scaled = survey_prep.standardize(spark, sf0001).toPandas()
    dummies = survey_prep.one_hot(spark, sf0001).toPandas()
    whole = survey_prep.survey_preprocess(spark, sf0001).toPandas()
    for dataset, rows in (("train", forms), ("test", scoring)):
        expected = design(forms, rows)
        got = scaled[scaled.dataset == dataset].set_index("ID").sort_index()[list(NUMERIC_FEATURES)]
        assert np.allclose(got, expected[list(NUMERIC_FEATURES)], atol=1e-9)
        for table, columns in ((dummies, [c for c in expected if c not in NUMERIC_FEATURES]), (whole, list(expected))):
            wide = table[table.dataset == dataset].pivot(index="ID", columns="feature", values="value").sort_index()
            assert set(wide.columns) == set(columns) and np.allclose(wide[columns], expected[columns], atol=1e-9)
    target = whole[whole.dataset == "train"].groupby("ID").target.first().sort_index()
    assert np.allclose(target, np.log1p(forms.total_cost.clip(lower=0))) and whole[whole.dataset == "test"].target.isna().all()


def test_largest_and_compared_coefficients(spark, sf0001, forms):
    x, z = design(forms, forms), np.log1p(forms.total_cost.clip(lower=0)).to_numpy()
    terms = ["intercept", *x]
    fits = {"ols": np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), z, rcond=None)[0], "ridge": ridge(x.to_numpy(), z, 10.0)}
    got = survey_models.coef_importance(spark, sf0001).toPandas()
    for name, coef in fits.items():
        found = got[got.model == name].sort_values("rank")
        assert np.allclose(found.abs_coefficient, np.sort(abs(coef))[::-1][:len(found)], atol=1e-6)
        assert np.allclose(found.coefficient, pd.Series(coef, terms)[found.term], atol=1e-6)
    both = survey_models.coef_comparison(spark, sf0001).toPandas().set_index("term").loc[list(x)]
    assert np.allclose(both.ols, fits["ols"][1:], atol=1e-6)
    b, n = both.enet.to_numpy(), len(x)
    centred = x.to_numpy() - x.to_numpy().mean(0)
    gradient = centred.T @ (z - z.mean() - centred @ b) - n * 0.00215 * 0.5 * b
    bound = n * 0.00215 * 0.5
    assert np.allclose(gradient[b != 0], np.sign(b[b != 0]) * bound, atol=1e-3 * bound) and (abs(gradient) <= bound * 1.001).all()
    assert (both.enet.abs().sort_values(ascending=False).to_numpy() == both.sort_values("rank").enet.abs().to_numpy()).all()


def test_waterfall_adds_up(spark, sf0001, forms):
    x, y = design(forms, forms), forms.total_cost.to_numpy()
    coef = ridge(x.to_numpy(), y, 100.0)
    predicted = pd.Series(coef[0] + x.to_numpy() @ coef[1:], x.index)
    got = survey_models.shap_waterfall(spark, sf0001).toPandas()
    assert got.groupby("which").size().to_dict() == {"low": 10, "mid": 10, "high": 10}
    first = got.groupby("which").first()
    assert np.allclose(first.prediction[["low", "high"]], [predicted.min(), predicted.max()], rtol=1e-8)
    for _, part in got.groupby("which"):
        phi = pd.Series(coef[1:] * (x.loc[part.ID.iloc[0]] - x.mean()), x.columns)
        assert np.allclose(part.phi, phi[part.feature], rtol=1e-6, atol=1e-3)
        assert np.allclose(part.running, part.base_value + part.phi.cumsum()) and np.isclose(part.base_value.iloc[0], y.mean())


def test_ridge_penalties_on_development_forms(spark, sf0001, forms):
    split = survey_prep.split_forms(survey_prep.train_forms(spark, sf0001))[0].where("split = 'dev'")
    fold = kfold(split, "ID", 5, 42, "fold").select("ID", "fold").toPandas().set_index("ID").fold.sort_index()
    dev = forms.loc[fold.index]
    x, z, cost = design(dev, dev).to_numpy(), np.log1p(dev.total_cost.clip(lower=0)).to_numpy(), dev.total_cost.to_numpy()
    got = survey_models.ridge_cv_curve(spark, sf0001).toPandas()
    positive = got[got.alpha > 0]
    for row in positive.iloc[[0, len(positive) // 2, -1]].itertuples():
        errors = []
        for f in range(5):
            test = (fold == f).to_numpy()
            coef = ridge(x[~test], z[~test], row.alpha)
            errors.append(np.sqrt(np.mean((cost[test] - np.expm1(np.clip(coef[0] + x[test] @ coef[1:], 0, 25))) ** 2)))
        assert np.isclose(row.mean_rmse, np.mean(errors), rtol=1e-6)
    assert got.chosen.sum() == 1 and got.mean_rmse[got.chosen].iloc[0] == got.mean_rmse.min()
