"""Spending models against dense NumPy fits, and the laws that their margins and residuals obey."""

import numpy as np
import pandas as pd
import pytest
from regressa.plans import survey_models, survey_profile
from regressa.plans.survey_prep import train_forms
from regressa.sources.survey import CATEGORICAL_FEATURES, NUMERIC_FEATURES, import_survey_csv


def _design(train: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """The design of ``other`` with state from ``train``, in plain pandas."""
    cols = []
    for c in NUMERIC_FEATURES:
        a, b = (np.log1p(d[c].fillna(train[c].median()).clip(lower=0)) for d in (train, other))
        cols.append((b - a.mean()) / (a.std(ddof=0) or 1))
    for c in CATEGORICAL_FEATURES:
        cols += [(other[c].fillna("Unknown") == level).astype(float) for level in sorted(train[c].fillna("Unknown").unique())[1:]]
    return np.column_stack(cols)


def _ridge(x: np.ndarray, z: np.ndarray, penalty: float) -> np.ndarray:
    mean = x.mean(axis=0)
    slopes = np.linalg.solve((x - mean).T @ (x - mean) + penalty * np.eye(x.shape[1]), (x - mean).T @ (z - z.mean()))
    return np.concatenate([[z.mean() - mean @ slopes], slopes])


@pytest.fixture(scope="module")
def forms(spark, sf0001):
    return train_forms(spark, sf0001).toPandas()


def test_survey_vif_matches_regression(spark, odd):
    got = survey_profile.survey_vif(spark, odd).toPandas().set_index("feature")
    pdf = survey_profile.read_train(spark, odd).dropDuplicates(["ID"]).select(*NUMERIC_FEATURES).toPandas().dropna()
    inverse = np.linalg.inv(np.corrcoef(pdf.to_numpy().T))
    assert np.allclose(got.vif.loc[NUMERIC_FEATURES], np.diag(inverse)) and (got.n == len(pdf)).all()


def test_csv_keeps_text_and_reads_missing_tokens(spark, tmp_path):
    # two made-up forms: quoted text with commas, quotes and line breaks, and missing-value tokens
    plain = {c: "x" for c in survey_models.FEATURES} | {c: "2.0" for c in NUMERIC_FEATURES}
    plain |= {"ID": "a", "total_cost": "1500.0", "collected_at": "2024-01-02 03:04:05.000006", "received_at": "2024-01-03 00:00:00"}
    text = ' He said "fine",\nthen \\ left '
    rows = pd.DataFrame([plain | {"most_impressing": text, "country": " NA"}, plain | {"ID": "b", "country": "N/A", "total_female": "#NA", "purpose": ""}])
    rows.to_csv(tmp_path / "train.csv", index=False)
    rows.drop(columns="total_cost").to_csv(tmp_path / "test.csv", index=False)
    got = import_survey_csv(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv")).toPandas()
    a, b = got[got.dataset == "train"].sort_values("ID").to_dict("records")
    assert a["most_impressing"] == text and a["country"] == " NA" and a["collected_at"].microsecond == 6
    assert b["country"] is None and b["purpose"] is None and np.isnan(b["total_female"]) and b["total_male"] == 2.0
    assert got[got.dataset == "test"].total_cost.isna().all() and len(got) == 4
    rows.drop(columns="purpose").to_csv(tmp_path / "short.csv", index=False)
    with pytest.raises(ValueError):
        import_survey_csv(spark, str(tmp_path / "short.csv"), str(tmp_path / "test.csv"))
