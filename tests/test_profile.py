"""Profiling aggregates against DuckDB reference SQL and NumPy brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regressa.operators import profile
from regressa.plans import observations, survey_prep, survey_profile


def _same(got: pd.DataFrame, exp: pd.DataFrame, keys):
    exp = exp[list(got.columns)]
    g = got.sort_values(keys).reset_index(drop=True)
    e = exp.sort_values(keys).reset_index(drop=True)
    assert len(g) == len(e)
    for c in got.columns:
        a, b = g[c], e[c]
        if a.dtype.kind in "fi" or b.dtype.kind in "fi":
            assert np.allclose(pd.to_numeric(a).astype(float), pd.to_numeric(b).astype(float),
                               rtol=1e-6, atol=1e-9, equal_nan=True), c
        else:
            assert [x if not pd.isna(x) else None for x in a] == [x if not pd.isna(x) else None for x in b], c


CASES = [
    ("duplicate_audit", survey_profile.duplicate_audit, survey_profile.DUPLICATE_AUDIT_SQL, ["dataset"]),
    ("missing_report", survey_profile.missing_report, survey_profile.MISSING_REPORT_SQL, ["dataset", "column"]),
    ("numeric_profile", survey_profile.numeric_profile, survey_profile.NUMERIC_PROFILE_SQL, ["column"]),
    ("iqr_outliers", survey_profile.iqr_outliers, survey_profile.IQR_OUTLIERS_SQL, ["column"]),
    ("zscore_outliers", survey_profile.zscore_outliers, survey_profile.ZSCORE_OUTLIERS_SQL, ["column"]),
    ("correlation_matrix", survey_profile.correlation_matrix, survey_profile.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    ("target_correlation", survey_profile.target_correlation, survey_profile.TARGET_CORRELATION_SQL, ["feature"]),
    ("impute_median", survey_prep.impute_median, survey_prep.IMPUTE_MEDIAN_SQL, ["dataset", "ID"]),
    ("log1p_features", survey_prep.log1p_features, survey_prep.LOG1P_FEATURES_SQL, ["dataset", "ID"]),
    ("target_transform", survey_prep.target_transform, survey_prep.TARGET_TRANSFORM_SQL, ["ID"]),
    ("drop_incomplete", survey_prep.drop_incomplete, survey_prep.DROP_INCOMPLETE_SQL, ["ID"]),
    ("category_vocabulary", survey_prep.category_vocabulary, survey_prep.CATEGORY_VOCABULARY_SQL, ["column", "level"]),
    ("label_encode", survey_prep.label_encode, survey_prep.LABEL_ENCODE_SQL, ["ID", "feature"]),
    ("holdout_split", survey_prep.holdout_split, survey_prep.HOLDOUT_SPLIT_SQL, ["ID"]),
    ("sample_rows", survey_prep.sample_rows, survey_prep.SAMPLE_ROWS_SQL, ["ID"]),
    ("gram_matrix", observations.gram_matrix, observations.GRAM_MATRIX_SQL, ["term_a", "term_b"]),
    ("nonfinite_audit", observations.nonfinite_audit, observations.NONFINITE_AUDIT_SQL, ["column"]),
    ("fold_audit", observations.fold_audit, observations.FOLD_AUDIT_SQL, ["n_folds"]),
    ("kfold_assign", observations.kfold_assign, observations.KFOLD_ASSIGN_SQL, ["obs_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_reference_sql(spark, duck, request, which, name, job, sql, keys):
    folder = request.getfixturevalue(which)
    _same(job(spark, folder).toPandas(), duck(folder).execute(sql).df(), keys)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vals = np.concatenate([rng.exponential(3, 997), [0.0, 10.0, 10.0]])
    pdf = pd.DataFrame({"v": vals, "k": np.full(1000, 7.0)})
    out = profile.histogram(spark.createDataFrame(pdf), {"v": 50, "k": 5})
    counts, edges = np.histogram(vals, bins=50)
    v = out[out.column == "v"].sort_values("bin")
    assert v["count"].tolist() == counts.tolist()
    assert np.allclose(v.lower, edges[:-1]) and np.isclose(v.upper.iloc[-1], edges[-1])
    assert np.isclose((v.density * (v.upper - v.lower)).sum(), 1.0)
    k = out[out.column == "k"]
    assert k["count"].sum() == 1000 and np.isclose(k.lower.min(), 6.5)


def test_ks_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    a = np.round(rng.normal(0, 1, 700), 1)
    b = np.round(rng.normal(0.2, 1.1, 300), 1)
    s1 = spark.createDataFrame(pd.DataFrame({"x": a}))
    s2 = spark.createDataFrame(pd.DataFrame({"x": b}))
    grid = np.union1d(a, b)
    d = np.max(np.abs(np.searchsorted(np.sort(a), grid, "right") / 700 - np.searchsorted(np.sort(b), grid, "right") / 300))
    exact = profile.ks_shift(s1, s2, ["x"])
    assert np.isclose(exact.d.iloc[0], d, atol=1e-12) and exact.n1.iloc[0] == 700
    approx = profile.ks_shift(s1, s2, ["x"], approx=True)
    assert abs(approx.d.iloc[0] - d) <= 0.005


def test_approx_distinct_levels_within_five_percent(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/tour_train.parquet")
    forms = raw[raw.total_cost.notna()].drop_duplicates("ID")
    got = survey_profile.approx_distinct_levels(spark, sf001).toPandas().set_index("column")
    for c in got.index:
        exact = forms[c].fillna("Unknown").nunique()
        assert abs(got.loc[c, "n_levels"] - exact) <= 0.05 * exact
        assert got.loc[c, "n_dummies"] == got.loc[c, "n_levels"] - 1


def test_shift_of_a_column_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    got = profile.ks_shift(df, df, ["a", "b"]).set_index("feature")
    assert got.d["a"] == 0 and got.n1["b"] == 0 and got.d.isna()["b"]


def test_row_digests_tell_rows_apart_as_distinct_does(spark):
    """Rows are compared as 32 bytes each, however long their answers are."""
    rows = spark.sql("""
        SELECT * FROM VALUES ('ab', 'c', 0D, TIMESTAMP '2024-01-01 00:00:00.000001'), ('a', 'bc', 0D, TIMESTAMP '2024-01-01 00:00:00.000001'),
            ('ab', 'c', -0D, TIMESTAMP '2024-01-01 00:00:00.000001'), ('ab', 'c', 0D, TIMESTAMP '2024-01-01 00:00:00.000002'),
            (NULL, 'c', double('NaN'), NULL), (NULL, 'c', double('NaN'), NULL), ('', 'c', double('NaN'), NULL), ('-', 'c', NULL, NULL),
            (NULL, 'c', NULL, NULL) AS t(a, b, x, at)""")
    digests = rows.select(survey_profile.row_digest(rows).alias("digest"))
    assert digests.distinct().count() == rows.distinct().count() == 7
    assert {len(r["digest"]) for r in digests.collect()} == {32}


def test_repeats_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(survey_profile, "COMPARED_ROWS", 100)
    rows = spark.range(5000).selectExpr("CAST(id % 4000 AS STRING) AS ID")
    kept = survey_profile.without_repeats(rows, "ID")
    assert kept.count() == 4000 and kept.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200
