"""Cross-validation of estimators: Spark ML pipelines and a user's own class on given folds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from regressa.operators.validation import choose_by_rmse, estimator_errors
from regressa.plans.survey_prep import train_forms


class Median:
    """A user's class without any tie to Spark ML."""

    def fit(self, df):
        self.value = df.agg(F.median("y")).first()[0]
        return self

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.value))


class OnlySmall(Median):
    """Leaves out the rows it finds hard, which must not make it look good."""

    def transform(self, df):
        return super().transform(df).where("abs(y) < 0.1")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    x = rng.standard_normal((600, 2))
    return pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": 1 + x @ [2.0, -1.0] + rng.standard_normal(600) / 5, "fold": rng.integers(0, 3, 600)})


def test_pipelines_and_a_users_class_share_folds(spark, rows):
    features = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    models = {"median": Median(), "linear": Pipeline(stages=[features, LinearRegression(labelCol="y", solver="normal")]),
              "tree": Pipeline(stages=[features, DecisionTreeRegressor(labelCol="y")]), "partial": OnlySmall()}
    unlabelled = pd.DataFrame({"a": [0.0, 0.0], "b": [0.0, 0.0], "y": [np.nan, 1.0], "fold": [1, None]})
    df = spark.createDataFrame(pd.concat([rows, unlabelled])).withColumn("fold", F.nullif("fold", F.lit(float("nan"))).cast("int"))
    got = choose_by_rmse(spark, estimator_errors(df, models, "y"), list(models)).toPandas().set_index(["model", "fold"])
    for k in range(3):
        train, test = rows[rows.fold != k], rows[rows.fold == k]
        design = lambda r: np.column_stack([np.ones(len(r)), r.a, r.b])
        for name, p in {"linear": design(test) @ np.linalg.lstsq(design(train), train.y, rcond=None)[0], "median": train.y.median()}.items():
            e, found = test.y - p, got.loc[(name, k)]
            assert (found.n_train, found.n_test) == (len(train), len(test))
            assert np.allclose([found.mae, found.rmse, found.r2],
                               [abs(e).mean(), np.sqrt((e**2).mean()), 1 - (e**2).sum() / ((test.y - test.y.mean()) ** 2).sum()], rtol=1e-6)
    assert got.loc["partial"].rmse.isna().all() and got.loc["partial"].mean_rmse.isna().all()
    assert got[got.chosen].index.get_level_values(0).unique().tolist() == ["linear"]
    assert got.loc["tree"].r2.between(0.5, 1).all()


def test_one_fold_is_refused(spark, rows):
    with pytest.raises(ValueError, match="two folds"):
        estimator_errors(spark.createDataFrame(rows.assign(fold=0)), {"median": Median()}, "y")
