"""Fitted preprocessing and coefficients as files, so that a later session scores with the same model.

``levels`` and ``coefficients`` are tables as long as the design; ``state`` has everything else and is
written last, so a folder with a state holds a whole model.
"""

from __future__ import annotations

import json
from dataclasses import fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.operators.design import Design
from regressa.operators.preprocess import SurveyState, encode, inverse_target
from regressa.sources.survey import ID_COL

LEVELS = "column int, level string, position int, n_forms long"


def save_model(spark: SparkSession, path: str, design: Design, coef: np.ndarray) -> None:
    """Writes a model of log spending; ``path`` must not exist."""
    state = design.state
    levels = state.levels if state.levels is not None else spark.createDataFrame([], LEVELS)
    levels.write.parquet(f"{path}/levels")
    spark.createDataFrame(pd.DataFrame({"place": np.arange(len(coef)), "value": coef})).write.parquet(f"{path}/coefficients")
    kept = {f.name: getattr(state, f.name) for f in fields(state) if f.name != "levels"} | {"inline": list(state.inline.items())}
    spark.createDataFrame([(json.dumps({"degree": design.degree, "state": kept}),)], "state string").write.parquet(f"{path}/state")


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether a whole model was saved at ``path``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/state/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def load_model(spark: SparkSession, path: str) -> tuple[Design, np.ndarray]:
    """The design and the coefficients, intercept first, of a saved model."""
    saved = json.loads(spark.read.parquet(f"{path}/state").first()["state"])
    state = saved["state"] | {"inline": dict(saved["state"]["inline"])}
    coef = spark.read.parquet(f"{path}/coefficients").toPandas().sort_values("place")["value"].to_numpy()
    return Design(SurveyState(levels=spark.read.schema(LEVELS).parquet(f"{path}/levels"), **state), saved["degree"]), coef


def score(forms: DataFrame, design: Design, coef: np.ndarray) -> DataFrame:
    """Predicted spending of each form and how many of its answers no training form gave. A missing column raises."""
    frame = design.frame(encode(forms, design.state, with_target=False), keep=(ID_COL,))
    unseen = sum([(F.col(f"c{i}") < 0).cast("int") for i in range(design.n_codes)], F.lit(0))
    return frame.select(ID_COL, design.linear_expr(coef).alias("log_prediction"), unseen.alias("n_unseen")).select(
        ID_COL, "log_prediction", inverse_target("log_prediction").alias("prediction"), "n_unseen")
