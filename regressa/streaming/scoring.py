"""Score arriving scoring forms with a frozen least-squares spending model.

The preprocessing state and coefficients are learned once, in batch, from the
labelled forms; the stream only applies them (literal expressions and
stream-static broadcast lookups), so arriving rows never change the model. The
file sink with its checkpoint writes each prediction exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regressa.functions import wide_solvers
from regressa.operators.design import Design, design_moments
from regressa.operators.preprocess import encode, fit_state, inverse_target
from regressa.operators.saved_model import has_model, load_model, save_model
from regressa.plans.survey_prep import train_forms
from regressa.session import new_output_dir
from regressa.sources.survey import ID_COL, conform, survey_schema
from regressa.streaming.source import read_feed, run_available


def frozen_model(spark: SparkSession, data_dir: str):
    forms = train_forms(spark, data_dir)
    state = fit_state(forms)
    design = Design(state)
    frame = design.frame(encode(forms, state), keep=(ID_COL,))
    coef = wide_solvers.least_squares(design_moments(frame, design)[None])
    return state, design, coef


def score_stream(stream: DataFrame, state, design, coef) -> DataFrame:
    forms = conform(stream, labelled=False)
    frame = design.frame(encode(forms, state), keep=(ID_COL,))
    log_pred = design.linear_expr(coef)
    return frame.select(ID_COL, log_pred.alias("log_prediction"), inverse_target(log_pred).alias("prediction"))


def score_feed(spark, folder, table_path, checkpoint, state, design, coef, table="tour_test",
               max_files_per_trigger=None) -> None:
    stream = read_feed(spark, folder, table, survey_schema(False), max_files_per_trigger)
    writer = score_stream(stream, state, design, coef).writeStream.format("parquet").option(
        "path", table_path).outputMode("append")
    run_available(writer, checkpoint)


def stream_cost_scoring(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Predictions of all forms of the feed. Call again with the same ``run`` to resume with the model of the first call."""
    out = new_output_dir(spark, "stream_cost_scoring", run)
    if not has_model(spark, f"{out}/model"):
        _, design, coef = frozen_model(spark, data_dir)
        save_model(spark, f"{out}/model", design, coef)
    design, coef = load_model(spark, f"{out}/model")
    score_feed(spark, data_dir, f"{out}/table", f"{out}/checkpoint", design.state, design, coef)
    return spark.read.parquet(f"{out}/table")
