"""Ingest the labelled survey feed into a clean table with one row per form.

Forms are read as they arrive, NaN becomes NULL, and a form whose ID came before
is dropped, however long ago that was. The IDs seen are kept in the state store,
dealt out by ID; no watermark is involved, so files may arrive in any order and
late forms are never lost. The file sink and the checkpoint make a stop and
restart neither lose nor repeat a form: call again with the same ``run`` to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regressa.session import new_output_dir
from regressa.sources.survey import ID_COL, TRAIN_COLUMNS, conform, survey_schema
from regressa.streaming.source import read_feed, run_available


def clean_feed(stream: DataFrame) -> DataFrame:
    return conform(stream, labelled=True).dropDuplicates([ID_COL])


def ingest(spark: SparkSession, folder: str, table_path: str, checkpoint: str, table: str = "tour_train",
           max_files_per_trigger: int | None = None) -> None:
    stream = read_feed(spark, folder, table, survey_schema(True), max_files_per_trigger)
    writer = clean_feed(stream).writeStream.format("parquet").option("path", table_path).outputMode("append")
    run_available(writer, checkpoint)


def survey_feed_ingest(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    out = new_output_dir(spark, "survey_feed_ingest", run)
    ingest(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema(survey_schema(True)).parquet(f"{out}/table").select(*TRAIN_COLUMNS)
