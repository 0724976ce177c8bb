"""Running count of forms and missing answers per interview day and column.

Each form is counted once, whenever its copies arrive, in the UTC day of its interview. Each micro-batch adds its counts per (day, column) to a table partitioned
by batch id; a replayed batch overwrites its own partition, so a restart never
double counts. Forms arriving weeks after the interview still count in their
interview day, because counting never waits on a watermark over interview time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.session import new_output_dir
from regressa.sources.survey import FEATURES, TARGET_COL, survey_schema
from regressa.streaming.feed import clean_feed
from regressa.streaming.source import read_feed, run_available

COLUMNS = FEATURES + [TARGET_COL]


def _batch_counts(batch: DataFrame) -> DataFrame:
    day = F.to_date(F.to_utc_timestamp("collected_at", F.current_timezone())).alias("day")
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).isNull().cast("long").alias("m")) for c in COLUMNS])
    return batch.select(day, F.explode(arr).alias("t")).groupBy("day", "t.column").agg(
        F.count(F.lit(1)).alias("n_forms"), F.sum("t.m").alias("n_missing"))


def count_feed(spark, folder, table_path, checkpoint, table="tour_train", max_files_per_trigger=None) -> None:
    stream = read_feed(spark, folder, table, survey_schema(True), max_files_per_trigger)
    forms = clean_feed(stream)

    def write(batch: DataFrame, epoch: int) -> None:
        counts = _batch_counts(batch).withColumn("epoch", F.lit(int(epoch)))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(table_path))

    run_available(forms.writeStream.foreachBatch(write), checkpoint)


def running_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).groupBy("day", "column").agg(
        F.sum("n_forms").cast("long").alias("n_forms"), F.sum("n_missing").cast("long").alias("n_missing"))


def stream_missing_report(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    out = new_output_dir(spark, "stream_missing_report", run)
    count_feed(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    return running_counts(spark, f"{out}/table")
