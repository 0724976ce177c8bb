"""Streaming sources and restartable runs.

A feed is a folder that receives Parquet files, or folders of them; a job reads those
matching one table name with a declared schema and processes everything available, keeping
its progress in a checkpoint folder so a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def read_feed(spark: SparkSession, folder: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder}/{table}*.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None):
    """Process everything available now, then stop; the checkpoint makes reruns resume."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
