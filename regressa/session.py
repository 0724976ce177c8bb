"""Session helpers: shared output folders and table paths."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, exports and stream checkpoints below it so that
    every executor and a restarted driver can see them. The setting must be
    present; the library never falls back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder of one run of ``job`` below the shared folder; a run without a name gets a fresh one."""
    return f"{shared_dir(spark)}/regressa/{job}/{run or uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df``, written once below the shared folder, for jobs that pass over it again and again.

    Columns are compressed, so tables of answers take a small part of the room of a checkpoint.
    """
    path = new_output_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))
