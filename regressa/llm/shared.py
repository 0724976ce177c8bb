"""Helpers that several corpus operators use."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.session import new_output_dir

#: A table is broadcast only if its counted rows fit this many bytes.
BROADCAST_BYTES = 32 << 20

#: A word is a longest run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def write_table(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` below the shared folder and reads it back.

    The written files cut the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Marks a written table for broadcast if its row count proves it small; else leaves it as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def text_of(col: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(col), F.lit(""))


def document_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text`` (null: empty), whatever other columns there are."""
    return docs.select("doc_id", text_of().cast("binary").alias("text"))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, l2: float = 1e-4,
                 steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by full-batch Adam; returns coefficients and intercept."""
    w = np.ones(len(y)) if weight is None else np.asarray(weight, float)
    w = w / max(w.sum(), 1e-12)
    theta = np.zeros(x.shape[1] + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ theta[:-1].astype(x.dtype) + theta[-1], -30, 30)))
        err = w * (p - y)
        grad = np.append(err.astype(x.dtype) @ x + l2 * theta[:-1], err.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        theta -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return theta[:-1], float(theta[-1])


def no_documents(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
