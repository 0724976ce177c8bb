"""A least-squares fit kept current from accumulated cross-products.

Each micro-batch of new, distinct, usable observations contributes its moments
(count, means, centred cross-products) to a table partitioned by batch id; a
replayed batch overwrites its own partition. The current fit merges all batches'
moments (Chan, Golub and LeVeque), so it does not depend on batch boundaries.
Repeated observations are exact copies; an observation whose id came before is
dropped, in whatever order the files arrive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions import solvers
from regressa.functions.moments import Moments, moments
from regressa.session import new_output_dir
from regressa.sources.observations import ID_COL, ORDER_COL, PREDICTORS, RESPONSE, VALUE_COLUMNS, all_finite
from regressa.streaming.source import read_feed, run_available

NAMES = PREDICTORS + [RESPONSE]

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(ID_COL, T.LongType()), T.StructField("segment", T.StringType()),
     T.StructField(ORDER_COL, T.TimestampType())] + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS])


def accumulate_feed(spark, folder, table_path, checkpoint, table="design_points", max_files_per_trigger=None) -> None:
    stream = read_feed(spark, folder, table, OBSERVATION_SCHEMA, max_files_per_trigger)
    rows = stream.dropDuplicates([ID_COL])

    def write(batch: DataFrame, epoch: int) -> None:
        m = moments(batch.filter(all_finite(VALUE_COLUMNS)), NAMES)
        k = len(NAMES)
        row = (int(epoch), int(m.n), [float(v) for v in m.mean], [float(v) for v in m.cross.ravel()])
        out = spark.createDataFrame([row], "epoch long, n long, mean array<double>, cross array<double>")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(table_path))

    run_available(rows.writeStream.foreachBatch(write), checkpoint)


def current_moments(spark: SparkSession, table_path: str) -> Moments:
    k = len(NAMES)
    total = Moments(list(NAMES), 0, np.zeros(k), np.zeros((k, k)))
    for r in spark.read.parquet(table_path).orderBy("epoch").collect():
        part = Moments(list(NAMES), int(r["n"]), np.array(r["mean"]), np.array(r["cross"]).reshape(k, k))
        total = total.merge(part)
    return total


def fit_frame(spark: SparkSession, m: Moments) -> DataFrame:
    sol = solvers.ols(m, PREDICTORS, RESPONSE)
    rows = [(t, float(sol.coef[i]) if sol.success else None, int(m.n), float(sol.rss) if sol.success else None,
             float(sol.sigma2) if sol.success else None, bool(sol.success)) for i, t in enumerate(sol.terms)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint, rss double, sigma2 double, "
                                       "success boolean")


def stream_moments_ols(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    out = new_output_dir(spark, "stream_moments_ols", run)
    accumulate_feed(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    return fit_frame(spark, current_moments(spark, f"{out}/table"))
