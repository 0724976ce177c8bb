"""How order revenue depends on order size and discount.

One observation per order that has line items: line count, mean of the known
discounts and revenue (summed in exact decimals). Orders without a known discount
or revenue are left out. Least squares of log1p(revenue) on
log1p(line count) and mean discount, with standard errors and t statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.functions import solvers
from regressa.functions.moments import moments
from regressa.operators import linear
from regressa.session import read_table, shared_dir

TERMS = ["intercept", "log1p_n_lines", "avg_disc"]

# Reference SQL for the per-order observations, used by the tests against DuckDB.
ORDER_OBSERVATIONS_SQL = """
SELECT o.o_orderkey AS id,
       CAST(COUNT(*) AS DOUBLE) AS n_lines,
       CAST(SUM(CAST(l.l_discount AS DECIMAL(4,2))) AS DOUBLE) / COUNT(l.l_discount) AS avg_disc,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l.l_discount AS DECIMAL(4,2)))) AS DOUBLE)
         AS revenue
FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
GROUP BY o.o_orderkey
HAVING avg_disc IS NOT NULL AND revenue IS NOT NULL
"""


def order_observations(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per-order line count, mean discount and exact-decimal revenue.

    Line items are pre-aggregated by order before the join, so the shuffle carries
    one row per order, and only orders present in ``orders`` are kept.
    """
    price = F.col("l_extendedprice").cast("decimal(12,2)")
    disc = F.col("l_discount").cast("decimal(4,2)")
    per_order = lineitem.groupBy(F.col("l_orderkey").alias("id")).agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        (F.sum(disc).cast("double") / F.count(disc)).alias("avg_disc"),
        F.sum(price * (F.lit(1) - disc)).cast("double").alias("revenue")).dropna(subset=["avg_disc", "revenue"])
    keys = orders.select(F.col("o_orderkey").alias("id"))
    return per_order.join(keys, "id", "left_semi")


def order_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = order_observations(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"))
    design = obs.select(F.log1p("n_lines").alias("log1p_n_lines"), "avg_disc",
                        F.log1p("revenue").alias("log_revenue"))
    m = moments(design, ["log1p_n_lines", "avg_disc", "log_revenue"])
    sol = solvers.ols(m, ["log1p_n_lines", "avg_disc"], "log_revenue")
    rows = []
    for i, t in enumerate(TERMS):
        if not sol.success:
            rows.append((t, None, None, None))
            continue
        se = math.sqrt(max(sol.sigma2 * sol.xtx_inv[i, i], 0.0))
        coef = float(sol.coef[i])
        rows.append((t, coef, se, coef / se if se != 0 else None))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_stat double")


def _stored_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """``o_orderkey``, the terms of the regression and ``log_revenue`` of each order, written once for all passes."""
    shared_dir(spark)
    obs = order_observations(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"))
    return obs.select(F.col("id").alias("o_orderkey"), F.log1p("n_lines").alias("log1p_n_lines"), "avg_disc",
                      F.log1p("revenue").alias("log_revenue")).checkpoint()


def order_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose revenue is out of line with their size and discount, judged by a fit of all other orders."""
    tested = linear.outlying_rows(_stored_design(spark, data_dir), TERMS[1:], "log_revenue")
    return tested.select("o_orderkey", "fitted", "residual", "leverage", "deleted_t", "outlier")


def revenue_robust_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors of the order revenue regression that allow for orders of one customer being alike.

    An order without a customer stands for itself.
    """
    customers = read_table(spark, data_dir, "orders").groupBy("o_orderkey").agg(F.min("o_custkey").alias("customer"))
    known = F.col("customer").isNotNull()
    design = _stored_design(spark, data_dir).join(customers, "o_orderkey").withColumn(
        "cluster", F.struct(known.alias("known"), F.when(known, F.col("customer")).otherwise(F.col("o_orderkey")).alias("key"))).checkpoint()
    return linear.clustered_inference(design, TERMS[1:], "log_revenue", "cluster")
