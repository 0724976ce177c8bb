"""The numeric observation table: validation of values and distinct usable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.session import table_path

ID_COL = "obs_id"
ORDER_COL = "observed_at"
GROUP_COL = "segment"
PREDICTORS = ["x1", "x2", "x3", "x4", "x5"]
RESPONSE = "y"
VALUE_COLUMNS = PREDICTORS + [RESPONSE]


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "design_points"))


def is_finite(c) -> F.Column:
    """True when a double is present, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def unusable_reason(cols) -> F.Column:
    """The first problem found in a row, or NULL when the row is usable."""
    parts = []
    for c in cols:
        col = F.col(c)
        parts.append(
            F.when(col.isNull(), F.lit(f"{c} is null"))
            .when(F.isnan(col), F.lit(f"{c} is NaN"))
            .when(col == F.lit(float("inf")), F.lit(f"{c} is +Infinity"))
            .when(col == F.lit(float("-inf")), F.lit(f"{c} is -Infinity"))
        )
    return F.concat_ws("; ", *parts)


def usable_observations(df: DataFrame, cols=None) -> DataFrame:
    """Distinct rows by ``obs_id`` whose value columns are all present and finite.

    Rows equal in ``obs_id`` are exact copies, so filtering before the
    de-duplicating shuffle gives the same rows and shuffles less.
    """
    cols = list(cols or VALUE_COLUMNS)
    return df.filter(all_finite(cols)).dropDuplicates([ID_COL])
