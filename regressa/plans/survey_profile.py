"""Profiling jobs on the survey tables: scan, duplicates, missing values, numeric
summaries, outliers, target shape, histograms, correlations, shift and schema checks.

Each job takes ``(spark, data_dir)`` and reads ``tour_train``/``tour_test`` below it.
"""

from __future__ import annotations

import logging
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions.moments import moments
from regressa.functions.ranking import exact_quantiles
from regressa.operators import profile
from regressa.operators.linear import variance_inflation
from regressa.session import read_table
from regressa.sources.observations import all_finite
from regressa.sources.survey import (
    CATEGORICAL_FEATURES, FEATURES, ID_COL, NUMERIC_FEATURES, PROFILE_COLUMNS, TARGET_COL,
    TRAIN_COLUMNS, read_raw, read_test, read_train, survey_schema, training_forms,
)

log = logging.getLogger(__name__)

#: Rows that one task compares to find repeated ones.
COMPARED_ROWS = 100_000

_NUMERIC = set(NUMERIC_FEATURES + [TARGET_COL])


def _pdf(spark, pdf: pd.DataFrame, schema: str) -> DataFrame:
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
            for r in pdf.itertuples(index=False)]
    rows = [tuple(v.item() if hasattr(v, "item") else v for v in r) for r in rows]
    return spark.createDataFrame(rows, schema)


def survey_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and target presence of the labelled and unlabelled tables."""
    out = []
    for dataset, name, labelled in (("train", "tour_train", True), ("test", "tour_test", False)):
        raw = read_raw(spark, data_dir, name)
        conformed = read_train(spark, data_dir) if labelled else read_test(spark, data_dir)
        out.append((dataset, conformed.count(), len(raw.columns), TARGET_COL in raw.columns))
    return spark.createDataFrame(out, "dataset string, n_rows bigint, n_columns int, has_target boolean")


def row_digest(df: DataFrame) -> Column:
    """SHA-256 over all columns of a row: equal for equal rows, where null equals null, NaN equals NaN and 0 equals -0."""
    def text(field):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        c = c.cast("string")
        # with its length before it, no text can run into the next
        return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[text(f) for f in df.schema]), 256))


def without_repeats(df: DataFrame, column: str) -> DataFrame:
    """One row for each value of a column. However large the table is, a task holds ``COMPARED_ROWS`` values or so."""
    return df.repartition(1 + df.count() // COMPARED_ROWS, column).dropDuplicates([column])


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row on all columns; nothing is dropped.

    Rows are compared by a digest of all their columns, so long answers are neither held nor moved.
    """
    out = []
    for dataset, name in (("train", "tour_train"), ("test", "tour_test")):
        raw = read_raw(spark, data_dir, name)
        a = raw.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        d = without_repeats(raw.select(row_digest(raw).alias("digest")), "digest").count()
        out.append((dataset, int(a), int(d), int(a - d)))
    return spark.createDataFrame(out, "dataset string, n_rows bigint, n_distinct bigint, n_duplicates bigint")


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent per column with any, highest first; flag at 5%."""
    parts = [profile.missing_report(read_raw(spark, data_dir, "tour_train"), "train", _NUMERIC),
             profile.missing_report(read_raw(spark, data_dir, "tour_test"), "test", _NUMERIC)]
    pdf = pd.concat(parts, ignore_index=True)
    return _pdf(spark, pdf, "dataset string, column string, n_missing bigint, pct_missing double, high boolean, "
                            "rank int")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    pdf = profile.numeric_profile(read_train(spark, data_dir), PROFILE_COLUMNS)
    return _pdf(spark, pdf, "column string, n bigint, mean double, median double, std double, min double, "
                            "max double, skew double, n_distinct bigint")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    pdf = profile.iqr_outliers(read_train(spark, data_dir), PROFILE_COLUMNS)
    return _pdf(spark, pdf, "column string, q1 double, q3 double, lower double, upper double, "
                            "n_outliers bigint, share double")


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    pdf = profile.zscore_outliers(read_train(spark, data_dir), PROFILE_COLUMNS)
    return _pdf(spark, pdf, "column string, mean double, std double, n_outliers bigint, share double")


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the spending target before and after log1p, with both outlier counts."""
    df = read_train(spark, data_dir).select(F.col(TARGET_COL).alias("y")).filter(F.col("y").isNotNull())
    df = df.withColumn("ly", F.log1p("y"))
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min("y").alias("min"), F.max("y").alias("max"),
               F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"), F.skewness("y").alias("sk"),
               F.skewness("ly").alias("skl"), F.var_pop("y").alias("m2"), F.var_pop("ly").alias("m2l"),
               F.stddev_pop("y").alias("sp")).first()
    n = r["n"]

    def corr_skew(sk, m2):
        if n < 3:
            return None
        if not m2:
            return 0.0
        return math.sqrt(n * (n - 1)) / (n - 2) * sk

    if n == 0:
        schema = ("n bigint, min double, max double, mean double, median double, std double, q1 double, "
                  "q3 double, skew double, skew_log double, iqr_outliers bigint, z_outliers bigint")
        return spark.createDataFrame([(0,) + (None,) * 9 + (0, 0)], schema)
    q1, median, q3 = exact_quantiles(df, {"y": F.col("y")}, [0.25, 0.5, 0.75])["y"]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    zc = F.lit(False) if not r["sp"] else (F.abs((F.col("y") - r["mean"]) / r["sp"]) > 3)
    o = df.agg(F.count_if((F.col("y") < lo) | (F.col("y") > hi)).alias("io"), F.count_if(zc).alias("zo")).first()
    row = (int(n), r["min"], r["max"], r["mean"], median, r["std"] if n > 1 else None, q1, q3,
           corr_skew(r["sk"], r["m2"]), corr_skew(r["skl"], r["m2l"]), int(o["io"]), int(o["zo"]))
    return spark.createDataFrame([row], "n bigint, min double, max double, mean double, median double, std double, "
                                        "q1 double, q3 double, skew double, skew_log double, iqr_outliers bigint, "
                                        "z_outliers bigint")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = {c: 50 for c in NUMERIC_FEATURES}
    bins[TARGET_COL] = 60
    pdf = profile.histogram(read_train(spark, data_dir), bins)
    return _pdf(spark, pdf, "column string, bin int, lower double, upper double, count bigint, density double")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    pdf = profile.boxplot_stats(read_train(spark, data_dir), PROFILE_COLUMNS)
    return _pdf(spark, pdf, "column string, q1 double, median double, q3 double, whisker_low double, "
                            "whisker_high double, outlier_share double")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = PROFILE_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    res = profile.pairwise_correlation(read_train(spark, data_dir), pairs)
    rows = []
    for a in cols:
        for b in cols:
            n, r = res[(a, b)] if (a, b) in res else res[(b, a)]
            if a == b and r is not None:
                r = 1.0
            rows.append((a, b, n, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    res = profile.pairwise_correlation(read_train(spark, data_dir), [(c, TARGET_COL) for c in NUMERIC_FEATURES])
    items = [(c,) + res[(c, TARGET_COL)] for c in NUMERIC_FEATURES]
    items.sort(key=lambda t: (t[2] is None, -abs(t[2]) if t[2] is not None else 0, t[0]))
    return spark.createDataFrame([(c, n, r, i + 1) for i, (c, n, r) in enumerate(items)],
                                 "feature string, n bigint, r double, rank int")


def _ks(spark, data_dir, approx):
    pdf = profile.ks_shift(read_train(spark, data_dir), read_test(spark, data_dir), NUMERIC_FEATURES, approx=approx)
    pdf = pdf.set_index("feature").loc[NUMERIC_FEATURES].reset_index()
    return _pdf(spark, pdf[["feature", "n1", "n2", "d", "p_value", "shift"]],
                "feature string, n1 bigint, n2 bigint, d double, p_value double, shift boolean")


def ks_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact two-sample KS distance and asymptotic p per numeric feature."""
    return _ks(spark, data_dir, approx=False)


def approx_ks_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance from distribution functions evaluated at approximate quantile edges."""
    return _ks(spark, data_dir, approx=True)


def approx_numeric_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n/accuracy) with exact counts."""
    df = read_train(spark, data_dir)
    aggs = []
    for i, c in enumerate(PROFILE_COLUMNS):
        aggs += [F.count(F.col(c)).alias(f"n{i}"),
                 F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(PROFILE_COLUMNS):
        q = r[f"q{i}"] or [None, None, None]
        rows.append((c, int(r[f"n{i}"]), q[0], q[1], q[2]))
    return spark.createDataFrame(rows, "column string, n bigint, q1 double, median double, q3 double")


def approx_distinct_levels(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the levels per categorical column, to size one-hot designs.

    The columns are unpivoted so that each column's sketch is one grouped aggregate
    (partially aggregated on the map side) instead of seventeen wide sketches in one buffer.
    """
    forms = training_forms(read_train(spark, data_dir))
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("Unknown")).alias("level"))
                    for c in CATEGORICAL_FEATURES])
    est = (forms.select(F.explode(arr).alias("t"))
           .groupBy(F.col("t.column").alias("column"))
           .agg(F.approx_count_distinct("t.level", rsd).alias("n")).collect())
    got = {r["column"]: int(r["n"]) for r in est}
    return spark.createDataFrame([(c, got.get(c, 0), got.get(c, 0) - 1) for c in CATEGORICAL_FEATURES],
                                 "column string, n_levels bigint, n_dummies bigint")


def survey_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation of the numeric features over the distinct forms that have them all."""
    forms = without_repeats(read_train(spark, data_dir).select(ID_COL, *NUMERIC_FEATURES), ID_COL)
    m = moments(forms, NUMERIC_FEATURES, valid=all_finite(NUMERIC_FEATURES))
    log.info("%d forms without all numeric answers left out", m.left_out)
    return spark.createDataFrame([(x, int(m.n), *more) for x, *more in variance_inflation(m, NUMERIC_FEATURES)],
                                 "feature string, n long, vif double, serious boolean, moderate boolean, max_vif double")


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented names against the columns of both tables, compared exactly."""
    documented = {r["column_name"] for r in read_table(spark, data_dir, "column_dictionary")
                  .select("column_name").collect()}
    train = set(read_raw(spark, data_dir, "tour_train").columns)
    test = set(read_raw(spark, data_dir, "tour_test").columns)
    rows = []
    for name in sorted(documented | train | test):
        d, a, b = name in documented, name in train, name in test
        status = "ok" if (d and a) else ("undocumented" if (a or b) and not d else "missing")
        rows.append((name, d, a, b, status))
    return spark.createDataFrame(rows, "name string, in_dictionary boolean, in_train boolean, in_test boolean, "
                                       "status string")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Reference SQL for tests: plain SQL over views named after the tables.

def nan_sql(c):
    """NaN test that holds row by row (text form, independent of the NaN bit pattern)."""
    return f"(lower(CAST({c} AS VARCHAR)) = 'nan' OR lower(CAST({c} AS VARCHAR)) = '-nan')"


def _present_sql(c):
    return f"({c} IS NOT NULL AND NOT {nan_sql(c)})"


DUPLICATE_AUDIT_SQL = """
SELECT 'train' AS dataset, (SELECT count(*) FROM tour_train) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tour_train)) AS n_distinct,
       (SELECT count(*) FROM tour_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tour_train)) AS n_duplicates
UNION ALL
SELECT 'test', (SELECT count(*) FROM tour_test), (SELECT count(*) FROM (SELECT DISTINCT * FROM tour_test)),
       (SELECT count(*) FROM tour_test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tour_test))
"""

_TRAIN_ALL = list(TRAIN_COLUMNS)


def _missing_sql(table, dataset, cols):
    parts = []
    for c in cols:
        miss = f"({c} IS NULL OR {nan_sql(c)})" if c in _NUMERIC else f"{c} IS NULL"
        parts.append(f"SELECT '{dataset}' AS dataset, '{c}' AS \"column\", count(*) FILTER (WHERE {miss}) AS n_missing, "
                     f"count(*) AS n_rows FROM {table}")
    return " UNION ALL ".join(parts)


MISSING_REPORT_SQL = f"""
WITH c AS ({_missing_sql('tour_train', 'train', _TRAIN_ALL)} UNION ALL
           {_missing_sql('tour_test', 'test', [x for x in _TRAIN_ALL if x != TARGET_COL])}),
p AS (SELECT dataset, "column", n_missing, round(100.0 * n_missing / n_rows, 4) AS pct_missing FROM c WHERE n_missing > 0)
SELECT dataset, "column", n_missing, pct_missing, pct_missing >= 5 AS high,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY pct_missing DESC, "column") AS INTEGER) AS rank
FROM p
"""


def _profile_sql(c):
    v = f"CASE WHEN {_present_sql(c)} THEN {c} END"
    return (f"SELECT '{c}' AS \"column\", n, mean, median, std, min, max, "
            f"CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE sqrt(n * (n - 1)) / (n - 2) * m3 / pow(m2, 1.5) END AS skew, "
            f"n_distinct FROM (SELECT count(v) AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std, "
            f"min(v) AS min, max(v) AS max, avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, "
            f"count(DISTINCT v) AS n_distinct FROM (SELECT {v} AS v, avg({v}) OVER () AS mu FROM tour_train))")


NUMERIC_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in PROFILE_COLUMNS)


def _iqr_sql(c):
    v = f"CASE WHEN {_present_sql(c)} THEN {c} END"
    return (f"SELECT '{c}' AS \"column\", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
            f"(SELECT count(*) FROM tour_train WHERE {_present_sql(c)} AND ({c} < q1 - 1.5 * (q3 - q1) "
            f"OR {c} > q3 + 1.5 * (q3 - q1))) AS n_outliers, "
            f"(SELECT count(*) FROM tour_train WHERE {_present_sql(c)} AND ({c} < q1 - 1.5 * (q3 - q1) "
            f"OR {c} > q3 + 1.5 * (q3 - q1))) / (SELECT count(*) FROM tour_train) AS share "
            f"FROM (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3 FROM tour_train)")


IQR_OUTLIERS_SQL = " UNION ALL ".join(_iqr_sql(c) for c in PROFILE_COLUMNS)


def _z_sql(c):
    v = f"CASE WHEN {_present_sql(c)} THEN {c} END"
    return (f"SELECT '{c}' AS \"column\", m AS mean, s AS std, "
            f"(SELECT count(*) FROM tour_train WHERE {_present_sql(c)} AND s > 0 AND abs(({c} - m) / s) > 3) AS n_outliers, "
            f"(SELECT count(*) FROM tour_train WHERE {_present_sql(c)} AND s > 0 AND abs(({c} - m) / s) > 3) "
            f"/ (SELECT count(*) FROM tour_train) AS share "
            f"FROM (SELECT avg({v}) AS m, stddev_pop({v}) AS s FROM tour_train)")


ZSCORE_OUTLIERS_SQL = " UNION ALL ".join(_z_sql(c) for c in PROFILE_COLUMNS)


def _pair_sql(a, b):
    both = f"{_present_sql(a)} AND {_present_sql(b)}"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n, "
            f"CASE WHEN count(*) < 2 OR var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL "
            f"ELSE covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END AS r FROM tour_train WHERE {both}")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a in PROFILE_COLUMNS for b in PROFILE_COLUMNS)

TARGET_CORRELATION_SQL = f"""
WITH t AS ({" UNION ALL ".join(_pair_sql(c, TARGET_COL) for c in NUMERIC_FEATURES)})
SELECT col_a AS feature, n, r,
       CAST(row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, col_a) AS INTEGER) AS rank FROM t
"""
