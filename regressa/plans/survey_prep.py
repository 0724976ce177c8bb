"""Preprocessing jobs on the survey: selection of forms, imputation, encoding, scaling,
the model design, seeded splits and samples.

State is always learned from the distinct labelled training forms only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.functions.ranking import DEFAULT_SEED, hash_parts, row_hash
from regressa.operators.design import Design
from regressa.operators.preprocess import (
    category_value, encode, fit_levels, fit_state, inverse_target, log_target, present,
)
from regressa.session import new_output_dir
from regressa.sources.survey import (
    CATEGORICAL_FEATURES, FEATURES, ID_COL, NUMERIC_FEATURES, TARGET_COL, read_test, read_train,
    stored_training_forms, training_forms,
)


def train_forms(spark, data_dir) -> DataFrame:
    return training_forms(read_train(spark, data_dir))


def written_forms(spark, data_dir, *more) -> DataFrame:
    """The distinct labelled forms with the columns of the models, written once for all passes over them."""
    return stored_training_forms(read_train(spark, data_dir), ID_COL, *FEATURES, TARGET_COL, *more)


def fitted_state(spark, data_dir, **kw):
    forms = train_forms(spark, data_dir)
    return forms, fit_state(forms, **kw)


def _both(spark, data_dir):
    forms = train_forms(spark, data_dir)
    return forms, read_test(spark, data_dir)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listwise deletion over the 21 features and the target; NaN counts as missing."""
    forms = read_train(spark, data_dir).dropDuplicates([ID_COL])
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES + [TARGET_COL]])
    counts = forms.agg(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("k")).first()
    share = counts["k"] / counts["n"] if counts["n"] else None
    return forms.filter(complete).select(ID_COL, F.lit(share).cast("double").alias("kept_share"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features filled with the training median (0 when no training value)."""
    forms, test = _both(spark, data_dir)
    state = fit_state(forms, categorical=[])
    cols = [state.imputed_expr(c).alias(c) for c in NUMERIC_FEATURES]
    return (forms.select(F.lit("train").alias("dataset"), ID_COL, *cols)
            .unionByName(test.select(F.lit("test").alias("dataset"), ID_COL, *cols)))


def log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    forms, test = _both(spark, data_dir)
    state = fit_state(forms, categorical=[])
    cols = [F.log1p(F.greatest(state.imputed_expr(c), F.lit(0.0))).alias(c) for c in NUMERIC_FEATURES]
    return (forms.select(F.lit("train").alias("dataset"), ID_COL, *cols)
            .unionByName(test.select(F.lit("test").alias("dataset"), ID_COL, *cols)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed numerics scaled by training mean and population std."""
    forms, test = _both(spark, data_dir)
    state = fit_state(forms, categorical=[])
    cols = [state.numeric_expr(c).alias(c) for c in NUMERIC_FEATURES]
    return (forms.select(F.lit("train").alias("dataset"), ID_COL, *cols)
            .unionByName(test.select(F.lit("test").alias("dataset"), ID_COL, *cols)))


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing answers become 'Unknown'; every other value is kept exactly."""
    forms, test = _both(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), category_value(c).alias("value")) for c in CATEGORICAL_FEATURES])

    def long(df, name):
        return df.select(F.lit(name).alias("dataset"), ID_COL, F.explode(arr).alias("t")).select(
            "dataset", ID_COL, "t.column", "t.value")

    return long(forms, "train").unionByName(long(test, "test"))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted training levels per categorical column with form counts; position 0 is dropped."""
    levels, *_ = fit_levels(train_forms(spark, data_dir), CATEGORICAL_FEATURES)
    column = F.get(F.array(*[F.lit(c) for c in CATEGORICAL_FEATURES]), F.col("column"))
    return levels.select(column.alias("column"), "level", "position", (F.col("position") == 0).alias("dropped"), "n_forms")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each answer in its column's sorted training vocabulary."""
    forms, state = fitted_state(spark, data_dir, numeric=[])
    enc = encode(forms, state, keep=(ID_COL,), with_target=False)
    arr = F.array(*[F.struct(F.lit(f"{c}_enc").alias("feature"), F.col(f"c{i}").alias("code"))
                    for i, c in enumerate(CATEGORICAL_FEATURES)])
    return enc.select(ID_COL, F.explode(arr).alias("t")).select(ID_COL, "t.feature", "t.code")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 dummies against the training vocabulary, first level dropped, unseen gives zeros."""
    forms, test = _both(spark, data_dir)
    design = Design(fit_state(forms, numeric=[]))

    def long(df, name):
        rows = design.values(design.frame(encode(df, design.state, keep=(ID_COL,), with_target=False), keep=(ID_COL,)), ID_COL, dense=False)
        return rows.select(F.lit(name).alias("dataset"), ID_COL, "feature", "value")

    return long(forms, "train").unionByName(long(test, "test"))


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = train_forms(spark, data_dir)
    return forms.select(ID_COL, log_target().alias("log_cost")).withColumn("back", inverse_target("log_cost"))


def design_long(design: Design, frame: DataFrame, dataset: str) -> DataFrame:
    """One row per form and design feature from a design frame."""
    target = F.col("z") if dataset == "train" else F.lit(None).cast("double")
    return design.values(frame.withColumn("target", target), ID_COL, "target").select(F.lit(dataset).alias("dataset"), ID_COL, "feature", "value", "target")


def survey_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model design of training and scoring forms, one value per form and feature.

    The compact designs (dense values and level positions) are also written as
    Parquet tables below the shared folder.
    """
    forms, test = _both(spark, data_dir)
    state = fit_state(forms)
    design = Design(state)
    train_frame = design.frame(encode(forms, state), keep=(ID_COL,))
    test_frame = design.frame(encode(test, state), keep=(ID_COL,))
    out_dir = new_output_dir(spark, "survey_preprocess")
    train_frame.write.mode("overwrite").parquet(f"{out_dir}/train_design")
    test_frame.write.mode("overwrite").parquet(f"{out_dir}/test_design")
    tr = spark.read.parquet(f"{out_dir}/train_design")
    te = spark.read.parquet(f"{out_dir}/test_design")
    return design_long(design, tr, "train").unionByName(design_long(design, te, "test"))


def split_forms(forms: DataFrame, seed: int = DEFAULT_SEED, dev_share: float = 0.8):
    """Seeded dev/holdout labels: dev holds exactly floor(dev_share * n) forms."""
    parts, n = hash_parts(forms, ID_COL, lambda n: [int(math.floor(dev_share * n))], seed, "_part")
    return parts.withColumn("split", F.when(F.col("_part") == 0, "dev").otherwise("holdout")).drop("_part"), n


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    forms = train_forms(spark, data_dir).select(ID_COL)
    split, _ = split_forms(forms, seed)
    return split.select(ID_COL, "split")


def sample_forms(forms: DataFrame, m: int = 1200, seed: int = DEFAULT_SEED) -> DataFrame:
    """The m forms of smallest seeded hash: a uniform sample without replacement.

    A distributed top-k: each partition keeps its m smallest, then one merge.
    """
    return forms.withColumn("_h", row_hash(seed, ID_COL)).orderBy("_h", ID_COL).limit(m).drop("_h")


def sample_rows(spark: SparkSession, data_dir: str, m: int = 1200, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_forms(train_forms(spark, data_dir).select(ID_COL), m, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Reference SQL for tests: plain SQL over views named after the tables.

_FORMS_SQL = "(SELECT * FROM tour_train WHERE total_cost IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ID) = 1)"


def _median_fill_sql(c):
    return (f"coalesce((SELECT median({c}) FROM {_FORMS_SQL} WHERE {c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))), 0.0)")


def _imputed_sql(c):
    return f"CASE WHEN {c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')) THEN {c} ELSE {_median_fill_sql(c)} END"


IMPUTE_MEDIAN_SQL = (
    "SELECT 'train' AS dataset, ID, " + ", ".join(f"{_imputed_sql(c)} AS {c}" for c in NUMERIC_FEATURES)
    + f" FROM {_FORMS_SQL} UNION ALL SELECT 'test', ID, "
    + ", ".join(f"{_imputed_sql(c)} AS {c}" for c in NUMERIC_FEATURES) + " FROM tour_test")

LOG1P_FEATURES_SQL = (
    "SELECT 'train' AS dataset, ID, " + ", ".join(f"ln(1 + greatest({_imputed_sql(c)}, 0)) AS {c}" for c in NUMERIC_FEATURES)
    + f" FROM {_FORMS_SQL} UNION ALL SELECT 'test', ID, "
    + ", ".join(f"ln(1 + greatest({_imputed_sql(c)}, 0)) AS {c}" for c in NUMERIC_FEATURES) + " FROM tour_test")

TARGET_TRANSFORM_SQL = f"""
SELECT ID, ln(1 + greatest(total_cost, 0)) AS log_cost,
       exp(least(greatest(ln(1 + greatest(total_cost, 0)), 0), 25)) - 1 AS back FROM {_FORMS_SQL}
"""

DROP_INCOMPLETE_SQL = f"""
WITH f AS (SELECT * FROM tour_train QUALIFY row_number() OVER (PARTITION BY ID) = 1),
k AS (SELECT * FROM f WHERE {" AND ".join(f"{c} IS NOT NULL" + (f" AND NOT (lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))" if c in NUMERIC_FEATURES + [TARGET_COL] else "") for c in FEATURES + [TARGET_COL])})
SELECT ID, (SELECT count(*) FROM k) / (SELECT count(*) FROM f) AS kept_share FROM k
"""

IMPUTE_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{ds}' AS dataset, ID, '{c}' AS \"column\", coalesce({c}, 'Unknown') AS value FROM {src}"
    for ds, src in (("train", _FORMS_SQL), ("test", "tour_test")) for c in CATEGORICAL_FEATURES)

CATEGORY_VOCABULARY_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, coalesce({c}, 'Unknown') AS level FROM {_FORMS_SQL}" for c in CATEGORICAL_FEATURES)}),
g AS (SELECT col, level, count(*) AS n_forms FROM v GROUP BY col, level)
SELECT col AS "column", level,
       CAST(row_number() OVER (PARTITION BY col ORDER BY level) - 1 AS INTEGER) AS position,
       row_number() OVER (PARTITION BY col ORDER BY level) = 1 AS dropped, n_forms FROM g
"""

LABEL_ENCODE_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT ID, '{c}' AS col, coalesce({c}, 'Unknown') AS level FROM {_FORMS_SQL}" for c in CATEGORICAL_FEATURES)}),
p AS (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level) - 1 AS code
      FROM (SELECT DISTINCT col, level FROM v))
SELECT v.ID, v.col || '_enc' AS feature, CAST(p.code AS INTEGER) AS code FROM v JOIN p USING (col, level)
"""

_HASH_SQL = "CAST(('0x' || substr(md5('42:' || ID), 1, 15)) AS BIGINT)"

HOLDOUT_SPLIT_SQL = f"""
WITH f AS (SELECT ID FROM {_FORMS_SQL}),
r AS (SELECT ID, row_number() OVER (ORDER BY {_HASH_SQL}, ID) - 1 AS rk FROM f)
SELECT ID, CASE WHEN rk < floor(0.8 * (SELECT count(*) FROM f)) THEN 'dev' ELSE 'holdout' END AS split FROM r
"""

SAMPLE_ROWS_SQL = f"SELECT ID FROM {_FORMS_SQL} ORDER BY {_HASH_SQL}, ID LIMIT 1200"
