"""The tourist-expenditure survey tables: declared schema, loading and form selection."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.session import stored, table_path

log = logging.getLogger(__name__)

ID_COL = "ID"
TARGET_COL = "total_cost"

# Numeric survey features, in design order.
NUMERIC_FEATURES = ["total_female", "total_male", "night_mainland", "night_zanzibar"]

# Categorical survey features, in table order.
CATEGORICAL_FEATURES = [
    "country",
    "age_group",
    "travel_with",
    "purpose",
    "main_activity",
    "info_source",
    "tour_arrangement",
    "package_transport_int",
    "package_accomodation",
    "package_food",
    "package_transport_tz",
    "package_sightseeing",
    "package_guided_tour",
    "package_insurance",
    "payment_mode",
    "first_trip_tz",
    "most_impressing",
]

# Every numeric column profiled by the survey reports: the features and the target.
PROFILE_COLUMNS = NUMERIC_FEATURES + [TARGET_COL]

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Column order of the labelled table as delivered.
TRAIN_COLUMNS = [
    "ID", "country", "age_group", "travel_with", "total_female", "total_male", "purpose",
    "main_activity", "info_source", "tour_arrangement", "package_transport_int",
    "package_accomodation", "package_food", "package_transport_tz", "package_sightseeing",
    "package_guided_tour", "package_insurance", "night_mainland", "night_zanzibar",
    "payment_mode", "first_trip_tz", "most_impressing", "total_cost", "collected_at",
    "received_at",
]

TIMESTAMP_COLUMNS = ["collected_at", "received_at"]


def _field(name: str) -> T.StructField:
    if name in NUMERIC_FEATURES or name == TARGET_COL:
        return T.StructField(name, T.DoubleType(), True)
    if name in TIMESTAMP_COLUMNS:
        return T.StructField(name, T.TimestampType(), True)
    return T.StructField(name, T.StringType(), True)


def survey_schema(labelled: bool = True) -> T.StructType:
    cols = TRAIN_COLUMNS if labelled else [c for c in TRAIN_COLUMNS if c != TARGET_COL]
    return T.StructType([_field(c) for c in cols])


def conform(df: DataFrame, labelled: bool) -> DataFrame:
    """Cast a raw survey frame to the declared schema and turn NaN into NULL.

    A declared feature column that is absent raises, so a partial table never
    passes as an empty result. Strings are kept exactly as stored.
    """
    schema = survey_schema(labelled)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"survey table lacks declared columns: {missing}")
    out = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_survey(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Load a survey table (Parquet) with its declared schema, NaN mapped to NULL."""
    return conform(spark.read.parquet(path), labelled)


#: Fields of a CSV file that mean a missing value, besides empty ones.
MISSING_TOKENS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
                  "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def read_survey_csv(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Load survey forms from CSV files with a header line.

    Quoted text may hold commas, doubled quotes and line breaks, and is kept to the character. Empty
    fields and ``MISSING_TOKENS`` become NULL. As line breaks may be quoted, one file is one task:
    deliver large tables as a folder of many files.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False)
    return conform(raw.select(*[F.when(~F.col(c).isin("", *MISSING_TOKENS), F.col(c)).alias(c) for c in raw.columns]), labelled)


def import_survey_csv(spark: SparkSession, labelled_path: str, scoring_path: str) -> DataFrame:
    """Forms of both CSV deliveries in one table, marked 'train' or 'test' in ``dataset``."""
    parts = []
    for dataset, path in (("train", labelled_path), ("test", scoring_path)):
        forms = read_survey_csv(spark, path, dataset == "train")
        log.info("%s: %d rows, %d columns, target %s", path, forms.count(), len(forms.columns), "present" if TARGET_COL in forms.columns else "absent")
        if TARGET_COL not in forms.columns:
            forms = forms.withColumn(TARGET_COL, F.lit(None).cast("double"))
        parts.append(forms.select(F.lit(dataset).alias("dataset"), *TRAIN_COLUMNS))
    return parts[0].unionByName(parts[1])


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, table_path(data_dir, "tour_train"), labelled=True)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, table_path(data_dir, "tour_test"), labelled=False)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, NaN kept, for audits that tell NULL and NaN apart."""
    return spark.read.parquet(table_path(data_dir, name))


def training_forms(train: DataFrame) -> DataFrame:
    """Distinct labelled forms: one row per ID, target present.

    Re-delivered forms are exact copies, so keeping any one row per ID is exact.
    The filter runs before the de-duplicating shuffle.
    """
    return train.filter(F.col(TARGET_COL).isNotNull()).dropDuplicates([ID_COL])


#: Digests of repeated ids that are sent to all tasks.
REPEATED_IDS = 4_000_000


def stored_training_forms(train: DataFrame, *columns: str | Column) -> DataFrame:
    """Some columns of :func:`training_forms`, ``ID`` among them, written once for jobs that pass over them again and again.

    Only forms whose id repeats are moved to be compared; all others are written where they are read. Ids are
    counted by a digest, so now and then a form moves that needn't.
    """
    forms = train.filter(F.col(TARGET_COL).isNotNull()).select(*columns)
    digest = F.xxhash64(ID_COL)
    repeated = stored(forms.groupBy(digest.alias("digest")).count().filter("count > 1").select("digest"))
    if repeated.count() > REPEATED_IDS:
        return stored(forms.dropDuplicates([ID_COL]))
    among = lambda how: forms.join(F.broadcast(repeated), digest == F.col("digest"), how)
    return stored(among("left_anti").unionByName(among("left_semi").dropDuplicates([ID_COL])))


def scoring_forms(test: DataFrame) -> DataFrame:
    return test
