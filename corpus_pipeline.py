"""Prepares a text corpus for training: filters, de-duplicates, redacts, mixes and packs documents.

Each stage takes (spark, docs, data_dir) and returns a table. ``run`` writes it to the shared folder and
passes the written table on, so a stage that fails or loses executors never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regressa.llm.mixing import mix_documents
from regressa.llm.packing import pack_documents
from regressa.llm.personal_data import redact
from regressa.llm.shared import write_table
from regressa.llm.simhash import one_of_each_group
from regressa.llm.toxicity import fit_on_labels, without_toxic
from regressa.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a model learned from the table of labels."""
    return without_toxic(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
