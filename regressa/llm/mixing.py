"""Mixing sources to target weights by repeating documents.

Sizes are added up for each source, targets follow from the weights, and the ratio of target to size
is the number of times that each document of the source goes into the mix: its whole part surely,
and one more copy with a probability equal to the fraction. The draw is a hash of the document under
a seed. Of a fixed list of seeds each source uses the one whose drawn words come closest to its
target, so that reruns agree and chance hardly moves the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regressa.llm.shared import WORD, small_side, text_of, write_table
from regressa.session import read_table

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most that a document may be repeated.
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEEDS = 32
DRAWS = 1 << 30


def _draw(seed: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", seed.cast("int")), F.lit(DRAWS))


def _copies(seed: Column) -> Column:
    """Copies of a document, given the ``rate`` of its source."""
    whole = F.floor("rate")
    return whole + (_draw(seed) < (F.col("rate") - whole) * DRAWS).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of each row."""
    return docs.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``document_sizes``.

    Weights go round the sources in order of code points, null last. Targets are proportional to the
    weights but stop at ``most_copies`` times the source's size; the excess goes to the others. There
    is one row for each source, so a single task orders them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_level", "_place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    before = lambda c: F.coalesce(F.sum(c).over(by_level), F.lit(0))
    # a source reaches its bound where the common level (target for each unit of weight) passes _level
    filled = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .select("*", place.alias("_place"), weight.alias("_weight"))
              .withColumn("_bound", most_copies * F.col("source_size"))
              .withColumn("_level", F.col("_bound") / F.col("_weight"))
              .withColumn("_left", total_share * F.sum("source_size").over(everything) - before("_bound"))
              .withColumn("_common", F.col("_left") / (F.sum("_weight").over(everything) - before("_weight"))))
    first = F.min(F.when(F.col("_common") <= F.col("_level"), F.struct("_level", "_place", "_common"))).over(everything)
    return filled.select("source", "source_size", F.least(
        F.col("_bound").cast("double"), F.coalesce(first["_common"] * F.col("_weight"), F.col("_bound").cast("double"))).alias("target"))


def source_rates(sizes: DataFrame, **options) -> DataFrame:
    """``source_targets`` with the ``rate`` of repetition and the ``seed`` of the draw of each source."""
    targets = write_table(source_targets(sizes, **options).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mixing_targets")
    drawn = _with_source(sizes, targets).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(F.lit(k))).alias(f"_{k}") for k in range(SEEDS)])
    best = _with_source(targets, drawn)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return write_table(best.select(*targets.columns, nearest["seed"].alias("seed")), "mixing_rates")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Joins the table of sources to rows that have a source, null included."""
    other = small_side(sources, 400).withColumnRenamed("source", "_source")
    return rows.join(other, rows["source"].eqNullSafe(other["_source"])).drop("_source")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, columns unchanged.

    Null texts have no words, and null is a source of its own. Rows with the same id, or without one,
    draw alike. Sources without any word are left out. An empty table gives an empty result.
    """
    rates = source_rates(write_table(document_sizes(docs), "mixing_sizes"), **options)
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    copies = F.explode(F.sequence(F.lit(1), _copies(F.col("seed"))))
    return _with_source(rows, rates).where(_copies(F.col("seed")) > 0).select("_row", copies).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    sizes = write_table(document_sizes(read_table(spark, data_dir, "documents")), "mixing_sizes")
    rates = source_rates(sizes)
    return _with_source(sizes, rates).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("seed"))).alias("taken"))
