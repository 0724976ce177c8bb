"""Shards for documents, drawn down a tree of regions, racks and shards.

At each level every child draws a number from a hash of the document and the child's name, stretched
by the child's weight, and the earliest draw wins. A child's draw depends on nothing but its own
weight, so when weights change, documents only move into or out of the subtrees that changed. A shard
that opens in a region of its own takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regressa.llm.shared import small_side, text_of, write_table
from regressa.session import read_table

#: Weight of each shard by region and rack.
TREE = {f"region {g}": {f"rack {r}": {4 * (2 * g + r) + s: 1.0 for s in range(4)} for r in range(2)} for g in range(2)}
#: Parts of a shard that are numbered on their own.
PARTS = 1024


def with_new_shard(tree: dict, weight: float = 1.0) -> dict:
    """``tree`` with one more shard, in a region of its own."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return tree | {f"region of shard {number}": {"rack": {number: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _children(tree: dict) -> Column:
    """The path of each inner node with the names, paths and weights of its children, as a constant map."""
    entries = []

    def visit(path: str, node: dict) -> None:
        children = [(str(name), f"{path}/{name}", child) for name, child in node.items() if _weight(child) > 0]
        entries.append(F.lit(path))
        entries.append(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(below).alias("path"), F.lit(_weight(child)).alias("weight"))
                                 for name, below, child in children]))
        for _, below, child in children:
            if isinstance(child, dict):
                visit(below, child)

    visit("", tree)
    return F.create_map(*entries)


def shard_of(key: Column, tree: dict = TREE) -> Column:
    """The shard that ``key`` draws. Shards of weight 0 take nothing."""
    if not _weight(tree) > 0:
        raise ValueError("the tree has no shard with a weight above 0")
    children = _children(tree)

    def draw(child: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["path"].alias("path"), child["name"].alias("name"))

    region = F.array_min(F.transform(children[F.lit("")], draw))
    rack = F.array_min(F.transform(children[region["path"]], draw))
    return F.array_min(F.transform(children[rack["path"]], draw))["name"].cast("int")


def assign_shards(docs: DataFrame, tree: dict = TREE, next_tree: dict | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``next_shard`` of each row.

    ``size`` is the UTF-8 length of the text and 1 for its end. Slots number the rows of a shard from 0
    without gaps, in an order that depends on ids and texts only. ``next_shard`` is the shard under
    ``next_tree``, null without one. ``doc_id`` alone decides the shard, so rows that repeat an id stay
    together; rows without an id are spread by their text. Null texts count as empty. An empty table
    gives an empty result, and other columns are not read.
    """
    text = text_of()
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       key.alias("_key"), F.xxhash64("doc_id", text).alias("_order"))
    shard = lambda t: F.lit(None).cast("int") if t is None else shard_of(F.col("_key"), t)
    placed = write_table(rows.select("*", shard(tree).alias("shard"), shard(next_tree).alias("next_shard"),
                                     F.pmod("_order", F.lit(PARTS)).alias("_part")), "shards")
    # one row for each part of each shard, whatever the number of documents
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order", "doc_id")) - 1
    return placed.withColumn("_within", within).join(small_side(starts, 32), ["shard", "_part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_within")).alias("slot"), "next_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards for all documents, and where each would be with one more."""
    return assign_shards(read_table(spark, data_dir, "documents"), TREE, with_new_shard(TREE)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", F.col("next_shard").alias("grown_shard"))
