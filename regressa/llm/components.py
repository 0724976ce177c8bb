"""Connected components of a distributed edge table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regressa.llm.shared import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``); a component shares one root.

    Each step maps every node to the least of its neighbours and itself in a random order, and
    contracts the edges. In a random order about half of the linked nodes vanish in each step, chains
    included, so the number of steps grows with the logarithm of the size. Nothing reaches the driver
    but the count of edges left.
    """
    steps = []
    edges = write_table(edges.where("a != b").distinct(), "component_edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        least = both.groupBy("a").agg(F.min(order("b")).alias("m")).select(
            F.col("a").alias("node"), F.least("m", order("a"))["id"].alias("root"))
        step = write_table(least, "component_steps")
        to = lambda c: step.select(F.col("node").alias(c), F.col("root").alias(f"_{c}"))
        moved = edges.join(to("a"), "a").join(to("b"), "b").where("_a != _b")
        edges = write_table(moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "component_edges")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(later: DataFrame, step: DataFrame) -> DataFrame:
        ends = later.select(F.col("node").alias("root"), F.col("root").alias("_end"))
        return step.join(ends, "root", "left").select("node", F.coalesce("_end", "root").alias("root"))

    return write_table(reduce(follow, reversed(steps)), "components")
