"""Exact similarity join of embeddings with equal labels.

Unit vectors have a cosine of at least ``c`` exactly if they are at most sqrt(2 - 2c) apart, so this is
a metric range join. Pivots from each label's vectors cut its space into cells, each the vectors
nearest to one pivot. The triangle inequality bounds how far a vector can be from a cell that holds a
partner of it, and it visits only the cells within that bound. Cells then join on their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.components import connected_components
from regressa.llm.near_links import links, split_cells
from regressa.llm.shared import small_side, write_table
from regressa.session import read_table

COSINE = 0.93
#: Vectors aimed at in a cell, and most pivots in all; beyond that, cells grow and are split.
CELL_VECTORS = 2000
MOST_PIVOTS = 20_000
#: Added to the bounds, as distances are rounded; no pair is lost to rounding.
SLACK = 1e-6


def _unit(values: list) -> np.ndarray:
    rows = np.array(values, dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` (doubles) and ``usable``: labelled, finite, whole and not zero."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    length = F.aggregate(x, F.lit(0.0), lambda s, v: s + v * v)
    return vectors.select("vec_id", "label", x.alias("vector"),
                          F.coalesce(F.col("label").isNotNull() & ~bad & (length > 0), F.lit(False)).alias("usable"))


def label_pivots(distinct: DataFrame) -> dict:
    """Unit pivots by (label, width) for labels that fill more than one cell: a hash sample in proportion to their vectors."""
    cell = max(CELL_VECTORS, distinct.count() / MOST_PIVOTS)
    sized = distinct.select("label", F.size("vector").alias("width"), "key", "vector")
    counts = write_table(sized.groupBy("label", "width").count().where(F.col("count") > cell), "vector_counts")
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    picked = sized.join(small_side(counts, 64).select("label", "width"), ["label", "width"], "left_semi").where(draw < 1.5 / cell).collect()
    pivots: dict = {}
    for row in sorted(picked, key=lambda r: r["key"]):
        pivots.setdefault((row["label"], row["width"]), []).append(row["vector"])
    return {key: _unit(rows) for key, rows in pivots.items()}


def cell_members(x: np.ndarray, pivots: np.ndarray, reach: float):
    """(row, cell, home) of unit vectors: home in the cell of the nearest pivot, a guest in those within reach.

    A partner y of x in the cell of pivot q is nearer to q than to the home pivot p. Both bounds that
    follow must hold: d(x,q) <= d(x,p) + 2 reach, and x is within reach of the plane between p and q.
    """
    squares = np.maximum(2 - 2 * x @ pivots.T, 0)
    nearest = squares.argmin(axis=1)
    own = np.take_along_axis(squares, nearest[:, None], axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[nearest]
    visits = (squares - own <= 2 * (reach + SLACK) * between + SLACK) & (np.sqrt(squares) <= np.sqrt(own) + 2 * reach + SLACK)
    visits[np.arange(len(x)), nearest] = True
    rows, cells = np.nonzero(visits)
    return rows, cells, cells == nearest[rows]


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows link if their labels are equal and the cosine of their vectors is at least ``cosine``. Rows
    with a null label, or whose vector is null, zero or holds null or non-finite values, link with
    nothing, and neither do vectors of unequal width. Equal vectors are joined once and counted as
    often as they occur. Rows without an id count in links, and get null for ``component_id`` if no
    row that they reach has one.
    """
    checked = with_usable(vectors)
    digest = F.sha2(F.to_json(F.struct("label", "vector")), 256)
    rows = write_table(checked.where("usable").withColumn("key", F.unhex(F.substring(digest, 1, 32))), "vectors")
    distinct = write_table(rows.groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                                   F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "distinct_vectors")
    pivots = distinct.sparkSession.sparkContext.broadcast(label_pivots(distinct))
    reach = float(np.sqrt(2 - 2 * cosine))

    def celled(batches):
        for batch in batches:
            frame = batch.to_pandas()
            width = frame["vector"].str.len()
            for key, some in frame.groupby([frame["label"], width]):
                if key in pivots.value:
                    member, cell, home = cell_members(_unit(some["vector"].tolist()), pivots.value[key], reach)
                else:
                    member, cell, home = np.arange(len(some)), np.zeros(len(some), np.int64), np.ones(len(some), bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).take(pa.array(some.index.to_numpy()[member])) for k in range(4)] + [pa.array(cell.astype(np.int32)), pa.array(home)],
                    names=["label", "key", "copies", "vector", "place", "home"])

    def joined(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        order = np.argsort(~home, kind="stable")
        table, own = table.take(pa.array(order)), int(home.sum())
        x, part, key = _unit(table["vector"].to_pylist()), table["part"].to_numpy(), table["key"].combine_chunks()
        if table["part_a"][0] == table["part_b"][0]:
            near = lambda p, q: x[p] @ x[q].T >= cosine
        else:  # pairs within a part are counted where the part meets itself
            near = lambda p, q: (x[p] @ x[q].T >= cosine) & (part[p][:, None] != part[q][None, :])
        (a, b), sums = links(own, len(x), near, table["copies"].to_numpy().astype(float))
        return pa.table({"a": pa.concat_arrays([key.take(pa.array(a)), key[:own]]),
                         "b": pa.concat_arrays([key.take(pa.array(b)), pa.nulls(own, pa.binary())]),
                         "n": pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(sums.astype(np.int64))])})

    label = vectors.schema["label"].dataType.simpleString()
    members = (distinct.select("label", "key", "copies", "vector")
               .mapInArrow(celled, f"label {label}, key binary, copies long, vector array<double>, place int, home boolean")
               .select(F.concat_ws(":", F.size("vector"), "place", "label").alias("cell"), "key", "copies", "vector", "home"))
    found = write_table(split_cells(members, "key").groupBy("cell", "part_a", "part_b").applyInArrow(joined, "a binary, b binary, n long"), "vector_pairs")
    counts = found.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("others"))
    roots = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    nodes = (distinct.select("key", "copies", "first_id").join(counts, "key").join(roots, "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    least = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = write_table(nodes.join(least, "root").select("key", (F.col("others") + F.col("copies") - 1).alias("n_links"), "component_id"), "vector_groups")
    linked = rows.select("vec_id", "key").join(small_side(known, 64), "key").select("vec_id", "n_links", "component_id")
    alone = checked.where(~F.col("usable")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
