"""Links inside one cell of a similarity join, where a cell holds its own rows and visitors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regressa.llm.shared import small_side, write_table

BLOCK = 512
#: Rows of a cell that one task compares with as many others; larger cells are split.
CELL_ROWS = 100_000


def _spanning(own: int, total: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what is linked, found breadth first; rows already reached aren't compared again."""
    left, a, b = np.arange(total), [], []
    while len(left) and left[0] < own:
        queue, left = [left[:1]], left[1:]
        while queue:
            front = queue.pop()
            for k in range(0, len(front), BLOCK):
                part = front[k:k + BLOCK]
                found = near(part, left)
                hit = found.any(axis=0)
                if hit.any():
                    a.append(part[found[:, hit].argmax(axis=0)])
                    b.append(left[hit])
                    queue.append(left[hit])
                    left = left[~hit]
    none = np.array([], dtype=np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def links(own: int, total: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray], weight: np.ndarray | None = None):
    """Edges that connect linked rows, and for each own row the summed ``weight`` of the rows near it.

    Rows 0 to ``own`` belong to the cell, the others visit it. ``near`` compares two sets of row
    numbers. If pairs get many, a spanning set of edges replaces them, so output stays in proportion
    to the rows. Without ``weight`` no sums are made.
    """
    a, b, sums, pairs = [], [], [], 0
    for start in range(0, own, BLOCK):
        rows = np.arange(start, min(start + BLOCK, own))
        found = near(rows, np.arange(total))
        found[np.arange(len(rows)), rows] = False
        if weight is not None:
            sums.append(found @ weight)
        if pairs <= 4 * total:
            x, y = np.nonzero(found)
            pairs += len(x)
            a.append(rows[x])
            b.append(y)
        elif weight is None:
            break
    edges = _spanning(own, total, near) if pairs > 4 * total else tuple(np.concatenate([np.array([], dtype=np.int64), *x]) for x in (a, b))
    return edges, np.concatenate([np.array([]), *sums])


def split_cells(rows: DataFrame, key: str, limit: int = CELL_ROWS) -> DataFrame:
    """Adds ``part_a``, ``part_b`` and ``part``: cells over ``limit`` rows are dealt into parts, and each pair of parts meets.

    ``rows`` has the cell in ``cell``; ``key`` spreads a cell's rows over its parts. A group of equal
    (cell, part_a, part_b) then holds two parts at most, however large the cell.
    """
    large = write_table(rows.groupBy("cell").count().where(F.col("count") > limit)
                        .select("cell", F.ceil(F.col("count") / limit).cast("int").alias("parts")), "split_cells")
    dealt = rows.join(small_side(large, 32), "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(key, F.lit(7)), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (dealt.withColumn("_other", other).withColumn("part_a", F.least("part", "_other"))
            .withColumn("part_b", F.greatest("part", "_other")).drop("parts", "_other"))
