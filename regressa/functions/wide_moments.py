"""Moments of designs with any number of columns.

In a one-hot design most pairs of columns never meet in a row, so only the sums of products that some
row fills are kept, never a full matrix. Fits need no more than products of the cross-product matrix
with vectors and small blocks of it. The sums stay a Spark table when they are many; then each product
is a pass over that table, not over the rows, and the driver holds vectors as long as the design only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regressa.functions.shipping import ship_by_value

#: Sums of products that the driver keeps itself.
LOCAL_CELLS = 5_000_000
#: Products that are formed at once on the driver.
AT_ONCE = 20_000_000
#: Unions of groups whose matrix is kept.
KEPT = 32


class Cells:
    """Sums of products of two columns within groups of rows.

    ``table`` is a stored table of ``g``, ``i``, ``j`` (``i <= j``) and ``value``. Column 0 is the constant 1, the
    last one the target, and those between are the features.
    """

    def __init__(self, table: DataFrame, width: int, local_cells: int | None = None):
        self.table, self.width = table, width
        self.local = None
        if table.count() <= (LOCAL_CELLS if local_cells is None else local_cells):
            pdf = table.toPandas()
            self.local = [pdf[c].to_numpy() for c in ("g", "i", "j", "value")]
        self._kept = {}

    def __getstate__(self) -> tuple:
        """Sums that the driver keeps can be sent to tasks; a stored table can't."""
        if self.local is None:
            raise TypeError("these sums are a Spark table, which tasks can't read")
        return self.width, self.local

    def __setstate__(self, state: tuple) -> None:
        self.table = None
        self.width, self.local = state
        self._kept = {}

    def groups(self) -> list[int]:
        """The groups that have rows."""
        if self.local is not None:
            g, i, j, _ = self.local
            return [int(x) for x in g[(i == 0) & (j == 0)]]
        return [r["g"] for r in self.table.where("i = 0 AND j = 0").select("g").collect()]

    def _chosen(self, groups: tuple) -> DataFrame:
        return self.table.where(F.col("g").isin(list(groups)))

    def _sums(self, groups: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        g, i, j, value = self.local
        at = np.isin(g, groups)
        keys, place = np.unique(i[at] * self.width + j[at], return_inverse=True)
        return keys // self.width, keys % self.width, np.bincount(place, value[at], len(keys))

    def _matrix(self, groups: tuple):
        """:meth:`_rows`, kept for some unions. Nothing kept refers to ``self``, so all memory is free once the sums are dropped."""
        if groups not in self._kept:
            if len(self._kept) >= KEPT:
                del self._kept[next(iter(self._kept))]
            self._kept[groups] = self._rows(groups)
        return self._kept[groups]

    def _rows(self, groups: tuple):
        """The symmetric matrix row by row: where each row starts, its number, and columns and values."""
        i, j, value = self._sums(groups)
        off = i != j
        row, column, value = np.append(i, j[off]), np.append(j, i[off]), np.append(value, value[off])
        order = np.argsort(row, kind="stable")
        row, start = np.unique(row[order], return_index=True)
        return start, row, column[order], value[order]

    def times(self, groups: tuple, v: np.ndarray) -> np.ndarray:
        """The uncentred cross-product matrix of the groups times each column of ``v``."""
        out = np.zeros_like(v)
        if self.local is not None:
            start, row, column, value = self._matrix(groups)
            if len(row):
                step = max(1, AT_ONCE // len(value))
                for k in range(0, v.shape[1], step):
                    out[row, k:k + step] = np.add.reduceat(value[:, None] * v[column, k:k + step], start, axis=0)
            return out
        shared = self.table.sparkSession.sparkContext.broadcast(v)

        def run(batches):
            v = shared.value
            total = np.zeros_like(v)
            for batch in batches:
                i, j, value = (c.to_numpy() for c in batch.columns)
                off = i != j
                np.add.at(total, i, value[:, None] * v[j])
                np.add.at(total, j[off], value[off, None] * v[i[off]])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "value"])

        parts = self._chosen(groups).select("i", "j", "value").mapInArrow(run, "place long, value double")
        summed = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        out.ravel()[summed["place"].to_numpy(np.int64)] = summed["value"].to_numpy()
        shared.unpersist()
        return out

    def edges(self, groups: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each column its sum, its product with the target and its square."""
        last = self.width - 1
        if self.local is not None:
            i, j, value = self._sums(groups)
        else:
            some = self._chosen(groups).where((F.col("i") == 0) | (F.col("j") == last) | (F.col("i") == F.col("j")))
            pdf = some.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
            i, j, value = (pdf[c].to_numpy() for c in ("i", "j", "value"))
        out = []
        for at, place in ((i == 0, j), (j == last, i), (i == j, i)):
            out.append(np.zeros(self.width))
            out[-1][place[at]] = value[at]
        return tuple(out)

    def block(self, groups: tuple, columns: np.ndarray) -> np.ndarray:
        """The dense uncentred matrix of a few columns."""
        if self.local is not None:
            i, j, value = self._sums(groups)
        else:
            few = self.table.sparkSession.createDataFrame([(int(c),) for c in columns], "c long")
            side = lambda name: F.broadcast(few.withColumnRenamed("c", name))
            pdf = self._chosen(groups).join(side("i"), "i").join(side("j"), "j").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
            i, j, value = (pdf[c].to_numpy() for c in ("i", "j", "value"))
        place = np.full(self.width, -1)
        place[columns] = np.arange(len(columns))
        i, j = place[i], place[j]
        at = (i >= 0) & (j >= 0)
        out = np.zeros((len(columns), len(columns)))
        out[i[at], j[at]] = out[j[at], i[at]] = value[at]
        return out


class WideMoments:
    """Summary of the rows of some groups: ``n``, the means (target last) and what fits ask of the cross-products.

    ``xy`` are centred products of features and target, ``syy`` and ``diagonal`` the centred squares.
    """

    def __init__(self, cells: Cells, groups, shift: float = 0.0, columns: np.ndarray | None = None):
        self.cells, self.groups, self.shift = cells, tuple(sorted(groups)), shift
        self.columns = np.arange(1, cells.width - 1) if columns is None else columns
        sums, self._target, squares = cells.edges(self.groups)
        self.n = int(round(sums[0]))
        means = sums / max(self.n, 1)
        self._mean = means[self.columns]
        self.mean = np.append(self._mean, means[-1] + shift)
        self.xy = self._target[self.columns] - self._mean * sums[-1]
        self.diagonal = np.maximum(squares[self.columns] - self.n * self._mean**2, 0.0)
        self.raw_diagonal = np.append(self.n, squares[self.columns])
        self.syy = max(squares[-1] - self.n * means[-1] ** 2, 0.0)
        self.raw_xy = np.append(sums[-1], self._target[self.columns]) + shift * np.append(self.n, sums[self.columns])

    @property
    def width(self) -> int:
        return len(self.columns)

    def subset(self, features) -> WideMoments:
        return WideMoments(self.cells, self.groups, self.shift, self.columns[np.asarray(features, dtype=int)])

    def merge(self, *others: WideMoments) -> WideMoments:
        return WideMoments(self.cells, {*self.groups}.union(*(m.groups for m in others)), self.shift, self.columns)

    def minus(self, part: WideMoments) -> WideMoments:
        """The moments of the rows of ``self`` that are not in ``part``."""
        return WideMoments(self.cells, {*self.groups} - {*part.groups}, self.shift, self.columns)

    def _raw(self, columns: np.ndarray, v: np.ndarray) -> np.ndarray:
        full = np.zeros((self.cells.width, v.shape[1]))
        full[columns] = v
        return self.cells.times(self.groups, full)[columns]

    def times(self, v: np.ndarray) -> np.ndarray:
        """The centred cross-products of the features times each column of ``v``."""
        return self._raw(self.columns, v) - self.n * self._mean[:, None] * (self._mean @ v)

    def raw_times(self, v: np.ndarray) -> np.ndarray:
        """The uncentred cross-products of the constant and the features times each column of ``v``."""
        return self._raw(np.append(0, self.columns), v)

    def raw_entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the uncentred cross-products of the constant (0) and the features, each pair once."""
        i, j, value = self.cells._sums(self.groups)
        place = np.full(self.cells.width, -1)
        place[np.append(0, self.columns)] = np.arange(1 + self.width)
        i, j = place[i], place[j]
        at = (i >= 0) & (j >= 0) & (value != 0)
        return i[at], j[at], value[at]

    def rss(self, coef: np.ndarray) -> float:
        """Residual sum of squares of a fit whose intercept is the best for its slopes."""
        b = coef[1:]
        return max(self.syy - 2 * float(b @ self.xy) + float(b @ self.times(b[:, None])[:, 0]), 0.0)

    def block(self, features) -> np.ndarray:
        """The dense centred cross-products of a few features."""
        mean = self._mean[features]
        return self.cells.block(self.groups, self.columns[features]) - self.n * np.outer(mean, mean)


ship_by_value(__name__)
