"""Moments: row count, means and centred cross-products in one distributed pass.

Every linear fit, its inference and its diagnostics start from these summaries,
which are sized by the number of columns, never by the number of rows. Narrow
designs use one SQL aggregate of ``covar_pop`` (numerically stable, merged by
Spark's partial aggregation). Wide designs are summed per Arrow batch with
NumPy after a shift by the column means, so raw sums of squares never cancel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regressa.functions.shipping import ship_by_value

# Above this many columns the SQL aggregate grows quadratically; use batch products.
NARROW_LIMIT = 12


@dataclass
class Moments:
    """Summary of the rows of one group over the columns ``names``."""

    names: list
    n: int
    mean: np.ndarray
    cross: np.ndarray  # sum over rows of (a - mean_a)(b - mean_b)
    left_out: int = 0

    def index(self, name: str) -> int:
        return self.names.index(name)

    def subset(self, names) -> "Moments":
        idx = [self.index(c) for c in names]
        return Moments(list(names), self.n, self.mean[idx].copy(), self.cross[np.ix_(idx, idx)].copy())

    def merge(self, other: "Moments") -> "Moments":
        """Pairwise merge (Chan, Golub and LeVeque)."""
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        cross = self.cross + other.cross + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.names, n, mean, cross)

    def minus(self, part: "Moments") -> "Moments":
        """The moments of the rows of ``self`` that are not in ``part``."""
        n = self.n - part.n
        if n <= 0:
            k = len(self.names)
            return Moments(self.names, 0, np.zeros(k), np.zeros((k, k)))
        mean = (self.mean * self.n - part.mean * part.n) / n
        delta = part.mean - mean
        cross = self.cross - part.cross - np.outer(delta, delta) * (n * part.n / self.n)
        return Moments(self.names, n, mean, cross)

    def raw_gram(self) -> np.ndarray:
        """Uncentred cross-products of [1, columns...]: the classical X'X."""
        k = len(self.names)
        g = np.empty((k + 1, k + 1))
        g[0, 0] = self.n
        g[0, 1:] = g[1:, 0] = self.n * self.mean
        g[1:, 1:] = self.cross + self.n * np.outer(self.mean, self.mean)
        return g


def _empty(names) -> Moments:
    k = len(names)
    return Moments(list(names), 0, np.zeros(k), np.zeros((k, k)))


def _narrow(df: DataFrame, names, group_col, valid=None):
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    if valid is None:
        cols = [F.col(c) for c in names]
        aggs = [F.count(F.lit(1)).alias("_n"), F.lit(0).alias("_bad")]
    else:
        cols = [F.when(valid, F.col(c)) for c in names]
        aggs = [F.count_if(valid).alias("_n"), F.count_if(~valid).alias("_bad")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    if group_col is None:
        rows = [df.agg(*aggs).first()]
    else:
        rows = df.groupBy(F.col(group_col).alias("_g")).agg(*aggs).collect()
    out = {}
    for r in rows:
        n = int(r["_n"])
        key = None if group_col is None else r["_g"]
        if n == 0:
            out[key] = _empty(names)
            out[key].left_out = int(r["_bad"])
            continue
        mean = np.array([r[f"_m{i}"] for i in range(k)], dtype=float)
        cross = np.zeros((k, k))
        for i, j in pairs:
            cross[i, j] = cross[j, i] = r[f"_c{i}_{j}"] * n
        out[key] = Moments(list(names), n, mean, cross)
        out[key].left_out = int(r["_bad"])
    return out


def _dense_partials(names, shift, k):
    """Per-partition sums of shifted values and products, emitted as (group, cell, value)."""
    iu = np.triu_indices(k)

    def run(batches):
        acc = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.column_stack(
                [batch.column(i + 1).to_numpy(zero_copy_only=False).astype(float) for i in range(k)]
            ) - shift
            for gv in np.unique(g):
                xs = x[g == gv]
                n, s, c = acc.get(gv, (0, np.zeros(k), np.zeros((k, k))))
                acc[gv] = (n + xs.shape[0], s + xs.sum(axis=0), c + xs.T @ xs)
        groups, cells, values = [], [], []
        for gv, (n, s, c) in acc.items():
            m = 1 + k + len(iu[0])
            groups.append(np.full(m, gv, dtype=np.int64))
            cells.append(np.arange(m, dtype=np.int32))
            values.append(np.concatenate([[float(n)], s, c[iu]]))
        if groups:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(groups)), pa.array(np.concatenate(cells)),
                 pa.array(np.concatenate(values))],
                names=["g", "cell", "value"],
            )

    return run


def _wide(df: DataFrame, names, group_col):
    k = len(names)
    means = df.agg(*[F.avg(F.col(c)).alias(f"_m{i}") for i, c in enumerate(names)]).first()
    shift = np.array([0.0 if means[i] is None else float(means[i]) for i in range(k)])
    gcol = F.lit(0).cast("long") if group_col is None else F.col(group_col).cast("long")
    src = df.select(gcol.alias("g"), *[F.col(c).cast("double") for c in names])
    partial = src.mapInArrow(_dense_partials(names, shift, k), "g long, cell int, value double")
    summed = partial.groupBy("g", "cell").agg(F.sum("value").alias("value")).toPandas()
    iu = np.triu_indices(k)
    out = {}
    for gv, part in summed.groupby("g"):
        vals = np.zeros(1 + k + len(iu[0]))
        vals[part["cell"].to_numpy()] = part["value"].to_numpy()
        n = int(round(vals[0]))
        if n == 0:
            out[gv] = _empty(names)
            continue
        s = vals[1:1 + k]
        c = np.zeros((k, k))
        c[iu] = vals[1 + k:]
        c = c + np.triu(c, 1).T
        mean_shifted = s / n
        cross = c - n * np.outer(mean_shifted, mean_shifted)
        key = None if group_col is None else gv
        out[key] = Moments(list(names), n, shift + mean_shifted, cross)
    if group_col is None and None not in out:
        out[None] = _empty(names)
    return out


def moments(df: DataFrame, names, group_col: str | None = None, valid=None):
    """Moments of ``names`` over ``df``; a dict keyed by group when ``group_col`` is given.

    With ``valid`` (a boolean column) only rows where it holds count, and the others
    are counted in ``left_out`` within the same pass. Without it, rows with a NULL in
    any of ``names`` must be removed by the caller.
    """
    names = list(names)
    if len(names) <= NARROW_LIMIT:
        result = _narrow(df, names, group_col, valid)
    else:
        if valid is not None:
            df = df.filter(valid)
        result = _wide(df, names, group_col)
    if group_col is None:
        return result.get(None, _empty(names))
    return result


ship_by_value(__name__)
