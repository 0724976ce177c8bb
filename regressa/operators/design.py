"""Wide survey designs: dense numeric block plus one-hot dummies kept as level positions.

A form's design row has a handful of dense values and, per categorical column, at most one dummy equal
to 1. Cross-products are therefore summed sparsely on executors (only the pairs a row touches), and the
sums stay sparse. Features are known by their place: dense ones first, then the dummies of each column.
Their names are a table, as their number follows the data. Scoring many models at once runs per Arrow
batch, with NumPy gathers for the dummy coefficients, and returns only per-model partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.functions.shipping import ship_by_value

from regressa.functions.wide_moments import Cells, WideMoments
from regressa.operators.preprocess import SurveyState, inverse_target
from regressa.session import shared_dir, stored

#: Coefficients that one pass of scoring carries to the tasks.
SCORED_AT_ONCE = 16_000_000
#: Coefficients of a column that a query holds as constants; more are sent to the tasks as one array.
CONSTANTS = 1000
#: Bytes of feature names that one task pairs with rows; Parquet's dictionaries end at twice as many.
NAME_BYTES = 512 << 10


def vector(values) -> Column:
    """A constant array of numbers, one literal however long it is."""
    return F.split(F.lit(",".join(map(repr, np.asarray(values, dtype=float).tolist()))), ",").cast("array<double>")


def looked_up(values, at: Column) -> Column:
    """The number at a place (from 1) of a constant array, and 0 for other places."""
    values = np.asarray(values, dtype=float)
    if len(values) <= CONSTANTS:
        return F.when(at > 0, F.get(vector(values), at - 1)).otherwise(F.lit(0.0))
    padded = np.append(0.0, values)

    @F.pandas_udf("double")
    def value(place: pd.Series) -> pd.Series:
        return pd.Series(padded[np.maximum(place.to_numpy(), 0)])

    return value(at)


@dataclass
class Design:
    """Column layout of a fitted survey design."""

    state: SurveyState
    degree: int = 1

    @property
    def dense_pairs(self):
        q = len(self.state.numeric)
        pairs = [(i,) for i in range(q)]
        if self.degree >= 2:
            pairs += [(i, j) for i in range(q) for j in range(i, q)]
        return pairs

    @property
    def dense_names(self):
        names = self.state.numeric
        out = []
        for p in self.dense_pairs:
            if len(p) == 1:
                out.append(names[p[0]])
            else:
                i, j = p
                out.append(f"{names[i]}^2" if i == j else f"{names[i]} {names[j]}")
        return out

    @property
    def width(self) -> int:
        return self.n_dense + self.state.n_dummies

    @property
    def features(self) -> range:
        return range(self.width)

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """``place`` and ``feature`` (name) of every feature; dummies also have their ``column`` and ``position``."""
        dense = spark.createDataFrame(list(enumerate(self.dense_names)), "place int, feature string").selectExpr(
            "*", "CAST(NULL AS INT) AS column", "CAST(NULL AS INT) AS position")
        if self.state.levels is None:
            return dense
        of_column = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.col("column"))
        return dense.unionByName(self.state.levels.where("position > 0").select(
            (of_column([self.n_dense + start - 1 for start in self.state.offsets]) + F.col("position")).alias("place"),
            F.concat(of_column(self.state.categorical), F.lit("_"), F.col("level")).alias("feature"), "column", "position"))

    def feature_names(self, spark: SparkSession, places) -> dict:
        """Names of a few features by place."""
        wanted = sorted({int(k) for k in places})
        return {r["place"]: r["feature"] for r in self.feature_table(spark).where(F.col("place").isin(wanted)).collect()}

    def values(self, frame: DataFrame, *keep: str, dense: bool = True) -> DataFrame:
        """``keep``, ``place``, ``feature`` and ``value`` of every feature for every row of a design frame.

        Without ``dense`` only the dummies are listed. Answers can be long texts, and each comes again with every row.
        So a task meets rows with a few features only, whose names a column file can hold once in its dictionary.
        """
        features = self.feature_table(frame.sparkSession).where(F.lit(dense) | F.col("column").isNotNull())
        sizes, lengths = np.array(self.sizes, dtype=float), np.array(self.state.level_bytes, dtype=float)
        before = np.cumsum(lengths) - lengths
        part = F.get(vector(before), F.col("column")) + F.col("position") * F.get(vector(lengths / np.maximum(sizes, 1)), F.col("column"))
        features = features.repartitionById(1 + int(lengths.sum()) // NAME_BYTES, F.coalesce(F.floor(part / NAME_BYTES), F.lit(0)).cast("int"))
        array = lambda columns, kind: F.array(*map(F.col, columns)).cast(f"array<{kind}>")
        rows = stored(frame.select(*keep, array([f"d{k}" for k in range(self.n_dense)], "double").alias("numbers"),
                                   array([f"c{i}" for i in range(self.n_codes)], "int").alias("answers")))
        value = F.when(F.col("column").isNull(), F.get("numbers", F.col("place"))).otherwise(
            (F.get("answers", F.col("column")) == F.col("position")).cast("double"))
        return rows.hint("shuffle_replicate_nl").crossJoin(features).select(*keep, "place", "feature", value.alias("value"))

    @property
    def n_dense(self):
        return len(self.dense_pairs)

    @property
    def n_codes(self):
        return len(self.state.categorical)

    @property
    def sizes(self):
        return self.state.sizes

    def frame(self, encoded: DataFrame, keep=()) -> DataFrame:
        """Select kept columns, dense values d0.., positions c0.., z and cost from an encoded frame."""
        dense = []
        for k, p in enumerate(self.dense_pairs):
            e = F.col(f"n{p[0]}")
            for i in p[1:]:
                e = e * F.col(f"n{i}")
            dense.append(e.alias(f"d{k}"))
        codes = [F.col(f"c{i}") for i in range(self.n_codes)]
        return encoded.select(*[F.col(k) for k in keep], *dense, *codes, "z", "cost")

    def linear_expr(self, coef) -> Column:
        """Log-scale prediction of one model."""
        coef = np.asarray(coef, dtype=float)
        expr = F.lit(float(coef[0]))
        for k in range(self.n_dense):
            if coef[1 + k] != 0:
                expr = expr + F.lit(float(coef[1 + k])) * F.col(f"d{k}")
        dummies = coef[1 + self.n_dense:]
        for i, (size, start) in enumerate(zip(self.sizes, self.state.offsets)):
            if size > 1 and np.any(dummies[start:start + size - 1]):
                expr = expr + looked_up(dummies[start:start + size - 1], F.col(f"c{i}"))
        return expr

    def spending_expr(self, coef) -> Column:
        return inverse_target(self.linear_expr(coef))


def _batch_arrays(batch, n_dense, n_codes, offset_cols=1):
    cols = [batch.column(i) for i in range(batch.num_columns)]
    dense = np.column_stack([cols[offset_cols + k].to_numpy(zero_copy_only=False).astype(float)
                             for k in range(n_dense)]) if n_dense else np.zeros((batch.num_rows, 0))
    codes = np.column_stack([cols[offset_cols + n_dense + i].to_numpy(zero_copy_only=False).astype(np.int64)
                             for i in range(n_codes)]) if n_codes else np.zeros((batch.num_rows, 0), np.int64)
    z = cols[offset_cols + n_dense + n_codes].to_numpy(zero_copy_only=False).astype(float)
    cost = cols[offset_cols + n_dense + n_codes + 1].to_numpy(zero_copy_only=False).astype(float)
    return cols[0].to_numpy(zero_copy_only=False).astype(np.int64), dense, codes, z, cost


def _counts(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers below ``size`` and how often each comes."""
    if size > 20 * len(values):
        return np.unique(values, return_counts=True)
    counts = np.bincount(values, minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found]


def design_moments(frame: DataFrame, design: Design, group_col: str | None = None,
                   target: str = "z", shift: float | None = None, local_cells: int | None = None) -> dict:
    """``WideMoments`` of the design's features and the target (log target 'z' or raw 'cost'), per group.

    ``frame`` comes from :meth:`Design.frame` with the group column kept. The target
    is shifted by ``shift`` (default: the training mean of z) before products are taken.
    """
    q, ncode = design.n_dense, design.n_codes
    offsets = np.cumsum([0] + [s - 1 for s in design.sizes])[:-1].astype(np.int64)
    n_dum = design.state.n_dummies
    P = 1 + q + n_dum + 1
    if shift is None:
        shift = float(design.state.target_mean) if target == "z" else 0.0
    shift = float(shift)
    # the constant, the dense features and the target have a value in every row
    filled = np.append(np.arange(1 + q), P - 1)
    first, second = np.triu_indices(len(filled))

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g, dense, codes, z, _ = _batch_arrays(batch, q, ncode)
            rows = np.column_stack([np.ones(len(g)), dense, z - shift])
            groups, group = np.unique(g, return_inverse=True)
            keys, sums = [], []

            def add(g, i, j, value):
                live = value != 0
                keys.append(((g * P + i) * P + j)[live])
                sums.append(value[live])

            for k, name in enumerate(groups):
                part = rows[group == k]
                add(name, filled[first], filled[second], (part.T @ part)[first, second])
            # answers are counted by their place among those of the batch
            answers = []
            for i in range(ncode):
                levels, place = np.unique(codes[:, i], return_inverse=True)
                answers.append((np.where(levels >= 1, q + offsets[i] + levels, -1), place))
            for i, (column, place) in enumerate(answers):
                place = group * len(column) + place
                name, at = np.repeat(groups, len(column)), np.tile(column, len(groups))
                live = at >= 0
                for k, j in enumerate(filled):
                    total = np.bincount(place, rows[:, k], len(at))[live]
                    add(name[live], np.minimum(at[live], j), np.maximum(at[live], j), total)
                    if k == 0:
                        add(name[live], at[live], at[live], total)
                for other, beside in answers[i + 1:]:
                    pair, total = _counts(place * len(other) + beside, len(at) * len(other))
                    a, b = np.divmod(pair, len(other))
                    both = live[a] & (other[b] >= 0)
                    add(name[a][both], at[a][both], other[b][both], total[both].astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(sums))], names=["key", "value"])

    gcol = F.lit(0).cast("long") if group_col is None else F.col(group_col).cast("long")
    cols = [f"d{k}" for k in range(q)] + [f"c{i}" for i in range(ncode)]
    src = frame.select(gcol.alias("_g"), *cols, F.col(target).alias("z"), "cost")
    parts = src.mapInArrow(run, "key long, value double")
    place = lambda divisor: F.expr(f"key div {divisor}")
    shared_dir(frame.sparkSession)
    table = parts.groupBy("key").agg(F.sum("value").alias("value")).select(
        place(P * P).alias("g"), (place(P) % P).alias("i"), (F.col("key") % P).alias("j"), "value").checkpoint()
    cells = Cells(table, P, local_cells)
    groups = cells.groups()
    return {None if group_col is None else int(g): WideMoments(cells, [g], shift) for g in groups}


def merge_all(parts):
    total = None
    for m in parts:
        total = m if total is None else total.merge(m)
    return total


def score_many(frame: DataFrame, design: Design, models: np.ndarray, assign: dict, group_col: str,
               label_shift: float = 0.0) -> pd.DataFrame:
    """Score rows with many models in one pass; per-model partial sums on both scales.

    ``models`` is (K, 1 + width) with intercepts first. ``assign`` maps a row's group
    value to the model indices that score it. Returns, per model index: n, sae, sse
    and (about ``label_shift``) sy, syy on the spending scale, and sse_log.
    """
    q, ncode = design.n_dense, design.n_codes
    models = np.asarray(models, dtype=float)
    K = models.shape[0]
    step = max(1, SCORED_AT_ONCE // models.shape[1])
    if K > step:
        parts = []
        for k in range(0, K, step):
            here = {g: [i - k for i in ids if k <= i < k + step] for g, ids in assign.items()}
            part = score_many(frame, design, models[k:k + step], here, group_col, label_shift)
            parts.append(part.assign(model=part["model"] + k))
        return pd.concat(parts, ignore_index=True)
    b0 = models[:, 0]
    bd = models[:, 1:1 + q].T
    cats = []
    off = 1 + q
    for size in design.sizes:
        block = np.zeros((max(size, 1), K))
        if size > 1:
            block[1:] = models[:, off:off + size - 1].T
        off += max(size - 1, 0)
        cats.append(block)
    groups = sorted(assign)
    garr = np.array(groups, dtype=np.int64)
    model_lists = [np.array(sorted(set(int(i) for i in assign[g])), dtype=np.int64) for g in groups]

    def run(batches):
        acc = np.zeros((6, K))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            g, dense, codes, z, cost = _batch_arrays(batch, q, ncode)
            pos_g = np.searchsorted(garr, g)
            hit = (pos_g < len(garr)) & (garr[np.clip(pos_g, 0, max(len(garr) - 1, 0))] == g)
            rows_g = np.where(hit, pos_g, len(groups))
            labelled = np.isfinite(cost)
            for gi in np.unique(rows_g):
                if gi == len(groups):
                    continue
                sel = (rows_g == gi) & labelled
                if not sel.any():
                    continue
                cols_k = model_lists[gi]
                pred = b0[cols_k][None, :] + dense[sel] @ bd[:, cols_k]
                for i, block in enumerate(cats):
                    # the first level has no dummy, so its row of zeros also serves answers without a level
                    pos = np.where((codes[sel, i] >= 0) & (codes[sel, i] < len(block)), codes[sel, i], 0)
                    pred += block[:, cols_k][pos] if len(block) <= len(pos) else block[pos][:, cols_k]
                with np.errstate(over="ignore", invalid="ignore"):
                    spend = np.expm1(np.clip(np.nan_to_num(pred, nan=0.0), 0.0, 25.0))
                spend[~np.isfinite(spend)] = 0.0
                y = cost[sel][:, None]
                e = y - spend
                el = z[sel][:, None] - pred
                yc = y - label_shift
                acc[0, cols_k] += sel.sum()
                acc[1, cols_k] += np.abs(e).sum(axis=0)
                acc[2, cols_k] += (e * e).sum(axis=0)
                acc[3, cols_k] += yc.sum()
                acc[4, cols_k] += (yc * yc).sum()
                acc[5, cols_k] += (el * el).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(K, dtype=np.int64))] + [pa.array(acc[i]) for i in range(6)],
            names=["model", "n", "sae", "sse", "sy", "syy", "sse_log"])

    cols = [f"d{k}" for k in range(q)] + [f"c{i}" for i in range(ncode)]
    src = frame.select(F.col(group_col).cast("long").alias("_g"), *cols, "z", F.coalesce("cost", F.lit(float("nan"))).alias("cost"))
    parts = src.mapInArrow(run, "model long, n double, sae double, sse double, sy double, syy double, sse_log double")
    agg = parts.groupBy("model").agg(*[F.sum(c).alias(c) for c in ["n", "sae", "sse", "sy", "syy", "sse_log"]])
    pdf = agg.toPandas().sort_values("model").reset_index(drop=True)
    return pdf


def spending_metrics(row) -> dict:
    """MAE, RMSE and R-squared from one row of :func:`score_many` sums."""
    n = float(row["n"])
    if n == 0:
        return dict(n=0, mae=None, rmse=None, r2=None)
    tss = float(row["syy"]) - float(row["sy"]) ** 2 / n
    sse = float(row["sse"])
    return dict(n=int(n), mae=float(row["sae"]) / n, rmse=float(np.sqrt(sse / n)),
                r2=0.0 if tss <= 0 else 1.0 - sse / tss)


ship_by_value(__name__)
