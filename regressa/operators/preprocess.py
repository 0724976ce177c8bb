"""Leakage-free preprocessing of the survey forms.

State (medians, levels, scaling) is learned from training forms only and then frozen; transforming
any table is one projection plus a lookup of level positions.

Categorical values are encoded by their 0-based position in the column's sorted training levels
(code-point order). One-hot columns are derived from the position: the dummy for level k is 1 exactly
when the position is k, level 0 is the dropped level and an unseen value has position -1, so all its
dummies are 0. The levels are a Spark table, however many there are; the driver only knows how many each
column has, and the texts of those that have a few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regressa.functions.ranking import value_rank
from regressa.session import shared_dir
from regressa.sources.survey import CATEGORICAL_FEATURES, ID_COL, NUMERIC_FEATURES, TARGET_COL

UNKNOWN = "Unknown"
# A column with up to this many levels and bytes of text is looked up in a constant array.
INLINE_LEVELS, INLINE_BYTES = 64, 16 << 10
# Longer answers are looked up by a digest of this length.
KEY_BYTES = 64
# The levels of other columns are broadcast as a whole only below this many bytes of keys.
BROADCAST_BYTES = 32 << 20
# Beyond it, levels that at least this share of the training forms give are broadcast, all others are joined.
FREQUENT_SHARE = 0.001
# Levels in one part of the stored table.
LEVELS_PER_PART = 200_000


def present(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def category_value(c: str) -> Column:
    """The stored string, or 'Unknown' when missing; never trimmed or case-folded."""
    return F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))


def level_key(text: Column) -> Column:
    """What levels are joined by: short texts themselves, the SHA-256 digest (64 characters) of others."""
    return F.when(F.octet_length(text) < KEY_BYTES, text).otherwise(F.sha2(text, 256))


def log_target(c: str = TARGET_COL) -> Column:
    return F.log1p(F.greatest(F.col(c), F.lit(0.0)))


def inverse_target(z) -> Column:
    """expm1 of the log prediction clipped to [0, 25]; NaN and infinities give 0."""
    z = F.col(z) if isinstance(z, str) else z
    clipped = F.least(F.greatest(F.nanvl(z, F.lit(0.0)), F.lit(0.0)), F.lit(25.0))
    out = F.expm1(clipped)
    return F.when(z.isNull() | F.isnan(out) | (F.abs(out) == float("inf")), F.lit(0.0)).otherwise(out)


@dataclass
class SurveyState:
    """Frozen preprocessing state learned on training forms."""

    numeric: list
    categorical: list
    medians: dict
    levels: DataFrame | None  # column (its place in ``categorical``), level, position, n_forms
    sizes: list  # levels of each categorical column
    level_bytes: list  # and how many bytes of text they have
    inline: dict  # levels in order, for columns with a few
    log_numeric: bool = True
    scale: bool = True
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    raw_means: dict = field(default_factory=dict)
    raw_stds: dict = field(default_factory=dict)
    n_train: int = 0
    target_mean: float = 0.0

    @property
    def offsets(self) -> list:
        """Start of each categorical column's dummies within the dummy block."""
        out, run = [], 0
        for size in self.sizes:
            out.append(run)
            run += max(size - 1, 0)
        return out

    @property
    def n_dummies(self) -> int:
        return sum(max(size - 1, 0) for size in self.sizes)

    def numeric_expr(self, c: str) -> Column:
        """Impute with the training median, optionally log1p(max(x, 0)), then standardize."""
        x = F.col(c).cast("double")
        v = F.when(present(x), x).otherwise(F.lit(float(self.medians[c])))
        if self.log_numeric:
            v = F.log1p(F.greatest(v, F.lit(0.0)))
        if self.scale:
            v = (v - F.lit(float(self.means[c]))) / F.lit(float(self.stds[c]))
        return v

    def imputed_expr(self, c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(present(x), x).otherwise(F.lit(float(self.medians[c])))


def _median_fill(v):
    return 0.0 if v is None or not math.isfinite(v) else float(v)


def fit_levels(train: DataFrame, categorical: list) -> tuple[DataFrame, list, list, dict]:
    """The levels of each column with their positions and forms, how many and how long they are, and the texts of a few."""
    shared_dir(train.sparkSession)
    each = F.array(*[F.struct(F.lit(i).alias("column"), category_value(c).alias("level")) for i, c in enumerate(categorical)])
    counted = (train.select(F.explode(each).alias("t")).groupBy("t.column", "t.level").agg(F.count("*").alias("n_forms")).checkpoint())
    totals = {r["column"]: r for r in counted.groupBy("column").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("level") + 16).alias("bytes")).collect()}
    sizes = [int(totals[i]["n"]) if i in totals else 0 for i in range(len(categorical))]
    bytes_ = [int(totals[i]["bytes"]) if i in totals else 0 for i in range(len(categorical))]
    if sum(sizes) <= LEVELS_PER_PART:
        by_level = Window.partitionBy("column").orderBy("level")
        levels = counted.coalesce(1).select("column", "level", (F.row_number().over(by_level) - 1).alias("position"), "n_forms")
    else:
        starts = F.array(*[F.lit(sum(sizes[:i])) for i in range(len(categorical))])
        ranked, n = value_rank(counted, "column", "level", "place")
        levels = ranked.select("column", "level", (F.col("place") - F.get(starts, F.col("column"))).cast("int").alias("position"), "n_forms")
        levels = levels.coalesce(1 + n // LEVELS_PER_PART).checkpoint()
    few = [i for i, size in enumerate(sizes) if size <= INLINE_LEVELS and bytes_[i] <= INLINE_BYTES]
    inline = {i: [] for i in few}
    for r in sorted(counted.where(F.col("column").isin(few)).select("column", "level").collect()):
        inline[r["column"]].append(r["level"])
    return levels, sizes, bytes_, inline


def fit_state(train: DataFrame, numeric=None, categorical=None, log_numeric=True, scale=True,
              target: str | None = TARGET_COL) -> SurveyState:
    """Learn medians, vocabularies and scaling from training forms only."""
    numeric = list(NUMERIC_FEATURES if numeric is None else numeric)
    categorical = list(CATEGORICAL_FEATURES if categorical is None else categorical)
    missing = [c for c in numeric + categorical if c not in train.columns]
    if missing:
        raise ValueError(f"training table lacks feature columns: {missing}")
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.median(F.when(present(c), F.col(c).cast("double"))).alias(f"med_{i}") for i, c in enumerate(numeric)]
    if target:
        aggs.append(F.avg(log_target(target)).alias("__tmean"))
    r = train.agg(*aggs).first()
    medians = {c: _median_fill(r[f"med_{i}"]) for i, c in enumerate(numeric)}
    levels, sizes, level_bytes, inline = fit_levels(train, categorical) if categorical else (None, [], [], {})
    state = SurveyState(numeric, categorical, medians, levels, sizes, level_bytes, inline, log_numeric, scale, n_train=int(r["__n"]),
                        target_mean=float(r["__tmean"]) if target and r["__tmean"] is not None else 0.0)
    if numeric:
        plain = SurveyState(numeric, [], medians, None, [], [], {}, log_numeric, False)
        aggs = []
        for i, c in enumerate(numeric):
            v = plain.numeric_expr(c)
            raw = state.imputed_expr(c)
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"),
                     F.avg(raw).alias(f"rm{i}"), F.stddev_samp(raw).alias(f"rs{i}")]
        s = train.agg(*aggs).first()
        for i, c in enumerate(numeric):
            mean = s[f"m{i}"] or 0.0
            std = s[f"s{i}"]
            state.means[c] = float(mean)
            state.stds[c] = 1.0 if (std is None or std == 0 or not math.isfinite(std)) else float(std)
            state.raw_means[c] = s[f"rm{i}"]
            state.raw_stds[c] = s[f"rs{i}"]
    return state


def _with_position(df: DataFrame, state: SurveyState, i: int, out: str, broadcast_bytes: int) -> DataFrame:
    """``df`` with the position of the answer to one question in ``out``."""
    key, level, extra = f"{out}_key", f"{out}_level", [f"{out}_{x}" for x in ("rare", "spread", "zero")]
    levels = state.levels.where(F.col("column") == i).select(level_key(F.col("level")).alias(level), F.col("position").alias(out), "n_forms")
    keyed = df.withColumn(key, level_key(category_value(state.categorical[i])))
    if min(state.level_bytes[i], (KEY_BYTES + 16) * state.sizes[i]) <= broadcast_bytes:
        found = keyed.join(F.broadcast(levels.drop("n_forms")), F.col(key) == F.col(level), "left")
        return found.withColumn(out, F.coalesce(out, F.lit(-1))).drop(key, level)
    # a form has one answer, so at most 1 / FREQUENT_SHARE levels are frequent; their forms needn't travel by level
    frequent = F.col("n_forms") >= FREQUENT_SHARE * state.n_train
    found = keyed.join(F.broadcast(levels.where(frequent).drop("n_forms")), F.col(key) == F.col(level), "left").drop(level)
    rare, spread, zero = extra
    others = levels.where(~frequent).select(F.col(level), F.col(out).alias(rare), F.lit(0).cast("long").alias(zero))
    # forms with a position already get a number of their own, so that they spread over the tasks of the join
    number = F.when(F.col(out).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(*state.numeric, *state.categorical).bitwiseOR(F.lit(1)))
    joined = found.withColumn(spread, number).join(others, (F.col(key) == F.col(level)) & (F.col(spread) == F.col(zero)), "left")
    return joined.withColumn(out, F.coalesce(out, rare, F.lit(-1))).drop(key, level, *extra)


def encode(df: DataFrame, state: SurveyState, keep=(ID_COL,), numeric_prefix="n", code_prefix="c",
           with_target: bool = True, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Project forms to the model inputs: transformed numerics n0.., level positions c0.., target z.

    A feature column missing from ``df`` raises.
    """
    missing = [c for c in state.numeric + state.categorical if c not in df.columns]
    if missing:
        raise ValueError(f"table lacks feature columns: {missing}")
    out = df
    positions = []
    for i, c in enumerate(state.categorical):
        if i in state.inline and broadcast_bytes:
            levels = F.array(*[F.lit(level) for level in state.inline[i]]).cast("array<string>")
            positions.append((F.array_position(levels, category_value(c)) - 1).cast("int"))
        else:
            out = _with_position(out, state, i, f"_position_{i}", broadcast_bytes)
            positions.append(F.col(f"_position_{i}"))
    cols = [F.col(k) for k in keep if k in df.columns]
    cols += [state.numeric_expr(c).alias(f"{numeric_prefix}{i}") for i, c in enumerate(state.numeric)]
    cols += [position.alias(f"{code_prefix}{i}") for i, position in enumerate(positions)]
    if with_target and TARGET_COL in df.columns:
        cols += [log_target().alias("z"), F.col(TARGET_COL).alias("cost")]
    else:
        cols += [F.lit(None).cast("double").alias("z"), F.lit(None).cast("double").alias("cost")]
    return out.select(*cols)
