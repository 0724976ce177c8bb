"""Profiling aggregates over any DataFrame: missing values, summaries, outliers,
histograms, correlations and two-sample distribution shift.

Each operator is one or two aggregates over the whole table computed in a single
pass per aggregate (no per-column jobs); only per-column summaries reach the driver.
Numeric columns are expected with NaN already mapped to NULL.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regressa.functions.ranking import bucketed_running_sums, exact_quantiles
from regressa.functions.stats import corrected_skew, kolmogorov_p


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def missing_counts(df: DataFrame, numeric_cols) -> dict:
    """Per column: NULL count, plus NaN for numeric columns. One aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in numeric_cols:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(c))
    row = df.agg(*aggs).first().asDict()
    return row


def missing_report(df: DataFrame, dataset: str, numeric_cols, threshold: float = 5.0) -> pd.DataFrame:
    counts = missing_counts(df, numeric_cols)
    n = counts.pop("__rows")
    rows = [(c, v) for c, v in counts.items() if v > 0]
    out = []
    for c, v in rows:
        pct = round(100.0 * v / n, 4) if n else 0.0
        out.append((dataset, c, int(v), pct, pct >= threshold))
    out.sort(key=lambda r: (-r[3], r[1]))
    return pd.DataFrame([r + (i + 1,) for i, r in enumerate(out)],
                        columns=["dataset", "column", "n_missing", "pct_missing", "high", "rank"])


def numeric_profile(df: DataFrame, cols) -> pd.DataFrame:
    """n, mean, median, sample std, min, max, corrected skewness and distinct count per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(_present(c), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.skewness(v).alias(f"sk{i}"), F.var_pop(v).alias(f"m2{i}"),
                 F.count_distinct(v).alias(f"nd{i}")]
    r = df.agg(*aggs).first()
    medians = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.5])
    rows = []
    for i, c in enumerate(cols):
        n = r[f"n{i}"]
        if n == 0:
            rows.append((c, 0, None, None, None, None, None, None, 0))
            continue
        m2 = r[f"m2{i}"]
        if n < 3:
            skew = None
        elif not m2:
            skew = 0.0
        else:
            skew = math.sqrt(n * (n - 1)) / (n - 2) * r[f"sk{i}"]
        rows.append((c, int(n), r[f"mean{i}"], medians[c][0], r[f"std{i}"] if n >= 2 else None,
                     r[f"min{i}"], r[f"max{i}"], skew, int(r[f"nd{i}"])))
    return pd.DataFrame(rows, columns=["column", "n", "mean", "median", "std", "min", "max", "skew", "n_distinct"])


def quartiles(df: DataFrame, cols) -> dict:
    """Exact q1, median, q3 (linear interpolation at (n - 1)p) and n per column."""
    r = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_present(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    found = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.5, 0.75])
    return {"__rows": r["__rows"]} | {c: dict(zip(("q1", "median", "q3"), found[c]), n=r[f"n{i}"]) for i, c in enumerate(cols)}


def iqr_outliers(df: DataFrame, cols, k: float = 1.5) -> pd.DataFrame:
    """Counts strictly outside [q1 - k IQR, q3 + k IQR]; share over all stored rows."""
    qs = quartiles(df, cols)
    n_rows = qs["__rows"]
    aggs, fences = [], {}
    for i, c in enumerate(cols):
        q = qs[c]
        if q["q1"] is None:
            fences[c] = None
            aggs.append(F.lit(0).alias(f"o{i}"))
            continue
        iqr = q["q3"] - q["q1"]
        lo, hi = q["q1"] - k * iqr, q["q3"] + k * iqr
        fences[c] = (lo, hi)
        aggs.append(F.count_if(_present(c) & ((F.col(c) < lo) | (F.col(c) > hi))).alias(f"o{i}"))
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(cols):
        q = qs[c]
        lo, hi = fences[c] if fences[c] else (None, None)
        o = int(r[f"o{i}"])
        rows.append((c, q["q1"], q["q3"], lo, hi, o, o / n_rows if n_rows else None))
    return pd.DataFrame(rows, columns=["column", "q1", "q3", "lower", "upper", "n_outliers", "share"])


def zscore_outliers(df: DataFrame, cols, z: float = 3.0) -> pd.DataFrame:
    """Counts with abs((x - mean)/std_pop) > z; share over all stored rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = F.when(_present(c), F.col(c))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    n_rows = r["__rows"]
    aggs = []
    for i, c in enumerate(cols):
        m, s = r[f"m{i}"], r[f"s{i}"]
        if m is None or not s:
            aggs.append(F.lit(0).alias(f"o{i}"))
        else:
            aggs.append(F.count_if(_present(c) & (F.abs((F.col(c) - m) / s) > z)).alias(f"o{i}"))
    o = df.agg(*aggs).first()
    rows = [(c, r[f"m{i}"], r[f"s{i}"], int(o[f"o{i}"]), int(o[f"o{i}"]) / n_rows if n_rows else None)
            for i, c in enumerate(cols)]
    return pd.DataFrame(rows, columns=["column", "mean", "std", "n_outliers", "share"])


def histogram(df: DataFrame, bins: dict) -> pd.DataFrame:
    """Equal-width bins on [min, max] per column, last bin closed, empty bins kept.

    Bin membership is checked against the same edges that are reported, so a value
    on an edge falls in the bin that starts there.
    """
    cols = list(bins)
    r = df.agg(*[F.min(F.when(_present(c), F.col(c))).alias(f"lo{i}") for i, c in enumerate(cols)],
               *[F.max(F.when(_present(c), F.col(c))).alias(f"hi{i}") for i, c in enumerate(cols)],
               *[F.count(F.when(_present(c), F.col(c))).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    parts, meta = [], {}
    for i, c in enumerate(cols):
        lo, hi, n, b = r[f"lo{i}"], r[f"hi{i}"], r[f"n{i}"], bins[c]
        if n == 0:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges = [lo + (hi - lo) * j / b for j in range(b)] + [hi]
        meta[c] = (edges, n)
        x = F.col(c)
        idx = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * b).cast("int")
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(b - 1))
        edge_arr = F.array(*[F.lit(float(e)) for e in edges])
        left = F.element_at(edge_arr, idx + 1)
        right = F.element_at(edge_arr, idx + 2)
        idx = F.when(x < left, idx - 1).when((x >= right) & (idx < b - 1), idx + 1).otherwise(idx)
        parts.append(F.when(_present(c), F.struct(F.lit(c).alias("column"), (idx + 1).alias("bin"))))
    if not parts:
        return pd.DataFrame(columns=["column", "bin", "lower", "upper", "count", "density"])
    ex = df.select(F.explode(F.filter(F.array(*parts), lambda s: s.isNotNull())).alias("s"))
    counts = ex.groupBy("s.column", "s.bin").count().toPandas()
    got = {(a, int(b)): int(n) for a, b, n in counts.itertuples(index=False)}
    rows = []
    for c in cols:
        if c not in meta:
            continue
        edges, n = meta[c]
        for j in range(bins[c]):
            w = edges[j + 1] - edges[j]
            cnt = got.get((c, j + 1), 0)
            rows.append((c, j + 1, edges[j], edges[j + 1], cnt, cnt / (n * w) if w > 0 else None))
    return pd.DataFrame(rows, columns=["column", "bin", "lower", "upper", "count", "density"])


def boxplot_stats(df: DataFrame, cols, k: float = 1.5) -> pd.DataFrame:
    qs = quartiles(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        q = qs[c]
        if q["q1"] is None:
            aggs += [F.lit(None).alias(f"wl{i}"), F.lit(None).alias(f"wh{i}"), F.lit(0).alias(f"o{i}")]
            continue
        iqr = q["q3"] - q["q1"]
        lo, hi = q["q1"] - k * iqr, q["q3"] + k * iqr
        x = F.when(_present(c), F.col(c))
        aggs += [F.min(F.when(x >= lo, x)).alias(f"wl{i}"), F.max(F.when(x <= hi, x)).alias(f"wh{i}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"o{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(cols):
        q = qs[c]
        n = q["n"]
        rows.append((c, q["q1"], q["median"], q["q3"], r[f"wl{i}"], r[f"wh{i}"],
                     int(r[f"o{i}"]) / n if n else None))
    return pd.DataFrame(rows, columns=["column", "q1", "median", "q3", "whisker_low", "whisker_high",
                                       "outlier_share"])


def pairwise_correlation(df: DataFrame, pairs) -> dict:
    """Pearson r and n on pairwise-complete rows for each (a, b); NULL when undefined."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = _present(a) & _present(b)
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_pop(xa, xb).alias(f"c{i}"),
                 F.var_pop(xa).alias(f"va{i}"), F.var_pop(xb).alias(f"vb{i}")]
    r = df.agg(*aggs).first()
    out = {}
    for i, (a, b) in enumerate(pairs):
        n, c, va, vb = r[f"n{i}"], r[f"c{i}"], r[f"va{i}"], r[f"vb{i}"]
        if n < 2 or not va or not vb:
            out[(a, b)] = (int(n), None)
        else:
            rho = c / math.sqrt(va * vb)
            out[(a, b)] = (int(n), max(-1.0, min(1.0, rho)))
    return out


def ks_shift(sample1: DataFrame, sample2: DataFrame, cols, approx: bool = False,
             n_buckets: int | None = None, rel_error: float = 1e-4) -> pd.DataFrame:
    """Two-sample Kolmogorov-Smirnov D, asymptotic p and a shift flag per column.

    Both samples are bucketed per column at approximate quantiles of the pooled
    values (a binary search on the JVM). Exact mode counts per distinct value and
    takes running sums within each bucket plus the totals of all earlier buckets,
    so no task ever holds a whole column. Approximate mode evaluates the two
    distribution functions only at bucket edges, an error bounded by one bucket's
    mass, and needs no window at all.
    """
    from pyspark.ml.feature import Bucketizer

    spark = sample1.sparkSession
    if n_buckets is None:
        n_buckets = 5000 if approx else int(spark.conf.get("spark.sql.shuffle.partitions", "200")) * 4
    tag = F.lit(1).alias("_s")
    pooled = sample1.select(tag, *[F.when(_present(c), F.col(c)).alias(c) for c in cols]).unionByName(
        sample2.select(F.lit(2).alias("_s"), *[F.when(_present(c), F.col(c)).alias(c) for c in cols]))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = pooled.approxQuantile(list(cols), probs, rel_error)
    splits = [[float("-inf")] + (sorted(set(float(v) for v in cs)) or [0.0]) + [float("inf")] for cs in cuts]
    filled = pooled.select("_s", *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(cols)],
                           *[F.col(c).isNotNull().alias(f"_ok{i}") for i, c in enumerate(cols)])
    bz = Bucketizer(splitsArray=splits, inputCols=[f"_f{i}" for i in range(len(cols))],
                    outputCols=[f"_b{i}" for i in range(len(cols))], handleInvalid="keep")
    b = bz.transform(filled)
    arr = F.array(*[F.when(F.col(f"_ok{i}"), F.struct(F.lit(c).alias("feature"),
                                                          F.col(f"_b{i}").cast("int").alias("bucket"),
                                                          F.col(f"_f{i}").alias("value")))
                    for i, c in enumerate(cols)])
    long = b.select("_s", F.explode(F.filter(arr, lambda s: s.isNotNull())).alias("t")).select(
        "t.feature", "t.bucket", "t.value",
        F.when(F.col("_s") == 1, 1).otherwise(0).alias("c1"), F.when(F.col("_s") == 2, 1).otherwise(0).alias("c2"))
    keys = ["feature", "bucket"] if approx else ["feature", "bucket", "value"]
    agg = long.groupBy(*keys).agg(F.sum("c1").alias("c1"), F.sum("c2").alias("c2"))
    if approx:
        pdf = agg.toPandas().sort_values(["feature", "bucket"])
        rows = []
        for c in cols:
            part = pdf[pdf.feature == c]
            n1, n2 = int(part.c1.sum()), int(part.c2.sum())
            if n1 == 0 or n2 == 0:
                rows.append((c, n1, n2, None))
                continue
            d = float((part.c1.cumsum() / n1 - part.c2.cumsum() / n2).abs().max())
            rows.append((c, n1, n2, d))
        res = spark.createDataFrame(rows, "feature string, n1 bigint, n2 bigint, d double")
    else:
        run, totals = bucketed_running_sums(agg, "feature", "bucket", "value", ["c1", "c2"])
        run = run.join(F.broadcast(totals), "feature")
        diff = F.abs(F.col("run_c1") / F.col("tot_c1") - F.col("run_c2") / F.col("tot_c2"))
        res = run.groupBy("feature").agg(F.max(diff).alias("d"), F.first("tot_c1").cast("long").alias("n1"),
                                         F.first("tot_c2").cast("long").alias("n2"))
    pdf = res.select("feature", "n1", "n2", "d").toPandas()
    pdf["p_value"] = [kolmogorov_p(d, n1 * n2 / (n1 + n2)) if d is not None and n1 and n2 else None
                      for d, n1, n2 in zip(pdf["d"], pdf["n1"], pdf["n2"])]
    pdf["shift"] = [p is not None and p < 0.05 for p in pdf["p_value"]]
    have = set(pdf["feature"])
    for c in cols:
        if c not in have:
            pdf.loc[len(pdf)] = [c, 0, 0, None, None, None]
    return pdf
