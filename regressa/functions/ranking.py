"""Seeded row hashes and global ranks without a single-partition window.

A global rank is computed by cutting the order into buckets, numbering rows within
each bucket, and adding the number of rows in all earlier buckets. Bucket counts are
a small aggregate. Exact quantiles are found the same way from counts per value.
Splits and folds only need the rows at which such an order is cut, so no other row moves.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regressa.session import stored

DEFAULT_SEED = 42


def row_hash(seed: int, id_col) -> Column:
    """A 60-bit non-negative hash of ``seed:id``, portable across engines.

    The first 15 hex digits of the MD5 digest, read as an integer.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _bucket_bits(spark: SparkSession) -> int:
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(min(16, max(4, math.ceil(math.log2(max(parts, 1) * 4)))))


def rank_in_buckets(df: DataFrame, bucket, order_cols, out: str = "rank"):
    """0-based global rank by ``order_cols`` given a ``bucket`` that is monotone in that order.

    Returns the ranked frame and the total row count.
    """
    b = df.withColumn("_bucket", bucket)
    offsets, n = _offsets(b)
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    return _with_rank(b.withColumn("_within", F.row_number().over(w) - 1), offsets, out), n


def _offsets(b: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """The number of rows before each bucket, in order, and in all."""
    offsets, run = [], 0
    for k, c in sorted((int(r["_bucket"]), int(r["count"])) for r in b.groupBy("_bucket").count().collect()):
        offsets.append((k, run))
        run += c
    return offsets, run


def _with_rank(numbered: DataFrame, offsets: list[tuple[int, int]], out: str) -> DataFrame:
    # at most 65,536 buckets, so the offsets are a small table
    earlier = numbered.sparkSession.createDataFrame(offsets, "_bucket int, _earlier long")
    ranked = numbered.join(F.broadcast(earlier), "_bucket").withColumn(out, F.col("_within") + F.col("_earlier"))
    return ranked.drop("_bucket", "_within", "_earlier")


def hash_parts(df: DataFrame, id_col: str, cuts: Callable[[int], list[int]], seed: int = DEFAULT_SEED, out: str = "part") -> tuple[DataFrame, int]:
    """Cut the seeded random order of :func:`hash_rank` into parts, numbered from 0.

    ``cuts`` gives the rank at which each later part begins, from the row count. Only the rows there are looked
    up; all others are compared with them where they are. Returns the frame and the row count.
    """
    bits = _bucket_bits(df.sparkSession)
    hashed = df.withColumn("_h", row_hash(seed, id_col))
    keys = hashed.select("_h", F.col(id_col).alias("_id"), F.shiftright(F.col("_h"), 60 - bits).cast("int").alias("_bucket"))
    offsets, n = _offsets(keys)
    places = cuts(n)
    inside = {p for p in places if 0 < p < n}
    at = [max(i for i, (_, start) in enumerate(offsets) if start <= q) for q in sorted({q for p in inside for q in (p - 1, p)})]
    near = sorted({offsets[i] for i in at})
    if near:
        numbered = keys.filter(F.col("_bucket").isin([k for k, _ in near])).withColumn(
            "_within", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", "_id")) - 1)
        wanted = _with_rank(numbered, near, "rank").filter(F.col("rank").isin(sorted(inside | {p - 1 for p in inside})))
        key = {r["rank"]: (r["_h"], r["_id"]) for r in wanted.collect()}
    if any(key[p - 1] == key[p] for p in inside):
        # an id that repeats lies on both sides of a cut, so its rows need numbers of their own
        ranked, _ = hash_rank(df, id_col, seed, "_r")
        later = [F.col("_r") >= p for p in places]
        return ranked.withColumn(out, sum([x.cast("int") for x in later], F.lit(0))).drop("_r"), n
    h, i = F.col("_h"), F.col(id_col)
    later = [(h > key[p][0]) | ((h == key[p][0]) & (i >= F.lit(key[p][1]))) if p in inside else F.lit(p <= 0) for p in places]
    return hashed.withColumn(out, sum([x.cast("int") for x in later], F.lit(0))).drop("_h"), n


def hash_rank(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED, out: str = "rank"):
    """Rank rows by (row hash, id): a seeded random order that depends on nothing else.

    Returns the ranked frame and the row count.
    """
    spark = df.sparkSession
    bits = _bucket_bits(spark)
    h = df.withColumn("_h", row_hash(seed, id_col))
    bucket = F.shiftright(F.col("_h"), 60 - bits).cast("int")
    ranked, n = rank_in_buckets(h, bucket, [F.col("_h"), F.col(id_col)], out)
    return ranked.drop("_h"), n


def _in_ranges(df: DataFrame, *order_cols) -> DataFrame:
    """``df`` in range partitions by ``order_cols``, numbered in that order in ``_bucket``, and their rows in ``_within``.

    The table is written once, so that recomputed tasks find the same ranges.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    # the lower 33 bits of the id count the rows of a partition
    return stored(ordered.withColumn("_bucket", F.spark_partition_id()).withColumn("_within", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))


def value_rank(df: DataFrame, value_col: str, tie_col: str, out: str = "rank"):
    """Rank rows by (value, tie) ascending. Returns the ranked frame and the row count.

    Ranges are cut on both columns, so rows that repeat one value spread over several tasks.
    """
    ranges = _in_ranges(df, value_col, tie_col)
    offsets, n = _offsets(ranges)
    return _with_rank(ranges, offsets, out), n


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs) -> dict[str, list]:
    """Exact quantiles of several columns, interpolated linearly at (n - 1)p; None for a column without values.

    NULL and NaN don't count. Rows are counted per distinct value first, and the sought positions are
    looked up in ranges of values, so no task holds a whole column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), x.cast("double").alias("v")) for i, x in enumerate(columns.values())])
    levels = (df.select(F.explode(pairs).alias("p")).select("p.c", "p.v").filter(F.col("v").isNotNull() & ~F.isnan("v"))
              .groupBy("c", "v").count())
    ranges = _in_ranges(levels, "c", "v")
    totals = sorted((r["c"], r["_bucket"], r["n"]) for r in ranges.groupBy("c", "_bucket").agg(F.sum("count").alias("n")).collect())
    sizes = [sum(n for c, _, n in totals if c == i) for i in range(len(columns))]
    places = {(i, k) for i, n in enumerate(sizes) if n for p in probs for k in (math.floor((n - 1) * p), math.ceil((n - 1) * p))}
    wanted, run, last = [], 0, None
    for c, b, n in totals:
        run = run if c == last else 0
        wanted += [(c, b, k, k - run) for i, k in places if i == c and run <= k < run + n]
        run, last = run + n, c
    upto = F.sum("count").over(Window.partitionBy("c", "_bucket").orderBy("v"))
    small = df.sparkSession.createDataFrame(wanted, "c int, _bucket int, place long, within long")
    found = (ranges.join(F.broadcast(small.select("c", "_bucket").distinct()), ["c", "_bucket"], "left_semi").withColumn("upto", upto)
             .join(F.broadcast(small), ["c", "_bucket"]).filter("within < upto and within >= upto - count"))
    value = {(r["c"], r["place"]): r["v"] for r in found.select("c", "place", "v").collect()}

    def at(i, p):
        low = math.floor((sizes[i] - 1) * p)
        a, b = value[i, low], value[i, math.ceil((sizes[i] - 1) * p)]
        return a if a == b else a + (b - a) * ((sizes[i] - 1) * p - low)

    return {name: [at(i, p) if sizes[i] else None for p in probs] for i, name in enumerate(columns)}


def fold_from_rank(rank: Column, n: int, k: int, extras_first: bool = True) -> Column:
    """k folds of sizes differing by at most one, from a 0-based rank.

    With ``extras_first`` folds 0..(n mod k)-1 hold one extra row; otherwise the
    last fold takes all remaining rows.
    """
    if not 2 <= k <= max(n, 0):
        raise ValueError(f"need 2 <= k <= n, got k={k}, n={n}")
    q, rem = divmod(n, k)
    if extras_first:
        big = (q + 1) * rem
        return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(
            F.floor((rank - big) / q) + rem).cast("int")
    return F.least(F.floor(rank / q), F.lit(k - 1)).cast("int")


def fold_starts(n: int, k: int, extras_first: bool = True) -> list[int]:
    """The rank at which each fold of :func:`fold_from_rank` begins."""
    if not 2 <= k <= max(n, 0):
        raise ValueError(f"need 2 <= k <= n, got k={k}, n={n}")
    q, rem = divmod(n, k)
    return [q * f + (min(f, rem) if extras_first else 0) for f in range(k)]


def kfold(df: DataFrame, id_col: str, k: int, seed: int = DEFAULT_SEED, out: str = "fold",
          extras_first: bool = True) -> DataFrame:
    """Seeded k-fold labels; membership depends only on seed and id."""
    return hash_parts(df, id_col, lambda n: fold_starts(n, k, extras_first)[1:], seed, out)[0]


def bucketed_running_sums(df: DataFrame, key_col: str, bucket_col: str, order_col: str, sum_cols):
    """Inclusive running sums of ``sum_cols`` by ``order_col`` within each key.

    ``bucket_col`` must be monotone in ``order_col`` within a key. Sums run inside
    each (key, bucket) and add the totals of all earlier buckets of the key, which
    form a small table of keys times buckets. Returns the frame with ``run_<col>``
    columns and a per-key totals frame with ``tot_<col>``.
    """
    spark = df.sparkSession
    per_bucket = df.groupBy(key_col, bucket_col).agg(*[F.sum(c).alias(c) for c in sum_cols]).toPandas()
    per_bucket = per_bucket.sort_values([key_col, bucket_col])
    for c in sum_cols:
        per_bucket[f"off_{c}"] = per_bucket.groupby(key_col)[c].cumsum() - per_bucket[c]
    totals = per_bucket.groupby(key_col)[list(sum_cols)].sum().reset_index()
    totals.columns = [key_col] + [f"tot_{c}" for c in sum_cols]
    offsets = spark.createDataFrame(per_bucket[[key_col, bucket_col] + [f"off_{c}" for c in sum_cols]])
    w = (Window.partitionBy(key_col, bucket_col).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df.join(F.broadcast(offsets), [key_col, bucket_col])
    for c in sum_cols:
        out = out.withColumn(f"run_{c}", F.sum(c).over(w) + F.col(f"off_{c}"))
    return out, spark.createDataFrame(totals)
