"""Seeded splits, folds and global ranks: exact sizes, independent of partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regressa.functions.ranking import exact_quantiles, fold_from_rank, hash_parts, hash_rank, kfold, row_hash, value_rank
from regressa.plans.survey_prep import sample_forms, split_forms


def _ids(spark, n, parts):
    return spark.range(n).select(F.concat(F.lit("id_"), F.col("id").cast("string")).alias("ID")).repartition(parts)


def test_split_exact_and_partition_independent(spark):
    a, n = split_forms(_ids(spark, 1003, 1))
    b, _ = split_forms(_ids(spark, 1003, 8).orderBy(F.rand(3)))
    pa_ = a.toPandas().set_index("ID").sort_index()
    pb = b.toPandas().set_index("ID").sort_index()
    assert n == 1003 and (pa_.split == "dev").sum() == 802
    assert pa_.equals(pb)
    c, _ = split_forms(_ids(spark, 1003, 4), seed=7)
    assert not c.toPandas().set_index("ID").sort_index().equals(pa_)


def test_kfold_sizes_first_folds_take_extra(spark):
    df = kfold(_ids(spark, 23, 3), "ID", 5).toPandas()
    sizes = df.fold.value_counts().sort_index().tolist()
    assert sizes == [5, 5, 5, 4, 4]
    again = kfold(_ids(spark, 23, 7), "ID", 5).toPandas()
    assert df.set_index("ID").sort_index().equals(again.set_index("ID").sort_index())
    with pytest.raises(ValueError):
        kfold(_ids(spark, 3, 1), "ID", 5)


def test_hash_rank_is_a_permutation(spark):
    ranked, n = hash_rank(_ids(spark, 500, 5), "ID")
    r = ranked.toPandas()
    assert sorted(r["rank"]) == list(range(500)) and n == 500
    h = spark.createDataFrame(r[["ID"]]).select("ID", row_hash(42, "ID").alias("h")).toPandas()
    order = h.sort_values(["h", "ID"]).ID.tolist()
    assert r.sort_values("rank").ID.tolist() == order


@pytest.mark.parametrize("extras_first", [True, False])
def test_folds_follow_the_ranks_without_moving_rows(spark, extras_first):
    """Folds and splits compare each row with the few rows at the cuts; the rows themselves stay where they are."""
    ids = _ids(spark, 503, 4).localCheckpoint()
    folded = kfold(ids, "ID", 5, extras_first=extras_first)
    ranked, n = hash_rank(ids, "ID")
    exp = ranked.select("ID", fold_from_rank(F.col("rank"), n, 5, extras_first).alias("fold")).toPandas()
    assert folded.toPandas().set_index("ID").fold.to_dict() == exp.set_index("ID").fold.to_dict()
    assert "Exchange" not in _plan(folded) and "Exchange" not in _plan(split_forms(ids)[0])


def test_parts_are_exact_where_an_id_repeats(spark):
    repeated = spark.range(100).select((F.col("id") % 3).alias("ID")).repartition(3)
    parts, n = hash_parts(repeated, "ID", lambda n: [n // 2, n])
    assert n == 100 and sorted(parts.toPandas().part) == [0] * 50 + [1] * 50


def test_value_rank_matches_sort_with_ties(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"k": np.arange(2000), "v": np.round(rng.standard_normal(2000), 1)})
    ranked, n = value_rank(spark.createDataFrame(pdf).repartition(6), "v", "k")
    got = ranked.toPandas().sort_values("rank")
    exp = pdf.sort_values(["v", "k"])
    assert got.k.tolist() == exp.k.tolist() and n == 2000


def test_sample_is_seeded_top_k(spark):
    a = set(sample_forms(_ids(spark, 5000, 2), 100).toPandas().ID)
    b = set(sample_forms(_ids(spark, 5000, 9), 100).toPandas().ID)
    assert a == b and len(a) == 100
    assert len(sample_forms(_ids(spark, 50, 2), 100).toPandas()) == 50


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_ranks_use_no_single_partition_window(spark):
    ranked, _ = hash_rank(_ids(spark, 1000, 4), "ID")
    plan = _plan(ranked)
    assert "Window" in plan and "SinglePartition" not in plan
    pdf = pd.DataFrame({"k": np.arange(1000), "v": np.random.default_rng(1).standard_normal(1000)})
    ranked, _ = value_rank(spark.createDataFrame(pdf), "v", "k")
    assert "SinglePartition" not in _plan(ranked)


def test_a_value_held_by_half_of_the_rows_spreads_over_tasks(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 2 == 0, 1.5).otherwise(F.col("id") / 100.0).alias("v"))
    ranked, n = value_rank(rows, "v", "id")
    got = ranked.toPandas().sort_values("rank")
    assert got.id.tolist() == got.sort_values(["v", "id"]).id.tolist() and n == 20000
    sizes = ranked.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.max() < 10000


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": np.round(rng.standard_normal(3001), 2), "b": rng.exponential(size=3001), "c": np.nan})
    pdf.loc[:1700, "a"] = 0.25
    pdf.loc[::7, "b"] = np.nan
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(spark.createDataFrame(pdf), {c: F.col(c) for c in pdf}, probs)
    assert np.allclose(got["a"], np.quantile(pdf.a, probs)) and np.allclose(got["b"], np.quantile(pdf.b.dropna(), probs))
    assert got["c"] == [None] * len(probs)
