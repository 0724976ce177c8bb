"""Stream jobs: final results equal the batch answer, and a restart neither loses nor repeats rows.

The feed folders are built by the test from the given tables, split into several
files; a first run sees only part of them, a restart with the same checkpoint sees all.
"""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from regressa.functions.moments import moments
from regressa.plans import observations, survey_models
from regressa.sources.observations import VALUE_COLUMNS, all_finite, read_observations
from regressa.streaming import feed, scoring, stream_missing, stream_moments


def _split_into(src, folder, table, parts):
    t = pq.read_table(src)
    n = t.num_rows
    cuts = np.linspace(0, n, parts + 1).astype(int)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}_{i:03d}.parquet")
        files.append((path, t.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return files[::-1]  # the latest rows arrive first, and copies far from each other


def _stage(files, upto):
    for path, tab in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(tab, path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_feed_ingest_restart(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    files = _split_into(f"{sf0001}/tour_train.parquet", src, "tour_train", 4)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _stage(files, 2)
    feed.ingest(spark, src, table, ckpt, max_files_per_trigger=1)
    _stage(files, 4)
    feed.ingest(spark, src, table, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(table).toPandas()
    raw = pd.read_parquet(f"{sf0001}/tour_train.parquet")
    assert len(got) == raw.ID.nunique() and got.ID.is_unique
    assert set(got.ID) == set(raw.ID)


def test_stream_scoring_equals_batch(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    files = _split_into(f"{sf0001}/tour_test.parquet", src, "tour_test", 3)
    state, design, coef = scoring.frozen_model(spark, sf0001)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _stage(files, 1)
    scoring.score_feed(spark, src, table, ckpt, state, design, coef, max_files_per_trigger=1)
    _stage(files, 3)
    scoring.score_feed(spark, src, table, ckpt, state, design, coef, max_files_per_trigger=1)
    got = spark.read.parquet(table).toPandas().set_index("ID").sort_index()
    batch = survey_models.predict(spark, sf0001).toPandas().set_index("ID").sort_index()
    assert got.index.is_unique and len(got) == len(batch)
    assert np.allclose(got.log_prediction, batch.log_prediction, atol=1e-9)


def test_stream_missing_counts(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    files = _split_into(f"{sf0001}/tour_train.parquet", src, "tour_train", 3)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _stage(files, 2)
    stream_missing.count_feed(spark, src, table, ckpt, max_files_per_trigger=1)
    _stage(files, 3)
    stream_missing.count_feed(spark, src, table, ckpt, max_files_per_trigger=1)
    got = stream_missing.running_counts(spark, table).toPandas()
    raw = pd.read_parquet(f"{sf0001}/tour_train.parquet").drop_duplicates("ID")
    raw["day"] = pd.to_datetime(raw.collected_at, utc=True).dt.date
    exp_forms = raw.groupby("day").size()
    tc = got[got.column == "total_cost"].set_index("day")
    assert tc.n_forms.sort_index().tolist() == exp_forms.sort_index().tolist()
    assert tc.n_missing.sum() == raw.total_cost.isna().sum()
    tw = got[got.column == "travel_with"]
    assert tw.n_missing.sum() == raw.travel_with.isna().sum()


def test_stream_moments_equal_batch_fit(spark, sf0001, scratch):
    src = os.path.join(scratch, "feed")
    os.makedirs(src)
    files = _split_into(f"{sf0001}/design_points.parquet", src, "design_points", 4)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _stage(files, 3)
    stream_moments.accumulate_feed(spark, src, table, ckpt, max_files_per_trigger=1)
    _stage(files, 4)
    stream_moments.accumulate_feed(spark, src, table, ckpt, max_files_per_trigger=1)
    got = stream_moments.fit_frame(spark, stream_moments.current_moments(spark, table)).toPandas()
    batch = observations.ols_fit(spark, sf0001).toPandas()
    assert int(got.n[0]) == int(batch.n[0])
    assert np.allclose(got.coefficient, batch.coefficient, rtol=1e-9)


def test_feed_of_a_table_in_many_files(spark, sf0001, scratch):
    """A table may be a folder of part files, as Spark writes it."""
    spark.read.parquet(f"{sf0001}/tour_train.parquet").repartition(3).write.parquet(os.path.join(scratch, "tour_train.parquet"))
    spark.read.parquet(f"{sf0001}/design_points.parquet").repartition(3).write.parquet(os.path.join(scratch, "design_points.parquet"))
    assert feed.survey_feed_ingest(spark, scratch).count() == spark.read.parquet(f"{sf0001}/tour_train.parquet").select("ID").distinct().count()
    got, whole = (stream_missing.stream_missing_report(spark, folder).toPandas().sort_values(["day", "column"]) for folder in (scratch, sf0001))
    assert len(got) and got.to_numpy().tolist() == whole.to_numpy().tolist()
    fit = stream_moments.stream_moments_ols(spark, scratch).toPandas()
    assert np.allclose(fit.coefficient, observations.ols_fit(spark, sf0001).toPandas().coefficient, rtol=1e-9)


def test_scoring_feed_of_a_table_in_many_files(spark, sf0001, scratch):
    for table in ("tour_train", "tour_test"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got, whole = (df.toPandas().set_index("ID").sort_index() for df in (scoring.stream_cost_scoring(spark, scratch), survey_models.predict(spark, sf0001)))
    assert len(got) and got.index.equals(whole.index) and np.allclose(got.log_prediction, whole.log_prediction, atol=1e-7)
