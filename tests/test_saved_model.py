"""Saved models score like those that were saved, whatever happens to the training table afterwards."""

import uuid

import numpy as np
import pandas as pd
import pytest

from regressa.operators.saved_model import score
from regressa.plans import survey_models
from regressa.plans.survey_prep import train_forms
from regressa.sources.survey import FEATURES, read_test
from regressa.streaming.scoring import stream_cost_scoring


@pytest.fixture()
def folder(sf0001, tmp_path):
    """A folder whose scoring forms arrive in two files, the second not there yet."""
    train, test = (pd.read_parquet(f"{sf0001}/{name}.parquet") for name in ("tour_train", "tour_test"))
    write = lambda pdf, name: pdf.to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us", index=False)
    write(train, "tour_train")
    write(test[:300], "tour_test")
    return str(tmp_path), train, test, write


def test_stream_resumes_with_its_first_model(spark, sf0001, folder):
    path, train, test, write = folder
    run = uuid.uuid4().hex
    assert stream_cost_scoring(spark, path, run).count() == 300
    write(train.assign(total_cost=1.0, country="NOWHERE"), "tour_train")
    write(test[300:], "tour_test_later")
    got = stream_cost_scoring(spark, path, run).toPandas().set_index("ID").sort_index()
    want = survey_models.predict(spark, sf0001).toPandas().set_index("ID").sort_index()
    assert got.index.equals(want.index) and np.allclose(got.log_prediction, want.log_prediction, atol=1e-9)
