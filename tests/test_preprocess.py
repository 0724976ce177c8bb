"""Preprocessing state is learned from training rows only and frozen."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regressa.functions import wide_solvers
from regressa.operators import design
from regressa.operators.design import Design, design_moments, merge_all
from regressa.operators.preprocess import encode, fit_state, inverse_target
from regressa.sources import survey

NUM, CAT = ["nights"], ["purpose"]
SCHEMA = "ID string, nights double, purpose string, total_cost double"


def _train(spark, nights, purpose, cost):
    rows = [(f"r{i}", float(n), p, float(c)) for i, (n, p, c) in enumerate(zip(nights, purpose, cost))]
    return spark.createDataFrame(rows, SCHEMA)


def _levels(state):
    """Levels of each column in the order of their positions."""
    rows = sorted(map(tuple, state.levels.select("column", "position", "level").collect()))
    return [[level for column, _, level in rows if column == i] for i in range(len(state.categorical))]


def test_learned_state_median_and_levels(spark):
    # made-up stays: an even and an odd number of known nights, and one party that gave no purpose
    df = _train(spark, [3.0, 9.0, float("nan"), 12.0], ["study", "family", "study", None], [90.0, 410, 75, 260])
    st = fit_state(df, NUM, CAT, log_numeric=False, scale=False)
    assert st.medians["nights"] == 9.0
    assert _levels(st) == [["Unknown", "family", "study"]] and st.sizes == [3] and st.n_dummies == 2
    names = {r["place"]: r["feature"] for r in Design(st).feature_table(spark).collect()}
    assert names == {0: "nights", 1: "purpose_family", 2: "purpose_study"}
    df5 = _train(spark, [3.0, 9, float("nan"), 12, 30], ["study", "family", "study", "family", None], [90.0, 410, 75, 260, 33])
    assert fit_state(df5, NUM, CAT, log_numeric=False, scale=False).medians["nights"] == 10.5


def test_transform_never_changes_state_and_unseen_gives_zeros(spark):
    train = _train(spark, [2.0, 4, 7, 8, 15, 21], ["study", "family"] * 3, [90.0, 410, 75, 260, 33, 500])
    st = fit_state(train, NUM, CAT, log_numeric=False, scale=True)
    assert st.medians["nights"] == 7.5 and _levels(st) == [["family", "study"]]
    before = (dict(st.medians), dict(st.means), dict(st.stds), _levels(st))
    score = spark.createDataFrame([("s1", float("nan"), "pilgrimage"), ("s2", 1e9, "study"), ("s3", None, None)],
                                  "ID string, nights double, purpose string")
    out = encode(score, st, with_target=False).toPandas().set_index("ID")
    assert before == (dict(st.medians), dict(st.means), dict(st.stds), _levels(st))
    assert out.loc["s1", "c0"] == -1 and out.loc["s3", "c0"] == -1 and out.loc["s2", "c0"] == 1
    assert np.isclose(out.loc["s1", "n0"], (7.5 - st.means["nights"]) / st.stds["nights"])
    tr = encode(train, st).toPandas()
    assert np.isclose(tr.n0.mean(), 0, atol=1e-12) and np.isclose(tr.n0.std(ddof=0), 1)
    assert not out.isna().any().any() or out[["n0", "c0"]].notna().all().all()


def test_joined_levels_equal_broadcast_ones(spark):
    """Made-up answers: one frequent, many rare, some unseen in training and some missing."""
    train = spark.range(6000).selectExpr("CAST(id AS STRING) AS ID", "CAST(id % 7 AS DOUBLE) AS nights",
                                         "CASE WHEN id % 3 = 0 THEN 'often' WHEN id % 50 = 1 THEN NULL ELSE concat('answer ', id) END AS purpose", "1.0D AS total_cost")
    st = fit_state(train, NUM, CAT)
    score = train.unionByName(train.selectExpr("concat('new ', ID) AS ID", "nights", "concat(purpose, ' indeed') AS purpose", "total_cost"))
    pairs = [{r["ID"]: r["c0"] for r in encode(score, st, broadcast_bytes=limit).select("ID", "c0").collect()} for limit in (0, 1 << 30)]
    assert len(pairs[0]) == 12_000 and pairs[0] == pairs[1]
    wanted = {level: k for k, level in enumerate(_levels(st)[0])}
    assert all(pairs[0][r["ID"]] == wanted.get(r["purpose"] or "Unknown", -1) for r in score.collect())


def test_sixty_thousand_levels(spark):
    """A made-up survey in which most forms answer in their own words; their dummies fit those forms exactly."""
    forms = spark.range(70_000).selectExpr(
        "CAST(id AS STRING) AS ID", "CAST(id % 11 AS DOUBLE) AS nights",
        "CASE WHEN id < 60000 THEN concat('own words ', id) ELSE concat('answer ', id % 4) END AS purpose",
        "exp(8 + 0.1 * (id % 11) + 0.5 * (id % 4) + 0.01 * (id % 13)) AS total_cost").checkpoint()
    st = fit_state(forms, NUM, CAT)
    design = Design(st)
    frame = design.frame(encode(forms, st, broadcast_bytes=0), keep=("ID",)).checkpoint()
    assert st.sizes == [60_004] and design.width == 60_004
    m = design_moments(frame, design)[None]
    coef = wide_solvers.least_squares(m)
    own = frame.where("CAST(ID AS INT) < 60000").agg({"ID": "count"}).first()[0]
    worst = frame.select(F.abs(F.col("z") - design.linear_expr(coef)).alias("e"), F.col("ID").cast("int").alias("i")).where("i < 60000 AND c0 > 0").agg(F.max("e")).first()[0]
    assert own == 60_000 and worst < 1e-6
    # the other forms decide the slope, as in a fit without those of their own words
    pdf = frame.where("CAST(ID AS INT) >= 60000").toPandas()
    x = np.column_stack([pdf.d0] + [(pdf.c0 == k).astype(float) for k in range(4)])
    assert np.isclose(coef[1], np.linalg.lstsq(x, pdf.z, rcond=None)[0][0], atol=1e-8)


def test_missing_feature_column_raises(spark):
    train = _train(spark, [1.0, 2], ["a", "b"], [1.0, 2.0])
    st = fit_state(train, NUM, CAT)
    bad = spark.createDataFrame([("x", 1.0)], "ID string, nights double")
    try:
        encode(bad, st)
        raise AssertionError("expected a failure")
    except ValueError as e:
        assert "purpose" in str(e)


def test_inverse_target_clips(spark):
    rows = [(float("nan"),), (-3.0,), (30.0,), (None,), (2.0,)]
    got = [r[0] for r in spark.createDataFrame(rows, "z double").select(inverse_target("z")).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and np.isclose(got[2], np.expm1(25)) and got[3] == 0.0
    assert np.isclose(got[4], np.expm1(2.0))


def test_sparse_design_moments_match_dense(spark):
    rng = np.random.default_rng(4)
    n = 400
    pdf = pd.DataFrame({"ID": [f"f{i}" for i in range(n)], "a": rng.integers(0, 9, n).astype(float),
                        "b": rng.standard_normal(n),
                        "c1": rng.choice(["x", "y", "z", "w"], n), "c2": rng.choice(["p", "q"], n),
                        "total_cost": np.exp(rng.standard_normal(n) + 10)})
    pdf.loc[::17, "a"] = np.nan
    pdf.loc[::13, "c1"] = None
    df = spark.createDataFrame(pdf).repartition(3)
    st = fit_state(df, ["a", "b"], ["c1", "c2"])
    for degree in (1, 2):
        design = Design(st, degree)
        frame = design.frame(encode(df, st), keep=("ID",))
        m = design_moments(frame, design)[None]
        fr = frame.toPandas()
        dense = fr[[f"d{k}" for k in range(design.n_dense)]].to_numpy()
        dums = [(fr[f"c{i}"] == level).astype(float).to_numpy() for i, size in enumerate(st.sizes) for level in range(1, size)]
        x = np.column_stack([dense] + dums)
        xc, zc = x - x.mean(0), fr.z - fr.z.mean()
        for local_cells in (None, 0):
            m = design_moments(frame, design, local_cells=local_cells)[None]
            assert m.n == n and m.width == design.width == x.shape[1]
            assert np.allclose(m.mean, np.append(x.mean(0), fr.z.mean()), atol=1e-10)
            assert np.allclose(m.times(np.eye(m.width)), xc.T @ xc, atol=1e-8)
            assert np.allclose(m.block(np.arange(3)), (xc.T @ xc)[:3, :3], atol=1e-8)
            assert np.allclose(m.xy, xc.T @ zc, atol=1e-8) and np.isclose(m.syy, zc @ zc)


def test_groups_of_moments_add_up(spark):
    df = spark.range(300).selectExpr("CAST(id AS STRING) AS ID", "sqrt(id) AS nights", "concat('p', id % 5) AS purpose", "id + 1.0D AS total_cost")
    st = fit_state(df, NUM, CAT)
    frame = Design(st).frame(encode(df, st), keep=("ID",)).selectExpr("*", "CAST(ID AS INT) % 3 AS fold").checkpoint()
    by_fold, whole = design_moments(frame, Design(st), "fold"), design_moments(frame, Design(st))[None]
    rest = merge_all(by_fold.values()).minus(by_fold[1])
    alone = design_moments(frame.where("fold != 1"), Design(st))[None]
    assert merge_all(by_fold.values()).n == whole.n == 300 and rest.n == alone.n == 200
    assert np.allclose(rest.times(np.eye(rest.width)), alone.times(np.eye(rest.width)), atol=1e-8) and np.allclose(rest.mean, alone.mean)


def test_long_answers_and_long_coefficient_lists(spark, monkeypatch):
    """Long free text is found by its digest, and predictions agree however the coefficients travel."""
    from regressa.operators import design as wide
    from regressa.operators.preprocess import encode, fit_state

    texts = ["short", *[f"{k:02d} " + "made up for the test " * 9 for k in range(80)]]
    forms = spark.createDataFrame([(str(k), text, 1.0) for k, text in enumerate(texts)], "ID string, answer string, total_cost double")
    state = fit_state(forms, numeric=[], categorical=["answer"])
    design = wide.Design(state)
    asked = forms.unionByName(spark.createDataFrame([("new", texts[1] + "!", 1.0)], forms.schema))
    frame = design.frame(encode(asked, state, keep=("ID",)), keep=("ID",))
    assert {r["ID"]: r["c0"] for r in frame.collect()} == {str(k): sorted(texts).index(t) for k, t in enumerate(texts)} | {"new": -1}
    coef = [0.5, *range(1, 81)]
    want = {r[0]: r[1] for r in frame.select("ID", design.linear_expr(coef)).collect()}
    monkeypatch.setattr(wide, "CONSTANTS", 10)
    scored = frame.select("ID", design.linear_expr(coef).alias("p"))
    assert {r[0]: r[1] for r in scored.collect()} == want
    assert "80.0" not in scored._jdf.queryExecution().toString()


@pytest.mark.parametrize("most", [survey.REPEATED_IDS, 0])
def test_only_forms_whose_id_repeats_are_moved(spark, monkeypatch, most):
    monkeypatch.setattr(survey, "REPEATED_IDS", most)
    rows = [(f"tour_{k % 90}", float(k % 90)) for k in range(100)] + [(None, 5.0), (None, 5.0), ("tour_7", None), ("tour_x", None)]
    moved = []
    train = spark.createDataFrame(rows, "ID string, total_cost double")
    drop = type(train).dropDuplicates

    def counted(frame, columns):
        moved.append(frame.count())
        return drop(frame, columns)

    monkeypatch.setattr(type(train), "dropDuplicates", counted)
    found = survey.stored_training_forms(train, "ID", "total_cost").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(f"tour_{k}", float(k)) for k in range(90)] + [(None, 5.0)], key=str)
    assert moved == [22 if most else 102]


def test_a_task_pairs_forms_with_few_long_answers(spark, monkeypatch):
    monkeypatch.setattr(design, "NAME_BYTES", 20_000)
    # answers made up for this test, 1,000 characters each
    forms = spark.range(300).select(F.col("id").cast("string").alias("ID"), F.concat(F.col("id") % 100, F.repeat(F.lit("x"), 1000)).alias("story"),
                                    F.col("id").cast("double").alias("days"), F.lit(1.0).alias("total_cost"))
    state = fit_state(forms, ["days"], ["story"])
    layout = Design(state)
    rows = layout.values(layout.frame(encode(forms, state), keep=("ID",)), "ID").withColumn("task", F.spark_partition_id())
    found = rows.groupBy("feature").agg(F.count("*").alias("n"), F.sum("value").alias("forms")).toPandas().set_index("feature")
    assert len(found) == 100 and (found.n == 300).all() and (found.forms.drop("days") == 3).all()
    names = rows.select("task", "feature").distinct().groupBy("task").agg(F.sum(F.octet_length("feature")).alias("bytes"))
    assert names.agg(F.max("bytes")).first()[0] <= 2 * design.NAME_BYTES
