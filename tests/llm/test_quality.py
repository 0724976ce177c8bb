import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from regressa.llm.quality_model import quality_model
from regressa.llm.quality_rules import quality_rules
from regressa.llm.text_measures import MEASURES, measure
from regressa.llm.weak_labels import ABSTAIN, fit_patterns

# made-up texts: ordinary sentences, and texts with one defect each
WORDS = "river stone window garden paper light morning winter letter music table road".split()


def _prose(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(1000)}" for _ in range(n)) + "."


def _plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab \n\t\x1c\x85é#|"), max_size=80))
def test_measures_equal_plain_counts(text):
    assert measure(text.encode())[:5] == _plainly(text)


def test_votes_recover_reliabilities():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.7
    accuracy = [0.95, 0.8, 0.6]
    votes = np.column_stack([np.where(rng.random(len(truth)) < a, truth, ~truth).astype(int) for a in accuracy])
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_patterns(["a", "b", "c"], votes, np.ones(len(votes)), trust=0.8, strength=0.001)
    assert ((model.log_odds(votes) > 0) == truth)[votes[:, 0] != ABSTAIN].mean() > 0.93
    assert model.weights[0, 0] > model.weights[1, 0] > model.weights[2, 0]
    assert np.isfinite(fit_patterns(["a"], np.empty((0, 1)), np.empty(0)).bias)


def _corpus(spark):
    good = [(k, _prose(k)) for k in range(150)]
    poor = [(200 + k, "\n".join(["buy it now #### $$$ %%% ***"] * 20) + str(k)) for k in range(25)]
    return spark.createDataFrame(good + poor, "doc_id long, text string")


def test_rules_and_scores_tell_defects_apart(spark):
    docs = _corpus(spark)
    for out in (quality_rules(docs), quality_model(docs)):
        kept = {r["doc_id"]: r["kept"] for r in out.collect()}
        assert all(kept[k] == (k < 200) for k in kept) and len(kept) == 175


def test_odd_rows(spark, odd_documents):
    rules = quality_rules(odd_documents).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in rules)[:4] == [(0, 5), (1, 11), (1, 11), (2, 0)]
    assert {r["kept"] for r in rules if r["n_words"] < 10} == {False}
    assert quality_model(odd_documents).count() == odd_documents.count()
    assert quality_rules(odd_documents.limit(0)).count() == quality_model(odd_documents.limit(0)).count() == 0
    assert len(MEASURES) == len(measure(b""))
