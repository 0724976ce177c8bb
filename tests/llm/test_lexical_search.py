"""Ranked search against a plain one that scores every document for every query."""

import math
import random
import re

import numpy as np

from regressa.llm.lexical_search import search, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs, items, top):
    bags = [(doc, plain_words(text)) for doc, text in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    held = {}
    for _, bag in bags:
        for w in set(bag):
            held[w] = held.get(w, 0) + 1
    rows = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            factor = 50 + 50 * len(bag) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * bag.count(w) // (1000 * bag.count(w) + 20 * factor))
                        for w in set(plain_words(text)) if w in bag)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, rank int, bag binary")
    items = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, score int")
    return sorted(map(tuple, search(docs, items, **options).collect()))


def test_equals_scoring_every_document(spark):
    """Made-up texts of few words, so that many documents are alike or tie."""
    draw = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "delta2", "Ünï", "École", "école", "日本", "zeta", "eta", "theta", "iota"]
    say = lambda most: draw.choice([" ", ", ", "\n"]).join(draw.choice(words) for _ in range(draw.randrange(most)))
    docs = [(k, say(12)) for k in range(300)] + [(1000 + k, "alpha beta beta") for k in range(80)]
    draw.shuffle(docs)
    items = [(k, say(6)) for k in range(12)] + [(50, None), (51, "nowhere")]
    for top in (3, 50):
        assert found(spark, docs, items, top=top) == plain_search(docs, items, top)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " ,;\x00\x7f"), (None, "needle without an id"), (4, "needle " * 400_000), (5, "x" * 3_000_000 + " needle"),
            (6, "needle"), (6, "needle"), (-7, "needle")]
    assert found(spark, docs, [(1, "Needle"), (2, "hay")]) == plain_search(docs, [(1, "Needle"), (2, "hay")], 50)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] == found(spark, [(1, "a")], [])


def test_words_across_parts():
    text = ("wörd " * 700_000 + "y" * 2_000_000 + " End").encode()
    parts = list(words_of(text))
    assert len(parts) > 2 and np.sum([len(p) for p in parts]) == 700_002 and parts[-1][-1] == b"end"
