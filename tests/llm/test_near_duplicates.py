import numpy as np
import pytest
import xxhash

from regressa.llm import near_links, simhash, vector_links
from regressa.llm.components import connected_components


def _least(near, ids):
    """Smallest id that each row can reach, by following links until nothing changes."""
    out = np.array(ids)
    while True:
        after = np.array([min(out[near[k]].min(initial=out[k]), out[k]) for k in range(len(out))])
        if (after == out).all():
            return out
        out = after


def _slow_fingerprint(text):
    words = [w.lower() if w.isascii() else w for w in text.split()]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return "%016x" % sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100)] + [(1000, 1001 + k) for k in range(50)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).toPandas()
    assert len(got) == 152 and got.groupby("root").node.agg(["min", "count"]).sort_values("min").values.tolist() == [[0, 101], [1000, 51]]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_links_connect_what_is_near(dense):
    rng = np.random.default_rng(2)
    x = np.sort(rng.random(1500)) * (20 if dense else 3000)
    near = lambda p, q: np.abs(x[p][:, None] - x[q][None, :]) <= 0.5
    (a, b), sums = near_links.links(len(x), len(x), near, np.ones(len(x)))
    every = near(np.arange(len(x)), np.arange(len(x)))
    assert sums.tolist() == (every.sum(axis=1) - 1).tolist()
    found = np.zeros_like(every)
    found[a, b] = found[b, a] = True
    assert (_least(found, range(len(x))) == _least(every, range(len(x)))).all() and (not dense or len(a) < 2 * len(x))


def test_fingerprint_links_are_exact(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 60)
    monkeypatch.setattr(near_links, "CELL_ROWS", 50)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 700, dtype=np.int64)
    flips = [base[k] ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 63, n)) for k in range(300) for n in (2, 4, 5)]
    bits = np.unique(np.concatenate([base, flips]))
    distinct = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.near_fingerprints(distinct)).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    want = _least(near, range(len(bits)))
    got = {}
    for k, b in enumerate(bits.tolist()):
        assert got.setdefault(roots.get(b, b), want[k]) == want[k]
    assert len(got) == len(set(want))


def test_groups_of_odd_rows(spark, odd_documents):
    rows = simhash.simhash_groups(odd_documents).collect()
    text = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    assert all(r["fingerprint"] == _slow_fingerprint(text[r["doc_id"]]) for r in rows) and len(rows) == 10
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[2] == group[3] == group[4] == 2 and group[1] == 1 and group[None] is None
    kept = simhash.one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted({0} | {v for v in group.values() if v})
    assert simhash.simhash_groups(odd_documents.limit(0)).count() == 0


def test_repeated_ids_are_judged_by_their_texts(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black grey")
    rows = [(1, a), (5, a), (5, b), (5, c), (5, c), (7, b), (9, None), (9, None)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (5, b), (5, c), (9, None)], key=str)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_VECTORS", 40)
    monkeypatch.setattr(near_links, "CELL_ROWS", 60)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 8))
    x = centres[rng.integers(0, 60, 600)] + 0.12 * rng.normal(size=(600, 8))
    label = rng.integers(0, 2, 600)
    x[10], label[10] = x[11], label[11]
    rows = [(k, v.tolist(), int(y)) for k, (v, y) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None, *[1.0] * 7], 1), (904, x[0].tolist(), None), (905, [1.0], 1)]
    got = {r["vec_id"]: r for r in vector_links.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    want = _least(near, range(600))
    assert all(got[k]["component_id"] == want[k] and got[k]["n_links"] == near[k].sum() - 1 for k in range(600))
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k and got[k]["kept"] for k in range(900, 906))
