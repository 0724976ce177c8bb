"""Shards keep their shares, their slots have no gaps, and a change of weights moves nothing elsewhere."""

import zlib
from collections import Counter

import pytest

from regressa.llm.sharding import TREE, assign_shards, with_new_shard

SCHEMA = "doc_id long, text string, shard string, size int"


def placed(spark, rows, tree=TREE, next_tree=None):
    return assign_shards(spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA), tree, next_tree).collect()


def test_shares_follow_weights(spark):
    tree = {"a": {"r": {0: 1, 1: 3}}, "b": {"r": {2: 2}, "q": {3: 2, 4: 0}}}
    count = Counter(r["shard"] for r in placed(spark, [(k, "t") for k in range(40_000)], tree))
    assert 4 not in count
    for shard, weight in {0: 1, 1: 3, 2: 2, 3: 2}.items():
        assert count[shard] == pytest.approx(40_000 * weight / 8, rel=0.05)


def test_new_shards_take_rows_only_into_themselves(spark):
    tree = TREE
    for shard in (16, 17, 18):
        rows = placed(spark, [(k, "t") for k in range(5_000)], tree, with_new_shard(tree))
        moved = [r for r in rows if r["shard"] != r["next_shard"]]
        assert {r["next_shard"] for r in moved} == {shard}
        assert len(moved) == pytest.approx(5_000 / (shard + 1), rel=0.3)
        tree = with_new_shard(tree)


def test_movement_stays_in_changed_subtrees(spark):
    heavier = {**TREE, "region 1": {**TREE["region 1"], "rack 1": {12: 5.0, 13: 1.0, 14: 1.0, 15: 1.0}}}
    moved = [(r["shard"], r["next_shard"]) for r in placed(spark, [(k, "t") for k in range(5_000)], TREE, heavier) if r["shard"] != r["next_shard"]]
    assert moved and all(new >= 8 for _, new in moved)
    assert all(new == 12 for old, new in moved if old >= 12) and all(new >= 12 for old, new in moved if 8 <= old < 12)


def test_slots_and_odd_rows(spark, odd_documents):
    texts = [(r["doc_id"], r["text"]) for r in odd_documents.collect()] + [(None, f"without an id {k}") for k in range(200)]
    rows = placed(spark, texts)
    assert len(rows) == len(texts)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert len(by_shard) > 12 and all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in texts)
    assert len({r["shard"] for r in rows if r["doc_id"] == 1}) == 1 and all(r["next_shard"] is None for r in rows)


def test_empty_table_and_tree(spark):
    assert placed(spark, []) == []
    with pytest.raises(ValueError):
        placed(spark, [(1, "a")], {"a": {"r": {0: 0}}})
