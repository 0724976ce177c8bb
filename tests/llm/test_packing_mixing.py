import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from regressa.llm.mixing import document_sizes, mix_documents, source_rates
from regressa.llm.packing import cut, pack_documents, pack_pieces, slow_encoder, token_ids
from regressa.llm.shared import write_table


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=300), st.integers(1, 20))
def test_every_piece_is_placed_once(lengths, bound):
    packed = list(pack_pieces(((k, n) for k, n in enumerate(lengths)), capacity=50, bound=bound))
    assert sorted(k for s in packed for k, _ in s) == list(range(len(lengths)))
    assert all(sum(n for _, n in s) <= 50 for s in packed)


def test_little_space_is_lost():
    lengths = np.random.default_rng(1).integers(1, 2049, 20_000)
    packed = list(pack_pieces(((k, int(n)) for k, n in enumerate(lengths))))
    assert len(packed) <= 1.02 * lengths.sum() / 2048


def test_only_the_first_piece_is_short():
    assert cut(1, 4) == [(0, 1)] and cut(4, 4) == [(0, 4)] and cut(9, 4) == [(0, 1), (1, 4), (5, 4)]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_the_tokenizer_file(text):
    from tokenizers import Tokenizer

    global TOKENIZER
    TOKENIZER = globals().get("TOKENIZER") or Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_ids(text).tolist() == [*TOKENIZER.encode(text, add_special_tokens=False).ids, 0]


def test_long_runs_of_blanks():
    ids = token_ids("a" + " " * 1_200_000 + "b\n")
    assert ids[-1] == 0 and token_ids("a" + " " * 99_000 + "b").tolist() == [*slow_encoder().encode("a" + " " * 99_000 + "b", add_special_tokens=False).ids, 0]
    assert slow_encoder().decode(ids[:-1].tolist()) == "a" + " " * 1_200_000 + "b\n"


def test_packed_documents(spark, odd_documents):
    texts = [r["text"] or "" for r in odd_documents.collect()]
    rows = pack_documents(odd_documents, capacity=64, group_tokens=10_000).collect()
    want = sorted((zlib.crc32(ids[a:a + n].tobytes()), a, n) for ids in map(token_ids, texts) for a, n in cut(len(ids), 64))
    assert sorted((r["ids_crc32"], r["start"], r["length"]) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(odd_documents.limit(0)).count() == 0


def _targets(sizes):
    """Raises one common level until the targets use up the total (by bisection)."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    low, high = 0.0, 10.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * weight[s]) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    return {s: min(2 * sizes[s], low * weight[s]) for s in sizes}


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "w " * int(rng.integers(1, 60)), [None, "a", "b", "c", "d", "ä"][int(rng.choice(6, p=[.1, .4, .1, .1, .1, .2]))]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = _targets(dict(sizes))
    got = {r["source"]: r["target"] for r in source_rates(write_table(document_sizes(docs), "test_sizes")).collect()}
    assert all(abs(got[s] - want[s]) < 1e-3 for s in want)
    taken, copies = defaultdict(int), defaultdict(int)
    mixed = mix_documents(docs).collect()
    for r in mixed:
        taken[r["source"]] += len(r["text"].split())
        copies[r["doc_id"]] += 1
    assert max(copies.values()) <= 2 and all(abs(taken[s] / want[s] - 1) < 0.05 for s in want)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_documents(docs.repartition(7)).collect()))


def test_mix_of_odd_rows(spark, odd_documents):
    mixed = mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() > 0
    assert mix_documents(odd_documents.limit(0)).count() == 0
