"""The trie of conversations against one built from all openings in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from regressa.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, a long, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    nodes = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        nodes.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)), saved,
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(nodes, key=lambda n: (n[1], n[0], n[7]))


def built(spark, turns, ids=None, **options):
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    rows = conversation_trie(spark.createDataFrame([(*t, 0, "x") for t in turns], SCHEMA), ids, **options).select(*COLUMNS).collect()
    return sorted(map(tuple, rows), key=lambda n: (n[1], n[0], n[7]))


@pytest.mark.parametrize("container_turns", [1, 60, 10_000])
def test_equals_the_trie_of_all_openings(spark, container_turns):
    """Made-up turns: many copies, a long conversation, and some without turns."""
    draw = random.Random(5)
    say = lambda: (draw.choice(["user", "assistant"]), draw.choice(["yes", "nö", "a longer answer"]))
    conversations = {c: [say() for _ in range(draw.randrange(5))] for c in range(60)}
    conversations |= {c: [("user", "copy"), ("assistant", "copy"), ("user", "end")] for c in range(100, 140)}
    conversations[200] = [("user", "copy")] + [say() for _ in range(70)]
    conversations[10_500] = conversations[105]
    turns = [(c, k, role, text) for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    draw.shuffle(turns)
    assert built(spark, turns, list(conversations), container_turns=container_turns) == plain_trie(conversations)


def test_odd_rows(spark):
    """Made-up turns: null turns come first, null roles and texts are empty, repeats count, no id is left out."""
    turns = [(1, None, "user", "first"), (1, 3, None, None), (1, 3, None, None), (2, 0, "user", "first"), (2, 1, "", ""),
             (None, 0, "user", "first"), (3, 7, "user", "x" * 300_000)]
    wanted = plain_trie({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("user", "x" * 300_000)]})
    assert built(spark, turns, container_turns=2) == wanted


def test_no_conversations(spark):
    assert built(spark, []) == []
