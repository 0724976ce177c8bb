"""Chat rendering, personal data, toxicity, language-model scores and the pipeline."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from regressa.llm import chat, domain_scores, personal_data, toxicity
from regressa.session import read_table


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("<|\\>im_start\nab"), max_size=40), st.sampled_from(["assistant", "user", "a\\\n<|b", ""]))
def test_rendered_turns_read_back(text, role):
    turn, start, end = chat.render(role, text)
    assert chat.read_turn(turn) == (role, text)
    assert turn.count("<|") == 2 and chat.unescape(turn[start:end]) == (text if role == "assistant" else "")


def test_log_is_folded_in_order(spark):
    # a made-up log: streamed deltas, an edit, a regeneration, a removed message and null texts, in no order
    log = [(1, 0, "m", 1, "edit", None, "hello"), (1, 0, "m", 0, "open", "user", "helo"), (1, 1, "m", 2, "delta", None, "fine"), (1, 1, "m", 0, "delta", "assistant", "bad"),
           (1, 1, "m", 1, "regenerate", None, None), (1, 1, "m", 3, "delta", None, " day"), (1, 2, "m", 0, "open", "user", "x"), (1, 2, "m", 1, "delete", None, None),
           (None, 0, "m", 0, "open", None, None)]
    frame = spark.createDataFrame(log, "conv_id long, turn long, message string, seq long, kind string, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_conversations(chat.render_conversations(frame)).collect()}
    assert rows[1]["n_turns"] == 2 and rows[1]["turns_sha256"] == hashlib.sha256(b"user\nhello\nassistant\nfine day\n").hexdigest()
    assert rows[1]["loss_chars"] == 8 and rows[1]["loss_sha256"] == hashlib.sha256(b"fine day").hexdigest()
    assert rows[None]["n_turns"] == 1 and chat.render_conversations(frame.limit(0)).count() == 0


def _base_spans(text):
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    def luhn(d):
        return sum(sum(divmod(2 * x, 10)) if k % 2 else x for k, x in enumerate(reversed(d))) % 10 == 0
    checks = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
              ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
              ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
              ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m[0])]
    return [s for *_, s in sorted(found)]


def test_personal_data_of_made_up_texts(spark):
    rng = np.random.default_rng(8)
    parts = ["a@b", "@c.de", ".co", "+1 ", "(555)", "010-", "4111 1111 ", "1111 1111", "10.0", ".0.1", ".256", "9" * 30, " ", "x", "-", "é", "\n", "tel ", "a_b@"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(400)] + ["", None, "a." * 20_000 + "@x.yz", "1.2" * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        base = _base_spans(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), texts[r["doc_id"]]
        assert set(base) <= set(r["spans"].split(",")) | {""}
        assert r["n_email"] == sum(s.startswith("email") for s in base)
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_redaction(spark, odd_documents):
    docs = spark.createDataFrame([(1, "mail jo@site.com or +1 555 010 9999, host 10.1.2.3!", 0), (2, None, 0), (3, "nothing here", 0)], "doc_id long, text string, n_chars long")
    rows = {r["doc_id"]: r for r in personal_data.redact(docs).collect()}
    assert rows[1]["text"] == "mail <EMAIL> or <PHONE>, host <IP>!" and rows[1]["n_chars"] == len(rows[1]["text"])
    assert rows[2]["text"] is None and rows[3]["text"] == "nothing here"
    numbered = spark.createDataFrame([(1, "to +14155550123@example.com or 4111111111111111@example.com.")], "doc_id long, text string")
    assert personal_data.redact(numbered).first()["text"] == "to <EMAIL> or <EMAIL>."
    assert personal_data.redact(numbered.limit(0)).count() == 0
    assert personal_data.redact(odd_documents).columns == odd_documents.columns


def test_toxicity_on_held_out_and_disguised_insults(spark, odd_documents):
    # made-up words stand for ordinary words and for insults
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "an", "du", "ke"], rng.integers(1, 5)))
    insults = ["blorgface", "zwackhead", "grubwit"]
    def text(toxic):
        words = [word() for _ in range(60)]
        if toxic:
            words[int(rng.integers(60))] = str(rng.choice(insults))
        return " ".join(words)
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), spark.createDataFrame([(k, y) for k, _, y in rows[:600]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), labels)
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    assert np.mean([(score[k] >= 0.5) == bool(y) for k, _, y in rows[600:]]) > 0.98
    assert (model.scores(["ta ri b.l.o.r.g.f.a.c.e mo", "g r u b w i t", "ri blorg*face", "you Grubbwit!"], {}) > 0.5).all() and model.scores([""], {})[0] < 0.5
    assert toxicity.without_toxic(docs, model).count() == sum(s < 0.5 for s in score.values())
    none = toxicity.fit_toxicity(odd_documents, labels.limit(0))
    assert {0 <= r["score"] < 0.5 for r in toxicity.toxicity_scores(odd_documents, none).collect()} == {True}


def _made_up_documents(spark, pick, n=1200):
    """Documents of made-up words, every fourth toxic, with one word chosen by ``pick``; and their labels."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "an", "du", "ke"], rng.integers(1, 5)))
    rows = [(k, " ".join([*(word() for _ in range(30)), pick(k, word)]), int(k % 4 == 0)) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return docs.drop("toxic"), docs.drop("text")


def test_toxicity_learns_insults_that_some_clean_documents_quote(spark):
    docs, labels = _made_up_documents(spark, lambda k, word: "blorgface" if k % 4 == 0 or k in (1, 401, 801) else word())
    scores = toxicity.fit_toxicity(docs, labels).scores(["ta ri blorgface mo", "ta ri mo"], {})
    assert scores[0] > 0.5 > scores[1]


def test_toxicity_learns_from_the_telling_part_of_long_words(spark):
    start = "tarimoselandukemotariselanduke"
    def pick(k, word):
        return "blorgface" if k % 4 == 0 else f"{start}/glorgfacet" if k % 4 == 1 else word()
    scores = toxicity.fit_toxicity(*_made_up_documents(spark, pick)).scores(["ta blorgface", f"ta {start}/glorgfacet"], {})
    assert scores[0] > 0.5 > scores[1]
    late = lambda k, word: f"{''.join(word() for _ in range(12))[:26].ljust(26, 'a')}zwackhead" if k % 4 == 0 else word()
    scores = toxicity.fit_toxicity(*_made_up_documents(spark, late)).scores(["ta zwackhead", f"ta {start}"], {})
    assert scores[0] > 0.5 > scores[1]


def _plain_scores(target, texts, d=0.5):
    """Scores by two word-pair models that are written out, after a check that the target's chances sum to one."""
    held = [Counter(w for t in corpus for w in t) for corpus in (target, texts)]
    grams = lambda t: list(pairwise(["", *(w if held[0][w] or held[1][w] >= domain_scores.LEAST else None for w in t), ""])) if t else []
    pairs = [Counter(g for t in corpus for g in grams(t)) for corpus in (target, texts)]
    words = [Counter(g[0] for g in p.elements()) for p in pairs]
    vocabulary = {"", None, *words[0], *words[1]}
    def chance(b):
        return (max(words[0][b] - d, 0) + d * len(words[0]) / len(vocabulary)) / words[0].total() if target else 1 / len(vocabulary)
    def aimed(a, b):
        if pairs[0][a, b]:
            return (pairs[0][a, b] - d) / words[0][a]
        after = [g[1] for g in pairs[0] if g[0] == a]
        return chance(b) * (d * len(after) / words[0][a] / (1 - sum(map(chance, after))) if after else 1)
    assert all(abs(sum(aimed(a, b) for b in vocabulary) - 1) < 1e-9 for a in vocabulary)
    return [sum(math.log((pairs[1][g] - d) / words[1][g[0]] / aimed(*g)) for g in grams(t)) / len(grams(t)) if t else None for t in texts]


def test_domain_scores_equal_plain_models(spark):
    texts, target = ["the cat sat", "a çat Sat on the cat on the cat", "", "zzz the", "the the mat on", "猫坐在垫子上", "狗坐在垫子上", "on the mat", "rug " * 6 + "door"], ["the cat", "on the mat on the", "猫坐在"]
    docs, aim = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string")
    plain = lambda t: t.lower().split() if t.isascii() or " " in t else list(t)
    want = _plain_scores([plain(t) for t in target], [plain(t) for t in texts])
    for common in (1_000_000, 3, 0):
        got = {r["doc_id"]: r["score"] for r in domain_scores.domain_scores(docs, aim, common=common).collect()}
        assert len(got) == len(texts) and all(got[k] is None if w is None else abs(got[k] - w) < 1e-9 for k, w in enumerate(want))
    assert domain_scores.domain_scores(docs.limit(0), aim.limit(0)).count() == 0
    assert domain_scores.domain_scores(docs, aim.limit(0)).where("score is not null").count() == 8


def test_words_hash_alike_wherever_they_stand():
    words = ["a", "ab", "ba", "x" * 700_000, "ab", "\u00e9t\u00e9", *(f"w{k}" for k in range(100_000)), "ba"]
    text, got = domain_scores.text_words(["", " \n".join(words), "\t", "ab"])
    assert len(got) == len(words) + 3 and set(text) == {1, 3}
    one = {w: domain_scores.text_words([w])[1][1] for w in ("a", "ab", "ba", "x" * 700_000, "\u00e9t\u00e9", "w99999")}
    assert all(got[1 + words.index(w)] == h for w, h in one.items()) and got[-1] == one["ab"] and got[len(words)] == one["ba"]
    assert len(set(got)) == len(set(words)) + 1


def test_domain_scores_see_the_order_of_words_and_every_script(spark):
    rng = np.random.default_rng(4)
    common = "the of and to in is it was for on are with as be at by had not but from they this have or one you were all her she".split()
    for words, gap in ((common, " "), (list("天地人日月山水火木金土石田力大小中上下左右手足口目耳心王玉花"), "")):
        passages = [list(rng.choice(words, 30)) for _ in range(5)]
        texts = [gap.join(p) for p in passages] + [gap.join(rng.permutation(p)) for p in passages for _ in range(5)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        score = {r["doc_id"]: r["score"] for r in domain_scores.domain_scores(docs, docs.where("doc_id < 5").select("text")).collect()}
        assert all(score[k] < min(score[5 + 5 * k + j] for j in range(5)) for k in range(5))


def test_pipeline_stages_on_odd_rows_and_empty_tables(spark, sf0001, odd_documents):
    """Rows with nulls, repeats, very long texts and further columns, and none at all, go through every stage."""
    for docs in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf0001)
            assert name == "packing" or out.columns == docs.columns, name
            assert (out.count() == 0) == docs.isEmpty(), name


def test_pipeline_stages(spark, sf0001):
    docs = before = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.schema.names == before.schema.names, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < before.count()
