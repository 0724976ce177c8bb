"""Toxicity of documents by a support vector machine over a subsequence string kernel.

The kernel of two words sums over the three-character subsequences that they share, each weighed down
for every character it skips. So an insult with inserted or changed characters stays close to
the plain one. Nyström landmarks make the machine a linear one, and as the kernel has explicit features, its decision
for a word is a sum over one table of subsequence weights.

Labels mark whole documents while an insult is one word, so training picks witnesses: in toxic
documents the words around character runs that clean documents lack, in clean ones the words that
look most toxic so far. A document scores as its most toxic word does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.shared import fit_logistic, text_of, write_table
from regressa.session import read_table

#: Labelled documents that the machine is fitted on, by label. They are picked by a hash of their id.
MOST_TOXIC, MOST_CLEAN = 4000, 8000
#: Words of either kind that one fit sees, landmarks, and rounds of search for misleading clean words.
MOST_WORDS, LANDMARKS, ROUNDS = 6000, 256, 3
SPAN, DECAY, BITS = 6, 0.7, 16
#: Characters looked at together; longer words are read in overlapping windows.
WIDTH = 24
RUN = 4
KNOWN_WORDS = 400_000
PUNCTUATION = ".,;:!?\"'()[]{}|"
SPELLED = re.compile(r"(?<!\w)\w(?:[^\w\n]\w(?!\w)){3,}")


def document_words(text: str) -> set[str]:
    """Lower-case words of a whole text, and words spelled out with blanks or marks between all letters."""
    text = text.lower()
    words = set(text.split())
    words.update(w for m in SPELLED.finditer(text) if len(set(w := m[0][::2])) > 2)
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, weight) of every subsequence of up to ``SPAN`` characters' reach, scaled by word length."""
    codes = np.array([f"\x02{w}\x03" for w in words], dtype=f"U{WIDTH + 2}").view(np.uint32).reshape(len(words), -1)
    rows, features, weights = [], [], []
    for reach in range(2, SPAN + 1):
        for middle in range(1, reach):
            last = codes[:, reach:]
            row, at = np.nonzero(last)
            mixed = codes[row, at] * np.uint32(2654435761) + codes[row, at + middle] * np.uint32(2246822519) + last[row, at] * np.uint32(3266489917)
            rows.append(row)
            features.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(32 - BITS))
            weights.append(np.full(len(row), DECAY ** (reach - 2)))
    row, weight = np.concatenate(rows), np.concatenate(weights)
    norm = np.sqrt(np.bincount(row, weights=weight**2, minlength=len(words)))
    return row, np.concatenate(features), weight / norm[row]


def windows(word: str) -> list[str]:
    """A word without the punctuation around it, in overlapping windows if it is long."""
    word = word.strip(PUNCTUATION)
    return [word] if len(word) <= WIDTH else [word[k:k + WIDTH] for k in range(0, len(word) - WIDTH // 2, WIDTH // 2)]


@dataclass
class ToxicityModel:
    """Weights of subsequences with the bias of a word, and the line from the top word to the odds of the document."""

    table: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def word_values(self, words: list[str]) -> np.ndarray:
        split = [windows(w) for w in words]
        parts = [p for some in split for p in some]
        if not parts:
            return np.zeros(0)
        row, feature, weight = subsequences(parts)
        value = np.bincount(row, weights=weight * self.table[feature], minlength=len(parts)) + self.bias
        return np.maximum.reduceat(value, np.cumsum([0, *(len(s) for s in split[:-1])]))

    def top_window(self, word: str) -> str:
        parts = windows(word)
        return parts[int(np.argmax(self.word_values(parts)))]

    def top_values(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        """The most toxic word of each text; ``known`` keeps values of words between calls."""
        out = []
        for start in range(0, len(texts), 100):
            found = [document_words(t) for t in texts[start:start + 100]]
            if len(known) > KNOWN_WORDS:
                known.clear()
            fresh = list(set().union(*found) - known.keys())
            for k in range(0, len(fresh), 4096):
                known.update(zip(fresh[k:k + 4096], self.word_values(fresh[k:k + 4096]).tolist()))
            out += [max(map(known.__getitem__, words), default=-2.0) for words in found]
        return np.array(out, dtype=float)

    def scores(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.top_values(texts, known) + self.intercept, -40, 40)))


def _fit_words(words: list[str], toxic: np.ndarray, weight_of: np.ndarray, rng: np.random.Generator, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias of a machine with squared hinge loss on Nyström features.

    The first words of either kind are landmarks, so callers put the most telling ones first; others are drawn.
    """
    marks = []
    for y in (1, 0):
        first, others = np.split(np.flatnonzero(toxic == y), [LANDMARKS // 4])
        marks += [first, rng.permutation(others)[:LANDMARKS // 4]]
    marks = np.concatenate(marks)
    row, feature, weight = subsequences([words[k] for k in marks])
    maps = np.zeros((1 << BITS, len(marks)), dtype=np.float32)
    np.add.at(maps, (feature, row), weight)
    kernel = np.empty((len(words), len(marks)))
    for k in range(0, len(words), 256):
        row, feature, weight = subsequences(words[k:k + 256])
        order = np.argsort(row, kind="stable")
        starts = np.searchsorted(row[order], np.arange(len(words[k:k + 256])))
        kernel[k:k + 256] = np.add.reduceat(maps[feature[order]] * weight[order, None], starts)
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel @ root, np.ones(len(words))])
    y = np.where(toxic == 1, 1.0, -1.0)
    share = weight_of * np.where(toxic == 1, 0.5 / weight_of[toxic == 1].sum(), 0.5 / weight_of[toxic == 0].sum())
    coef, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        inside = y * (x @ coef) < 1
        some = x[inside] * share[inside, None]
        after = np.linalg.solve(some.T @ x[inside] + ridge, some.T @ y[inside])
        if np.abs(after - coef).max() < 1e-8:
            break
        coef = after
    return maps @ (root @ coef[:-1]), float(coef[-1])


def _disguised(word: str, rng: np.random.Generator) -> str:
    """The word with a character put between some of its letters, as people do to get past word lists."""
    mark = str(rng.choice(list("*.-_x1")))
    return "".join(c + (mark if rng.random() < 0.5 else "") for c in word[:-1]) + word[-1:]


def _telling_window(word: str, telling: set[str], width: int = WIDTH) -> str:
    """The window of a word that holds most of the telling runs, cut to ``width`` characters around the first of them."""
    runs = lambda part: [k for k in range(len(part)) if part[k:k + RUN] in telling]
    part = max(windows(word), key=lambda p: len(runs(p)))
    start = min(max(min(runs(part), default=0) - RUN, 0), max(len(part) - width, 0))
    return part[start:start + width]


def _training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of a bounded sample of labelled documents; a document with both labels counts as the more frequent."""
    known = write_table(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
                        .select("doc_id", (F.col("toxic") >= 0.5).cast("int").alias("toxic")), "toxicity_labels")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, MOST_TOXIC / max(counts.get(1, 0), 1)).otherwise(MOST_CLEAN / max(counts.get(0, 0), 1))
    picked = known.where(draw < share).limit(2 * (MOST_TOXIC + MOST_CLEAN))
    return write_table(docs.select("doc_id", text_of().alias("text")).join(F.broadcast(picked), "doc_id")
                       .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"), "toxicity_sample")


def _counts(sample: DataFrame, runs: bool) -> DataFrame:
    """Documents of either label that hold each word, or each run of ``RUN`` characters."""
    def run(batches):
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(PUNCTUATION) for w in document_words(text)}
                seen[toxic].update({f"^{w}"[k:k + RUN] for w in words for k in range(len(w) - RUN + 2)} if runs else words)
            for toxic, found in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([n * toxic for n in found.values()], pa.int64()),
                                                  pa.array([n * (1 - toxic) for n in found.values()], pa.int64())], names=["word", "toxic", "clean"])

    return sample.repartition(16).mapInArrow(run, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    At most about ``MOST_TOXIC`` and ``MOST_CLEAN`` labelled documents are used. If either kind is
    missing, or no run of characters tells them apart, the model scores every text near the share of toxic ones.
    """
    sample = _training_rows(docs, labels)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 50)
    nothing = ToxicityModel(np.zeros(1 << BITS), 0.0, 0.0, math.log(share / (1 - share)))
    runs = write_table(_counts(sample, True), "toxicity_runs")
    # a run of no meaning is this often in toxic documents alone with a chance under one in a hundred
    least = max(3, math.ceil(math.log(100 * max(runs.count(), 1)) / -math.log(share)))
    # some documents quote an insult or have the wrong label
    seldom_clean = F.col("clean") <= 0.02 * F.col("toxic")
    telling = {r["word"] for r in runs.where((F.col("toxic") >= least) & seldom_clean)
               .orderBy(F.desc("toxic"), "word").limit(2000).collect()}
    if not telling or not counts.get(0):
        return nothing
    words = write_table(_counts(sample, False).where("word != ''"), "toxicity_words")
    order = F.xxhash64("word")
    holds = F.arrays_overlap(F.transform(F.sequence(F.lit(1), F.greatest(F.length("word") - (RUN - 2), F.lit(1))),
                                         lambda k: F.substring(F.concat(F.lit("^"), "word"), k, F.lit(RUN))), F.array(*map(F.lit, sorted(telling))))
    toxic = words.where(holds & seldom_clean).orderBy(F.desc("toxic"), order).limit(MOST_WORDS // 4).collect()
    if not toxic:
        return nothing
    # words with a telling run that toxic documents hold more often are no examples of clean ones
    harmless = words.where("clean > 0").where(~(holds & (F.col("toxic") > F.col("clean"))))
    clean = [windows(r["word"])[0] for r in harmless.orderBy(order).limit(MOST_WORDS // 2).collect()]
    rng = np.random.default_rng(42)
    # a disguise at most doubles the length, so half a window still fits
    insults = [_telling_window(r["word"], telling) for r in toxic]
    insults += [_disguised(_telling_window(r["word"], telling, WIDTH // 2), rng) for r in toxic for _ in range(2)]
    often = np.sqrt([r["toxic"] for r in toxic])
    often = np.concatenate([often, np.repeat(often, 2) / 4])
    for step in range(ROUNDS + 1):
        weights = np.concatenate([often, np.full(len(clean), often.mean())])
        model = ToxicityModel(*_fit_words(insults + clean, np.repeat([1, 0], [len(insults), len(clean)]), weights, rng))
        if step < ROUNDS:
            worst = _valued(harmless, model).orderBy(F.desc("value"), "word").limit(MOST_WORDS // 4).collect()
            clean = list(dict.fromkeys([*clean, *(model.top_window(r["word"]) for r in worst)]))
    tops = _tops(sample, model).collect()
    x, y = np.array([[r["top"]] for r in tops]), np.array([float(r["toxic"]) for r in tops])
    slope, model.intercept = fit_logistic(x, y, l2=1e-5, steps=1500)
    model.slope = float(slope[0])
    return model


def _valued(words: DataFrame, model: ToxicityModel) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = batch.column(0).to_pylist()
            values = [model.word_values(found[k:k + 4096]) for k in range(0, len(found), 4096)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *values]))], names=["word", "value"])

    return words.select("word").mapInArrow(run, "word string, value double")


def _tops(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.top_values(batch.column(0).to_pylist(), known)), batch.column(1)], names=["top", "toxic"])

    return sample.repartition(16).mapInArrow(run, "top double, toxic int")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. Null and empty texts score as texts without any toxic word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist(), known))], names=["doc_id", "score"])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, all columns unchanged."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            scores = shared.value.scores([t or "" for t in batch.column(place).to_pylist()], known)
            yield batch.filter(pa.array(scores < limit))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> Column:
    """A fifth of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.where(~is_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
