"""A quality scorer trained without hand labels.

Overlapping heuristics label every document; expectation-maximisation estimates their accuracies
from all documents. The posterior labels of a bounded sample then train a linear scorer over
hashed features of the text, which scores every document. The scorer sees finer detail than the
heuristics do: runs of four character classes and binned repetition.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.quality_rules import rule_votes
from regressa.llm.shared import document_bytes, fit_logistic, write_table
from regressa.llm.text_measures import MEASURES, measure, with_measures
from regressa.llm.weak_labels import fit_votes
from regressa.session import read_table

BUCKETS = 2048


def _class_table() -> np.ndarray:
    """Eight classes of bytes: letter, capital, digit, blank, line end, point, symbol, other."""
    table = np.full(256, 7, dtype=np.int64)
    table[0x80:] = 0
    for k, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:!?'\"()-", b"#*$%&|<>")):
        table[list(chars)] = k
    return table


CLASSES = _class_table()
#: Bucket of each run of four classes, by multiplicative hashing to 11 bits.
GRAM_BUCKETS = (np.arange(4096) * 2654435761 % 2**32) >> 21


def features(text: bytes) -> np.ndarray:
    """Hashed features of a whole text, scaled to length one."""
    codes = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    out = np.zeros(BUCKETS)
    if len(codes) >= 4:
        grams = ((codes[:-3] * 8 + codes[1:-2]) * 8 + codes[2:-1]) * 8 + codes[3:]
        found = np.bincount(grams, minlength=4096)
        np.add.at(out, GRAM_BUCKETS, found)
        out = np.sqrt(out / len(grams))
    m = dict(zip(MEASURES, measure(text)))
    for name, part, whole in (("repeats", "n_repeat_words", "n_words"), ("lines", "n_dup_lines", "n_lines"), ("variety", "n_distinct", "n_words")):
        level = 10 * m[part] // m[whole] if m[whole] else -1
        out[zlib.crc32(f"{name}:{level}".encode()) % BUCKETS] += 0.5
    out[zlib.crc32(f"length:{m['n_words'].bit_length()}".encode()) % BUCKETS] += 0.5
    return (out / np.linalg.norm(out)).astype(np.float32)


def quality_model(docs: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``kept`` (score at least 0.5).

    ``sample_rows`` bounds the rows that the linear scorer is fitted on; they are picked by a hash of
    the row. Accuracies of the heuristics come from all rows. Null texts count as empty; texts
    without a word score zero. Repeated rows and rows without an id are scored like any other. An
    empty table gives an empty result.
    """
    texts, votes = document_bytes(docs), rule_votes()
    measured = write_table(with_measures(texts).withColumns(votes).select(*votes), "quality_model")
    model, total = fit_votes(measured, list(votes)), measured.count()

    def featured(batches):
        for batch in batches:
            found = batch.column(1).to_pylist()
            rows = np.array([measure(t) for t in found], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([pa.array([features(t).tobytes() for t in found], pa.binary()),
                                              *(pa.array(rows[:, k]) for k in range(len(MEASURES)))], names=["x", *MEASURES])

    share = min(1.0, sample_rows / max(total, 1))
    picked = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1))
    sample = (picked.mapInArrow(featured, "x binary, " + ", ".join(f"{m} long" for m in MEASURES))
              .withColumns(votes).select("x", model.posterior().alias("y")).limit(2 * sample_rows).collect())
    if sample:
        coef, bias = fit_logistic(np.stack([np.frombuffer(r["x"], np.float32) for r in sample]), np.array([r["y"] for r in sample]))
    else:
        coef, bias = np.zeros(BUCKETS), 0.0

    def scored(batches):
        for batch in batches:
            found = [float(features(t) @ coef + bias) if t.strip() else -30.0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.array(found, float))))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scored, f"doc_id {kind}, score double").withColumn("kept", F.col("score") >= 0.5)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model(read_table(spark, data_dir, "documents"))
