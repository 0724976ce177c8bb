"""Whole-text measures of documents, computed a record batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
FOLLOWING_BYTES = bytes(range(0x80, 0xC0))

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_distinct"]


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def repeated_window_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside five-word windows that occur at least twice, and the number of distinct words.

    Windows are numbered exactly, by pairing numbers of shorter windows; nothing is hashed.
    """
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    n = len(ids)
    if n < 6:
        return 0, len(seen)
    two = _ranks(ids[:-1] * n + ids[1:])
    four = _ranks(two[:-2] * n + two[2:])
    if four.max() == len(four) - 1:
        return 0, len(seen)
    five = _ranks(four[:-1] * n + ids[4:])
    again = np.bincount(five)[five] > 1
    edges = np.zeros(n + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + 5, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum()), len(seen)


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    without = lambda chars: size - len(text.translate(None, chars))
    repeats, distinct = repeated_window_words(words)
    return (len(words), size - without(BLANKS) - without(FOLLOWING_BYTES), without(SYMBOLS), len(lines) - len(set(lines)),
            repeats, len(lines), without(UPPER), without(LOWER), distinct)


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each row of ``document_bytes``."""
    def run(batches):
        for batch in batches:
            found = np.array([measure(t) for t in batch.column(1).to_pylist()], dtype=np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[:, k]) for k in range(len(MEASURES)))], names=["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
