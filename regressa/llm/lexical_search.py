"""Ranked search: the documents that match each query best, by the words they share.

A word weighs more the fewer documents hold it, and repeats count less and less, in long documents
least. Only words of the queries matter, so a document is reduced to how often it has each of them.
Documents that agree in these counts and in their length factor form a class: it is scored once and
then replaced by its members.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regressa.llm.shared import document_bytes, small_side, text_of, write_table
from regressa.session import read_table

TOP = 50
#: UTF-8 bytes of queries that are searched in one go; more queries take more passes.
QUERY_BYTES = 8 << 20
#: Texts are split into words in parts of about this size.
PART_BYTES = 1 << 20
#: Pairs of a document's word and a query that are scored at once.
PAIRS = 2_000_000

_BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Blanks for everything that ends a word, small letters for A to Z. Bytes of other characters stay.
FOLD = bytes.maketrans(_BREAKS + bytes(range(65, 91)), b" " * len(_BREAKS) + bytes(range(97, 123)))


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists of bounded size."""
    folded, start = text.translate(FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + PART_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


class Queries:
    """Queries as numbered words, with the queries that hold each word."""

    def __init__(self, items: list[tuple]):
        self.ids = [item for item, _ in items]
        sets = [sorted({w for part in words_of(text) for w in part}) for _, text in items]
        self.words = {w: k for k, w in enumerate(dict.fromkeys(w for s in sets for w in s))}
        pairs = sorted((self.words[w], q) for q, s in enumerate(sets) for w in s)
        self.query = np.array([q for _, q in pairs], dtype=np.int64)
        self.held = np.bincount([w for w, _ in pairs], minlength=len(self.words)).astype(np.int64)
        self.first = np.cumsum(self.held) - self.held


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(id, UTF-8 text) of all queries, in blocks of about ``QUERY_BYTES``."""
    block, size = [], 0
    for row in queries.select("item_id", text_of().cast("binary").alias("text")).toLocalIterator():
        block.append((row["item_id"], bytes(row["text"])))
        size += len(block[-1][1])
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``bag`` of each row: pairs of 32-bit integers, a word's number and its count, by number."""
    def run(batches):
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column(1):
                n, found = 0, Counter()
                for part in words_of(text.as_py()):
                    n += len(part)
                    found.update(filter(words.__contains__, part))
                lengths.append(n)
                bags.append(np.array(sorted((words[w], k) for w, k in found.items()), dtype="<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())],
                                             names=["doc_id", "n_words", "bag"])

    rows = document_bytes(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, n_words long, bag binary")


def _pairs(bags: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bags), dtype="<i4").reshape(-1, 2).astype(np.int64)


def documents_with(counted: DataFrame, n_words: int) -> np.ndarray:
    """For each word of the queries, the number of documents that hold it."""
    def run(batches):
        total = np.zeros(n_words, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0).to_pylist())[:, 0], minlength=n_words)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "n"])

    found = np.zeros(n_words, dtype=np.int64)
    for row in counted.select("bag").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row["word"]] = row["n"]
    return found


def best_classes(classes: DataFrame, queries: Queries, weights: np.ndarray, top: int) -> DataFrame:
    """``query``, ``score``, ``first_id`` and ``class`` of the best classes of each part of the table.

    ``classes`` has ``first_id``, ``class``, ``length_factor`` and ``bag``. Equal scores go by ``first_id``, the
    class's least document: a document among the best is in one of the ``top`` best classes.
    """
    n = len(queries.ids)
    rows_at_once = max(1, PAIRS // max(1, len(queries.query)))

    def best(found: np.ndarray) -> np.ndarray:
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], np.arange(n))
        return found[np.arange(len(found)) - starts[found[:, 0]] < top]

    def run(batches):
        kept, least = np.zeros((0, 4), dtype=np.int64), np.ones(n, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                first, label, factor, bags = (batch.column(k).slice(at, rows_at_once) for k in range(4))
                first, label, factor, bags = first.to_numpy(), label.to_numpy(), factor.to_numpy(), bags.to_pylist()
                word, tf = _pairs(bags).T
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                value = weights[word] * (1_000_000_000 * tf // (1000 * tf + 20 * factor[row]))
                many = queries.held[word]
                place = np.arange(many.sum()) + np.repeat(queries.first[word] - (np.cumsum(many) - many), many)
                # sums stay far below 2**53, so they are exact in doubles
                scores = np.bincount(np.repeat(row, many) * n + queries.query[place], np.repeat(value, many), len(bags) * n)
                scores = scores.astype(np.int64).reshape(-1, n)
                row, query = np.nonzero(scores >= least)
                kept = np.concatenate([kept, np.stack([query, scores[row, query], first[row], label[row]], axis=1)])
                if len(kept) > 4 * top * n:
                    kept = best(kept)
                    full = np.bincount(kept[:, 0], minlength=n) == top
                    last = np.searchsorted(kept[:, 0], np.arange(n), side="right") - 1
                    least[full] = kept[last[full], 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(kept).T], names=["query", "score", "first_id", "class"])

    return classes.select("first_id", "class", "length_factor", "bag").mapInArrow(run, "query long, score long, first_id long, class long")


def _search(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    spark, queries = docs.sparkSession, Queries(items)
    counted = write_table(word_counts(docs, queries.words), "search_counts")
    n_docs, all_words = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = documents_with(counted, len(queries.words))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
    factor = F.expr(f"50 + CAST(50 * CAST(n_words AS DECIMAL(18, 0)) * {n_docs} AS DECIMAL(38, 0)) DIV {max(1, all_words)}")
    matching = counted.where("doc_id IS NOT NULL AND length(bag) > 0").withColumn("length_factor", factor.cast("long"))
    matching = matching.withColumn("class", F.xxhash64("bag", "length_factor"))
    # the hash deals documents out, bag and factor decide; only the first members of a class can be among the best
    alike = Window.partitionBy("class", "bag", "length_factor").orderBy("doc_id")
    members = write_table(matching.select("doc_id", "class", "bag", "length_factor", F.row_number().over(alike).alias("place"),
                                          F.first("doc_id").over(alike).alias("first_id")).where(F.col("place") <= top), "search_classes")
    rank = lambda tie: F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), tie)).alias("rank")
    scored = best_classes(members.where("place = 1"), queries, weights, top)
    leading = write_table(scored.select("*", rank("first_id")).where(F.col("rank") <= top).drop("rank"), "search_leading")
    found = members.select("doc_id", "class", "first_id").join(small_side(leading, 32), ["class", "first_id"])
    numbers = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return (found.select("query", "doc_id", "score", rank("doc_id"))
            .where(F.col("rank") <= top).join(numbers, "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each query with a score above 0.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII; only A to Z are
    lower-cased. Equal scores go by ascending ``doc_id``, an integer. Null texts have no words. Repeated
    documents are ranked each, and rows without an id count in the statistics but are not returned.
    Queries without a match have no rows, and empty tables give an empty result. Columns other than
    ids and ``text`` are not read.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for items in query_blocks(queries):
        result = result.unionByName(_search(docs, items, top))
    return result


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
