"""Cross-entropy difference of documents under a target and a background language model.

Both are models of word pairs with absolute discounting over one vocabulary: every word that makes up
enough of the target corpus or of all documents. Other words count as one unknown word in both. A pair that
the target lacks falls back to its second word's chance, scaled so that all chances after a word sum to one;
the background model has seen every pair that it scores. A document's score is its mean loss for each word
under the target model less that under the background model: the lower, the more it reads like the target.

The difference is then a sum over the words and pairs of a document. Values of words and of common pairs are
broadcast; other pairs travel to where they are counted, so that neither a task nor the driver holds the model.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regressa.llm.shared import text_of, write_table
from regressa.session import read_table

#: What each seen word or pair gives up for unseen ones.
DISCOUNT = 0.5
#: A word is in the vocabulary if the documents hold it this often and it makes up this share of their words, or this share
#: of the target's. So each of the two adds a million words at most, and a target of up to a million words adds all of its own.
LEAST, SHARE = 5, 1e-6
#: Pairs whose values are broadcast, and documents that they are looked for in.
COMMON, SAMPLE_ROWS = 1_000_000, 20_000
#: Words that a task counts before it passes the sums on.
COUNTED = 4_000_000
#: Characters of scripts that put no blanks between words; each counts as a word.
UNSPACED = re.compile("([฀-໿က-႟ក-៿぀-ヿㇰ-ㇿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff])")
#: Bytes that are hashed together, and what separates words: blanks and control characters.
BLOCK = 1 << 18
BLANKS = bytes(32 if k < 32 else k for k in range(256))
BYTE_VALUES = np.random.default_rng(42).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums over blocks that end between words."""
    text, start, found = b" " + text.translate(BLANKS) + b" ", 0, [np.zeros(0, np.uint64)]
    while start < len(text) - 1:
        end = text.find(b" ", min(start + BLOCK, len(text) - 1))
        part = np.frombuffer(text, np.uint8, end + 1 - start, start)
        inside = part != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        powers, inverse = _powers(max(2 * BLOCK, 1 << len(part).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[part] * powers[:len(part)], dtype=np.uint64))
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
        start = end
    return _mixed(np.concatenate(found))


#: No UTF-8 text holds this byte. As a word it stands for the edge of a text, before the first word and after the last.
EDGE_BYTE = b"\xff"
EDGE = word_hashes(EDGE_BYTE)[0]
UNKNOWN = np.uint64(1)


def text_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of its text and the hash of every word; an edge opens each text that has a word."""
    lower = (t.lower() for t in texts)
    words = word_hashes(b" ".join(EDGE_BYTE + b" " + (t if t.isascii() else UNSPACED.sub(r" \1 ", t)).encode("utf-8", "surrogatepass") for t in lower))
    edge = words == EDGE
    text, filled = np.cumsum(edge) - 1, ~(edge & np.append(edge[1:], True))
    return text[filled], words[filled]


def text_pairs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word after each word, with the opening edge after the last one, and the hash of the pair."""
    after = np.roll(words, -1)
    after[np.append(text[1:] != text[:-1], True)[:len(text)]] = EDGE
    return after, _mixed(words * np.uint64(0x9E3779B97F4A7C15) + after).view(np.int64)


def _chunks(column: pa.Array):
    for start in range(0, len(column), 100):
        yield start, column.slice(start, 100).to_pylist()


def _word_counts(texts: DataFrame, job: str) -> DataFrame:
    """``word`` and ``n`` of every word in ``text``."""
    def summed(found):
        words, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    def run(batches):
        found, held = [], 0
        for batch in batches:
            for _, texts in _chunks(batch.column(0)):
                found.append(text_words(texts)[1])
                held += len(found[-1])
                if held >= COUNTED:
                    yield summed(found)
                    found, held = [], 0
        if held:
            yield summed(found)

    return write_table(texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), job)


def _vocabulary(texts: DataFrame, target: DataFrame) -> pd.DataFrame:
    """``word``, ``n`` in all documents and ``aim`` in the target of each word of the vocabulary; the last one is the unknown word."""
    seen, aimed = _word_counts(texts, "document_words"), _word_counts(target, "target_words").withColumnRenamed("n", "aim")
    total, total_aim = seen.agg(F.sum("n")).first()[0] or 0, aimed.agg(F.sum("aim")).first()[0] or 0
    found = seen.join(aimed, "word", "full").na.fill(0).where(
        (F.col("word") == int(EDGE.view(np.int64))) | ((F.col("n") >= LEAST) & (F.col("n") >= SHARE * total)) | ((F.col("aim") > 0) & (F.col("aim") >= SHARE * total_aim))).toPandas()
    others = {"word": int(UNKNOWN), "n": total - found["n"].sum(), "aim": total_aim - found["aim"].sum()}
    return pd.DataFrame({name: np.append(found[name].to_numpy(np.int64), np.int64(last)) for name, last in others.items()})


def _known(words: np.ndarray, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in the vocabulary, and their hashes with the others made unknown."""
    place = index.get_indexer(words.view(np.int64))
    return place, np.where(place < 0, UNKNOWN, words)


def _target_pairs(target: DataFrame, vocabulary: pd.DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``code`` and ``value`` that a pair of the target adds to a score, and what each word of the vocabulary adds."""
    spark, codes = target.sparkSession, vocabulary["word"].to_numpy()
    size, total = len(codes), max(vocabulary["aim"].sum(), 1)
    kinds = (vocabulary["aim"] > 0).sum()
    aim = vocabulary["aim"].to_numpy(float)
    chance = (np.maximum(aim - DISCOUNT, 0) + DISCOUNT * kinds / size) / total if kinds else np.full(size, 1 / size)
    shared = spark.sparkContext.broadcast((codes, chance))

    def run(batches):
        codes, chance = shared.value
        index = pd.Index(codes)
        for batch in batches:
            for _, texts in _chunks(batch.column(0)):
                text, words = text_words(texts)
                words = _known(words, index)[1]
                after, pairs = text_pairs(words, text)
                found, first, n = np.unique(pairs, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(words[first].view(np.int64)),
                                                  pa.array(chance[index.get_indexer(after[first].view(np.int64))]), pa.array(n)], names=["code", "word", "chance", "n"])

    pairs = write_table(target.select("text").mapInArrow(run, "code long, word long, chance double, n long")
                        .groupBy("code", "word", "chance").agg(F.sum("n").alias("n")), "target_pairs")
    # the share left for unseen pairs, against the chances of the words that would make them
    rest = write_table(pairs.groupBy("word").agg(F.sum("n").alias("seen"), (F.log(DISCOUNT * F.count("*") / F.sum("n"))
                                                 - F.log(F.greatest(1 - F.sum("chance"), F.lit(1e-12)))).alias("rest")), "target_rest")
    values = pairs.join(rest, "word").select("code", (F.col("rest") + F.log("chance") - F.log((F.col("n") - DISCOUNT) / F.col("seen"))).alias("value"))
    # one row for each word of the vocabulary at most
    rests = rest.select("word", "rest").toPandas().set_index("word")["rest"].reindex(codes).fillna(0.0).to_numpy(float)
    return write_table(values, "target_values"), -rests - np.log(chance) - np.log(np.maximum(vocabulary["n"].to_numpy(float), 1))


def _common_pairs(texts: DataFrame, vocabulary, most: int) -> DataFrame:
    """``code`` and ``n`` in all texts of the pairs that repeat most in a sample of them."""
    def counted(some: DataFrame, only) -> DataFrame:
        def run(batches):
            index, found = pd.Index(vocabulary.value[0]), []
            wanted = None if only is None else pd.Index(only.value)
            n = None if only is None else np.zeros(len(only.value) + 1, np.int64)
            for batch in batches:
                for _, texts in _chunks(batch.column(0)):
                    text, words = text_words(texts)
                    pairs = text_pairs(_known(words, index)[1], text)[1]
                    if only is None:
                        found.append(pairs)
                    else:
                        n += np.bincount(wanted.get_indexer(pairs) + 1, minlength=len(n))
            if only is None:
                codes, n = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
                held = n > 1
            else:
                codes, n = only.value, n[1:]
                held = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(codes[held]), pa.array(n[held])], names=["code", "n"])

        return some.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))

    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(texts.count(), 1)), seed=42).select("text").repartition(16)
    codes = counted(sample, None).orderBy(F.desc("n"), "code").limit(most).select("code").toPandas()["code"].to_numpy(np.int64)
    return write_table(counted(texts, texts.sparkSession.sparkContext.broadcast(codes)), "common_pairs")


def domain_scores(docs: DataFrame, target: DataFrame, common: int = COMMON) -> DataFrame:
    """``doc_id``, ``score`` and ``n_tokens`` of every row of ``docs``; ``target`` has the target corpus in ``text``.

    Tokens are the words and the end of the text. Null texts and texts without a word score null. Very long texts
    are read whole. Repeated rows and rows without an id are scored like any other. Either table may be empty.
    """
    spark = docs.sparkSession
    texts, target = docs.select("doc_id", text_of().alias("text")), target.select(text_of().alias("text"))
    vocabulary = _vocabulary(texts, target)
    aims, word_values = _target_pairs(target, vocabulary)
    words_shared = spark.sparkContext.broadcast((vocabulary["word"].to_numpy(), word_values))
    values = _common_pairs(texts, words_shared, common).join(aims, "code", "left").select(
        "code", (F.log(F.col("n") - DISCOUNT) + F.coalesce("value", F.lit(0.0))).alias("value")).toPandas()
    pairs_shared = spark.sparkContext.broadcast((values["code"].to_numpy(np.int64), np.append(values["value"].to_numpy(float), 0.0)))

    def run(batches):
        (known, word_values), (codes, values) = words_shared.value, pairs_shared.value
        known, index = pd.Index(known), pd.Index(codes)
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                text, words = text_words(texts)
                place, words = _known(words, known)
                pairs = text_pairs(words, text)[1]
                at = index.get_indexer(pairs)
                rare, rows = at < 0, batch.column(2).slice(start, 100).to_numpy()
                # one row for each text with the sum of its known values, and one for each of its other pairs
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, 100), pa.array(rows), pa.array(rows), pa.array(np.bincount(text, minlength=len(rows))),
                    pa.array(np.bincount(text, weights=word_values[place] + values[at], minlength=len(rows)).astype(float))], names=names)
                text, pairs = text[rare], pairs[rare]
                _, first, n = np.unique(pairs + text * 0x5851F42D4C957F2D, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.nulls(len(n), batch.column(0).type), pa.array(rows[text[first]]), pa.array(pairs[first]), pa.array(n),
                                                  pa.nulls(len(n), pa.float64())], names=names)

    names = ["doc_id", "row", "code", "n", "value"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    grams = (texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, f"doc_id {kind}, row long, code long, n long, value double")
             .unionByName(aims.select(F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("long").alias("row"), "code", F.lit(0).cast("long").alias("n"), "value")))
    same = Window.partitionBy("code")
    is_text = F.col("value").isNotNull()
    rare = F.col("n") * (F.log(F.col("all") - DISCOUNT) + F.coalesce("of_target", F.lit(0.0)))
    return (grams.withColumns({"all": F.sum("n").over(same), "of_target": F.max("value").over(same)}).where("row is not null")
            .groupBy("row").agg(F.first("doc_id", ignorenulls=True).alias("doc_id"), F.max(F.when(is_text, F.col("n"))).alias("n_tokens"),
                                F.sum(F.when(is_text, F.col("value")).otherwise(rare)).alias("total"))
            .select("doc_id", F.when(F.col("n_tokens") > 0, F.col("total") / F.col("n_tokens")).alias("score"), "n_tokens"))


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the benchmark passages rather than like the corpus."""
    return domain_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
