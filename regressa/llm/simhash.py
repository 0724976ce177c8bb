"""Near-duplicate documents by SimHash fingerprints, searched through vantage-point trees.

Fingerprints within ``distance`` bits of each other differ by at most a third of that in one of three
blocks of bits. Each block has a vantage-point tree: a node sends fingerprints near its vantage point
one way and the others the other way, and the leaves are shards. By the triangle inequality only
fingerprints close to a node's border can have a partner across it; these visit the other side too.
Shards then compare whole fingerprints, each on its own. Three small blocks prune far better than
whole fingerprints, most of which are about equally far from any vantage point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.components import connected_components
from regressa.llm.near_links import links, split_cells
from regressa.llm.shared import document_bytes, small_side, text_of, write_table
from regressa.session import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
#: (shift, width) of the blocks of bits.
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that the trees' borders are fitted on, and those aimed at in a shard.
SAMPLE_ROWS = 100_000
SHARD_ROWS = 500


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes: bit by bit the majority over the hashes of all word shingles of a text."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return bytes(8)
    joined, size = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts, ends = (ends - size).tolist(), ends.tolist()
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, count, 16384):
        hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts[k:min(k + 16384, count)], ends[k:k + 16384])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of each row."""
    def run(batches):
        for batch in batches:
            found = b"".join([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], names=["doc_id", "bits"])

    return document_bytes(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


@dataclass
class Node:
    """Values up to ``border`` bits from ``vantage`` go to ``inner``; a leaf has only its ``shard``."""

    shard: int = -1
    vantage: int = 0
    border: int = 0
    inner: Node | None = None
    outer: Node | None = None


def grow_tree(sample: np.ndarray, leaves: float, radius: int, rng: np.random.Generator, numbers: list[int]) -> Node:
    """A tree with about ``leaves`` shards. Borders lie where few of the sample would have to visit the other side."""
    node = Node()
    if leaves >= 2 and len(sample) >= 8:
        best = None
        for vantage in rng.choice(sample, 6):
            far = np.bitwise_count(sample ^ vantage)
            below = np.cumsum(np.bincount(far, minlength=66)) / len(far)
            for border in range(65):
                share = below[border]
                if 0.25 <= share <= 0.75:
                    crossing = below[min(border + radius, 65)] - (below[border - radius] if border >= radius else 0)
                    cost = crossing + 0.3 * abs(share - 0.5)
                    if best is None or cost < best[0]:
                        best = (cost, int(vantage), border, far <= border)
        if best:
            _, node.vantage, node.border, near = best
            share = near.mean()
            node.inner = grow_tree(sample[near], leaves * share, radius, rng, numbers)
            node.outer = grow_tree(sample[~near], leaves * (1 - share), radius, rng, numbers)
            return node
    node.shard = numbers[0]
    numbers[0] += 1
    return node


def route(node: Node, values: np.ndarray, rows: np.ndarray, home: np.ndarray, radius: int, out: list) -> None:
    """Appends (shard, rows, home) for every shard that the values belong to or visit."""
    if not len(rows):
        return
    if node.inner is None:
        out.append((node.shard, rows, home))
        return
    far = np.bitwise_count(values ^ node.vantage).astype(np.int64)
    inside = far <= node.border
    to_inner = np.where(home, inside, far <= node.border + radius)
    to_outer = np.where(home, ~inside, far > node.border - radius)
    crossing = home & inside & (far > node.border - radius)  # each pair across a border needs one of its two to visit
    route(node.inner, values[to_inner], rows[to_inner], home[to_inner], radius, out)
    to_outer |= crossing
    route(node.outer, values[to_outer], rows[to_outer], (home & ~crossing)[to_outer], radius, out)


def near_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (``a``, ``b``) that connect all ``bits`` of the written table ``distinct`` within ``distance``."""
    total = distinct.count()
    radius = distance // len(BLOCKS)
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * SAMPLE_ROWS).toPandas()
    sample, numbers, rng = sample["bits"].to_numpy(np.int64).view(np.uint64), [0], np.random.default_rng(42)
    cut = lambda bits, block: ((bits >> np.uint64(block[0])) & np.uint64((1 << block[1]) - 1)).astype(np.int64)
    trees = [grow_tree(cut(sample, block), total / SHARD_ROWS, radius, rng, numbers) for block in BLOCKS]

    def sharded(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy()
            out: list = []
            for block, tree in zip(BLOCKS, trees):
                route(tree, cut(bits.view(np.uint64), block), np.arange(len(bits)), np.ones(len(bits), bool), radius, out)
            for k in range(0, len(out), 2000):
                some = out[k:k + 2000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([np.full(len(rows), shard, np.int32) for shard, rows, _ in some])),
                    pa.array(bits[np.concatenate([rows for _, rows, _ in some])]),
                    pa.array(np.concatenate([home for _, _, home in some]))], names=["cell", "bits", "home"])

    def linked(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        order = np.argsort(~home, kind="stable")
        bits = table["bits"].to_numpy()[order]
        own = int(home.sum())
        x = bits.view(np.uint64)
        (a, b), _ = links(own, len(x), lambda p, q: np.bitwise_count(x[p][:, None] ^ x[q][None, :]) <= distance)
        return pa.table({"a": bits[a], "b": bits[b]})

    rows = split_cells(distinct.select("bits").mapInArrow(sharded, "cell int, bits long, home boolean"), "bits")
    return (rows.select("cell", "part_a", "part_b", "bits", "home").groupBy("cell", "part_a", "part_b")
            .applyInArrow(linked, "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and the group (``root``) and ``component_id`` of each fingerprint."""
    prints = write_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_table(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(near_fingerprints(distinct, distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = write_table(
        distinct.join(rooted.select("bits", "root"), "bits", "left").join(least, "root", "left")
        .select("bits", F.coalesce("root", "bits").alias("root"),
                F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id")), "fingerprint_groups")
    return prints, small_side(groups, 48)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id reachable. Texts without words (null, empty, blank) have fingerprint zero and are
    linked like others. Equal fingerprints are compared once. Rows without an id count in links but
    never name a component, unless no row of it has an id; then it is null.
    """
    prints, groups = _grouped(docs, shingle_words, distance)
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Rows without an id stay, as nothing tells them apart. Rows that repeat an id are judged by their own
    texts: each belongs to the group of its text, and if several share the smallest id of a group, one
    stays. An empty table gives an empty result.
    """
    prints, groups = _grouped(docs, shingle_words, distance)
    ids = write_table(prints.join(groups, "bits").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
                      .where("doc_id is not null and (rows > 1 or component_id != doc_id)"), "repeated_documents")
    single = docs.join(small_side(ids, 32).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    again = (docs.join(small_side(ids.where("rows > 1"), 32).select("doc_id"), "doc_id", "left_semi")
             .select(F.xxhash64("doc_id", text_of()).alias("key"), F.struct("text", *[c for c in docs.columns if c != "text"]).alias("row")))
    texts = again.groupBy("key").agg(F.min("row").alias("row"))
    own = fingerprints(texts.select(F.struct("key", F.col("row.doc_id").alias("id")).alias("doc_id"), "row.text"), shingle_words).select("doc_id.*", "bits")
    first = write_table(own.join(groups, "bits").where("id = component_id").groupBy("root").agg(F.min("key").alias("key")), "repeated_texts")
    return single.unionByName(texts.join(small_side(first, 32).select("key"), "key", "left_semi").select("row.*").select(*docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
