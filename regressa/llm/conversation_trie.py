"""The prefix trie of conversations: which openings they share, and how much text a shared prefix saves.

A burst trie. A container holds the rest of all conversations that begin alike. Containers with too
many turns burst by the next turn, level for level, and leave a head in their place; a head only has
sums, so its members never meet in one task. What remains is small: each container is dealt to a
task, its conversations are sorted, and one sweep over them yields the nodes.

An opening is known by two 64-bit digests, each the exclusive or of hashes of its turns with their
places. They combine in any grouping, so even a single conversation of any length is digested in
parallel, and the sizes of all containers at all levels come from one aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regressa.llm.shared import small_side, text_of, write_table

#: A container bursts beyond this number of turns.
CONTAINER_TURNS = 10_000
#: Conversation ids that are joined to one text before they are hashed.
IDS_AT_ONCE = 10_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NAMES = [field.split()[0] for field in NODE.split(", ")]
SUMS = ("n_children", "n_leaves", "saved_tokens")


def numbered_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for the start of each conversation (``depth`` 0) and for each turn (``depth`` from 1).

    ``n_left`` counts the rows from here to the end, ``bytes`` is the UTF-8 length of the text, and
    ``word_a`` and ``word_b`` are hashes of role and text. The order is cut into ranges, so a long
    conversation spreads over tasks.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    role, text = text_of("role"), text_of()
    own = turns.select(F.col("conv_id").cast("long"), F.lit(1).alias("_own"), "turn", F.xxhash64(role, text).alias("word_a"),
                       F.xxhash64(F.lit("b"), text, role).alias("word_b"), F.octet_length(text).cast("long").alias("bytes"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    starts = ids.distinct().select(F.col("conv_id").cast("long"), F.lit(0).alias("_own"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                   *[F.lit(0).cast("long").alias(c) for c in ("word_a", "word_b", "bytes")])
    order = ["conv_id", "_own", "turn", "word_a", "word_b"]
    rows = own.unionByName(starts).where("conv_id IS NOT NULL")
    ranges = write_table(rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "trie_turns")
    whole = Window.partitionBy("conv_id")
    # only conversations that go on into another range, so at most two rows for each range
    cuts = ranges.groupBy("conv_id", "_range").agg(F.count("*").alias("_n")).select(
        "conv_id", "_range", "_n", F.sum("_n").over(whole).alias("_all"),
        F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")).where("_n < _all").drop("_n")
    here = Window.partitionBy("conv_id", "_range")
    depth = F.row_number().over(here.orderBy(*order)) - 1
    return (ranges.select("*", depth.alias("_place"), F.count("*").over(here).alias("_n"))
            .join(F.broadcast(cuts), ["conv_id", "_range"], "left")
            .withColumn("depth", F.col("_place") + F.coalesce("_before", F.lit(0)))
            .withColumn("n_left", F.coalesce("_all", "_n") - F.col("depth"))
            .withColumn("_cut", F.col("_all").isNotNull())
            .select("conv_id", "_range", "_cut", "depth", "n_left", "bytes", "word_a", "word_b"))


def openings(numbered: DataFrame) -> DataFrame:
    """Digests of the opening that ends at each row (``a``, ``b``) and of the one before it (``up_a``, ``up_b``)."""
    def place(*cols) -> Column:
        return F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", *cols))

    rows = write_table(numbered.select("*", place("word_a", "word_b").alias("_a"), place("word_b", "word_a").alias("_b"))
                       .drop("word_a", "word_b"), "trie_places")
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.where("_cut").groupBy("conv_id", "_range").agg(F.bit_xor("_a").alias("_a"), F.bit_xor("_b").alias("_b")).select(
        "conv_id", "_range", F.bit_xor("_a").over(earlier).alias("_from_a"), F.bit_xor("_b").over(earlier).alias("_from_b"))
    here = Window.partitionBy("conv_id", "_range").orderBy("depth")
    so_far = lambda c: F.bit_xor(c).over(here)
    joined = rows.select("*", so_far("_a").alias("_to_a"), so_far("_b").alias("_to_b")).join(F.broadcast(cuts), ["conv_id", "_range"], "left")
    node = {c: F.col(f"_to_{c}").bitwiseXOR(F.coalesce(f"_from_{c}", F.lit(0).cast("long"))) for c in "ab"}
    up = {c: F.when(F.col("depth") > 0, node[c].bitwiseXOR(F.col(f"_{c}"))) for c in "ab"}
    return joined.select("conv_id", "depth", "n_left", "bytes", node["a"].alias("a"), node["b"].alias("b"),
                         up["a"].alias("up_a"), up["b"].alias("up_b"))


def ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def sweep(conversations: list[tuple[list, int, list[int]]], depth: int) -> Iterator[list]:
    """Nodes of a container (columns as in ``NODE``), its top last and without a parent.

    A conversation is (openings from the top down, id, bytes of its turns). In sorted order those
    that share an opening are neighbours, so a stack holds the open nodes.
    """
    stack: list[tuple] = []

    def close() -> Iterator[list]:
        _, size, ends, children = stack.pop()
        members = len(ends) + sum(c[3] for c in children)
        first = min([*ends, *(c[0] for c in children)])
        for child in children:
            child[2] = first
            yield child
        node = [first, depth + len(stack), None, members, len(children), sum(c[5] for c in children) or 1,
                (members - 1) * size + sum(c[6] for c in children), ids_digest(ends)]
        if stack:
            stack[-1][3].append(node)
        else:
            yield node

    for path, conv, sizes in sorted(conversations):
        shared = 0
        while shared < min(len(stack), len(path)) and stack[shared][0] == path[shared]:
            shared += 1
        while len(stack) > shared:
            yield from close()
        stack += [(opening, size, [], []) for opening, size in zip(path[shared:], sizes[shared:])]
        stack[-1][2].append(conv)
    while stack:
        yield from close()


def _swept(rows: DataFrame) -> DataFrame:
    """Nodes of all containers; the top of each has the digests of the head above it."""
    # a conversation has fewer rows below the heads than a container may hold
    down = Window.partitionBy("conv_id").orderBy("depth")
    keyed = rows.select("*", *[F.first(c).over(down).alias(f"_{c}") for c in "ab"])
    columns = ["_a", "_b", "conv_id", "depth", "a", "b", "bytes", "up_a", "up_b"]
    types = [pa.string() if name == "ends_sha256" else pa.int64() for name in [*NAMES, "up_a", "up_b"]]

    def run(batches):
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held = []
        for _, container in groupby(turns, itemgetter(0, 1)):
            conversations, top = [], None
            for conv, own in groupby(container, itemgetter(2)):
                own = list(own)
                top = top or own[0]
                conversations.append(([r[4:6] for r in own], conv, [r[6] for r in own]))
            for node in sweep(conversations, top[3]):
                held.append([*node, *(top[7:] if node[1] == top[3] else (None, None))])
            if len(held) >= CONTAINER_TURNS:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), types)], names=[*NAMES, "up_a", "up_b"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), types)], names=[*NAMES, "up_a", "up_b"])

    return (keyed.select(*columns).repartition("_a", "_b").sortWithinPartitions("_a", "_b", "conv_id", "depth")
            .mapInArrow(run, f"{NODE}, up_a long, up_b long"))


def _ends(rows: DataFrame) -> DataFrame:
    """``a``, ``b`` and the digest of the ids of all conversations that end there, however many.

    A digest has to read the ids in order, so they come as texts of many ids and pass through one at a time.
    """
    many = rows.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("_block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        texts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (a, b), group in groupby(texts, itemgetter(0, 1)):
            digest = hashlib.sha256(next(group)[2].encode())
            for _, _, ids in group:
                digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"a": [a], "b": [b], "ends_sha256": [digest.hexdigest()]})

    return (many.repartition("a", "b").sortWithinPartitions("a", "b", "_block").select("a", "b", "ids")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def _up(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` keyed as the node above, to join it to the nodes below."""
    return df.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), *cols)


def subtree_sums(heads: DataFrame, sums: tuple[str, ...]) -> DataFrame:
    """``a``, ``b`` and each of ``sums`` added up over the node and all below it.

    Each step doubles how far down a sum reaches, so deep tries take few steps.
    """
    now = write_table(heads.select("a", "b", "up_a", "up_b", *sums), "trie_sums")
    while not now.where("up_a IS NOT NULL").isEmpty():
        below = now.where("up_a IS NOT NULL").groupBy("up_a", "up_b").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        further = _up(small_side(now, 64), F.col("up_a").alias("_up_a"), F.col("up_b").alias("_up_b"))
        linked = now.join(further, ["up_a", "up_b"], "left")
        now = write_table(linked.join(below.withColumnsRenamed({"up_a": "a", "up_b": "b"}), ["a", "b"], "left").select(
            "a", "b", F.col("_up_a").alias("up_a"), F.col("_up_b").alias("up_b"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]), "trie_sums")
    return now.select("a", "b", *sums)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids,
    which have no turns. A node has the smallest id that begins so (``conv_id``), its ``depth`` in
    turns, the ``conv_id`` of the node above, the numbers of conversations, of children and of
    childless nodes at or below it, the bytes that storing each shared turn once saves there
    (``saved_tokens``), and a digest of the ids that end at it.

    Turns are ordered by ``turn``, null first; equal ones in a fixed order of their contents. Null roles
    and texts count as empty. A repeated row is a turn of its own. Rows without ``conv_id`` are left out,
    as nodes are named by ids. Without conversations there are no nodes. Other columns are not read.
    """
    rows = write_table(openings(numbered_turns(turns, conversations)), "trie_openings")
    heads = write_table(
        rows.groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
            F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.sum("n_left").alias("_size")).where(F.col("_size") > container_turns),
        "trie_heads")
    known = small_side(heads, 80)
    swept = write_table(_swept(rows.join(known.select("a", "b"), ["a", "b"], "left_anti")), "trie_nodes")
    tops = swept.where("up_a IS NOT NULL")
    above = _up(known, F.col("conv_id").alias("_above"))
    named = tops.join(above, ["up_a", "up_b"]).withColumn("parent_conv_id", F.col("_above"))

    below = tops.select("up_a", "up_b", "n_leaves", "saved_tokens").unionByName(
        heads.where("up_a IS NOT NULL").select("up_a", "up_b", *[F.lit(0).cast("long").alias(c) for c in SUMS[1:]]))
    below = below.groupBy("up_a", "up_b").agg(F.count("*").alias("n_children"), *[F.sum(c).alias(f"_{c}") for c in SUMS[1:]])
    full = write_table(heads.join(below.withColumnsRenamed({"up_a": "a", "up_b": "b"}), ["a", "b"], "left").select(
        *heads.columns, F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("_n_leaves", F.lit(1)).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes") + F.coalesce("_saved_tokens", F.lit(0))).alias("saved_tokens")), "trie_heads")
    ends = _ends(rows.where("n_left = 1").join(known.select("a", "b"), ["a", "b"]))
    whole = (full.drop("n_leaves", "saved_tokens").join(subtree_sums(full, SUMS[1:]), ["a", "b"]).join(ends, ["a", "b"], "left")
             .join(above, ["up_a", "up_b"], "left")
             .withColumn("parent_conv_id", F.col("_above"))
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(ids_digest([])))))
    return swept.where("up_a IS NULL").select(*NAMES).unionByName(named.select(*NAMES)).unionByName(whole.select(*NAMES))
