"""Packing of tokenised documents into training sequences of fixed length.

Documents become pieces of at most ``capacity`` tokens. Pieces are packed online by best fit with a
bounded number of open sequences: a piece goes to the open sequence that it fills best, and when a
new one must open beyond the bound, the fullest closes. A bitset keyed by free space finds both in
constant time. Large tables are packed in groups of rows, each big enough that its last,
part-filled sequences don't matter, and small enough for one task.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regressa.llm.shared import document_bytes, write_table
from regressa.session import read_table

CAPACITY = 2048
OPEN_SEQUENCES = 1024
#: Tokens that one task packs.
GROUP_TOKENS = 20_000_000
#: Blanks in a row from which on the slow encoder takes a text; the fast one fails near a million.
LONG_BLANKS = 100_000
END_OF_DOCUMENT = 0

#: Words, numbers, punctuation and blanks, as the vocabulary was built on.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(folder: str | None = None):
    """The byte-level vocabulary of 50,257 ids in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": 50256})


@lru_cache(maxsize=2)
def slow_encoder(folder: str | None = None):
    """The same vocabulary from its tokenizer file, which has no limit on the length of a run of blanks."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_ids(text: str, folder: str | None = None) -> np.ndarray:
    """Ids of a whole text and the id that ends a document."""
    if len(text) > LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text):
        ids = slow_encoder(folder).encode(text, add_special_tokens=False).ids
    else:
        ids = encoder(folder).encode_to_numpy(text, allowed_special="all")
    return np.append(ids, END_OF_DOCUMENT).astype("<u4")


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; all but the first are full."""
    first = (n_tokens - 1) % capacity + 1
    return [(0, first), *((s, capacity) for s in range(first, n_tokens, capacity))]


class OpenSequences:
    """Part-filled sequences, found by free space through a bitset (an integer with a bit for each space)."""

    def __init__(self, capacity: int, bound: int):
        self.capacity, self.bound = capacity, bound
        self.spaces = 0
        self.by_space: dict[int, list[list]] = {}
        self.count = 0

    def _take(self, space: int) -> list:
        held = self.by_space[space]
        pieces = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.count -= 1
        return pieces

    def _put(self, space: int, pieces: list) -> None:
        self.by_space.setdefault(space, []).append(pieces)
        self.spaces |= 1 << space
        self.count += 1

    def _least_space(self, at_least: int) -> int | None:
        found = self.spaces >> at_least
        return at_least + (found & -found).bit_length() - 1 if found else None

    def add(self, piece: tuple, length: int) -> list | None:
        """Places a piece; returns the pieces of a sequence if one closes."""
        if length == self.capacity:
            return [(piece, length)]
        space, closed = self._least_space(length), None
        if space is not None:
            pieces = self._take(space)
        else:
            if self.count >= self.bound:
                closed = self._take(self._least_space(0))
            space, pieces = self.capacity, []
        pieces.append((piece, length))
        if space == length:
            return pieces
        self._put(space - length, pieces)
        return closed

    def rest(self) -> list[list]:
        """The open sequences, packed once more, longest piece first."""
        pieces = [x for held in self.by_space.values() for sequence in held for x in sequence]
        again = OpenSequences(self.capacity, len(pieces) + 1)
        full = [done for piece, length in sorted(pieces, key=lambda x: -x[1]) if (done := again.add(piece, length))]
        return full + [sequence for held in again.by_space.values() for sequence in held]


def pack_pieces(lengths: Iterator[tuple[tuple, int]], capacity: int = CAPACITY, bound: int = OPEN_SEQUENCES) -> Iterator[list]:
    """Sequences, each a list of (piece, length), from (piece, length) in the order of arrival."""
    opened = OpenSequences(capacity, bound)
    for piece, length in lengths:
        if closed := opened.add(piece, length):
            yield closed
    yield from opened.rest()


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each piece of each row."""
    def run(batches):
        for batch in batches:
            doc, found = [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                ids = token_ids(text.decode(), tokenizer_dir)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    doc.append(k)
                    found.append((piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
            rows = np.array(found, dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc, pa.int64())), pa.array(rows[:, 0].astype(np.int32)),
                                              *(pa.array(rows[:, k]) for k in (1, 2, 3))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return document_bytes(docs).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES,
                   group_tokens: int = GROUP_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every row of ``docs`` with their ``sequence_id`` and ``offset`` in it.

    Offsets of a sequence have no gaps. Null and empty texts take one token, the end of a document.
    Repeated rows and rows without an id are packed like any other; an empty table gives an empty
    result. Columns other than ``doc_id`` and ``text`` are not read.
    """
    pieces = write_table(document_pieces(docs, capacity, tokenizer_dir), "packing")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    order = F.xxhash64("doc_id", "piece", "ids_crc32")

    def run(batches):
        group = TaskContext.get().partitionId() << 40
        columns: list = []

        def arrivals():
            for batch in batches:
                values = batch.to_pydict()
                yield from (((d, *row), row[2]) for d, *row in zip(*(values[n] for n in names[:5])))

        def out():
            values = [[r[k] for r in columns] for k in range(7)]
            columns.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

        for number, sequence in enumerate(pack_pieces(arrivals(), capacity, open_sequences)):
            offset = 0
            for row, length in sequence:
                columns.append((*row, group + number, offset))
                offset += length
            if len(columns) >= 50_000:
                yield out()
        if columns:
            yield out()

    from pyspark.sql.pandas.types import to_arrow_type

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    types = [to_arrow_type(docs.schema["doc_id"].dataType), pa.int32(), *[pa.int64()] * 5]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.repartition(1 + tokens // group_tokens, order)
            .sortWithinPartitions(order, "doc_id", "piece", "ids_crc32")
            .mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places every document in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
