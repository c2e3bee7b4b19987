"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full windows first; what remains of each is placed by best-fit decreasing,
so every sequence is full or nearly so.  Each task packs its own documents, in groups of bounded
size: nothing is shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tokens import encoder, tokenizer_path
from clickflow.tables import load

WINDOW = 2048
END_ID = 1
#: Remainders packed together in one task; more fill sequences better, fewer need less memory.
GROUP_TOKENS = 8_000_000
ENCODE_BYTES = 4 << 20
#: Pieces handed on at once, at most 8 MB of ids.
OUT_ROWS = 1000
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open sequences by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, remaining: int, sequence: int) -> None:
        self.open[remaining].append(sequence)
        node = remaining + self.size
        while node and not self.any[node]:
            self.any[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least remaining capacity of at least ``length``, and that capacity."""
        node = length + self.size
        while not self.any[node]:
            while node & 1:  # a right child: what is larger lies beyond its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        remaining = node - self.size
        sequence = self.open[remaining].pop()
        if not self.open[remaining]:
            self.any[node] = False
            node //= 2
            while node and not (self.any[2 * node] or self.any[2 * node + 1]):
                self.any[node] = False
                node //= 2
        return sequence, remaining


def best_fit(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Place pieces of the given lengths: (sequence, offset) of each, and how many sequences there are."""
    windows, placed, used = OpenWindows(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, remaining = windows.take(lengths[i]) or (used, capacity)
        used += sequence == used
        placed[i] = sequence, capacity - remaining
        if remaining > lengths[i]:
            windows.put(remaining - lengths[i], sequence)
    return placed, used


def _packer(path: str, window: int, end_id: int, group_tokens: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        next_sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []
        waiting = 0

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            return pa.record_batch([pa.array(c, pa.binary() if i == 3 else pa.int64())
                                    for i, c in enumerate(columns)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, waiting
            placed, used = best_fit([r[2] for r in rest], window)
            for at in range(0, len(rest), OUT_ROWS):
                part = slice(at, at + OUT_ROWS)
                yield out([(*r, next_sequence + s, o) for r, (s, o) in zip(rest[part], placed[part])])
            next_sequence += used
            waiting = 0
            rest.clear()

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            step = max(1, ENCODE_BYTES * len(doc_ids) // max(1, texts.nbytes))
            for at in range(0, len(doc_ids), step):
                full = []
                for doc_id, ids in zip(doc_ids[at:at + step], encode(texts.slice(at, step))):
                    ids += end
                    total = len(ids) // 4
                    cut = total - total % window
                    for start in range(0, cut, window):
                        full.append((doc_id, start, window, ids[4 * start:4 * (start + window)], total,
                                     next_sequence, 0))
                        next_sequence += 1
                    if cut < total:
                        rest.append((doc_id, cut, total - cut, ids[4 * cut:], total))
                        waiting += total - cut
                if full:
                    yield out(full)
                if waiting >= group_tokens:
                    yield from flush()
        if rest:
            yield from flush()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack the ``text`` of every document into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  Every document ends with ``end_id``, so a null or empty text is one piece of
    one token.  Repeated rows are packed as often as they occur, a null ``doc_id`` stays null, other
    columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_packer(tokenizer, window, end_id, group_tokens), SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with the CRC-32 of its ids."""
    pieces = pack_documents(load(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
