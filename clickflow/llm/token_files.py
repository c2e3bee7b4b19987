"""Token files: the ids of a corpus in document order, in Simple-8b words.

A set of token files is a folder of Parquet files whose rows are chunks of the id stream.  A chunk
holds whole documents and the position of the first id of each of its blocks of words, so a reader
decodes any chunk, or any block of it, without what comes before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import simple8b
from clickflow.llm.tokens import encoder, tokenizer_path
from clickflow.session import work_dir
from clickflow.tables import load

END_ID = 0
#: Ids in a chunk (a longer document has a chunk of its own), and text encoded at a time.
CHUNK_IDS = 1 << 17
ENCODE_BYTES = 2 << 20
#: ``part`` numbers the files in document order; ``before`` counts the ids of earlier chunks of the file.
FILE_SCHEMA = ("part int, before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
               "blocks array<long>, words binary")
DOC_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids binary"


def _writer(path: str, end_id: int, chunk_ids: int):
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        ("blocks", pa.list_(pa.int64())), ("words", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        part, before, size = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, bytes]] = []

        def chunk() -> pa.RecordBatch:
            nonlocal before, size
            ids = np.frombuffer(b"".join([ids for _, ids in held]), dtype="<u4")
            words, blocks = simple8b.encode(ids)
            row = {"part": part, "before": before, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                   "doc_lengths": [len(ids) // 4 for _, ids in held],
                   "blocks": blocks, "words": words.astype("<u8").tobytes()}
            before, size = before + len(ids), 0
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1)
            step = max(1, ENCODE_BYTES * len(doc_ids) // max(1, texts.nbytes))
            for at in range(0, len(doc_ids), step):
                for doc_id, ids in zip(doc_ids[at:at + step], encode(texts.slice(at, step))):
                    if held and size + len(ids) // 4 >= chunk_ids:
                        yield chunk()
                    held.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
        if held:
            yield chunk()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      chunk_ids: int = CHUNK_IDS) -> None:
    """Write the ids of every document's ``text`` to a new folder, in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id alone.  Rows that share a
    ``doc_id`` are all written, next to each other; null ids come first.  Other columns are ignored.
    An empty table makes files without rows.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    rows.mapInArrow(_writer(tokenizer, end_id, chunk_ids), FILE_SCHEMA).write.parquet(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], dtype="<u8"), row["n_ids"]).astype("<u4")
            lengths = np.array(row["doc_lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            yield pa.record_batch(
                [pa.array(np.full(len(ends), row["part"], dtype=np.int32)), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["before"] + ends - lengths), pa.array(lengths),
                 pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a set of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned
    32-bit integers, end id included.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    sizes = sorted(files.groupBy("part").agg(F.sum("n_ids")).collect())  # one row per file
    offsets = np.cumsum([0] + [n for _, n in sizes]).tolist()
    earlier = spark.createDataFrame([(part, n) for (part, _), n in zip(sizes, offsets)], "part int, earlier long")
    return (files.mapInArrow(_read, DOC_SCHEMA).join(F.broadcast(earlier), "part")
            .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and CRC-32."""
    folder = work_dir(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_path())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
