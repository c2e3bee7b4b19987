"""Compression of vectors into one byte per part, by codebooks learnt from them (product quantisation).

All arithmetic is on integers, so every run gives the same codes.  The nearest entry of a codebook is
found in the Walsh-Hadamard domain, where squared distances are the same up to a factor: coefficients
are compared from the slowest-changing to the fastest, and an entry drops out once its distance so far
exceeds that of an entry already measured in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import stored
from clickflow.tables import load

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Coefficients that every entry is compared by before the first one is measured in full.
FIRST_COEFFICIENTS = 4
ROWS_AT_ONCE = 2048


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Coefficients of each row, padded with zeros to a power of two, by rising number of sign changes."""
    size = 1 << max(0, values.shape[1] - 1).bit_length()
    out = np.zeros((len(values), size), dtype=values.dtype)
    out[:, :values.shape[1]] = values
    step = 1
    while step < size:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        step *= 2
    bits = size.bit_length() - 1
    sequency = np.arange(size)
    gray = sequency ^ (sequency >> 1)
    return out[:, sum((((gray >> b) & 1) << (bits - 1 - b) for b in range(bits)), np.zeros(size, dtype=np.int64))]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry, the first of equally near ones, and its squared distance; exact."""
    found, distances = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=rows.dtype)
    book = walsh_hadamard(entries)
    for start in range(0, len(rows), ROWS_AT_ONCE):
        own = walsh_hadamard(rows[start:start + ROWS_AT_ONCE])
        so_far = sum((own[:, c, None] - book[:, c]) ** 2 for c in range(min(FIRST_COEFFICIENTS, book.shape[1])))
        limit = ((own - book[so_far.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(so_far <= limit[:, None])
        left = so_far[row, entry]
        for c in range(FIRST_COEFFICIENTS, book.shape[1]):
            left = left + (own[row, c] - book[entry, c]) ** 2
            near = left <= limit[row]
            row, entry, left = row[near], entry[near], left[near]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))  # every row keeps at least one entry
        least = np.minimum.reduceat(left, first)
        best = np.flatnonzero(left == least[row])
        best = best[np.append(True, row[best][1:] != row[best][:-1])]
        found[start:start + len(own)] = entry[best]
        distances[start:start + len(own)] = least // book.shape[1]
    return found, distances


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (row, part, component); zeros fill up the last part."""
    values = column.flatten().to_numpy().reshape(len(column), -1)
    width = -(-values.shape[1] // parts)
    # Python's own integers take over where the sum of squared differences could overflow.
    kind = np.int64 if 4 * (2 * width) ** 3 * int(np.abs(values).max(initial=0)) ** 2 < 1 << 63 else object
    out = np.zeros((len(values), parts * width), dtype=kind)
    out[:, :values.shape[1]] = values
    return out.reshape(len(values), parts, width)


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the integers floor(``scale`` * x) of every usable ``embedding``, stored.

    Left out are vectors that are null or empty, hold null or non-finite components or components of
    2^40 and more, or differ in length from most of the others.
    """
    components = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall(components, lambda x: F.coalesce(F.abs(x) < float(1 << 40), F.lit(False)))
    kept = stored(vectors.filter(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                                F.transform(components, lambda x: F.floor(x * scale)).alias("vector")), "integer-vectors")
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    return kept.filter(F.size("vector") == lengths[0].length) if lengths else kept


def _codes(matrix: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of each row and part."""
    kind = np.result_type(matrix, codebooks)
    found = [nearest_entries(matrix[:, p].astype(kind), codebooks[p].astype(kind)) for p in range(len(codebooks))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts that were nearest to them."""
    parts, entries, width = codebooks.shape
    columns = [f"c{i}" for i in range(width)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            matrix = _matrix(batch.column(0), parts)
            slots = (_codes(matrix, codebooks)[0] + entries * np.arange(parts)).ravel()
            np.add.at(sums, slots, matrix.reshape(-1, width).astype(np.int64))
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), *[pa.array(sums[used, i]) for i in range(width)]],
                              ["slot", "n", *columns])

    found = (vectors.select("vector").mapInArrow(assign, ", ".join(f"{c} long" for c in ["slot", "n", *columns]))
             .groupBy("slot").agg(*[F.sum(c).alias(c) for c in ["n", *columns]]).toArrow())  # one row per entry
    moved = codebooks.reshape(-1, width).copy()
    sums = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
    moved[found.column("slot").to_numpy()] = sums // found.column("n").to_numpy()[:, None]
    return moved.reshape(codebooks.shape)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for integer vectors, begun with those of the smallest ids.

    Of rows with the same id, the smaller vector goes first.  With fewer vectors, there are fewer entries.
    """
    first = vectors.orderBy(F.asc_nulls_first("vec_id"), "vector").select("vector").limit(entries).toArrow().column(0).combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 1), dtype=np.int64)
    codebooks = _matrix(first, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one entry per part) and ``error``, the squared distance, of integer vectors."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = _codes(_matrix(batch.column(2), len(codebooks)), codebooks)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(codes), pa.list_(pa.int32())),
                                   pa.array(distances.sum(axis=1).tolist(), pa.int64())], ["vec_id", "label", "codes", "error"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, "vec_id long, label long, codes array<int>, error long")


def codebook_digest(codebooks: np.ndarray, length: int) -> str:
    """SHA-256 of all entries' integers by part, entry and component, without those that fill up the last part."""
    parts, _, width = codebooks.shape
    own = [book[:, :max(0, min(width, length - p * width))] for p, book in enumerate(codebooks)]
    return hashlib.sha256(",".join(str(x) for book in own for x in book.ravel().tolist()).encode()).hexdigest()


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, and the errors summed over each label."""
    vectors = integer_vectors(load(spark, data_dir, "embeddings"))
    codebooks = train_codebooks(vectors)
    length = vectors.select(F.size("vector")).head()
    encoded = stored(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return (encoded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(codebook_digest(codebooks, length[0] if length else 0)).alias("codebooks_sha256")))
