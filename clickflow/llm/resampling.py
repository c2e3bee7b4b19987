"""Importance resampling: draw documents that look like texts of a target collection.

Words and pairs of neighbouring words are hashed into buckets.  A bucket that is more frequent in the
target than in the documents adds weight to a document.  Gumbel noise on top of the weights makes the
highest scores a random draw without replacement, in which a higher weight has better chances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.checksums import crc32_all
from clickflow.llm.components import stored
from clickflow.llm.words import SLICE_BYTES, SPACE, WORD_BYTES, slices, text_bytes
from clickflow.tables import load

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
_ROW_BITS = 33  # of monotonically_increasing_id: rows within a partition


def _words(data: bytes) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Words of bytes in which spaces part them, and where each begins."""
    bytes_ = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(bytes_ != SPACE))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum(np.append(0, ends - starts))
    letters = data.replace(b" ", b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), starts


def _buckets_of(texts: list[bytes], buckets: int) -> list[np.ndarray]:
    """Buckets of the features of each text, whose bytes other than words are spaces already.

    The buckets of a text alternate between a word and the pair that it begins.
    """
    words, starts = _words(b" ".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    distinct = words.dictionary_encode()
    own = distinct.indices.to_numpy().astype(np.int64)
    pairs = pa.array(own[:-1] * len(distinct.dictionary) + own[1:]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct.dictionary)))
    joined = pc.binary_join_element_wise(distinct.dictionary.take(pa.array(first)), distinct.dictionary.take(pa.array(second)),
                                         pa.scalar(b" ", pa.large_binary()))
    found = np.zeros(2 * len(own), dtype="<u2")
    found[::2] = (crc32_all(distinct.dictionary) % buckets)[own]
    found[1:-1:2] = (crc32_all(joined) % buckets)[pairs.indices.to_numpy()]
    return [found[2 * a:max(2 * a, 2 * b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]


def _parts(text: bytes, size: int) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, each after the first led by the last word of the one before."""
    last, at = b"", 0
    while at < len(text):
        cut = text.find(b" ", at + size)
        end = len(text) if cut < 0 else cut
        part = last + b" " + text[at:end]
        yield part
        last = part.rsplit(None, 1)[-1] if part.strip() else b""
        at = end


def text_buckets(texts: list[bytes], buckets: int = BUCKETS, part_bytes: int = SLICE_BYTES) -> list[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words of each text, repeats included."""
    texts = [t.translate(WORD_BYTES) for t in texts]
    found: list[np.ndarray] = []
    for start, end in slices(texts, part_bytes):
        if end - start > 1 or len(texts[start]) <= part_bytes:
            found += _buckets_of(texts[start:end], buckets)
            continue
        whole: list[np.ndarray] = []
        for part in _parts(texts[start], part_bytes):
            own = _buckets_of([part], buckets)[0]
            whole.append(own[1:] if any(map(len, whole)) else own)  # the leading word has been counted
        found.append(np.concatenate(whole))
    return found


def hashed_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id`` and ``buckets`` (unsigned 16-bit integers) of the ``text`` of every document, stored."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("there can be at most 65,536 buckets")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for start, end in slices(texts, 2 * SLICE_BYTES):
                found = text_buckets(texts[start:end], buckets)
                yield pa.record_batch([batch.column(0).slice(start, end - start),
                                       pa.array([b.tobytes() for b in found], pa.binary())], ["doc_id", "buckets"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(hashed, "doc_id long, buckets binary"), "hashed-features")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents are in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for own in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(own, dtype="<u2"), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, one count added to all."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(b, dtype="<u2") for b in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(b) for b in own], pa.int64()),
                                   pa.array([int(gains[b].sum()) // max(1, len(b)) for b in own], pa.int64())],
                                  ["doc_id", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by ``seed`` and ``key``."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / float(1 << 32))))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in ``order`` as ``rank``, from 1, without ever sorting them in one task."""
    row = F.col("rank").bitwiseAND((1 << _ROW_BITS) - 1)
    part = F.shiftright("rank", _ROW_BITS)
    sorted_ = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("rank", F.monotonically_increasing_id()), "ranked-rows")
    sizes = sorted(sorted_.groupBy(part.alias("part")).count().collect())  # one row per partition
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    earlier = rows.sparkSession.createDataFrame([(p, n) for (p, _), n in zip(sizes, before)], "part long, earlier long")
    return (sorted_.join(F.broadcast(earlier), part == F.col("part"))
            .select(*rows.columns, (row + F.col("earlier") + 1).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row; ``rank`` counts
    the drawn ones from the highest score and is null for all others.  Equal scores go by ``doc_id``.
    Null and empty texts have no features and weight 0, here and in ``target``.  Repeated rows share their
    score and are drawn separately.  A null ``doc_id`` has a fixed noise and comes first.  Other columns
    are ignored.
    """
    features = hashed_features(docs, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(hashed_features(target.withColumn("doc_id", F.lit(0)), buckets), buckets))
    scored = stored(_weighted(features, gains)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)),
                    "resampling-scores")
    enough = F.col("n_features") >= 2 * least_words - 1
    drawn = scored.filter(enough).count() * percent // 100
    places = ranked(scored.filter(enough), [F.desc("score"), F.asc_nulls_first("doc_id")])
    return (places.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .union(scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))))


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by its likeness to the benchmark texts, and the rank of those drawn."""
    return resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
