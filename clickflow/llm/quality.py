"""Text quality scores from a factorisation machine.

A document's features are its hashed words and binned statistics of its form: capitals, digits,
symbols, line breaks, repetition, word length and size.  The machine adds a weight per feature and
one per pair of features; pair weights are products of short factors, so a score takes linear time:
the sum over pairs is half of (squared sum of factors minus sum of squared factors).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import WORD_BYTES, hash_words, text_bytes, text_parts
from clickflow.tables import load

WORD_BITS = 15
BINS = 16
FACTORS = 6
#: Labelled rows that a model is fitted on, at most; they are picked by a hash of the document id.
TRAINING_ROWS = 6000
ACCEPTED = 0.7
STATISTICS = ("capitals", "digits", "symbols", "line breaks", "distinct words", "repeated neighbours",
              "word length", "words", "bytes")
_UPPER, _DIGIT, _SYMBOL, _LINE = 1, 2, 3, 4
_KIND = np.array([_LINE if b == 10 else _UPPER if 65 <= b <= 90 else _DIGIT if 48 <= b <= 57
                  else _SYMBOL if WORD_BYTES[b] == 32 and b > 32 else 0 for b in range(256)], dtype=np.uint8)


@dataclass
class Features:
    """Hashed words of documents in a row, where each document's begin, and its binned statistics."""

    words: np.ndarray
    bounds: np.ndarray
    form: np.ndarray


def features(texts: list[bytes]) -> Features:
    hashes, bounds = hash_words(texts)
    n_words = np.diff(bounds)
    size = np.array([len(t) for t in texts])
    stats = np.zeros((len(texts), len(STATISTICS)))
    kinds = [np.bincount(_KIND[np.frombuffer(t, dtype=np.uint8)], minlength=5) for t in texts]
    stats[:, :4] = np.array(kinds).reshape(-1, 5)[:, 1:5] / np.maximum(size, 1)[:, None]
    same = np.append(hashes[1:] == hashes[:-1], False)
    repeated = np.concatenate([[0], np.cumsum(same)])
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
    stats[:, 4] = distinct / np.maximum(n_words, 1)
    stats[:, 5] = (repeated[bounds[1:]] - repeated[bounds[:-1]]) / np.maximum(n_words, 1)
    stats[:, 6] = size / np.maximum(n_words, 1) / 24
    stats[:, 7] = (np.log2(n_words + 1) / 24) ** 2
    stats[:, 8] = (np.log2(size + 1) / 30) ** 2
    bins = np.minimum(np.sqrt(stats) * BINS, BINS - 1).astype(np.int64)
    return Features((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds,
                    (1 << WORD_BITS) + np.arange(len(STATISTICS)) * BINS + bins)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, of: Features) -> np.ndarray:
        """Probability of good quality for each document; its words count by their share."""
        share = 1 / np.maximum(np.diff(of.bounds), 1)

        def per_document(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
            return total[of.bounds[1:]] - total[of.bounds[:-1]]

        own, form = self.factors[of.words], self.factors[of.form]
        summed = per_document(own) * share[:, None] + form.sum(1)
        squares = per_document((own ** 2).sum(1)) * share ** 2 + (form ** 2).sum((1, 2))
        linear = self.bias + per_document(self.weights[of.words]) * share + self.weights[of.form].sum(1)
        return 1 / (1 + np.exp(-np.clip(linear + ((summed ** 2).sum(1) - squares) / 2, -30, 30)))


def fit(of: Features, labels: np.ndarray, rounds: int = 12, batch: int = 32, rate: float = 0.1,
        decay: float = 1e-5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, in a fixed random order."""
    random = np.random.default_rng(7)
    size = (1 << WORD_BITS) + len(STATISTICS) * BINS
    start = random.normal(0, 0.05, (size, FACTORS)) if len(labels) else np.zeros((size, FACTORS))
    model = FactorisationMachine(0.0, np.zeros(size), start)
    past_weights, past_factors = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(rounds):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)) if len(order) else ():
            counts = np.diff(of.bounds)[rows]
            doc = np.repeat(np.arange(len(rows)), counts)
            words = np.concatenate([of.words[of.bounds[r]:of.bounds[r + 1]] for r in rows])
            mine = Features(words, np.concatenate([[0], np.cumsum(counts)]), of.form[rows])
            slope = model.score(mine) - labels[rows]
            share = 1 / np.maximum(counts, 1)
            feature = np.concatenate([words, mine.form.ravel()])
            doc = np.concatenate([doc, np.repeat(np.arange(len(rows)), len(STATISTICS))])
            value = np.concatenate([np.repeat(share, counts), np.ones(mine.form.size)])
            own = model.factors[feature]
            summed = np.zeros((len(rows), FACTORS))
            np.add.at(summed, doc, own * value[:, None])
            step = (slope[doc] * value)[:, None] * (summed[doc] - own * value[:, None])
            used, at = np.unique(feature, return_inverse=True)
            gradient = np.stack([np.bincount(at, s) for s in [slope[doc] * value, *step.T]]) / len(rows)
            gradient += decay * np.vstack([model.weights[used], model.factors[used].T])
            past_weights[used] += gradient[0] ** 2
            past_factors[used] += gradient[1:].T ** 2
            model.weights[used] -= rate * gradient[0] / np.sqrt(past_weights[used])
            model.factors[used] -= rate * gradient[1:].T / np.sqrt(past_factors[used])
            model.bias -= rate * slope.mean()
    model.weights, model.factors = model.weights.astype(np.float32), model.factors.astype(np.float32)
    return model


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_parts(batch, "text"):
            of = features(text_bytes(rows.column("text")))
            yield pa.record_batch(
                [pa.array(np.split(of.words.astype(np.int32), of.bounds[1:-1]), pa.list_(pa.int32())),
                 pa.array(list(of.form.astype(np.int32)), pa.list_(pa.int32())),
                 rows.column("quality")], ["words", "form", "quality"])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on labelled documents, at most ``rows`` labels, none of them held out.

    Rows without an id, text or label are left out.  Without any labels every score is 0.5.
    """
    sample = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .filter(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    found = (texts.join(F.broadcast(sample), "doc_id").select("text", "quality")
             .mapInArrow(_extract, "words array<int>, form array<int>, quality int").toArrow())
    n = found.num_rows
    words = found.column("words").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64)
    of = Features(words.flatten().to_numpy().astype(np.int64), bounds,
                  found.column("form").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(n, len(STATISTICS)))
    return fit(of, found.column("quality").to_numpy().astype(float))


def _batch_scores(model: FactorisationMachine, batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([np.zeros(0)] + [model.score(features(text_bytes(rows.column("text"))))
                                           for rows in text_parts(batch, "text")])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_batch_scores(shared.value, batch))],
                                  ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(shared.value, batch) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, load(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
