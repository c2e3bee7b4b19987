"""Near-duplicate documents by Order MinHash, verified by shared runs and alignment.

A sketch of a text holds its few smallest five-word runs under a hash, in text order, so texts share
sketches when they have the same passages in the same order.  Runs that occur more than once are
told apart by their number.  Texts that share a sketch are compared with the first text of that
bucket, never all with all.  Where some turn out different, a passage that many texts quote may hide
links between the others.  All texts of such buckets are therefore put side by side again by their
rarest runs: near texts have one of these in common, so no link between them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.alignment import are_similar
from clickflow.llm.components import connected_components, stored
from clickflow.llm.words import hash_words, mix, shingles, text_bytes, text_parts
from clickflow.tables import load

RUN_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Two texts that share eight of ten runs share a sketch with probability 0.5, and one of twenty almost surely.
SKETCHES = 20
RUNS_IN_SKETCH = 3
#: Runs are counted by this many leading bits of their hash; the counts only decide which runs go first.
COUNTED_BITS = 18
#: Names that hardly any table has.
_KEY = ["duplicate kept id", "duplicate kept text", "duplicate kept rows"]
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))


def numbered_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of a text in order, those that occur again told apart by their number."""
    runs = shingles(words, RUN_WORDS)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    begins = np.append(True, ranked[1:] != ranked[:-1])[:len(runs)]
    if not begins.all():
        at = np.arange(len(runs))
        number = at - np.maximum.accumulate(np.where(begins, at, 0))
        runs = runs.copy()
        runs[order] = mix(ranked + number.astype(np.uint64))
    return runs


def stored_runs(words: bytes) -> np.ndarray:
    """Sorted runs of a text from the short hashes of its words that are stored."""
    return np.sort(numbered_runs(mix(np.frombuffer(words, dtype="<u2").astype(np.uint64))))


def share_runs(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether ``least`` of the runs that either text has are in both."""
    if min(len(a), len(b)) < least * max(len(a), len(b)) - 1e-9:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= least * (len(a) + len(b) - common) - 1e-9


def order_minhash(words: np.ndarray) -> np.ndarray:
    """Sketches of a text from the hashes of its words; a text without words has none."""
    runs = numbered_runs(words)
    if not len(runs):
        return runs
    values = (runs ^ _SEEDS[:, None]) * np.uint64(0x9E3779B97F4A7C15)
    each, chosen = np.arange(SKETCHES), []
    for _ in range(min(RUNS_IN_SKETCH, len(runs))):
        smallest = values.argmin(1)
        chosen.append(smallest)
        values[each, smallest] = np.iinfo(np.uint64).max
    sketch = _SEEDS.copy()
    for place in np.sort(chosen, axis=0):
        sketch = mix(sketch * np.uint64(31) + runs[place])
    return sketch


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_parts(batch, "text"):
            texts = text_bytes(rows.column("text"))
            hashes, bounds = hash_words(texts)
            own = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("text_hash"),
                 pa.array([_digest(w, t) for w, t in zip(own, texts)], pa.binary()),
                 pa.array([order_minhash(w).view(np.int64) for w in own], pa.list_(pa.int64())),
                 # Sixteen bits of a word tell edits apart well enough.
                 pa.array([(w >> np.uint64(48)).astype("<u2").tobytes() for w in own], pa.binary())],
                ["doc_id", "text_hash", "digest", "sketches", "words"])


def _digest(words: np.ndarray, text: bytes) -> bytes:
    from hashlib import blake2b

    return blake2b(words.tobytes() or text, digest_size=16).digest()


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist()))
            near = np.array([share_runs(stored_runs(a), stored_runs(b), least) for a, b in pairs], dtype=bool)
            alike = [tuple(np.frombuffer(w, dtype="<u2") for w in pairs[p]) for p in np.flatnonzero(near)]
            near[near] = are_similar(alike, least)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"])

    return compare


def _pairs_with_first(members: DataFrame) -> DataFrame:
    """Each member (``bucket``, ``node``) of a shared bucket with the bucket's first node."""
    firsts = stored(members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                    .filter("first != last").select("bucket", "first"), "duplicate-buckets")
    return members.join(firsts, "bucket").filter("node != first").select("bucket", F.col("node").alias("a"), F.col("first").alias("b"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``a``, ``b`` and ``near`` for all distinct pairs of nodes."""
    words = lambda side: texts.select(F.col("node").alias(side), F.col("words").alias(f"words_{side}"))
    joined = pairs.select("a", "b").distinct().join(words("a"), "a").join(words("b"), "b")
    node = texts.schema["node"].dataType.simpleString()
    return stored(joined.select("a", "b", "words_a", "words_b")
                  .mapInArrow(_compare(least), f"a {node}, b {node}, near boolean"), "duplicate-pairs")


def _run_counts(texts: DataFrame) -> np.ndarray:
    """About how often the runs occur, by the leading bits of their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
        for batch in batches:
            runs = [stored_runs(words) for words in batch.column("words").to_pylist()]
            counts += np.bincount(_slots(np.concatenate([np.zeros(0, np.uint64), *runs])), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["slot", "runs"])

    found = texts.select("words").mapInArrow(count, "slot long, runs long").groupBy("slot").agg(F.sum("runs").alias("runs")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
    counts[found.column("slot").to_numpy()] = found.column("runs").to_numpy()
    return counts


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _pairs_by_rare_runs(texts: DataFrame, least: float) -> DataFrame:
    """All pairs (``a``, ``b``) of texts of different classes that may share ``least`` of their runs.

    With the runs of every text in one order, rare ones first, the first run that two texts share
    bounds how many they can share.  For near texts it lies among the first ``1 - least`` of both.
    Near copies share many runs in a row, and meet at the first of these only.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_run_counts(texts))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rarest = [], []
            for words in batch.column("words").to_pylist():
                runs = stored_runs(words)
                sizes.append(len(runs))
                first = np.argsort(counts.value[_slots(runs)], kind="stable")[:int((1 - least) * len(runs) + 1e-9) + 1]
                rarest.append(runs[first].view(np.int64))
            yield pa.record_batch([batch.column("node"), batch.column("class"), pa.array(sizes, pa.int32()),
                                   pa.array(rarest, pa.list_(pa.int64()))], ["node", "class", "size", "runs"])

    node = texts.schema["node"].dataType.simpleString()
    begun = stored(texts.mapInArrow(begin, f"node {node}, class long, size int, runs array<long>"), "duplicate-rare-runs")
    entries = (begun.select("node", "class", "size", "runs", F.posexplode("runs").alias("at", "run"))
               .withColumn("before", F.get("runs", F.col("at") - 1)).drop("runs"))
    # Texts of a run's largest class are compared with those of other classes only.
    largest = (entries.groupBy("run", "class").agg(F.count("*").alias("texts"))
               .groupBy("run").agg(F.max(F.struct("texts", "class")).alias("most"), F.count("*").alias("classes"))
               .filter("classes > 1").select("run", F.col("most.class").alias("largest")))
    shared = stored(entries.join(largest, "run").select("run", "before", "node", "class", "size", (F.col("size") - F.col("at")).alias("rest"),
                                                        (F.col("class") == F.col("largest")).alias("main")), "duplicate-shared-runs")
    a, b = shared.filter("not main").alias("a"), shared.alias("b")
    enough = F.least("a.rest", "b.rest") >= least / (1 + least) * (F.col("a.size") + F.col("b.size")) - 1e-6
    # Texts with the same run before this one have met there, where they had even more runs left.
    unmet = F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
    return (a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.class") != F.col("b.class")) & enough & unmet
                   & (F.col("b.main") | (F.col("a.node") < F.col("b.node"))))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def _grouped(docs: DataFrame, least: float) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``first`` (id and digest of the first text of its class) of every row."""
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    sketched = stored(rows.mapInArrow(_sketch, "doc_id long, text_hash long, digest binary, sketches array<long>, words binary"),
                      "duplicate-sketches")
    # Equal texts are one node; its key begins with the smallest id, which so becomes the class id.
    texts = stored(sketched.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(-1 << 63))).alias("id"),
                                                  F.first("sketches").alias("sketches"), F.first("words").alias("words"))
                   .select(F.struct("id", "digest").alias("node"), "sketches", "words"), "duplicate-texts")
    members = texts.select(F.explode("sketches").alias("bucket"), "node")
    candidates = stored(_pairs_with_first(members), "duplicate-candidates")
    compared = _verified(candidates, texts, least)
    roots = connected_components(compared.filter("near"))
    differing = candidates.join(compared.filter("not near"), ["a", "b"]).select("bucket").distinct()
    unsettled = stored(members.join(differing, "bucket").select("node").distinct().join(texts.select("node", "words"), "node")
                       .join(roots, "node", "left").select("node", F.xxhash64(F.coalesce("root", "node")).alias("class"), "words"),
                       "duplicate-unsettled")
    more = _verified(_pairs_by_rare_runs(unsettled, least), texts, least).filter("near")
    if not more.isEmpty():
        roots = connected_components(compared.filter("near").union(more))
    firsts = stored(texts.select("node").join(roots, "node", "left")
                    .select("node.digest", F.coalesce("root", "node").alias("first")), "duplicate-classes")
    return sketched.select("doc_id", "text_hash", "digest").join(firsts, "digest").select("doc_id", "text_hash", "digest", "first")


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its class).

    Texts are in one class when a chain of texts links them in which each shares with the next ``least``
    of the five-word runs that either has, and differs from it by at most ``1 - least`` of the longer
    one's words.  There is a row for each row of ``docs``; rows with
    equal words are copies, and so are equal texts without words, null and empty ones included.  A
    missing ``doc_id`` sorts first and gives a null class id.  Other columns are ignored.
    """
    id_of = F.col("first.id")
    return _grouped(docs, least).select("doc_id", F.when(id_of > -1 << 63, id_of).alias("class_id"))


def keep_one_of_each_class(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates of another row.

    Of each class the document with the smallest id stays; of repeated rows, one.
    """
    key = [F.coalesce("doc_id", F.lit(-1 << 63)).alias(_KEY[0]), F.xxhash64("text").alias(_KEY[1])]
    first = _grouped(docs, least).filter((F.col("first.digest") == F.col("digest"))
                                         & (F.coalesce("doc_id", F.lit(-1 << 63)) == F.col("first.id")))
    # Equal words may come in different spelling: one text of the id is chosen, with its number of rows.
    kept = (first.groupBy(F.col("first.id").alias(_KEY[0]), "text_hash", "digest").agg(F.count("*").alias("rows"))
            .groupBy(_KEY[0], "digest").agg(F.min(F.struct("text_hash", "rows")).alias("one"))
            .select(_KEY[0], F.col("one.text_hash").alias(_KEY[1]), F.col("one.rows").alias(_KEY[2])))
    kept = stored(kept, "duplicate-kept")
    rows = docs.select("*", *key).join(kept, _KEY[:2])
    single = rows.filter(F.col(_KEY[2]) == 1).select(docs.columns)
    if kept.filter(F.col(_KEY[2]) > 1).isEmpty():
        return single
    names = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = rows.filter(F.col(_KEY[2]) > 1).groupBy(_KEY[0], _KEY[1]).agg(F.first(names).alias("row")).select("row.*")
    return single.union(repeated)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(load(spark, data_dir, "documents"))
