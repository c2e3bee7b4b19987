"""Benchmark decontamination: test items found in documents by one Aho-Corasick automaton.

Items and documents are brought to the same form, lower-cased words with one space between them.
The automaton holds every window of an item's words and scans each document once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import WORD_BYTES, text_bytes, text_parts
from clickflow.tables import load

WINDOW_WORDS = 10
#: Item text that one automaton may hold: it takes about fifty times as much memory in each worker.
MAX_ITEM_BYTES = 8 << 20
FINDING = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_automata: dict[str, object] = {}


def item_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> dict[str, list[str]]:
    """Ids of the items that hold each window: ``size`` words in a row, or all words of a shorter item.

    The windows of an item without an id count too, but name no item.
    """
    windows: dict[str, set[str]] = {}
    for item_id, text in items:
        words = (text or "").encode().translate(WORD_BYTES).split()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            ids = windows.setdefault(b" ".join(words[i:i + size]).decode("latin-1"), set())
            if item_id is not None:
                ids.add(item_id)
    return {window: sorted(ids) for window, ids in windows.items()}


def automaton(windows: dict[str, list[str]]):
    """An automaton over the windows, each with a space on both sides so that only whole words match."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for window, ids in windows.items():
        found.add_word(f" {window} ", (len(window), ids))
    if windows:
        found.make_automaton()
    return found


def find_items(text: bytes, found) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Words of a UTF-8 text, words hit by a window, the items hit, and the hit spans in characters."""
    words = text.translate(WORD_BYTES).split()
    if not words or not len(found):
        return len(words), 0, [], []
    plain = b" " + b" ".join(words) + b" "
    matches = list(found.iter(plain.decode("latin-1")))
    if not matches:
        return len(words), 0, [], []
    # Byte ranges of the matches, as numbers of the words they begin and end with.
    spaces = np.flatnonzero(np.frombuffer(plain, dtype=np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in matches])
    starts = np.searchsorted(spaces, [end - size - 1 for end, (size, _) in matches])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2)
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [(len(text[:places[a][0]].decode()), len(text[:places[b - 1][1]].decode())) for a, b in edges.tolist()]
    return len(words), int(hit.sum()), sorted({i for _, (_, ids) in matches for i in ids}), spans


def _shared_windows(benchmark: DataFrame, size: int) -> Broadcast:
    """The windows of all items, sent to every executor once."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if total > MAX_ITEM_BYTES:
        raise ValueError(f"{total} bytes of benchmark text; scan for at most {MAX_ITEM_BYTES} at a time")
    windows = item_windows([tuple(r) for r in items.collect()], size)
    run = hashlib.md5(repr(sorted(windows.items())).encode()).hexdigest()
    return benchmark.sparkSession.sparkContext.broadcast((run, windows))


def _worker_automaton(windows: Broadcast):
    """The automaton of this Python worker, built by its first task."""
    run, patterns = windows.value
    if run not in _automata:
        _automata.clear()
        _automata[run] = automaton(patterns)
    return _automata[run]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Find benchmark items in the ``text`` of every document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a window of an item), ``items`` (ids as
    sorted strings) and ``spans`` (hit passages, in characters of the original text) for each row,
    repeated ones included.  A null or empty text has no words; items without words match
    nothing, and those without an id are hit but not listed.  Other columns are ignored.  The benchmark must fit one automaton
    (``MAX_ITEM_BYTES`` of text); a larger one is an error, to be scanned for in parts.
    """
    shared = _shared_windows(benchmark, size)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_items(t, _worker_automaton(shared)) for part in text_parts(batch, "text")
                    for t in text_bytes(part.column("text"))]
            n_words, n_hit, items, spans = zip(*rows) if rows else ((),) * 4
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())),
                 pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(span))],
                ["doc_id", "n_words", "n_hit", "items", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(find, FINDING)


def drop_contaminated_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` holds no window of a benchmark item."""
    shared = _shared_windows(benchmark, size)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_parts(batch, "text"):
                hits = [find_items(t, _worker_automaton(shared))[1] for t in text_bytes(rows.column("text"))]
                yield rows.filter(pa.array([hit == 0 for hit in hits], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in windows of ten benchmark words, and of which items."""
    found = find_benchmark_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
