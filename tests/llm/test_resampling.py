"""Importance resampling against a plain version that holds everything in memory."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickflow.llm import resampling
from clickflow.llm.checksums import LONG_BYTES, crc32_all
from tests.llm.plain_tables import write_tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = random.Random(4)


def made_up(words):
    return "".join(RNG.choice(["red", "Blue", "green7", "é", "日本", "tea", "a"]) + RNG.choice([" ", ", ", "\n", "--"]) for _ in range(words))


# Made up for these tests: missing values, repeated rows, a text without words and a long one.
ROWS = [(i, made_up(RNG.randint(0, 60))) for i in range(120)] + [(200, None), (201, ""), (202, "?!"), (203, "x" * 700 + " tea"),
                                                               (5, "red tea " * 15), (5, "red tea " * 15), (204, made_up(5000))]
TARGET = [("q1", "green7 tea, red tea"), (None, "Tea tea"), ("q2", None)]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def features(text):
    words = WORD.findall(lowered(text))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_result(rows, target):
    own, wanted = Counter(), Counter()
    for _, text in rows:
        own.update(features(text)[0])
    for _, text in target:
        wanted.update(features(text)[0])
    all_own, all_wanted = own.total() + 10_000, wanted.total() + 10_000
    scored = []
    for doc_id, text in rows:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * all_own / ((own[f] + 1) * all_wanted))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    enough = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(enough[:len(enough) * 25 // 100])]
    return sorted(drawn + [(*r[:4], 0) for r in enough[len(drawn):] + [r for r in scored if r[4] < 20]])


def test_checksums_of_all_lengths():
    strings = [bytes(RNG.randrange(256) for _ in range(n)) for n in [0, 0, 1, 1, 2, 7, 7, LONG_BYTES, LONG_BYTES + 1, 3]]
    assert crc32_all(pa.array(strings, pa.large_binary())).tolist() == [zlib.crc32(s) for s in strings]
    assert crc32_all(pa.array(strings, pa.large_binary()).slice(4, 3)).tolist() == [zlib.crc32(s) for s in strings[4:7]]
    assert len(crc32_all(pa.array([], pa.large_binary()))) == 0


@pytest.mark.parametrize("part_bytes", [1, 40, 1 << 20])
def test_buckets_of_texts_in_parts_of_any_size(part_bytes):
    texts = [(t or "").encode() for _, t in ROWS]
    found = resampling.text_buckets(texts, part_bytes=part_bytes)
    assert [Counter(f.tolist()) for f in found] == [Counter(features(t)[0]) for _, t in ROWS]


def test_job_equals_plain_version(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents=(ROWS, "doc_id long, text string"), benchmark=(TARGET, "item_id string, text string"))
    found = resampling.resampling_report(spark, folder)
    assert found.columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank or 0) for r in found.collect()) == plain_result(ROWS, TARGET)


def test_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, buckets int, score string, rank int, n_features int"
    odd = spark.createDataFrame([(None, "a b " * 20, 1, "x", 2, 3), (None, None, 1, "x", 2, 3), (1, "c d " * 20, 1, "x", 2, 3)], schema)
    empty = spark.createDataFrame([], schema)
    rows = resampling.resample(odd, empty, percent=100).collect()
    assert len(rows) == 3 and sorted(r.rank for r in rows if r.n_features) == [1, 2]
    assert resampling.resample(empty, odd).count() == 0


def test_likely_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, ("apple pear plum " if i % 10 == 0 else "iron zinc lead ") * 10) for i in range(2000)], "doc_id long, text string")
    target = spark.createDataFrame([(1, "pear plum apple pear")], "item_id long, text string")
    drawn = [r.doc_id for r in resampling.resample(docs, target, percent=10).where("rank is not null").collect()]
    assert len(drawn) == 200 and np.mean([d % 10 == 0 for d in drawn]) > 0.5
