"""Words, tokens, integer coding, packing and alignment against plain versions."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import simple8b
from clickflow.llm.alignment import are_similar
from clickflow.llm.near_duplicates import _sketch
from clickflow.llm.packing import best_fit
from clickflow.llm.tokens import TextEncoder, tokenizer_path
from clickflow.llm.words import hash_words, text_parts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return WORD.findall((text or "").translate(LOWER))


@given(st.lists(st.text(alphabet="aB1é .\n-" + "x" * 3, max_size=150), max_size=6))
def test_word_hashes_follow_the_words(texts):
    hashes, bounds = hash_words([t.encode() for t in texts])
    own = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    words = [plain_words(t) for t in texts]
    assert [len(x) for x in own] == [len(x) for x in words]
    known = {}
    for word, value in zip(sum(words, []), sum(own, [])):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3) | st.integers(0, 50_000), max_size=400))
def test_simple8b_round_trip(values):
    words, blocks = simple8b.encode(np.array(values, dtype=np.uint64))
    assert simple8b.decode(words, len(values)).tolist() == values
    assert len(blocks) == (len(values) > 0) and len(words) <= 2 * len(values)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path())


@settings(max_examples=300)
@given(st.lists(st.text(alphabet=" \n\tab'sé1.,!日\x1c\x85\0", max_size=25), max_size=8))
def test_cached_encoding_equals_the_library(encoder, texts):
    texts = [*texts, None, "", "<|endoftext|> a<|endoftext|>"]
    whole = encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [e.ids for e in whole]


PARTS = [" ", " ", "\n", "\r\n", "\t", "\v", "Word", "it", "'s", "'ll", "'", "7", "é", "e\u0301", "日本", "。", ".", "(", "”", "-",
         "\u3000", "\xa0", "\u2028", "\u200b", "\x1f", "²", "<|endoftext|>"]


@settings(max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=8))
def test_texts_are_cut_where_the_library_cuts_them(encoder, texts):
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    column = pa.array(["before", *texts]).slice(1)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(column)] == [e.ids for e in whole]


def test_known_words_are_looked_up_whatever_stands_around_them(encoder, monkeypatch):
    encoder.encode(["if (red) then red blue.\n\n    then", "red\nblue"])
    monkeypatch.setattr(encoder, "_library", lambda texts: [pytest.fail(f"encoded again: {text}") for text in texts])
    text = "if (blue) then blue\n\n    then.\nred then red\n\n    then"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder._tokenizer.encode(text).ids


@given(st.lists(st.integers(1, 31), max_size=60))
def test_best_fit_picks_the_tightest_window(lengths):
    free, expected = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [f for f in free if f >= lengths[i]]
        if fits:
            free.remove(min(fits))
        expected[i] = (min(fits) if fits else 31) - lengths[i]
        free.append(expected[i])
    placed, used = best_fit(lengths, 31)
    assert used == len(free)
    assert [31 - offset - n for (_, offset), n in zip(placed, lengths)] == expected


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_similarity_equals_full_alignment():
    rng = random.Random(5)
    pairs = []
    for _ in range(200):
        a = [rng.randint(0, 30) for _ in range(rng.randint(0, 150))]
        b = [x for x in a if rng.random() > 0.1]
        for _ in range(rng.randint(0, 12)):
            b.insert(rng.randint(0, len(b)), rng.randint(0, 30))
        pairs.append((np.array(a, dtype="<u2"), np.array(b, dtype="<u2")))
    expected = [distance(a.tolist(), b.tolist()) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]
    assert 20 < sum(expected) < 180
    assert are_similar(pairs, 0.8).tolist() == expected


def test_tokenizer_folder_can_be_given():
    assert os.path.dirname(tokenizer_path("/models")) == "/models"


def test_texts_of_a_batch_are_cut_into_parts():
    batch = pa.record_batch([pa.array(["aa", None, "b", "cccccc", "", "d"])], ["text"])
    parts = [part.column("text").to_pylist() for part in text_parts(batch, "text", 3)]
    assert parts == [["aa", None, "b"], ["cccccc"], ["", "d"]]
    assert not list(text_parts(batch.slice(0, 0), "text"))


def test_few_texts_of_a_large_batch_are_in_memory_at_once():
    ids = pa.array(range(40), pa.int64())
    batch = pa.record_batch([ids, ids, pa.array([" " * (1 << 20)] * 40)], ["doc_id", "text_hash", "text"])
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _sketch(iter([batch]))) == 40
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
