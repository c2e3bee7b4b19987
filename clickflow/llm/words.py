"""Words of whole texts, and their 64-bit hashes, computed over Arrow batches.

A word is a run of ``a-z``, ``0-9`` and non-ASCII characters after lower-casing ``A-Z``.
On UTF-8 bytes that is a plain byte table, so texts are never split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
_DIGITS, _UPPER, _LOWER = range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B)
#: Byte to byte: word bytes stay (upper case lowered), all others become a space.
WORD_BYTES = bytes(b + 32 if b in _UPPER else b if b >= 0x80 or b in _DIGITS or b in _LOWER else SPACE
                   for b in range(256))
SLICE_BYTES = 2 << 20
_LONG_WORD = 64
_PRIME = np.uint64(0x100000001B3)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finaliser of xor-shifts and odd multipliers)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin (one more than texts)."""
    joined = b" ".join(texts).translate(WORD_BYTES)
    data = np.frombuffer(b" " + joined + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(data != SPACE))
    starts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts - 1, ends)
    hashes = np.full(len(starts), 0xCBF29CE484222325, dtype=np.uint64)
    rest = np.arange(len(starts))
    for i in range(min(_LONG_WORD, int(lengths.max(initial=0)))):
        if i:
            rest = rest[lengths[rest] > i]
        hashes[rest] = (hashes[rest] ^ data[starts[rest] + i]) * _PRIME
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return mix(hashes), bounds


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer text is a range of its own."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_parts(batch: pa.RecordBatch, column: str | int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``size`` bytes of text, cut as by ``slices``.

    Only the texts of one part at a time need to be Python objects, however large the batch is.
    """
    start, total = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if total and total + (length or 0) > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    out = words[:n].copy()
    for i in range(1, k):
        out = out * _PRIME + words[i:i + n]
    return mix(out)
