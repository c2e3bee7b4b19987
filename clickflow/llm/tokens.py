"""Token ids of whole texts from a tokenizer file, with a cache of word pieces."""

from __future__ import annotations

import gc
import os
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces in each of the two generations of a Python worker's cache, about 50 MB.  A dictionary with a few
#: more takes twice the room for its table.
CACHED_PIECES = 340_000
_JOINED = 50
_encoders: dict[str, "TextEncoder"] = {}

# Kinds of bytes.  Digits and the bytes of other alphabets count as unsure: nothing is cut beside them
# except at white space.
_UNSURE, _SIGN, _APOSTROPHE, _LETTER, _SPACE, _LINE = range(6)


def _kinds() -> bytes:
    kinds = bytearray([_SIGN] * 128 + [_UNSURE] * 128)
    for kind, members in ((_UNSURE, b"0123456789"), (_APOSTROPHE, b"'"), (_SPACE, b" "), (_LINE, b"\t\n\v\f\r"),
                          (_LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")):
        for member in members:
            kinds[member] = kind
    return bytes(kinds)


def _opens_piece(before: int, own: int, after: int) -> bool:
    """Whether the tokenizer surely splits a text before a byte, by its kind and its neighbours'."""
    if own >= _SPACE:  # white space leaves its last character to the word that follows
        return before < _SPACE or after < _SPACE
    return before == _LINE or (before, own) in ((_LETTER, _SIGN), (_LETTER, _APOSTROPHE), (_SIGN, _LETTER))


_KINDS = _kinds()
_OPENS = bytes(_opens_piece(*kinds) for kinds in product(range(6), repeat=3)).ljust(256, b"\0")
_WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MIXED_SPACE = rf"{_WIDE_SPACE}[\s\v]|[\s\v]{_WIDE_SPACE}|{_WIDE_SPACE}{{2}}"


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer whose merges never cross a word.

    Such a tokenizer splits a text before the white space that follows a word, and between words,
    punctuation and line breaks.  So the ids of a text are those of its pieces in a row; the library
    encodes each distinct piece once, and the rest is looked up.  Texts that hold a special token, or
    white space of other alphabets next to more white space, are encoded whole.

    A full cache becomes the older generation.  Pieces that are used again move to the new one, so
    frequent ones are never encoded twice, and the others go when that is full too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("\u0120") or token == "\u010a"]] = True
        self.encode([""])  # Arrow loads some of its parts on first use

    def _library(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces, those that don't end in white space in runs: a space or a line break opens each."""
        alone = [piece for piece in pieces if piece[-1].isspace()]
        self._cache.update(zip(alone, self._library(alone)))
        words = [piece for piece in pieces if not piece[-1].isspace()] if alone else pieces
        spaced = [piece[0] == " " for piece in words]
        opened = [piece if space else "\n" + piece for piece, space in zip(words, spaced)]
        ids = b"".join(self._library(["".join(opened[at:at + _JOINED]) for at in range(0, len(words), _JOINED)]))
        starts = 4 * np.flatnonzero(self._opens[np.frombuffer(ids, dtype="<u4")])
        ends = [*starts[1:].tolist(), len(ids)]
        starts += np.where(spaced, 0, 4)  # without the line break
        self._cache.update(zip(words, [ids[a:b] for a, b in zip(starts.tolist(), ends)], strict=True))

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of these distinct pieces."""
        if len(self._cache) > CACHED_PIECES:
            self._cache, self._older = {}, self._cache
        ids = list(map(self._cache.get, pieces))
        gaps = [at for at, known in enumerate(ids) if known is None]
        missing = [pieces[at] for at in gaps]
        again = [piece for piece in missing if piece in self._older]
        self._cache.update(zip(again, map(self._older.pop, again)))
        self._learn([piece for piece in missing if piece not in self._cache] if again else missing)
        for at, piece in zip(gaps, missing):
            ids[at] = self._cache[piece]
        return ids

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        # Nothing here refers to itself, and the collector would go through every piece again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
            return self._encode(pc.fill_null(column.cast(pa.large_string()), ""))
        finally:
            if collects:
                gc.enable()

    def _encode(self, texts: pa.LargeStringArray) -> list[bytes]:
        whole = pc.match_substring_regex(texts, _MIXED_SPACE)
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        pieces, bounds = _cut(pc.if_else(whole, "", texts))
        pieces = pieces.dictionary_encode()
        known = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        _, ends, ids = pa.array(known, pa.large_binary()).take(pieces.indices).buffers()
        places = np.frombuffer(ends, dtype=np.int64)[bounds].tolist()
        ids = memoryview(ids or b"")
        out = [bytes(ids[a:b]) for a, b in zip(places[:-1], places[1:])]
        for at, own in zip(pc.indices_nonzero(whole).to_pylist(), self._library(texts.filter(whole).to_pylist())):
            out[at] = own
        return out


def _cut(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts in a row, and the number of pieces before each text and at the end."""
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    text = memoryview(data or b"")[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    kinds = np.frombuffer(b"\0" + bytes(text).translate(_KINDS) + b"\0", dtype=np.uint8)
    threes = 36 * kinds[:-2] + 6 * kinds[1:-1] + kinds[2:]
    opens = np.frombuffer(bytearray(threes.tobytes().translate(_OPENS) + b"\1"), dtype=bool)
    # White space at the end of a text stays together, whatever the next text begins with.
    last = bounds[1:][np.diff(bounds) > 1]
    opens[last[(kinds[last] >= _SPACE) & (kinds[last - 1] >= _SPACE)] - 1] = False
    opens[bounds] = True
    starts = np.flatnonzero(opens)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(text))
    return pieces, np.searchsorted(starts, bounds)


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
