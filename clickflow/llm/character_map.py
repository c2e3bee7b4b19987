"""Text normalisation by the compiled character map of a SentencePiece model, with each byte's source."""

from __future__ import annotations

import numpy as np

SPACE, MARK = b" ", "▁".encode()


class CharacterMap:
    """Replaces, from left to right, the longest entry of a compiled map that begins at each place.

    The map is a size, a double-array trie over UTF-8 bytes and the replacements, each closed by a zero
    byte.  All places of a text walk down the trie side by side; most leave it at the first byte.  An
    empty map changes nothing.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:4 + size], dtype="<u4").astype(np.int64)
        self._below = (self._units >> 10) << ((self._units >> 6) & 8)
        self._replacements = compiled[4 + size:]

    def _longest(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the length of the longest entry that begins there (0: none) and its value."""
        lengths, values = np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int64)
        places, node, depth = np.arange(len(text)), self._below[0], 0
        while len(places):
            byte = text[places + depth]
            node = node ^ byte
            unit = self._units[node]
            known = (unit & 0x800000FF) == byte
            places, unit, node = places[known], unit[known], node[known]
            node = node ^ self._below[node]
            depth += 1
            ends = (unit >> 8) & 1 == 1
            lengths[places[ends]] = depth
            values[places[ends]] = self._units[node[ends]] & 0x7FFFFFFF
            inside = places + depth < len(text)
            places, node = places[inside], node[inside]
        return lengths, values

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The new text, and for each of its bytes the place in ``text`` that it comes from."""
        if not len(self._units) or not text:
            return text, np.arange(len(text))
        lengths, values = self._longest(np.frombuffer(text, dtype=np.uint8).astype(np.int64))
        widths, out, done = np.ones(len(text), dtype=np.int64), [], 0
        places = np.flatnonzero(lengths)
        for at, length, value in zip(places.tolist(), lengths[places].tolist(), values[places].tolist()):
            if at >= done:
                new = self._replacements[value:self._replacements.index(b"\0", value)]
                out += [text[done:at], new]
                done = at + length
                widths[at:done] = 0
                widths[at] = len(new)
        return b"".join([*out, text[done:]]), np.repeat(np.arange(len(text)), widths)


class Normaliser:
    """The whole normalisation that a model asks for: its character map, then its handling of spaces."""

    def __init__(self, spec):
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._single_spaces = spec.remove_extra_whitespaces
        self._prefix = spec.add_dummy_prefix

    def __call__(self, text: bytes, first: bool = True, last: bool = True) -> tuple[bytes, np.ndarray]:
        """The normalised text, in which ``MARK`` stands for a space, and the source of each byte and of its end.

        ``first`` and ``last`` tell whether a part of a longer text begins or ends it.
        """
        new, source = self._map.replace(text)
        end = len(text)
        if self._single_spaces:
            data = np.frombuffer(new, dtype=np.uint8)
            blank = data == SPACE[0]
            kept = ~(blank & np.append(first, blank[:-1])[:len(blank)])
            new, source = data[kept].tobytes(), source[kept]
        if not new:
            return b"", np.array([end])
        if SPACE in new:
            source = np.repeat(source, np.where(np.frombuffer(new, dtype=np.uint8) == SPACE[0], len(MARK), 1))
            new = new.replace(SPACE, MARK)
        if first and self._prefix:
            new, source = MARK + new, np.concatenate([np.full(len(MARK), source[0]), source])
        while last and self._single_spaces and new.endswith(MARK):
            new, end = new[:-len(MARK)], source[len(new) - len(MARK)]
        return new, np.append(source[:len(new)], end)
