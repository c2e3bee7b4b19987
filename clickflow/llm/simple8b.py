"""Simple-8b coding of integers: as many values in each 64-bit word as their width allows.

The upper four bits of a word select how many values share the other 60.  A value that needs more
than 60 bits follows an escape word unpacked.  The coder also gives the position of the first value
of every block of words, from which a reader can start; all words are decoded side by side.
"""

from __future__ import annotations

import numpy as np

#: Values in a word by selector, and the bits each of them has.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
#: An escape word is followed by one unpacked value.
ESCAPE = len(COUNTS)
BLOCK_WORDS = 1024


def _selectors(values: np.ndarray) -> np.ndarray:
    """At each position, the selector of the word with most values that can start there."""
    n = len(values)
    padded = np.concatenate([values, np.zeros(COUNTS[-1], dtype=values.dtype)])
    best = np.full(n, ESCAPE, dtype=np.uint8)
    at, widest, seen = np.arange(n), values, 1
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        # Values fit a fuller word only if they fit this one, so positions only drop out.
        for i in range(seen, count):
            widest = np.maximum(widest, padded[i:i + n] if len(at) == n else padded[at + i])
        seen = count
        fits = widest <= min((1 << width) - 1, np.iinfo(values.dtype).max)
        if not fits.all():
            at, widest = at[fits], widest[fits]
        if not len(at):
            break
        best[at] = selector
    return best


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Positions 0, 0 + counts[0], ... up to the end: a walk over every 16th, then halved jumps for the rest."""
    n = len(counts)
    jump = np.append(np.minimum(np.arange(n) + counts, n), n)
    jumps = []
    for _ in range(4):
        jumps.append(jump)
        jump = jump.take(jump, mode="wrap")
    far, at, walked = memoryview(jump), 0, []
    while at < n:
        walked.append(at)
        at = far[at]
    starts = np.array(walked, dtype=np.int64)
    for jump in reversed(jumps):
        further = jump[starts]
        starts = np.concatenate([starts, further[further < n]])
    return np.sort(starts)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned values: the words, and the position of the first value of each block of words."""
    selectors = _selectors(values)
    starts = _word_starts(np.append(COUNTS, 1)[selectors])
    values = values.astype(np.uint64)
    chosen = selectors[starts]
    places = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), dtype=np.uint64)
    words[places] = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(COUNTS[-1], dtype=np.uint64)])
    for selector in np.unique(chosen):
        own = chosen == selector
        if selector == ESCAPE:
            words[places[own] + 1] = values[starts[own]]
            continue
        first, word = starts[own], words[places[own]]
        for i in range(COUNTS[selector]):
            word |= padded[first + i] << np.uint64(i * WIDTHS[selector])
        words[places[own]] = word
    return words, starts[::BLOCK_WORDS]


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values coded in ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    # A word after an escape is a value, whatever its upper bits say.
    plain = np.ones(len(words), dtype=bool)
    for at in np.flatnonzero(selectors == ESCAPE):
        if plain[at]:
            plain[at + 1] = False
    places = np.flatnonzero(plain)
    selectors = selectors[places]
    counts = np.append(COUNTS, 1)[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(n + int(COUNTS[-1]), dtype=np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        first = starts[own]
        if selector == ESCAPE:
            out[first] = words[places[own] + 1]
            continue
        word, width = words[places[own]], int(WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for i in range(COUNTS[selector]):
            out[first + i] = (word >> np.uint64(i * width)) & mask
    return out[:n]
