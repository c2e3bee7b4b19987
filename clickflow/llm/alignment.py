"""Edit distances of many word sequences at once, within a band around the diagonal."""

from __future__ import annotations

import numpy as np

FAR = 1 << 29
FIRST_BAND = 16
CELLS = 1 << 18


def _trimmed(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the words that both begin and end with."""
    for _ in range(2):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        same = int(differ[0]) if len(differ) else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _banded(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Distances up to ``band``; larger ones come out as more than ``band``."""
    rows, width = max(len(a) for a, _ in pairs), 2 * band + 1
    first = np.full((rows, len(pairs)), -1, dtype=np.int32)
    second = np.full((rows + width, len(pairs)), -2, dtype=np.int32)
    for p, (a, b) in enumerate(pairs):
        first[:len(a), p] = a
        second[band:band + min(len(b), rows + band), p] = b[:rows + band]
    shift = np.arange(width, dtype=np.int32)[:, None] - band
    ends = np.array([len(a) for a, _ in pairs])
    last = np.clip(np.array([len(b) - len(a) for a, b in pairs]) + band, 0, width - 1)
    own = np.arange(len(pairs))
    costs = np.where(shift >= 0, shift, FAR).astype(np.int32).repeat(len(pairs), 1)
    out = costs[last, own]
    for i in range(1, rows + 1):
        # Column j of row i lies at j - i + band: a match or change stays there, a skipped word moves by one.
        step = costs + (second[i - 1:i - 1 + width] != first[i - 1])
        step[:-1] = np.minimum(step[:-1], costs[1:] + 1)
        if i <= band:
            step[:band - i] = FAR
            step[band - i] = i
        costs = np.minimum.accumulate(step - shift, axis=0) + shift
        done = ends == i
        if done.any():
            out[done] = costs[last[done], own[done]]
    return out


def are_similar(pairs: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """Whether 1 - distance / longer length is ``least`` or more, for each pair of word sequences.

    The band starts narrow and widens fourfold for the pairs that it can't settle.
    """
    out = np.zeros(len(pairs), dtype=bool)
    open_pairs: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    for p, (a, b) in enumerate(pairs):
        limit = int((1 - least) * max(len(a), len(b)) + 1e-9)
        # Words that only one side has need a change each.
        (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        if max(len(a), len(b)) - np.minimum(n[i], m[j]).sum() > limit:
            continue
        a, b = _trimmed(a, b)
        if min(len(a), len(b)) == 0:
            out[p] = max(len(a), len(b)) <= limit
        else:
            open_pairs.append((p, limit, a, b))
    band = FIRST_BAND
    while open_pairs:
        open_pairs.sort(key=lambda x: len(x[2]))
        size, wider = max(1, CELLS // (2 * band + 1)), []
        for at in range(0, len(open_pairs), size):
            group = open_pairs[at:at + size]
            found = _banded([(a, b) for _, _, a, b in group], band)
            for (p, limit, a, b), distance in zip(group, found.tolist()):
                if distance <= min(band, limit) and abs(len(a) - len(b)) <= band:
                    out[p] = True
                elif band < limit:
                    wider.append((p, limit, a, b))
        open_pairs, band = wider, 4 * band
    return out
