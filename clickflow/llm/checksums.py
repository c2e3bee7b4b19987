"""CRC-32 of many short byte strings at once."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

_POLYNOMIAL = 0xEDB88320
#: Longer strings are rare, and each is worth a call of its own.
LONG_BYTES = 256


def _table() -> np.ndarray:
    """The checksum's next state for each value of its lowest byte."""
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(_POLYNOMIAL), state >> 1)
    return state


_STEP = _table()


def crc32_all(strings: pa.LargeBinaryArray) -> np.ndarray:
    """Unsigned CRC-32 of each string.

    Strings of equal length form the rows of a matrix of bytes, and all their checksums advance
    together, column by column.
    """
    _, offsets, values = strings.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    lengths = np.diff(offsets)
    out = np.zeros(len(strings), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > LONG_BYTES:
            out[group] = [zlib.crc32(data[offsets[i]:offsets[i + 1]]) for i in group]
        elif length:
            matrix = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[group]]
            state = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
            for column in matrix.T:
                state = _STEP[(state ^ column) & 0xFF] ^ (state >> 8)
            out[group] = ~state
    return out
