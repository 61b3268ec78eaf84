"""Numpy views of many texts at once: their bytes, words and fingerprints.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Fingerprints are 64-bit polynomial hashes with odd
base, so that of any stretch of bytes follows from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are taken together up to about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 18

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

# Batches that are done go back to the system, so idle Python workers stay small.
pa.set_memory_pool(pa.system_memory_pool())

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1) modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 2 * BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all beginnings of ``data``, the empty one first."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    np.cumsum(letters[data] * powers(BASE, len(data)) if len(data) else sums[:0], out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the stretches [start, end); they don't depend on the place."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 bytes and the offsets where each begins (and the last
    ends), for groups of whole texts. A null text is empty."""
    if not len(texts):
        return
    column = pa.array(texts.fillna(""), type=pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[: len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; words end where their text ends.
    ``between`` flags the bytes that part words."""
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
