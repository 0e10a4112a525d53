"""Hashes of words, shingles and byte windows of many texts at once, with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the rolling hashes; each has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2**64."""
    out = np.full(max(n, 1), base & MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: One random 64-bit number for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Rolling:
    """Polynomial hashes of any stretches of an array of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASE) -> None:
        self.back = powers(pow(base, -1, 1 << 64), len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def every(self, width: int) -> np.ndarray:
        """The hash of each stretch of ``width`` values."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width : width + n] - self.sums[:n]) * self.back[:n])


def text_groups(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about ``most_bytes``, which bounds the memory of what is computed on them.

    Yields the first and last (exclusive) row, the bytes, and the offsets of the texts in them.
    """
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words, and the text of each, ordered by text.

    Words are split at ASCII white space and A-Z count as a-z.  A text with fewer words
    gives one hash of them all, and one without words gives none.
    """
    blank = IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[1:] != blank[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, stops = bounds[:-1], bounds[1:]
    word = ~blank[starts] if len(starts) else np.zeros(0, bool)
    starts, stops = starts[word], stops[word]
    words = Rolling(BYTE_VALUES[LOWER[data]]).of(starts, stops)
    text = np.searchsorted(offsets, starts, "right") - 1

    counts = np.bincount(text, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    place = np.arange(len(words))
    first = (ends - counts)[text]
    whole = (place == first) & (counts[text] < width)
    begin = place[(place + width <= ends[text]) | whole]
    end = np.minimum(begin + width, ends[text[begin]])
    hashes, text = Rolling(words, STEP).of(begin, end), text[begin]
    # Sort one key a place instead of two; the places kept are back in the order of the texts.
    keys = hashes + mix(text.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    kept = np.sort(order[new])
    return hashes[kept], text[kept]
