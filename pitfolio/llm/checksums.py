"""CRC-32 of very many short stretches of bytes at once, with NumPy.

A checksum is linear in its bytes: that of two joined stretches is the first one's, moved on by the length of
the second, combined with the second one's.  So words are hashed once, and phrases from their words.
"""

from __future__ import annotations

import zlib

import numpy as np

ONES = np.uint32(0xFFFFFFFF)
#: What each value of the lowest byte leaves in the register when it is shifted out.
TABLE = np.array([zlib.crc32(bytes([b ^ 0xFF])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)
#: Stretches above this length are hashed one by one.
SHORT = 32


def _moved_by(tables: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map, given as one table for each byte of the register."""
    out = tables[0][states & np.uint32(255)]
    for k in range(1, 4):
        out = out ^ tables[k][(states >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def _doublings(n: int = 31) -> list[np.ndarray]:
    """Maps that move a register on by 1, 2, 4, ... zero bytes."""
    values = np.arange(256, dtype=np.uint32)
    one = np.stack([TABLE, *(values << np.uint32(8 * k - 8) for k in range(1, 4))])
    maps = [one]
    for _ in range(n - 1):
        maps.append(np.stack([_moved_by(maps[-1], row) for row in maps[-1]]))
    return maps


MAPS = _doublings()


def moved(states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as ``lengths`` says."""
    states, bit = states.copy(), 0
    while (lengths >> bit).any():
        some = np.flatnonzero((lengths >> bit) & 1)
        states[some] = _moved_by(MAPS[bit], states[some])
        bit += 1
    return states


def stretch_states(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Registers after each stretch of ``data``, begun at zero."""
    lengths = stops - starts
    states = np.zeros(len(starts), np.uint32)
    left = np.flatnonzero(lengths <= SHORT)
    for k in range(SHORT):
        left = left[lengths[left] > k]
        now = states[left]
        states[left] = TABLE[(now ^ data[starts[left] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    long = np.flatnonzero(lengths > SHORT)
    if len(long):
        whole = np.array([zlib.crc32(data[a:b]) for a, b in zip(starts[long], stops[long], strict=True)], np.uint32)
        states[long] = whole ^ ONES ^ moved(np.full(len(long), ONES), lengths[long])
    return states


def phrase_checksums(words: np.ndarray, lengths: np.ndarray, most: int) -> list[np.ndarray]:
    """CRC-32 of each run of 1, 2, ... ``most`` words joined by one space, by the run's first word.

    ``words`` are the words' registers begun at zero.  Runs may cross texts; the caller leaves those out.
    """
    space = lambda states: TABLE[(states ^ np.uint32(32)) & np.uint32(255)] ^ (states >> np.uint32(8))
    runs = moved(np.full(len(words), ONES), lengths) ^ words
    found = [runs ^ ONES]
    for n in range(1, most):
        runs = moved(space(runs[:-1]), lengths[n:]) ^ words[n:] if len(runs) else runs
        found.append(runs ^ ONES)
    return found
