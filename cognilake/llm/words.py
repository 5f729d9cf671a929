"""Split UTF-8 text into words with NumPy and hash every word."""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that belong to words when words are runs of anything but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words when words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z in UTF-8 bytes and leave every other character."""
    return _LOWER[data]


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte range and row of every word; ``inside`` tells which byte values belong to words."""
    if not len(data):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, member
    start = member & (~before[:-1] | edge[:-1])
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = False, member[1:]
    end = member & (~after | edge[1:])
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RangeHasher:
    """Hashes any byte range of ``data`` in constant time; equal ranges have equal 64-bit hashes."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, n)[:-1], out=self.sums[1:])
        self.down = _powers(pow(_BASE, -1, 2**64), n)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + size)
