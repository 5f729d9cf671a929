"""Suffix arrays in NumPy: by rank doubling for numbers, by induced sorting for bytes."""

from __future__ import annotations

import numpy as np

from cognilake.llm.words import RangeHasher


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``codes`` by their first ``depth`` values, by doubling the sorted length."""
    rank, size, n = codes.astype(np.int64), 1, len(codes)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(n - size, 0)] = rank[size:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]) if n else order
        rank = np.empty(n, np.int64)
        rank[order] = new
        size *= 2
        if size >= depth or n == 0 or new[-1] == n - 1:
            return order


class _Buckets:
    """Suffixes by first byte, filled in whole scans from the front (larger-first suffixes) or the back."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        self.text, self.smaller = text, smaller
        self.ends = np.cumsum(np.bincount(text, minlength=257))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.order = np.zeros(len(text), np.int32)

    def _add(self, suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Append suffixes to their buckets in the order given, upwards or downwards from ``edge``."""
        first = self.text[suffixes]
        by = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=257)
        rank = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = edge[first[by]] + rank if step > 0 else edge[first[by]] - 1 - rank
        self.order[at] = suffixes[by]
        edge += step * counts

    def _induce(self, suffixes: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Add the suffixes one byte longer whose type this scan places."""
        longer = suffixes[suffixes > 0] - 1
        self._add(longer[self.smaller[longer] == (step < 0)], edge, step)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Order of all suffixes, given the leftmost-smaller ones in order."""
        back = self.ends.copy()
        self._add(seeds[::-1], back, -1)
        head = self.starts.copy()
        for c in np.flatnonzero(self.ends > self.starts).tolist():
            done = self.starts[c]
            while done < head[c]:
                new, done = self.order[done:head[c]].copy(), head[c]
                self._induce(new, head, 1)
            self._induce(self.order[back[c]:self.ends[c]].copy(), head, 1)
        tail = self.ends.copy()
        for c in np.flatnonzero(self.ends > self.starts)[::-1].tolist():
            done = self.ends[c]
            while done > tail[c]:
                new, done = self.order[tail[c]:done][::-1].copy(), tail[c]
                self._induce(new, tail, -1)
            self._induce(self.order[self.starts[c]:head[c]][::-1].copy(), tail, -1)
        self.order[0] = len(self.text) - 1
        return self.order


def induced_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a byte string by at least their first ``depth`` bytes.

    A suffix is smaller or larger than the next one.  The leftmost of each run of smaller ones are put in
    order first: a scan over the buckets sorts the substrings between them, which become the letters of a
    shorter string whose suffixes are sorted in turn; two more scans then place every suffix.
    """
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    change = np.append(np.diff(text), 1)
    last = np.where(change != 0, np.arange(len(text), dtype=np.int32), np.int32(len(text) - 1))
    smaller = change[np.minimum.accumulate(last[::-1])[::-1]] > 0
    del last, change
    leftmost = np.zeros(len(text), bool)
    leftmost[1:] = smaller[1:] & ~smaller[:-1]
    places = np.flatnonzero(leftmost)
    if not len(places):
        return np.zeros(0, np.int32)
    order = _Buckets(text, smaller).induce(places)
    order = order[leftmost[order]]
    # Equal substrings get equal names; the one at the very end has a name of its own.
    until = np.append(places[1:] + 1, len(text))
    number = np.zeros(len(text), np.int32)
    number[places] = np.arange(len(places))
    hashes = RangeHasher((text % 256).astype(np.uint8))(places, until)[number[order]]
    names = np.empty(len(places), np.int64)
    names[number[order]] = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]]))
    return _Buckets(text, smaller).induce(places[suffix_array(names, depth // 2 + 2)])[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, in the order of the text, how many bytes it shares with the one before it in ``order``."""
    shared, before = np.zeros(len(data), np.int32), np.full(len(data), -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(limit + 8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    words = np.ascontiguousarray(eight).view("<u8").ravel()
    live = np.flatnonzero(before >= 0).astype(np.int32)
    for done in range(0, limit, 8):
        differ = words[live + done] ^ words[before[live] + done]
        low = differ & (~differ + np.uint64(1))
        shared[live] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        live = live[differ == 0]
        if not len(live):
            break
    return np.minimum(shared, np.minimum(limit, len(data) - np.maximum(np.arange(len(data)), before)))
