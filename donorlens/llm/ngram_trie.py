"""A compact trie of word pairs: Elias-Fano levels with quantised, smoothed probabilities.

The first level holds the contexts, the second what follows each. All levels are flat arrays, so a saved
trie is read through memory maps without loading it."""

from __future__ import annotations

import os

import numpy as np

#: Parts of a prior count that every context shares out by how frequent the next word is at all.
PRIOR = 30.0
#: Probabilities from 1 down to 10^-8 in 254 even steps of their logarithm; 0 stands for an unseen pair.
QUANTA = 8 / 254
SELECT_ROWS = 1 << 16


class EliasFano:
    """A rising sequence: each value's low bits as they are, its high bits in unary in one bit vector.

    The low bits take whole bytes, which numpy reads faster than packed ones."""

    def __init__(self, low: np.ndarray, high: np.ndarray, shift: int) -> None:
        self.low, self.high, self.shift = low, high, np.uint64(shift)
        ones = np.bitwise_count(high).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = 64 * np.arange(len(high) + 1) - self.ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        shift = max(0, (top // max(1, len(values))).bit_length())
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if shift <= np.dtype(k).itemsize * 8)
        low = (values & np.uint64((1 << shift) - 1)).astype(kind)
        at = (values >> np.uint64(shift)).astype(np.int64) + np.arange(len(values)) if shift < 64 else np.arange(len(values))
        bits = np.zeros(-(-(len(values) + (top >> shift) + 2) // 64) * 64, np.uint8)
        bits[at] = 1
        return cls(low, np.packbits(bits, bitorder="little").view(np.uint64), shift)

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Position of the k-th set or unset bit."""
        before, words = (self.ones, self.high) if one else (self.zeros, ~self.high)
        out = np.zeros(len(k), np.int64)
        for low in range(0, len(k), SELECT_ROWS):
            own = k[low : low + SELECT_ROWS]
            word = np.searchsorted(before, own, "right") - 1
            bits = np.unpackbits(words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            nth = np.cumsum(bits, axis=1, dtype=np.uint8) == (own - before[word] + 1)[:, None]
            out[low : low + SELECT_ROWS] = 64 * word + nth.argmax(1)
        return out

    def at(self, k: np.ndarray) -> np.ndarray:
        """The k-th values."""
        return ((self._select(k, True) - k).astype(np.uint64) << self.shift) | self.low[k].astype(np.uint64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first value that is at least so great; the length if there is none."""
        high = np.minimum((values >> self.shift).astype(np.int64), self.zeros[-1] - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        end = self._select(high, False) - high
        return search(self.low, start, end, values & ((np.uint64(1) << self.shift) - np.uint64(1)))


def search(keys: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of the first key in each range that is at least as great as the wanted one, or the range's end."""
    start, end = start.copy(), end.copy()
    rows = np.flatnonzero(start < end)
    while len(rows):
        middle = (start[rows] + end[rows]) >> 1
        less = keys[middle] < wanted[rows]
        start[rows[less]] = middle[less] + 1
        end[rows[~less]] = middle[~less]
        rows = rows[start[rows] < end[rows]]
    return start


class Trie:
    """Contexts with their counts, and the words that follow them with their share of the context's count and prior."""

    LEVELS = ("contexts", "pointers")

    def __init__(self, contexts: EliasFano, counts: np.ndarray, pointers: EliasFano, followers: np.ndarray, shares: np.ndarray) -> None:
        self.contexts, self.counts, self.pointers, self.followers, self.shares = contexts, counts, pointers, followers, shares

    @classmethod
    def of(cls, contexts: np.ndarray, counts: np.ndarray, parents: np.ndarray, followers: np.ndarray, pairs: np.ndarray) -> Trie:
        """``contexts`` are sorted hashes; ``parents`` (indices) and ``followers`` (32-bit hashes) are sorted together, ``pairs`` are their counts."""
        share = pairs / (counts[parents] + PRIOR)
        quantised = np.clip(1 + np.round(-np.log10(np.maximum(share, 1e-30)) / QUANTA), 1, 255).astype(np.uint8)
        pointers = np.concatenate([[0], np.cumsum(np.bincount(parents, minlength=len(contexts)))])
        return cls(EliasFano.of(contexts), counts, EliasFano.of(pointers), followers.astype(np.uint32), quantised)

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Index of each context, or -1."""
        if not len(self.counts):
            return np.full(len(contexts), -1)
        at = self.contexts.successor(contexts)
        near = np.minimum(at, len(self.counts) - 1)
        return np.where((at < len(self.counts)) & (self.contexts.at(near) == contexts), near, -1)

    def share(self, parents: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """The quantised share of each follower under a context's index, 0 where the pair is unseen."""
        out = np.zeros(len(parents), np.uint8)
        real = np.flatnonzero(parents >= 0)
        if not len(real) or not len(self.followers):
            return out
        own, which = np.unique(parents[real], return_inverse=True)
        start, end = self.pointers.at(own).astype(np.int64)[which], self.pointers.at(own + 1).astype(np.int64)[which]
        at = search(self.followers, start, end, followers[real])
        found = (at < end) & (self.followers[np.minimum(at, len(self.followers) - 1)] == followers[real])
        out[real[found]] = self.shares[at[found]]
        return out

    def save(self, folder: str) -> None:
        """Write each array as a file of its own into an existing folder."""
        for name in self.LEVELS:
            level = getattr(self, name)
            np.save(os.path.join(folder, f"{name}_low.npy"), level.low)
            np.save(os.path.join(folder, f"{name}_high.npy"), level.high)
        np.save(os.path.join(folder, "shifts.npy"), np.array([int(getattr(self, name).shift) for name in self.LEVELS]))
        for name in ("counts", "followers", "shares"):
            np.save(os.path.join(folder, f"{name}.npy"), getattr(self, name))

    @classmethod
    def open(cls, folder: str) -> Trie:
        """A saved trie, memory-mapped."""
        def read(name: str) -> np.ndarray:
            return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")

        contexts, pointers = (EliasFano(read(f"{name}_low"), read(f"{name}_high"), int(shift)) for name, shift in zip(cls.LEVELS, read("shifts")))
        return cls(contexts, read("counts"), pointers, read("followers"), read("shares"))


def share_of(quantised: np.ndarray) -> np.ndarray:
    """The shares that quantised ones stand for."""
    table = np.append(0.0, 10.0 ** (-QUANTA * np.arange(255)))
    return table[quantised]
