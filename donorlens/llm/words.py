"""Words, lines and their hashes for whole Arrow batches at once.

Texts stay UTF-8 bytes in one numpy array. All separators are ASCII, so cutting the bytes cuts the
characters too. A word's hash is a difference of prefix sums, so that no Python object is made per
word; equal words have equal hashes in every process."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go.
CHUNK = 1 << 19
#: Bytes of text that one slice of a batch holds, unless a single text is longer.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and the number that it adds to a hash."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold:
        value[65:91] = value[97:123]
    return inside, value


#: Words between ASCII white space, as they are.
BY_SPACE = _table(b" \t\n\x0b\x0c\r", fold=False)
#: The same with A-Z as a-z.
BY_SPACE_FOLDED = _table(b" \t\n\x0b\x0c\r", fold=True)
#: Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z as a-z.
ALPHANUMERIC_FOLDED = _table(bytes(b for b in range(128) if not chr(b).isalnum()), fold=True)
#: Lines, as they are.
BY_LINE = _table(b"\n", fold=False)

_STEP = 0x5851F42D4C957F2D


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, CHUNK + 1), _powers(pow(_STEP, -1, 1 << 64), CHUNK + 1)


class Tokens(NamedTuple):
    """Words of several texts: byte ranges, hashes, and the first word of each text (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can, as Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text each, or of one row."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
        del batch
        release_memory()


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, which are in order and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        size = int(ends[high - 1] - base)
        up, down = (_UP, _DOWN) if size <= CHUNK else (_powers(_STEP, size + 1), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[base : base + size]] * up[:size], out=sums[1:])
        at = starts[low:high] - base
        out[low:high] = (sums[ends[low:high] - base] - sums[at]) * down[at]
        low = high
    return mix(out + (ends - starts).astype(np.uint64))


def tokenize(data: np.ndarray, offsets: np.ndarray, kind: tuple[np.ndarray, np.ndarray]) -> Tokens:
    """All maximal runs of a kind's bytes, text by text."""
    inside, value = kind
    used = inside[data]
    begins, stops = used.copy(), used.copy()
    begins[1:] &= ~used[:-1]
    stops[:-1] &= ~used[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = used[cuts]
    stops[cuts - 1] = used[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Tokens(starts, ends, hash_ranges(data, starts, ends, value), np.searchsorted(starts, offsets))


def windows(tokens: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position of each run's first word."""
    n = len(tokens.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + tokens.hashes[k : k + n]
    left = np.repeat(tokens.first[1:], tokens.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= left)
    return mix(out[at]), at


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``first`` has the first position of each text and the end."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
