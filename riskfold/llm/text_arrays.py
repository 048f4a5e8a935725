"""Words, hashes and shingles of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes; one longer text is a slice of its own.
# The arrays made of a slice take almost a hundred times as much memory.
SLICE_BYTES = 1 << 19

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = int(_FACTORS[0]) | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and the offset of each; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts record batches so that each piece has about ``max_bytes`` of text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop


class PrefixHashes:
    """Hashes of any byte range in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.empty(n + 1, np.uint64)
        self.inverse = np.empty(n + 1, np.uint64)
        for out, base in ((powers, _BASE), (self.inverse, _INVERSE)):
            out[0] = 1
            done = 1
            while done < n + 1:
                step = min(done, n + 1 - done)
                out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
                done += step
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word.

    ``apart`` marks the bytes that separate words.
    """
    gap = apart[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([True], gap[:-1])) if len(gap) else gap
    after = np.concatenate((gap[1:], [True])) if len(gap) else gap
    start = np.flatnonzero(~gap & (before | first[:-1]))
    end = np.flatnonzero(~gap & (after | first[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word after A-Z became a-z, and for each text the index of its first word."""
    start, end, first = word_bounds(data, offsets)
    return PrefixHashes(LOWER[data]).of(start, end), first


def run_hashes(words: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``start``, as :func:`shingles` has them."""
    total = np.full(len(start), np.uint64(size))
    for i in range(size):
        total += words[start + i] * _FACTORS[i]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, none gives none."""
    if not len(words):
        return words
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for i in range(width):
        total += words[i:i + n] * _FACTORS[i]
    return np.unique(mix(total))


def group_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, where ``first`` has each text's first index and the end."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[first[1:]] - total[first[:-1]]
