"""Words and word windows of many texts at once, as arrays.

A batch of texts is one array of bytes with offsets. Words are its runs of bytes other
than space, tab, line and page breaks. Each gets a 64-bit polynomial hash from running
sums, so the work per byte is a few array operations and never a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole 64, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and its inverse modulo 2**64, to the powers 0 to n - 1 at least."""
    size = max(BLOCK, 1 << (n - 1).bit_length())
    return _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of ``values`` (64-bit numbers); spans are sorted and not empty."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK - 1)))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = powers(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * up[: high - low], out=total[1:])
        a = starts[i:j] - low
        out[i:j] = mixed((total[ends[i:j] - low] - total[a]) * down[a])
        i = j
    return out


class Words:
    """The words of a batch of texts: ``hash``, ``row``, ``start`` and ``end`` (bytes) of each."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data = LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        inside = WORD_BYTE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        # Texts follow each other without a gap.
        edge = self.offsets[1:-1]
        edge = edge[(edge > 0) & (edge < len(data))]
        first[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.row = np.searchsorted(self.offsets, self.start, "right") - 1
        self.first = np.searchsorted(self.start, self.offsets)  # of each row's words, and the end
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.end, self.start[i] + BLOCK)))
            low, high = int(self.start[i]), int(self.end[j - 1])
            out[i:j] = span_hashes(BYTE_VALUE[self.data[low:high]], self.start[i:j] - low, self.end[i:j] - low)
            i = j
        return out

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words that lies in one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[length - 1 :])
        return at, span_hashes(self.hash, at, at + length)


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that ``column`` holds about ``most`` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        i = 0
        while i < batch.num_rows:
            before = int(ends[i - 1]) if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(i, j - i)
            i = j
