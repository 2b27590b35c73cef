"""A count-min sketch of 64-bit keys, merged from sketches of the input's partitions.

It answers one question: may a key occur more than once? Counters of keys that share
them add up, so a key counted once may be taken for a repeated one, never the reverse.
Each partition sends only the counters it touched. They are summed by slices of the
table, and one bit for each counter that reached two is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.llm.text import mixed

SLICE_BITS = 20
LEAST_BITS, MOST_BITS = 22, 30


def sketch_bits(keys: int) -> int:
    """Size of a sketch with eight counters or more for each key, up to 2**30 (128 MB of bits).

    The sketch travels to every executor, so it can't grow without end. With more keys
    than fit it lets more of them pass, which costs its user time but no result.
    """
    return min(MOST_BITS, max(LEAST_BITS, (8 * keys).bit_length()))


def counters(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The counter of each key in one row of the table."""
    return (mixed(keys + np.uint64(0xA0761D6478BD642F * row % (1 << 64))) >> np.uint64(64 - bits)).astype(np.uint32)


class Repeated:
    """The finished sketch; call it with keys to learn which may be repeated."""

    def __init__(self, tables: list[np.ndarray], bits: int):
        self.tables, self.bits = tables, bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for row, table in enumerate(self.tables):
            c = counters(keys, row, self.bits)
            out &= (table[c >> np.uint32(3)] >> (c & np.uint32(7)).astype(np.uint8)) & 1 == 1
        return out


def repeated_keys(df: DataFrame, keys_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]], bits: int, rows: int = 1) -> Repeated:
    """Sketch the keys that ``keys_of`` finds in the batches of each partition of ``df``.

    The table has ``rows`` rows of ``2 ** bits`` counters.
    """
    width = 1 << SLICE_BITS

    def touched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in keys_of(batches):
            for row in range(rows):
                c = np.sort(counters(keys, row, bits))
                part, at = np.unique(c >> np.uint32(SLICE_BITS), return_index=True)
                lists = [x.tobytes() for x in np.split(c & np.uint32(width - 1), at[1:])] if len(c) else []
                yield pa.RecordBatch.from_pydict({"row": np.full(len(part), row, np.int32), "part": part.astype(np.int32), "touched": pa.array(lists, pa.binary())})

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[tuple[int, int], np.ndarray] = {}
        twice: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, part, some in zip(*(c.to_pylist() for c in batch.columns)):
                c = np.frombuffer(some, np.uint32)
                a = once.setdefault((row, part), np.zeros(width, bool))
                b = twice.setdefault((row, part), np.zeros(width, bool))
                b[c[a[c]]] = True
                b[c[1:][c[1:] == c[:-1]]] = True  # sorted, so equal ones are neighbours
                a[c] = True
        for (row, part), b in twice.items():
            yield pa.RecordBatch.from_pydict({"row": np.array([row], np.int32), "part": np.array([part], np.int32), "bits": pa.array([np.packbits(b, bitorder="little").tobytes()], pa.binary())})

    lists = df.mapInArrow(touched, "row int, part int, touched binary")
    slices = lists.repartition(F.col("row"), F.col("part")).mapInArrow(summed, "row int, part int, bits binary")
    tables = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(rows)]
    for x in slices.toLocalIterator():
        at = x.part * width // 8
        tables[x.row][at : at + width // 8] = np.frombuffer(x.bits, np.uint8)
    return Repeated(tables, bits)
