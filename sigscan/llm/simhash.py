"""Near-duplicates by SimHash fingerprints, searched in a vantage-point tree.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's three-word
shingles. Texts link when their fingerprints differ in ``RADIUS`` bits or fewer.

*Tree.* A node holds a vantage point and a radius: fingerprints within that Hamming distance
lie in its inner branch, the others in the outer one. The upper tree is fitted to a sample
and deals all fingerprints into shards. By the triangle inequality a fingerprint can have a
partner across a node's boundary only if its own distance to the vantage point is within
``RADIUS`` of it; it then visits the shards on the other side too. Each shard is searched by
the same rule, with a tree of its own, down to sets that are compared one by one.

*Links.* A shard returns a spanning forest of the links it finds, so a group of thousands of
texts that are all alike costs thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.components import components
from sigscan.llm.tables import documents, stored

SHINGLE = 3
RADIUS = 2

# Fingerprints a shard should hold, and one in how many is in the sample that fits the tree.
SHARD, SAMPLED = 1 << 14, 1 << 8
MOST_SAMPLED = 1 << 20

# Comparisons made at once, and links held before they are reduced to a forest.
BLOCK, HELD = 1 << 20, 1 << 21

# A split that leaves more than this share of the work isn't worth its cost.
USEFUL = 0.85


def shingle_hashes(text: Column) -> Column:
    """XXH64 (seed 42) of each run of three words; fewer words are one run, none give none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), "")

    def hashes(words: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
        found = F.transform(first, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(words, i, SHINGLE))))
        return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<bigint>"))

    # A list of one element names the words, so that they are split once.
    return F.element_at(F.transform(F.array(words), hashes), 1)


def majorities(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The fingerprint of each run of ``hashes``; runs follow each other and end at ``ends``."""
    counts = np.zeros((len(ends), 64), np.int64)
    for i in range(0, len(hashes), BLOCK >> 3):
        some = hashes[i : i + (BLOCK >> 3)]
        row, at = np.unique(np.searchsorted(ends, np.arange(i, i + len(some)), "right"), return_index=True)
        bits = np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts[row] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    size = np.diff(ends, prepend=0)
    return np.packbits(2 * counts > size[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id`` and ``fingerprint``, a 64-bit number.

    A null text and one without words have fingerprint 0. Other columns are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), shingle_hashes(F.col(text_column)).alias("hashes"))

    def voted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            found = majorities(np.ascontiguousarray(hashes), ends).view(np.int64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fingerprint": found})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(voted, f"id {kind}, fingerprint bigint")


def distance(x: np.ndarray, y: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(x ^ y)


def split(points: np.ndarray) -> tuple[np.uint64, int, float]:
    """A vantage point, a radius and the share of work left when ``points`` are split there."""
    best = (points[0], 0, 1.0)
    for vantage in points[:: max(1, len(points) // 4)][:4]:
        away = distance(points, vantage)
        radius = int(np.median(away))
        inner = float((away <= radius).mean())
        work = inner * float((away <= radius + RADIUS).mean()) + (1 - inner) * float((away > radius - RADIUS).mean())
        if work < best[2]:
            best = (vantage, radius, work)
    return best


class Tree:
    """The upper tree: branches end in shards, and large shards are searched in several parts."""

    def __init__(self, sample: np.ndarray, total: int):
        self.nodes: list[tuple[np.uint64, int, int, int]] = []
        self.parts: list[int] = []
        self.each = total / max(1, len(sample))
        self.root = self._grown(sample)
        #: The first cell of each shard; a cell is one part of a shard.
        self.first = np.concatenate([[0], np.cumsum(self.parts)]).astype(np.int64)

    def _grown(self, points: np.ndarray) -> int:
        """The number of a node, or of a shard below zero."""
        size = len(points) * self.each
        if size > SHARD and len(points) > 8:
            vantage, radius, work = split(points)
            if work < USEFUL:
                away = distance(points, vantage)
                inner, outer = self._grown(points[away <= radius]), self._grown(points[away > radius])
                self.nodes.append((vantage, radius, inner, outer))
                return len(self.nodes) - 1
        self.parts.append(max(1, round(size / (2 * SHARD))))
        return -len(self.parts)

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``points``, shards they visit, and whether a shard is their own."""
        found = []
        waiting = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while waiting:
            node, at, home = waiting.pop()
            if not len(at):
                continue
            if node < 0:
                found.append((at, np.full(len(at), -node - 1), home))
                continue
            vantage, radius, inner, outer = self.nodes[node]
            away = distance(points[at], vantage).astype(np.int64)
            near, far = away <= radius + RADIUS, away > radius - RADIUS
            waiting.append((inner, at[near], (home & (away <= radius))[near]))
            waiting.append((outer, at[far], (home & (away > radius))[far]))
        return tuple(map(np.concatenate, zip(*found)))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same points as the links from ``a`` to ``b``, one a point at most."""
    points, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    label = np.arange(len(points))
    while (differ := label[x] != label[y]).any():
        x, y = x[differ], y[differ]
        np.minimum.at(label, np.maximum(label[x], label[y]), np.minimum(label[x], label[y]))
        while (label[label] != label).any():
            label = label[label]
    own = label != np.arange(len(points))
    return points[own], points[label[own]]


def close_pairs(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of different fingerprints of ``x`` and ``y`` within ``RADIUS`` bits, in blocks."""
    waiting = [(x, y)]
    while waiting:
        x, y = waiting.pop()
        if not len(x) or not len(y):
            continue
        if len(x) * len(y) > BLOCK:
            vantage, radius, work = split(y)
            if work < USEFUL:
                of_x, of_y = distance(x, vantage).astype(np.int64), distance(y, vantage)
                waiting.append((x[of_x <= radius + RADIUS], y[of_y <= radius]))
                waiting.append((x[of_x > radius - RADIUS], y[of_y > radius]))
                continue
        rows = max(1, BLOCK // len(y))
        for i in range(0, len(x), rows):
            some = x[i : i + rows]
            away = distance(some[:, None], y[None, :])
            a, b = np.nonzero(away <= RADIUS)
            a, b = some[a], y[b]
            yield a[a != b], b[a != b]


def links_within(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects whatever ``close_pairs`` links."""
    a = b = np.empty(0, np.uint64)
    held, size = [], 0
    for pair in close_pairs(x, y):
        held.append(pair)
        size += len(pair[0])
        if size > HELD:
            a, b = forest(*(np.concatenate(z) for z in zip((a, b), *held)))
            held, size = [], 0
    return forest(*(np.concatenate(z) for z in zip((a, b), *held)))


def close_links(points: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of ``points`` (a stored table, distinct ``fingerprint``)
    that lie within ``RADIUS`` bits of each other, directly or through others."""
    total = points.count()
    rate = max(SAMPLED, -(-total // MOST_SAMPLED))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "fingerprint"), F.lit(rate)) == 0
    sample = points.where(chosen).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = Tree(np.sort(sample), total)
    cells = int(tree.first[-1])
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        held: list[np.ndarray] = []

        def grouped() -> Iterator[pa.RecordBatch]:
            own = np.concatenate(held)
            at, shard, home = tree.visits(own)
            # A pair in two shards is found in the one of higher number.
            its_own = np.empty(len(own), np.int64)
            its_own[at[home]] = shard[home]
            asks = home | (shard > its_own[at])
            parts = np.array(tree.parts)
            part = (own[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % parts[shard]
            query = (tree.first[shard] + part)[asks], own[at][asks]
            # The members of a shard are needed in all of its parts.
            times = parts[shard[home]]
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            member = np.repeat(tree.first[shard[home]], times) + offset, np.repeat(own[at[home]], times)
            for name, (cell, value) in (("query", query), ("member", member)):
                order = np.argsort(cell, kind="stable")
                used, first = np.unique(cell[order], return_index=True)
                lists = [v.tobytes() for v in np.split(value[order], first[1:])]
                columns = {"cell": used.astype(np.int32), "query": pa.nulls(len(used), pa.binary()), "member": pa.nulls(len(used), pa.binary())}
                yield pa.RecordBatch.from_pydict(columns | {name: pa.array(lists, pa.binary())})

        for batch in batches:
            held.append(batch.column("fingerprint").to_numpy().view(np.uint64))
            if sum(map(len, held)) > BLOCK:
                yield from grouped()
                held = []
        if sum(map(len, held)):
            yield from grouped()

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for cell, *lists in zip(*(batch.column(c).to_pylist() for c in ("cell", "query", "member"))):
                for mine, some in zip(cells.setdefault(cell, ([], [])), lists):
                    if some:
                        mine.append(np.frombuffer(some, np.uint64))
        for queries, members in cells.values():
            if queries and members:
                a, b = links_within(np.concatenate(queries), np.concatenate(members))
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    lists = points.select("fingerprint").mapInArrow(dealt, "cell int, query binary, member binary")
    return lists.repartition(cells, "cell").mapInArrow(searched, "a bigint, b bigint")


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, fingerprint, component_id``.

    ``component_id`` is the smallest identifier that links reach; it is null where no row of
    a component has one. Texts without words are alike and link like any other. Repeated
    rows each give a row. An empty table gives no rows.
    """
    rows = stored(fingerprints(df, id_column, text_column))
    points = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = components(close_links(points)).withColumnRenamed("node", "fingerprint")
    grouped = points.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = stored(grouped.join(lowest, "component").select("fingerprint", "component_id"))
    return rows.join(ids, "fingerprint").select("id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
