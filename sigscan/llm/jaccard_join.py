"""Near-duplicates by an exact similarity join on word shingles.

Two texts link when the Jaccard similarity of their sets of five-word shingles is 0.75 or
more. Sets of ``n`` and ``k`` shingles that link differ in at most ``(n + k) / 7`` of them.

*Universe partition.* Sizes fall into bands so narrow that linked sets lie in the same or
in neighbouring bands. For each band all possible shingles are dealt, by hash, over a
fixed number of segments. Few differences can't touch all segments: with one segment more
than differences, one is equal in both sets; with half as many, one differs by a single
shingle at most. So each set is indexed by its subset in each segment, and in some bands
also by every subset with one shingle deleted. Which of the two a band uses, and with how
many segments, is chosen by estimated cost: signatures to write against false matches.

*Shingles without a partner.* A count-min sketch shows which shingles may occur in two
texts; the others are *lone*. They count as differences to any partner, so a set with more
than a quarter of them has none, and only the rest of the differences can touch segments.

*Verification.* Texts that share a signature are compared by their whole sets, first each
with one hub of its group. Only signatures that still join texts not known to be connected
are looked at again. Their texts are paired, but for those whose outlines, a few bytes that
travel with each signature, leave no room for a link. Two texts with many signatures in common
become a pair at the lowest of them. So a group of thousands of copies costs thousands of
comparisons, not millions, and texts that are alike but not enough are told apart early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.components import components
from sigscan.llm.sketch import repeated_keys, sketch_bits
from sigscan.llm.tables import documents, small_or_shuffled, stored
from sigscan.llm.text import Words, mixed, pieces

SHINGLE = 5

# Cost of a band: its signatures, plus false matches at this weight when a quarter of the
# shingles of two unrelated texts are common ones.
FALSE_MATCH_COST, COMMON = 100, 0.25

# Buckets of the outline by which unlike texts are told apart before their sets are read,
# and of the shorter one that goes with each signature.
OUTLINE, BRIEF = 2048, 512

# How many of a text's lowest signatures go with each, to tell where a pair was met before.
LOWEST = 8

# Spread, in standard deviations, of a set's empty segments that a band allows for.
SAFETY = 2.5


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    at, shingles = words.windows(SHINGLE)
    first = np.searchsorted(words.row[at], np.arange(len(texts) + 1)).tolist()
    out = []
    for i in range(len(texts)):
        a, b = words.first[i], words.first[i + 1]
        if 0 < b - a < SHINGLE:
            parts = words.hash[a:b] * np.arange(3, 2 * (b - a) + 3, 2, dtype=np.uint64)
            out.append(mixed(np.array([parts.sum(dtype=np.uint64)]) + np.uint64(b - a)))
        else:
            out.append(np.unique(shingles[first[i] : first[i + 1]]))
    return out


@lru_cache(maxsize=1)
def bands() -> list[int]:
    """Largest size in each band; a set's partners reach into the next band at most."""
    largest = [1]
    while largest[-1] < 1 << 40:
        largest.append(max(largest[-1] + 1, largest[-1] * 4 // 3))
    return largest


@lru_cache(maxsize=None)
def allocation(band: int) -> tuple[int, bool]:
    """Number of segments of a band, and whether one-deletion subsets are indexed."""
    n = bands()[band]
    differences = 2 * n // 7

    def enough(needed: int, shared: bool) -> int:
        """Segments so that nearly every set has ``needed`` of them with a shingle, or with two."""

        def likely(m: int) -> float:
            mean = n / m
            missed = exp(-mean) * (1 + mean * shared)
            return m * (1 - missed) - SAFETY * sqrt(m * missed * (1 - missed))

        return max(range(needed, 2 * needed + 3), key=lambda m: (min(likely(m), needed), -m))

    equal, near = enough(differences + 1, False), enough(differences // 2 + 1, True)
    if not differences:
        return 1, False
    cost_equal = equal + FALSE_MATCH_COST * equal * COMMON ** (n / equal)
    cost_near = near + n + FALSE_MATCH_COST * near * COMMON ** (n / near - 1)
    return (near, True) if cost_near < cost_equal else (equal, False)


def signatures(s: np.ndarray, n: int) -> np.ndarray:
    """Signatures of a set of ``n`` shingles, of which ``s`` are not lone.

    A set is indexed in its own band and, where partners reach it, in the next. Of equal
    subsets two linked sets share all but as many as they have differences, so each needs
    only one more than that of its own, the first in an order common to all sets. Empty
    subsets say nothing and are left out. A set with too few others adds the lowest of
    its single shingles; two linked sets that both do share one of them.
    """
    out, lone = [np.empty(0, np.uint64)], n - len(s)
    own = int(np.searchsorted(bands(), n))
    for band in (own, own + 1):
        most = (n + min(n * 4 // 3, bands()[band])) // 7 - lone  # differences between shared shingles
        if most < 0 or not len(s) or band > own and n * 4 // 3 <= bands()[own]:
            continue
        segments, deletions = allocation(band)
        segment = ((s & np.uint64(0xFFFFFFFF)) * np.uint64(segments)) >> np.uint64(32)
        order = np.argsort(segment, kind="stable")
        segment, value = segment[order], mixed(s[order])
        used, at, size = np.unique(segment, return_index=True, return_counts=True)
        total = np.add.reduceat(value, at)
        salt = np.uint64(band << 44)
        equal = mixed(total ^ mixed(used + salt))
        if deletions:
            rest = np.repeat(total, size) - value
            near = mixed(rest ^ mixed(segment + salt))[np.repeat(size, size) > 1]
            out += [equal, near]
            enough = 2 * int((size > 1).sum()) > most
        else:
            out.append(np.sort(equal)[: most + 1])
            enough = len(used) > most
        if not enough:
            out.append(mixed(s[: n // 4 - lone + 1] + np.uint64(1)))
    return np.unique(np.concatenate(out)).view(np.int64)


def linked(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 75 * (size_a + size_b - common)


def may_link(n: np.ndarray, lone: np.ndarray, k: int, its_lone: int) -> np.ndarray:
    """Which sets can link with one of ``k`` shingles, going by sizes and lone shingles."""
    return (4 * np.minimum(n, k) >= 3 * np.maximum(n, k)) & (7 * (lone + its_lone) <= n + k)


def _by_signature(rows: DataFrame, found: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], columns: str) -> DataFrame:
    """What ``found`` gives for ``rows`` in order of ``signature, node``.

    It is called with a table of whole groups of equal signatures and the edges of these groups.
    """

    def called(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        if len(table):
            signature = table.column("signature").to_numpy()
            yield from found(table, np.concatenate([[0], np.flatnonzero(signature[1:] != signature[:-1]) + 1, [len(table)]]))

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            signature = batch.column("signature").to_numpy()
            cut = int(np.searchsorted(signature, signature[-1])) if len(signature) else 0
            held.append(batch.slice(0, cut))
            if cut:  # the last group may go on in the next batch
                yield from called(held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from called(held)

    return rows.repartition("signature").sortWithinPartitions("signature", "node").mapInArrow(grouped, columns)


def _hub_pairs(index: DataFrame, kind: str) -> DataFrame:
    """Each node (``b``) with the first of each group (``a``) that it can link with, and how often."""

    def found(group: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        n, lone = (group.column(c).to_numpy() for c in ("n", "lone"))
        hub = np.repeat(edges[:-1], np.diff(edges))
        other = np.flatnonzero((hub != np.arange(len(n))) & may_link(n, lone, n[hub], lone[hub]))
        node = group.column("node").combine_chunks()
        both = pa.table({"a": node.take(pa.array(hub[other])), "b": node.take(pa.array(other))})
        yield from both.group_by(["a", "b"]).aggregate([([], "count_all")]).rename_columns(["a", "b", "times"]).to_batches()

    return _by_signature(index, found, f"a {kind}, b {kind}, times bigint")


def _between_components(index: DataFrame, kind: str) -> DataFrame:
    """``signature, node`` of the groups of ``index`` that hold nodes of several components."""

    def found(group: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        component = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        several = np.minimum.reduceat(component, edges[:-1]) != np.maximum.reduceat(component, edges[:-1])
        yield from group.select(["signature", "node"]).filter(pa.array(np.repeat(several, np.diff(edges)))).to_batches()

    return _by_signature(index, found, f"signature bigint, node {kind}")


def _pairs_between(nodes: DataFrame, kind: str) -> DataFrame:
    """Pairs of nodes of different components with a common signature that can link by their brief outlines.

    ``nodes``: ``node, n, lone, component, brief, signatures``, the last in ascending order.
    A pair is left out where a lower signature of both is known, as it was met there.
    """

    def pairs(group: pa.Table, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        signature, n, lone = (group.column(c).to_numpy() for c in ("signature", "n", "lone"))
        component = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        brief = np.frombuffer(b"".join(group.column("brief").to_pylist()), np.uint64).reshape(len(n), -1)
        lowest = np.frombuffer(b"".join(group.column("lowest").to_pylist()), ">i8").astype(np.int64).reshape(len(n), -1)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            for i in range(a, b - 1):
                others = np.arange(i + 1, b)
                good = others[(component[i + 1 : b] != component[i]) & may_link(n[i + 1 : b], lone[i + 1 : b], n[i], lone[i])]
                apart = np.bitwise_count(brief[good] ^ brief[i]).sum(axis=1, dtype=np.int64)
                good = good[apart <= (n[good] + n[i]) // 7 - lone[good] - lone[i]]
                before = lowest[i][lowest[i] < signature[i]]
                good = good[~(lowest[good][:, :, None] == before).any(axis=(1, 2))]
                if len(good):
                    yield np.full(len(good), i), good

    def found(group: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        some = list(pairs(group, edges))
        if some:
            a, b = (np.concatenate(x) for x in zip(*some))
            node = group.column("node").combine_chunks()
            both = pa.table({"a": node.take(pa.array(a)), "b": node.take(pa.array(b))})
            yield from both.group_by(["a", "b"]).aggregate([]).to_batches()

    # As bytes, eight for each; the last is repeated where there are fewer.
    lowest = [F.unhex(F.lpad(F.hex(F.element_at("signatures", F.least(F.lit(k + 1), F.size("signatures")))), 16, "0")) for k in range(LOWEST)]
    rows = nodes.withColumn("lowest", F.concat(*lowest)).select(F.explode("signatures").alias("signature"), "node", "n", "lone", "component", "brief", "lowest")
    return _by_signature(rows, found, f"a {kind}, b {kind}").distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose sets link."""

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("set_a", "set_b")]
            sizes = [batch.column(c).to_pylist() for c in ("n_a", "n_b")]
            yield batch.select(["a", "b"]).filter(pa.array(list(map(linked, *sets, *sizes)), pa.bool_()))

    a, b = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("set").alias(f"set_{x}")) for x in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(b, "b").join(a, "a").select("a", "b", "n_a", "n_b", "set_a", "set_b").mapInArrow(checked, f"a {kind}, b {kind}")


def outline(s: np.ndarray, buckets: int = OUTLINE) -> bytes:
    """For each bucket, whether it holds an odd number of the set's shingles."""
    return np.packbits(np.bincount((s % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1).tobytes()


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that sizes and outlines don't rule out.

    Each bucket in which two outlines differ takes a difference between the sets, so many
    of them show, without the sets, that two texts can't link.
    """

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, OUTLINE // 8) for c in ("outline_a", "outline_b"))
            apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= batch.column("most").to_numpy()))

    a, b = (small_or_shuffled(stored(sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.expr("n - octet_length(set) div 8").alias(f"lone_{x}"), F.col("outline").alias(f"outline_{x}")))) for x in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    most = F.expr("(n_a + n_b) div 7 - lone_a - lone_b")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "outline_a", "outline_b", most.alias("most")).mapInArrow(kept, f"a {kind}, b {kind}")


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, n_shingles, component_id``.

    ``component_id`` is the smallest identifier reachable by links. A null or empty text
    has no shingle and links with nothing; so does a row without identifier, whose
    component is null. Rows that share an identifier share a component. An empty table
    gives an empty result. Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    bytes_in = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in pieces(batches, "text"):
            yield np.concatenate(shingle_sets(batch.column("text")))

    sketch = df.sparkSession.sparkContext.broadcast(repeated_keys(rows.select("text"), keys, sketch_bits(bytes_in // 6)))

    def shared(s: np.ndarray) -> bytes | None:
        some = s[sketch.value(s)]
        return some.tobytes() if len(s) and len(s) - len(some) <= len(s) // 4 else None

    def summarised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n_shingles": np.array([len(s) for s in sets], np.int64),
                    "same": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    "set": pa.array(found := [shared(s) for s in sets], pa.binary()),
                    "outline": pa.array([s and outline(np.frombuffer(s, np.uint64)) for s in found], pa.binary()),
                    "brief": pa.array([s and outline(np.frombuffer(s, np.uint64), BRIEF) for s in found], pa.binary()),
                }
            )

    all_sets = stored(rows.mapInArrow(summarised, f"id {kind}, n_shingles bigint, same binary, set binary, outline binary, brief binary"))
    # Equal sets are one node: the smallest identifier among them.
    groups = stored(all_sets.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("size")).where("size > 1"))
    nodes = all_sets.select("id", "same").join(groups, "same", "left").select("id", F.coalesce("node", "id").alias("node"))
    copies = small_or_shuffled(stored(nodes.where("id != node").select("id").distinct()))
    sets = stored(all_sets.where("set IS NOT NULL AND id IS NOT NULL").join(copies, "id", "left_anti").select("id", F.col("n_shingles").alias("n"), "set", "outline", "brief").dropDuplicates(["id"]))

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "set", 1 << 23):
            n, sets = batch.column("n").to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("set")]
            found = [signatures(s, k) for s, k in zip(sets, n.tolist())]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            lone = n - np.array([len(s) for s in sets])
            out = {"signature": np.concatenate(found), "node": batch.column("id").take(pa.array(row)), "n": n[row], "lone": lone[row]}
            if "component" in batch.schema.names:
                out = {"signature": out["signature"], "node": out["node"], "component": batch.column("component").take(pa.array(row))}
            yield pa.RecordBatch.from_pydict(out)

    hubs = _hub_pairs(sets.select("id", "n", "set").mapInArrow(indexed, f"signature bigint, node {kind}, n bigint, lone bigint"), kind)
    hubs = hubs.groupBy("b", "a").agg(F.sum("times").alias("times")).groupBy("b").agg(F.max_by("a", "times").alias("a")).select("a", "b")
    links = stored(_verified(hubs, sets))
    labels = small_or_shuffled(components(links))
    labelled = sets.join(labels, sets["id"] == labels["node"], "left").select("id", "n", "set", "brief", F.coalesce("component", "id").alias("component"))
    split = _between_components(labelled.select("id", "n", "set", "component").mapInArrow(indexed, f"signature bigint, node {kind}, component {kind}"), kind)
    split = split.groupBy("node").agg(F.sort_array(F.collect_list("signature")).alias("signatures"))
    about = labelled.select(F.col("id").alias("node"), "n", F.expr("n - octet_length(set) div 8").alias("lone"), "component", "brief")
    rest = stored(_possible(_pairs_between(split.join(about, "node"), kind), sets))
    links = links.unionByName(_verified(rest, sets))
    found = components(links)
    return (
        all_sets.select("id", "n_shingles", "same")
        .join(groups.select("same", F.col("node").alias("first")), "same", "left")
        .withColumn("node", F.coalesce("first", "id"))
        .join(found, "node", "left")
        .select("id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def drop_near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df`` with the row of smallest identifier of each group of near-duplicates.

    Rows that share an identifier stay or go together; rows without one stay.
    """
    found = near_duplicates(df, id_column, text_column)
    gone = small_or_shuffled(stored(found.where("id != component_id").select(F.col("id").alias(id_column)).distinct()))
    return df.join(gone, id_column, "left_anti").select(df.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
