"""Removal of passages that earlier documents already hold.

A window is ``WINDOW`` consecutive words. A word goes if a window over it also starts in
a document with a smaller identifier. Two passes find those windows. The first sketches
how often each window may occur: every window is counted under its *anchor*, the run of
``ANCHOR`` words in it with the smallest hash. Neighbouring windows share anchors, so
there are few to count; equal windows have equal anchors, so none is lost. The second
pass takes the windows whose anchor may be repeated and groups them exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.sketch import Repeated, repeated_keys, sketch_bits
from sigscan.llm.tables import documents, small_or_shuffled, stored
from sigscan.llm.text import Words, pieces

WINDOW = 13
ANCHOR = 7


def anchored_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of each window."""
    at, window = words.windows(WINDOW)
    starts, grams = words.windows(ANCHOR)
    # A text's runs are consecutive, so those of a window are too.
    first = np.searchsorted(starts, at)
    anchor = grams[first] if len(at) else window
    for k in range(1, WINDOW - ANCHOR + 1):
        anchor = np.minimum(anchor, grams[first + k]) if len(at) else window
    return at, window, anchor


def repeated_passages(df: DataFrame) -> DataFrame:
    """For each row's ``id`` in ``df`` (``id, text``) the sorted first words ``at`` of windows to remove."""
    bytes_in = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            at, _, anchor = anchored_windows(words)
            row = words.row[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            yield anchor[new]

    # A word has some six bytes, and an anchor lasts for four windows.
    sketch = df.sparkSession.sparkContext.broadcast(repeated_keys(df.select("text"), anchors, sketch_bits(bytes_in // 24), rows=2))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        maybe: Repeated = sketch.value
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            at, window, anchor = anchored_windows(words)
            some = maybe(anchor)
            at, window = at[some], window[some]
            row = words.row[at]
            yield batch.column("id").take(pa.array(row)), window.view(np.int64), at - words.first[row]

    def one_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, window, _ in candidates(batches):
            yield pa.RecordBatch.from_pydict({"id": ids, "window": window})

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, window, at in candidates(batches):
            yield pa.RecordBatch.from_pydict({"id": ids, "window": window, "at": at.astype(np.int32)})

    known = df.where(F.col("id").isNotNull())
    kind = df.schema["id"].dataType.simpleString()
    lowest = known.mapInArrow(one_each, f"id {kind}, window bigint").groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    # Stored, so that adaptive execution can split the join where one passage is everywhere.
    firsts = stored(lowest.where("first < last").select("window", "first"))
    later = known.mapInArrow(placed, f"id {kind}, window bigint, at int").join(firsts, "window").where("first < id")
    return later.groupBy("id").agg(F.array_sort(F.collect_set("at")).alias("at"))


def drop_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, n_words, n_removed, kept`` (words joined by one space).

    A null or empty text has no words. A row without an identifier loses nothing and
    takes nothing from others. Rows that share an identifier are one document: they lose
    the same places. Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    removed = small_or_shuffled(stored(repeated_passages(rows).withColumnRenamed("id", "r_id")))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            count = np.diff(words.first)
            gone = np.zeros(len(words.start) + 1, np.int64)
            lists = batch.column("at")
            at = lists.flatten().to_numpy() + np.repeat(words.first[:-1], [len(x) if x.is_valid else 0 for x in lists])
            at = at[at + WINDOW <= len(words.start)]
            np.add.at(gone, at, 1)
            np.add.at(gone, at + WINDOW, -1)
            stays = np.cumsum(gone)[:-1] == 0
            data = words.data.tobytes()
            kept, left = [], []
            for i, n in zip(words.first.tolist(), count.tolist()):
                own = np.flatnonzero(stays[i : i + n]) + i
                left.append(len(own))
                kept.append(b" ".join([data[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist())]).decode())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_words": count, "n_removed": count - np.array(left, np.int64), "kept": pa.array(kept, pa.string())})

    joined = rows.join(removed, rows["id"] == removed["r_id"], "left").select("id", "text", "at")
    return joined.mapInArrow(cut, f"id {kind}, n_words bigint, n_removed bigint, kept string")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return drop_repeats(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
