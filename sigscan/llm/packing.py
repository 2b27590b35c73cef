"""Packing documents into training sequences of balanced attention cost.

A piece of ``n`` tokens costs ``n + QUADRATIC * n * n``: its layers' linear part and the
attention within it. Pieces are placed in descending order, each into the sequence with
the lowest cost so far among those with room for it. Documents longer than a sequence
fill whole sequences first. What fits nowhere whole is cut over the sequences with the
most room left, so that all but one sequence of a group are full.

Each task packs its own documents in groups of bounded size as it reads them; no token
crosses the network.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.byte_bpe import codec, spec_from_json
from sigscan.llm.tables import documents

SEQUENCE = 1024
QUADRATIC = 1 / 1024
END = 0

# Tokens a task gathers before it packs them; at most one sequence of each such group is
# padded.
GROUP_TOKENS = 1 << 21


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that cover all ``lengths``."""
    pieces = []
    waiting = []  # longest first: (-length, document, start)
    sequences = 0
    for document, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            pieces.append((document, k * capacity, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            waiting.append((-(length % capacity), document, whole * capacity))
    heapq.heapify(waiting)
    count = -(sum(w[0] for w in waiting) // capacity)

    # Sequences by the room they have left; ``cheapest`` is the lowest cost for each room.
    by_room = [[] for _ in range(capacity + 1)]
    by_room[capacity] = [(0.0, sequences + k) for k in range(count)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0 if count else np.inf
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        room = length + int(cheapest[length:].argmin())
        if cheapest[room] == np.inf:
            room = int(np.flatnonzero(cheapest[1:] < np.inf)[-1]) + 1
            heapq.heappush(waiting, (room - length, document, start + room))
            length = room
        cost, sequence = heapq.heappop(by_room[room])
        pieces.append((document, start, length, sequence, capacity - room))
        cost += length + QUADRATIC * length * length
        if room > length:
            heapq.heappush(by_room[room - length], (cost, sequence))
            cheapest[room - length] = by_room[room - length][0][0]
        cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
    return pieces


def pack_documents(df: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack the texts of ``df``, each with an end token, into sequences of ``SEQUENCE`` tokens.

    One row per piece: ``id, start, length, ids`` (packed), ``doc_tokens, sequence_id,
    offset``. A null text counts as empty and is packed as its end token. Rows that
    repeat are packed each. An empty table gives no piece. Other columns are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = codec(spec, quick=True), np.array([END], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 32  # the same again if the task is retried
        names, tokens, gathered, id_type = [], [], 0, None

        def group() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = [len(t) // 4 for t in tokens]
            document, start, length, sequence, offset = map(np.array, zip(*pack(lengths)))
            ids = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())]
            out = pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(names, id_type).take(pa.array(document)),
                    "start": start,
                    "length": length,
                    "ids": pa.array(ids, pa.binary()),
                    "doc_tokens": np.array(lengths)[document],
                    "sequence_id": sequence + next_sequence,
                    "offset": offset,
                }
            )
            next_sequence += int(sequence.max()) + 1
            return out

        for batch in batches:
            id_type = batch.schema.field("id").type
            for name, text in zip(batch.column("id"), batch.column("text")):
                names.append(name.as_py())
                tokens.append(own.encode(text.as_py()) + end)
                gathered += len(tokens[-1]) // 4
                if gathered >= GROUP_TOKENS:
                    yield group()
                    names, tokens, gathered = [], [], 0
        if tokens:
            yield group()
        own.after_space.clear()

    return rows.mapInArrow(packed, schema)


def packed_corpus(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs``, packed with the 50k byte-level vocabulary."""
    return pack_documents(docs, spec_from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def sequence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_corpus(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
