"""Text quality by a factorisation machine.

A text is described by its hashed words, weighted by how often they occur, by figures on
its structure (share of capitals, symbols, digits, repeated words and so on, each in one
of ``BINS`` bins) and by its length. Every feature has a weight and a vector of
``FACTORS`` numbers; two features that occur together add the product of their vectors.
The sum over all pairs equals half the squared sum of vectors less the sum of their
squares, so scoring takes time in proportion to a text's features.

The model is fitted on about ``TRAINING_ROWS`` labelled texts; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import bounded_sample, bucket_of, documents
from sigscan.llm.text import Words, pieces
from sigscan.session import table

WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 8
TRAINING_ROWS = 10_000
EPOCHS = 4
#: From this score on a text counts as good.
GOOD = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_UPPER & ~_DIGIT & ~((_BYTES >= 0x61) & (_BYTES <= 0x7A))
_BREAK = _BYTES == 0x0A
STATISTICS = 8
FEATURES = WORD_BUCKETS + STATISTICS * BINS


class Features:
    """Features of a batch of texts, ordered by text: ``row``, ``feature`` and ``value``."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        n, size = len(texts), np.maximum(np.diff(words.offsets), 1)
        count = np.diff(words.first)
        bucket = (words.hash >> np.uint64(49)).astype(np.int64)
        pair, times = np.unique(words.row * WORD_BUCKETS + bucket, return_counts=True)
        row = pair // WORD_BUCKETS
        distinct = np.bincount(row, minlength=n)
        most = np.zeros(n)
        np.maximum.at(most, row, times)

        def share(kind: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(kind[words.data])])
            return np.diff(total[words.offsets]) / size

        some = np.maximum(count, 1)
        shares = [share(_UPPER), share(_SYMBOL), share(_DIGIT), share(_BREAK) * 10, distinct / some, most / some]
        levels = [np.sqrt(np.minimum(x, 1)) * (BINS - 1) for x in shares]
        levels += [size / some, np.log2(size)]
        binned = np.minimum(np.array(levels).astype(np.int64), BINS - 1)
        places = WORD_BUCKETS + np.arange(STATISTICS)[:, None] * BINS + binned
        self.rows = n
        row = np.concatenate([row, np.tile(np.arange(n), STATISTICS)])
        order = np.argsort(row, kind="stable")
        self.row = row[order]
        self.feature = np.concatenate([pair % WORD_BUCKETS, places.ravel()])[order]
        self.value = np.concatenate([times / np.sqrt(np.maximum(np.bincount(pair // WORD_BUCKETS, times**2, n), 1))[pair // WORD_BUCKETS], np.full(places.size, 0.5)])[order]


class FactorisationMachine:
    def __init__(self):
        self.bias = 0.0
        self.weights = np.zeros(FEATURES)
        self.factors = np.random.default_rng(5).normal(0, 0.02, (FEATURES, FACTORS))

    def score(self, x: Features) -> np.ndarray:
        """Probability of good quality for each text."""
        total = np.bincount(x.row, self.weights[x.feature] * x.value, x.rows) + self.bias
        for k in range(FACTORS):
            part = self.factors[x.feature, k] * x.value
            total += 0.5 * (np.bincount(x.row, part, x.rows) ** 2 - np.bincount(x.row, part * part, x.rows))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Minimise the logistic loss by stochastic gradient steps of adaptive size.

        Each text is given by its features and their values.
        """
        seen_w, seen_v, seen_b = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6), 1e-6
        order = np.random.default_rng(6)
        for _ in range(EPOCHS):
            for i in order.permutation(len(texts)):
                f, value = texts[i]
                v = self.factors[f]
                part = v * value[:, None]
                total = part.sum(axis=0)
                margin = self.bias + self.weights[f] @ value + 0.5 * (total @ total - (part * part).sum())
                slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
                grad_w = slope * value + 1e-5 * self.weights[f]
                grad_v = slope * value[:, None] * (total - part) + 1e-4 * v
                seen_w[f] += grad_w**2
                seen_v[f] += grad_v**2
                seen_b += slope**2
                self.weights[f] -= 0.1 * grad_w / np.sqrt(seen_w[f])
                self.factors[f] -= 0.02 * grad_v / np.sqrt(seen_v[f])
                self.bias -= 0.1 * slope / np.sqrt(seen_b)


def train(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> FactorisationMachine:
    """A model fitted on the texts of ``df`` that ``labels`` (``id, good``) covers.

    Labels that are null are left out; of several for one identifier the highest counts.
    Without labels every text scores one half.
    """
    labels = labels.where("id IS NOT NULL AND good IS NOT NULL").groupBy("id").agg(F.max("good").alias("good"))
    sample = F.broadcast(bounded_sample(labels, "id", TRAINING_ROWS))
    texts = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x = Features(batch.column("text"))
            cuts = np.searchsorted(x.row, np.arange(1, x.rows))
            parts = {"feature": x.feature.astype(np.int32), "value": x.value}
            packed = {name: pa.array([p.tobytes() for p in np.split(part, cuts)], pa.binary()) for name, part in parts.items()}
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **packed, "good": batch.column("good")})

    # Only features come to the driver: of a text of any length, FEATURES at most.
    labelled = texts.join(sample, "id").select(F.col("id").cast("string").alias("id"), "text", F.col("good").cast("double").alias("good"))
    rows = sorted(map(tuple, labelled.mapInArrow(described, "id string, feature binary, value binary, good double").collect()))
    model = FactorisationMachine()
    model.fit([(np.frombuffer(r[1], np.int32), np.frombuffer(r[2])) for r in rows], np.array([r[3] for r in rows]))
    return model


def score(df: DataFrame, model: FactorisationMachine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, score``. A null text scores as an empty one."""
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "score": shared.value.score(Features(batch.column("text")))})

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw a label of the held-out fifth."""
    held_out = bucket_of("doc_id", 5) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    docs = documents(spark, tables_dir)
    return score(docs, train(docs, labels)).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
