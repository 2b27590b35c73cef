"""Language identification by sparse logistic regression on character n-grams.

Texts are lower-cased and cut into runs of two and three characters, hashed into
``FEATURES`` buckets and weighted by TF-IDF; document frequencies come from all training
documents. One weight vector per language is trained with follow-the-regularised-leader
(FTRL-proximal), whose L1 part keeps most weights at zero and whose L2 part bounds the
rest. A temperature fitted on documents left out of training turns margins into honest
probabilities.

The weights are fitted on about ``TRAINING_ROWS`` labelled documents, enough for a model
of this size; scoring always reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import bounded_sample, bucket_of, documents
from sigscan.llm.text import pieces

FEATURES = 1 << 16
TRAINING_ROWS = 6000
EPOCHS = 3
SCALE = 30.0
UNDETERMINED = "und"
#: Below this probability the pipeline takes a text for no known language.
LEAST_SCORE = 0.4


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character pairs and triples, and the row each belongs to."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triple = pair[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F) + np.uint32(1)
    in_pair, in_triple = row[:-1] == row[1:], row[:-2] == row[2:]
    found = np.concatenate([pair[in_pair], triple[in_triple]])
    found ^= found >> np.uint32(15)
    return (found * np.uint32(0x2C1B3C6D)) >> np.uint32(16), np.concatenate([row[:-1][in_pair], row[:-2][in_triple]])


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class Model:
    """Weights for each bucket and language, inverse document frequencies, and a temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((FEATURES, len(languages)))

    def margins(self, texts: list[str]) -> np.ndarray:
        """What speaks for each language, for each text."""
        bucket, row = grams(texts)
        weight = self.idf[bucket]
        total = np.maximum(np.bincount(row, weight, len(texts)), 1e-12)
        sums = [np.bincount(row, weight * self.weights[bucket, k], len(texts)) for k in range(len(self.languages))]
        return SCALE * np.array(sums).T.reshape(len(texts), -1) / total[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability for each text; undetermined, with 0, without any letter."""
        known = np.array([t is not None and bool(self.languages) and has_letter(t) for t in texts], bool)
        if not known.any():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        p = probabilities(self.margins([t or "" for t in texts]) / self.temperature)
        best = p.argmax(axis=1)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, p.max(axis=1), 0.0)

    def fit(self, texts: list[str], labels: list[str]) -> None:
        """Train by FTRL-proximal on four fifths of the texts; fit the temperature on the rest."""
        y = np.array([self.languages.index(x) for x in labels])
        examples = []
        for text in texts:
            bucket, count = np.unique(grams([text])[0], return_counts=True)
            x = count * self.idf[bucket]
            examples.append((bucket, SCALE * x / max(x.sum(), 1e-12)))
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        rate, smooth, l1, l2 = 0.5, 1.0, 0.02, 0.01
        order = np.random.default_rng(11)
        left_out = np.arange(len(texts)) % 5 == 4

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smooth + np.sqrt(n)) / rate + l2)

        for _ in range(EPOCHS):
            for i in order.permutation(np.flatnonzero(~left_out)):
                bucket, x = examples[i]
                w = weights(z[bucket], n[bucket])
                slope = probabilities(x @ w)
                slope[y[i]] -= 1
                g = x[:, None] * slope
                more = n[bucket] + g * g
                z[bucket] += g - (np.sqrt(more) - np.sqrt(n[bucket])) / rate * w
                n[bucket] = more
        self.weights = weights(z, n)
        if left_out.any():
            m, truth = self.margins([t for t, out in zip(texts, left_out) if out]), y[left_out]
            tried = np.geomspace(0.2, 8, 60)
            loss = [-np.log(probabilities(m / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in tried]
            self.temperature = float(tried[int(np.argmin(loss))])


def probabilities(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many rows of ``texts`` (``text``) each bucket occurs."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                bucket = grams([text])[0]
                seen[bucket] = True
                total += seen
                seen[bucket] = False
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(FEATURES), "n": total})

    out = np.zeros(FEATURES)
    for bucket, n in texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def train(df: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", label: str = "lang") -> Model:
    """A model fitted on rows of ``df`` where ``may_learn`` holds and text and label are set.

    Without any such row the model knows no language and leaves every text undetermined.
    """
    rows = df.where(may_learn & F.col(label).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label).alias("label")
    )
    sample = bounded_sample(rows, "id", TRAINING_ROWS).collect()
    sample.sort(key=lambda r: (str(r.id), r.text))
    frequency = document_frequencies(rows.select("text"))
    model = Model(sorted({r.label for r in sample}), np.log((1 + frequency.max()) / (1 + frequency)) + 1)
    if sample:
        model.fit([r.text for r in sample], [r.label for r in sample])
    return model


def identify(df: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, language, score``. Other columns are not read."""
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 21):
            languages, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "language": pa.array(languages, pa.string()), "score": scores})

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")


def keep_identified(df: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of ``df``, unchanged, whose text is in a language the model knows."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_column, 1 << 21):
            yield batch.filter(pa.array(shared.value.predict(batch.column(text_column).to_pylist())[1] >= LEAST_SCORE))

    return df.mapInArrow(kept, df.schema)


def learnable(id_column: str = "doc_id") -> Column:
    """The documents a model may learn from; the others measure it."""
    return bucket_of(id_column, 4) != 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = documents(spark, tables_dir)
    return identify(docs, train(docs, learnable())).select(
        F.col("id").alias("doc_id"), (~learnable("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
