"""Exact k-means over integer vectors, with a Shallot search for the nearest centroid.

Each vector remembers its nearest and second-nearest centroid and bounds on its distances to
the first and to all others. After centroids have moved:

* where the bounds still keep the two apart, nothing is searched;
* else the search starts at the closer of the two remembered centroids and goes through its
  neighbours in order of distance. By the triangle inequality a better one can't be farther
  from the start than the vector's distances to the start and to the second-nearest so far
  add up to, so the ball shrinks with each find and the rest of the list is never looked at;
* what the ball lets through is compared by exact integer distances, so ties are decided by
  the smaller number and results don't depend on how rows are dealt to tasks.

All vectors of a batch take a step of their search at once. Only centroids and their sums
reach the driver; vectors with their memory are a stored table, written anew in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import stored
from sigscan.session import table

DIMENSIONS = 64
SCALE = 256
#: Scaled components stay within this, so that squared distances fit into 64 bits.
LARGEST = 1 << 24
CENTROIDS = 40
ROUNDS = 5
SEED = 2

#: Room for rounding in bounds, which are floating-point numbers.
SLACK = 1e-9

MEMORY = "nearest int, second int, upper double, lower double"


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Finds the nearest of a few centroids for many vectors."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        among = np.array([squared(centres, c) for c in centres])
        self.order = np.argsort(among, axis=1, kind="stable")
        self.gap = np.sqrt(np.take_along_axis(among, self.order, axis=1))

    def nearest_two(self, x: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector and squared distances to them.

        The search starts from the remembered centroids ``a`` and ``b``, which differ.
        """
        of_a, of_b = squared(x, self.centres[a]), squared(x, self.centres[b])
        swap = (of_b < of_a) | ((of_b == of_a) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        of_a, of_b = np.where(swap, of_b, of_a), np.where(swap, of_a, of_b)
        start, other, reach = a.copy(), b.copy(), np.sqrt(of_a)
        going = np.arange(len(x))
        for rank in range(1, len(self.centres)):
            ball = (reach[going] + np.sqrt(of_b[going])) * (1 + SLACK)
            going = going[self.gap[start[going], rank] <= ball]
            if not len(going):
                break
            j = self.order[start[going], rank]
            new = (j != start[going]) & (j != other[going])
            at, j = going[new], j[new]
            d = squared(x[at], self.centres[j])
            first = (d < of_a[at]) | ((d == of_a[at]) & (j < a[at]))
            next_ = ~first & ((d < of_b[at]) | ((d == of_b[at]) & (j < b[at])))
            b[at[first]], of_b[at[first]] = a[at[first]], of_a[at[first]]
            a[at[first]], of_a[at[first]] = j[first], d[first]
            b[at[next_]], of_b[at[next_]] = j[next_], d[next_]
        return a, b, of_a, of_b


def remembered(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The vectors of a batch and what they remember."""
    vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
    return vectors, *(batch.column(c).to_numpy() for c in ("nearest", "second", "upper", "lower"))


def assigned(vectors: DataFrame, centres: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with the memory of each brought up to date after its centroids moved."""
    furthest = float(moved.max())

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(centres)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, a, b, upper, lower = remembered(batch)
            a, b = a.astype(np.int64), b.astype(np.int64)
            upper, lower = upper + moved[a], lower - furthest
            if len(centres) > 1:
                open_ = np.flatnonzero(upper * (1 + SLACK) + SLACK >= lower)
                a[open_], b[open_], of_a, of_b = search.nearest_two(x[open_], a[open_], b[open_])
                upper[open_], lower[open_] = np.sqrt(of_a), np.sqrt(of_b)
            memory = {"nearest": a.astype(np.int32), "second": b.astype(np.int32), "upper": upper, "lower": lower}
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": batch.column("vector"), **memory})

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(searched, f"id {kind}, vector array<int>, {MEMORY}")


def moved_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without any stays."""

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in batches:
            x, a, *_ = remembered(batch)
            order = np.argsort(a, kind="stable")
            used, first = np.unique(a[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(x[order], first, axis=0)
                sizes[used] += np.diff(first, append=len(a))
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"nearest": some.astype(np.int32), "size": sizes[some], "total": pa.array(list(sums[some]), pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(added, "nearest int, size bigint, total array<bigint>")
    totals = [F.sum(F.get("total", F.lit(i))) for i in range(centres.shape[1])]
    out = centres.copy()
    for r in parts.groupBy("nearest").agg(F.sum("size"), F.array(*totals)).collect():
        out[r[0]] = np.array(r[2], np.int64) // r[1]
    return out


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, dimensions: int) -> DataFrame:
    """``id`` and the scaled integer ``vector`` of rows whose components are all finite numbers."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x):
        return F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")

    return df.where((F.size(vector) == dimensions) & finite).select(F.col(id_column).alias("id"), F.transform(vector, scaled).alias("vector"))


def clusters(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = DIMENSIONS,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of each whole vector (``id, cluster, distance``), and the final centroids.

    Vectors of another length or with a null or non-finite component are left out. The first
    centroids are the vectors whose identifiers have the smallest digests; with fewer vectors
    than ``centroids`` each is one. Repeated rows count each; an empty table has no clusters.
    """
    rows = whole_vectors(df, id_column, vector_column, dimensions)
    unseen = {"nearest": F.lit(0), "second": F.lit(1), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    vectors = stored(rows.withColumns(unseen))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(centroids).select("vector").collect()
    centres = np.array([r.vector for r in first], np.int64).reshape(len(first), dimensions)
    if len(centres):
        moved = np.zeros(len(centres))
        for _ in range(rounds):
            vectors = stored(assigned(vectors, centres, moved))
            new = moved_centres(vectors, centres)
            moved, centres = np.sqrt(squared(new, centres)), new
        vectors = assigned(vectors, centres, moved)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, a, *_ = remembered(batch)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "cluster": a, "distance": squared(x, centres[a])})

    kind = rows.schema["id"].dataType.simpleString()
    return stored(vectors.mapInArrow(measured, f"id {kind}, cluster int, distance bigint")), centres


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding, with the inertia of each cluster and of all."""
    found, centres = clusters(table(spark, tables_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per centroid, and one for all.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    of_cluster = inertia.join(F.broadcast(names), "cluster").join(F.broadcast(total))
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
