"""Helpers the corpus operators share: input tables, stored intermediates, row packing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.session import ensure_checkpoint_dir, table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per document with its identifier and whole text."""
    return table(spark, tables_dir, "documents")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts lineage at a shared, compressed copy: a lost executor costs no recomputation
    and later stages read only the columns they need.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(column: str, buckets: int) -> Column:
    """``crc32`` of the column as text, modulo ``buckets``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    Every row has the same chance whatever its place in the input, and the choice does
    not depend on partitioning, so a retried task sees the same sample.
    """
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    return df.where(share < int((1 << 30) * rows / total))


def small_or_shuffled(df: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """``df``, a stored table, marked for broadcast if its files hold at most ``most_bytes``.

    Anything larger is left to a shuffle join.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return F.broadcast(df) if plan.stats().sizeInBytes() <= most_bytes else df
