"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition turns its rows into a run: its distinct text digests in order,
each with the smallest identifier seen. Partitions then exchange runs in rounds. In
each round ``FAN_IN`` neighbours merge into one node, so the number of nodes falls by
that factor until one node is left, itself spread over tasks by digest. A text that
fills a third of the corpus therefore reaches any task only as one entry per merged
node, never as its rows.

Texts count as equal when they are identical after each run of white space (space, tab,
line and page breaks) is replaced by one space. Two texts match on the SHA-256 of that
form and on its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import documents, stored

FAN_IN = 8

# The same result for comparison, on a table ``documents`` of manageable size.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    # Single spaces already have their final form; matching only the rest is cheaper.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def merged_runs(rows: DataFrame) -> DataFrame:
    """Smallest row and size of each group of equal texts that has at least two rows.

    ``rows`` has ``digest``, ``length``, ``id`` and a unique ``row_no``. Aggregating a
    structure makes Spark sort each run and merge sorted runs.
    """
    first = F.struct(F.col("id").isNull().alias("missing"), "id", "row_no")
    runs = rows.select(F.spark_partition_id().alias("node"), "digest", "length", first.alias("first"), F.lit(1).cast("long").alias("size"))
    nodes = rows.rdd.getNumPartitions()
    while True:
        runs = runs.groupBy("node", "digest", "length").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        if nodes <= 1:
            break
        nodes = -(-nodes // FAN_IN)
        runs = runs.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int"))
    return runs.where("size > 1").select("digest", "length", "first", "size")


def mark_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest identifier stays; null identifiers come
    last, and of rows that repeat the smallest identifier one stays. An empty table
    gives an empty result. Other columns of ``df`` are not read.
    """
    normal = normalised(F.col(text_column))
    rows = stored(
        df.select(F.col(id_column).alias("id"), normal.alias("normal")).select(
            "id",
            F.unhex(F.sha2(F.col("normal").cast("binary"), 256)).alias("digest"),
            F.octet_length("normal").alias("length"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    # A stored right side lets adaptive execution split the rows of one huge group.
    groups = stored(merged_runs(rows))
    first = F.col("first")
    return rows.join(groups, ["digest", "length"], "left").select(
        "id",
        F.when(first.isNull(), F.col("id")).otherwise(first["id"]).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (first.isNull() | (first["row_no"] == F.col("row_no"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df`` with one row of each group of equal texts, chosen as in ``mark_copies``."""
    marked = stored(mark_copies(df, id_column, text_column))
    digest = F.sha2(normalised(F.col(text_column)).cast("binary"), 256)
    rows = df.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), digest.alias("text_sha256"))

    def having(some: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        k = keys.select(F.col("id").alias("k_id"), F.col("text_sha256").alias("k_sha"))
        return some.join(k, F.col("id").eqNullSafe(F.col("k_id")) & (F.col("text_sha256") == F.col("k_sha")), how)

    kept = having(rows, marked.where("kept"), "left_semi")
    # Rows that repeat both identifier and text can't be told apart by value.
    repeats = marked.where(~F.col("kept") & F.col("id").eqNullSafe(F.col("keep_id"))).distinct()
    if not repeats.isEmpty():
        once = having(kept, repeats, "left_semi").dropDuplicates(["text_sha256"])
        kept = having(kept, repeats, "left_anti").unionByName(once)
    return kept.select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for all texts equal to its own."""
    return mark_copies(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")
