"""Row numbers and running totals within groups that stay balanced when one group is huge.

``row_number()`` over a window partitioned by the group puts every row of a group in
one task. Here rows are range-partitioned on (group, order) instead, so a hot group
is spread over many tasks; each task's share of a group is counted, and a small
table of per-partition offsets turns local positions into ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigscan.operators.joins import broadcast_if_bounded


def rank_within(df: DataFrame, group: str, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` value, following ``order`` (no ties)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    pos = F.col("_id") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ordered = ordered.withColumn("_pos", pos)
    shares = ordered.groupBy("_pid", group).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = ordered.join(broadcast_if_bounded(shares), ["_pid", group])
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return ranked.withColumn(name, rank).drop("_pid", "_id", "_pos", "_first", "_n", "_before")


def running_total(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row of its ``group``, in ``order`` (no ties).

    A group's rows lie in ranges, one per partition. Each range is summed on its own, and
    what came before it is the sum of the earlier ranges' totals.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(n, group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_pid", group).agg(F.sum(value).alias("_n"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    so_far = Window.partitionBy("_pid", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("_within", F.sum(value).over(so_far)).join(broadcast_if_bounded(totals), ["_pid", group])
    return summed.withColumn(name, F.col("_before") + F.col("_within")).drop("_pid", "_before", "_within")
