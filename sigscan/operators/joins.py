"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor. Rule rows are about
# 200 bytes, so this keeps a broadcast near 200 MB at most.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Larger inputs are left to a shuffle join, which adaptive execution re-plans at run
    time and splits when one key is skewed.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
