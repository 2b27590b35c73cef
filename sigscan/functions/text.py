"""Small text expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_host(host: Column | str) -> Column:
    """Collecting host with surrounding spaces removed and letters lowercased."""
    host = F.col(host) if isinstance(host, str) else host
    return F.lower(F.trim(host))


def oversize_message(cap: Column | int) -> Column:
    """Skip reason for an object larger than the size cap ``cap`` (bytes)."""
    cap = F.lit(cap) if isinstance(cap, int) else cap
    return F.concat(F.lit("File is larger than max_file_size_bytes="), cap.cast("string"))
