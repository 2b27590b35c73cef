"""Column expressions shared by the scanner's jobs.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from sigscan.functions.bytes import (
    ascii_fold,
    byte_length,
    hex_lower,
    utf8_bytes,
    utf8_lossy,
)
from sigscan.functions.levels import (
    THREAT_LABELS,
    label_for_rank,
    threat_rank,
)
from sigscan.functions.text import clean_host, oversize_message

__all__ = [
    "THREAT_LABELS",
    "ascii_fold",
    "byte_length",
    "clean_host",
    "hex_lower",
    "label_for_rank",
    "oversize_message",
    "threat_rank",
    "utf8_bytes",
    "utf8_lossy",
]
