"""Byte-exact expressions.

Spark's ``lower`` and ``instr`` treat binary values as text: ``lower`` folds non-ASCII
letters and rewrites invalid UTF-8, and ``instr`` matches characters, not bytes. The
helpers here keep bytes as bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_fold(b: Column | str) -> Column:
    """Map bytes 0x41-0x5A to 0x61-0x7A and leave every other byte unchanged.

    ISO-8859-1 maps each byte to exactly one code point and back, so ``translate`` over
    that view touches only the 26 ASCII capitals.
    """
    latin1 = F.decode(_col(b), "ISO-8859-1")
    return F.encode(F.translate(latin1, UPPER_ASCII, LOWER_ASCII), "ISO-8859-1")


def utf8_lossy(b: Column | str) -> Column:
    """Read bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """UTF-8 bytes of a string column."""
    return F.encode(_col(s), "UTF-8")


def hex_lower(b: Column | str) -> Column:
    """Lowercase hexadecimal text of a binary value."""
    return F.lower(F.hex(_col(b)))


def byte_length(b: Column | str) -> Column:
    """Number of bytes (not characters) as a long."""
    return F.octet_length(_col(b)).cast("long")
