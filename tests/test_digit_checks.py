"""Digests and hex needles with line breaks, odd digits or great length (all made up)."""

from pyspark.sql import functions as F

from sigscan.sources.digests import _checks
from sigscan.sources.feeds import _is_hex_needle


def test_hex_needles(spark):
    good = ["ab", " ab CD\n", "00" * 500_000, "ab\tcd  ef"]
    bad = ["", " ", None, "a", "a bc", "ab c d", "abcd\u2028", "xy"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "hex string")
    assert [r[0] for r in rows.select(_is_hex_needle(F.col("hex"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_digest_with_line_break_is_no_digest(spark):
    rows = [("md5", "0a" * 16, "n"), ("md5", "0a" * 16 + "\n", "n"), ("sha256", "0b" * 32 + "\n", "n")]
    df = spark.createDataFrame(rows, "algorithm string, digest string, name string")
    assert [len(r.reasons) for r in _checks(df).collect()] == [0, 1, 1]
