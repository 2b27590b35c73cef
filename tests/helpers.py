"""Small builders shared by the tests."""

from __future__ import annotations

import contextlib
import hashlib
import io

from pyspark.sql import functions as F

from sigscan.operators import scan as scan_ops
from sigscan.sources.rules import RuleSet

FEED = "test-feed"


def formatted(df):
    """What ``explain("formatted")`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def rule_set(spark, hashes=(), patterns=(), heuristics=(), threshold=5):
    """hashes: (algorithm, digest, name, level); patterns: (needle, name, level);
    heuristics: (needle, score, case_sensitive, name, level). Needles are bytes."""
    h = spark.createDataFrame(
        [(FEED, a, d, n, lv) for a, d, n, lv in hashes],
        "feed_path string, algorithm string, digest string, name string, threat_level string",
    )
    p = spark.createDataFrame(
        [(FEED, i, n, lv, bytearray(x)) for i, (x, n, lv) in enumerate(patterns)],
        "feed_path string, rule_index int, name string, threat_level string, needle binary",
    )
    fold = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    k = spark.createDataFrame(
        [
            (FEED, i, n, lv, bytearray(x if cs else x.translate(fold)), s, cs)
            for i, (x, s, cs, n, lv) in enumerate(heuristics)
        ],
        "feed_path string, rule_index int, name string, threat_level string, needle binary, score long, case_sensitive boolean",
    )
    t = spark.createDataFrame([(FEED, threshold)], "feed_path string, heuristic_threshold long")
    return RuleSet.from_tables(h, p, k, t).materialize()


def objects(spark, items):
    """items: (path, content bytes or None[, declared size[, read error]])."""
    rows = []
    for it in items:
        path, content = it[0], it[1]
        size = it[2] if len(it) > 2 else None
        err = it[3] if len(it) > 3 else None
        rows.append((path, None if content is None else bytearray(content), size, err))
    return spark.createDataFrame(rows, "path string, content binary, size_bytes long, read_error string")


def scan_rows(spark, items, rules, cap=scan_ops.DEFAULT_CAP, method="auto"):
    res = scan_ops.scan(objects(spark, items), rules, cap=cap, method=method)
    out = res.select(
        "path",
        "status",
        "threat_level",
        "heuristic_score",
        "match_count",
        "message",
        scan_ops.matches_of(F.col("evidence")).alias("matches"),
    ).collect()
    return {r.path: r for r in out}


# A harmless blob that the sample rules know by digest and by pattern.
MARKED = b"\x01sample payload\xfe for tests\x02"


def sample_rules(spark, threshold=6):
    """Invented rules: one digest of each kind, two patterns and three words with scores."""
    return rule_set(
        spark,
        hashes=[("md5", hashlib.md5(MARKED).hexdigest(), "known-md5", "low"), ("sha256", hashlib.sha256(MARKED).hexdigest(), "known-sha", "critical")],
        patterns=[(b"\xfe for tests\x02", "tail", "medium"), (b"never there", "absent", "high")],
        heuristics=[(b"quick fox", 1, False, "fox", "low"), (b"LazyDog", 5, True, "dog", "high"), (b"jump", 2, True, "jump", "medium")],
        threshold=threshold,
    )
