"""Full scans of an object table.

Plan shape: every delivery row is hashed and matched where it is read (no shuffle of
content); the small result rows are then reduced to the current version of each path
by one aggregation, partial on the map side. A hot path, a hot host or a content
shared by many paths therefore never concentrates content in one task. The price is
that superseded versions and repeated deliveries are scanned too; their results are
reused by the jobs that look at every delivery (content spread, streaming).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.functions import byte_length, clean_host
from sigscan.operators import matching
from sigscan.operators import scan as scan_ops
from sigscan.sources.objects import has_positions, row_place, rows_at, version_order
from sigscan.sources.rules import RuleSet

DELIVERY_KEYS = ["object_id", "path", "host", "mtime", "ingested_at"]
RESULT_COLUMNS = [
    "path",
    "status",
    "threat_level",
    "size_bytes",
    "md5",
    "sha256",
    "heuristic_score",
    "heuristic_threshold",
    "match_count",
    "message",
]


def scan_deliveries(
    scan_objects: DataFrame,
    rules: RuleSet,
    cap: int = scan_ops.DEFAULT_CAP,
    method: str = "auto",
) -> DataFrame:
    """One result row per delivery row (copies included), host cleaned, no content."""
    objects = scan_objects.select(
        "object_id",
        "path",
        clean_host("host").alias("host"),
        "mtime",
        "ingested_at",
        "size_bytes",
        "content",
        "read_error",
    )
    return scan_ops.scan(objects, rules, cap=cap, method=method)


def current_results(delivery_results: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep the result of each path's current version (see ``version_order``).

    ``keys`` defaults to ``["path"]``; a multi-feed scan uses ``["path", "feed_path"]``.
    Copies of one delivery carry identical results, so whichever copy wins is right.
    """
    keys = keys or ["path"]
    rest = [c for c in delivery_results.columns if c not in keys]
    return (
        delivery_results.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), version_order()).alias("r"))
        .select(*keys, "r.*")
    )


def scan_table(
    scan_objects: DataFrame,
    rules: RuleSet,
    cap: int = scan_ops.DEFAULT_CAP,
    method: str = "auto",
) -> DataFrame:
    """Full results of the current version of every path: status, evidence and digests."""
    return current_results(scan_deliveries(scan_objects, rules, cap, method))


class JudgedContents:
    """The distinct contents of an object table, each with its verdict.

    ``verdicts`` has ``sha256, status, size_bytes`` and ``types``, the kinds of rules that
    hit. Content is matched where it is read, and read again only for the contents asked for.
    """

    def __init__(self, scan_objects: DataFrame, rules: RuleSet, cap: int = scan_ops.DEFAULT_CAP):
        self._objects, self._placed = scan_objects, has_positions(scan_objects)
        place = row_place() if self._placed else [F.lit("").alias("_file"), F.lit(0).alias("_row")]
        rows = scan_objects.select("content", *place).filter(byte_length("content") <= cap)
        types = F.array_distinct(F.transform("evidence", lambda e: e["type"])).alias("types")
        judged = scan_ops.scan(rows, rules, cap).select("sha256", "_file", "_row", "status", "size_bytes", types)
        self.verdicts = judged.groupBy("sha256").agg(F.min_by(F.struct("_file", "_row", "status", "size_bytes", "types"), F.struct("_file", "_row")).alias("r")).select("sha256", "r.*").checkpoint()

    def read(self, verdicts: DataFrame) -> DataFrame:
        """``sha256, content`` of some of the rows of ``verdicts``, one row per content."""
        digest = F.sha2("content", 256).alias("sha256")
        if self._placed:
            return rows_at(self._objects.select("content"), verdicts.select("_file", "_row")).select(digest, "content")
        rows = self._objects.filter(F.col("content").isNotNull()).select(digest, "content")
        return rows.join(verdicts.select("sha256"), "sha256", "left_semi").dropDuplicates(["sha256"])


def results_table(results: DataFrame) -> DataFrame:
    """The stored results schema: one row per path, no content, no evidence detail."""
    return results.select(*RESULT_COLUMNS)


def findings_table(results: DataFrame) -> DataFrame:
    """Infected and suspicious results with their ordered evidence."""
    return scan_ops.findings(results).select(
        "path",
        "status",
        "threat_level",
        "heuristic_score",
        scan_ops.matches_of(F.col("evidence")).alias("matches"),
    )


def skipped_and_errors(results: DataFrame) -> DataFrame:
    """Skipped and error rows as ``path, kind, reason``."""
    return results.filter(F.col("status").isin("skipped", "error")).select(
        "path",
        F.when(F.col("status") == "skipped", "skipped").otherwise("error").alias("kind"),
        F.col("message").alias("reason"),
    )


def fingerprints(scan_objects: DataFrame, cap: int = scan_ops.DEFAULT_CAP) -> DataFrame:
    """MD5 and SHA-256 of the current version of each scanned path.

    Digests are computed on every delivery where it is read, then reduced by path; no
    content crosses a shuffle.
    """
    size = F.coalesce(byte_length("content"), F.col("size_bytes").cast("long"))
    within = F.col("content").isNotNull() & (size <= cap)
    d = scan_objects.select(
        "object_id",
        "path",
        "mtime",
        "ingested_at",
        F.when(within, F.md5("content")).alias("md5"),
        F.when(within, F.sha2("content", 256)).alias("sha256"),
    )
    return current_results(d).filter(F.col("md5").isNotNull()).select("path", "md5", "sha256")


def segment_hits(objects: DataFrame, rules: RuleSet, segment_size: int, method: str = "auto") -> DataFrame:
    """Pattern and heuristic hits found over overlapping segments of each object.

    ``objects``: ``path`` and ``content``. Each object is cut into segments of
    ``segment_size`` bytes plus an overlap of the longest needle minus one, the
    segments are spread over tasks, matched, and hits are reduced to one row per
    path, rule type and rule index. The rows do not depend on the segment size.
    """
    feeds_ = sorted(r.feed_path for r in rules.thresholds.collect())
    compiled = matching.compile_needles(rules.needle_rules, feeds_)
    segs = matching.segments(objects.select("path", "content"), "content", segment_size, max(compiled.longest - 1, 0))
    spread = segs.repartition(F.col("path"), F.col("_offset"))
    hits = matching.with_needle_hits(spread, "content", compiled, method)
    long_form = matching.needle_hits_long(hits, compiled, ["path"])
    return long_form.select("path", "type", "rule_index").distinct()


def worst_per_key(results: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the infected or suspicious verdict to keep when a key was scanned twice.

    Infected outranks suspicious; among equal verdicts the higher score is kept.
    """
    flagged = results.filter(F.col("status").isin("infected", "suspicious"))
    rank = F.struct((F.col("status") == "infected").alias("infected"), F.col("heuristic_score"))
    return (
        flagged.groupBy(*keys)
        .agg(F.max_by(F.struct("status", "heuristic_score"), rank).alias("r"))
        .select(*keys, "r.status", "r.heuristic_score")
    )


# Reference SQL (DuckDB): digests of each scanned current object.
FINGERPRINT_SQL = """
WITH d AS (SELECT DISTINCT * FROM scan_objects),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY path
    ORDER BY mtime IS NOT NULL DESC, mtime DESC, ingested_at DESC, object_id DESC) AS rn
  FROM d)
SELECT path, md5(content) AS md5, sha256(content) AS sha256
FROM r
WHERE rn = 1 AND content IS NOT NULL AND octet_length(content) <= 104857600
"""
