"""Scan requests over a shared file system: resolve, list, read, match and report.

Each valid request is resolved and listed on executors, its size cap applied, its
files read and scanned against the rules of its own feed. Invalid requests are not
scanned. One result row per request and item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.functions import oversize_message
from sigscan.operators import blocks, matching, tree
from sigscan.operators import scan as scan_ops
from sigscan.operators.joins import broadcast_if_bounded
from sigscan.sources import filesystem
from sigscan.sources.rules import RuleSet

RESULT_COLUMNS = [
    "target_id",
    "path",
    "status",
    "threat_level",
    "size_bytes",
    "md5",
    "sha256",
    "heuristic_score",
    "heuristic_threshold",
    "match_count",
    "matches",
    "message",
]


def scan_requests(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Scan every valid request (target_id, target, feed_path, cap_bytes, valid).

    ``rules`` holds the rules of every feed a request may name; each file is judged
    by its request's feed only, and ``matches`` lists its evidence in order. Files are read
    in the request's chunks, so none is held whole.
    """
    valid = requests.filter("valid")
    resolved = filesystem.resolve_paths(valid.select("target_id", "target")).checkpoint()
    listed = filesystem.list_paths(resolved.filter(F.col("kind") == "dir").select("target_id", "target"))
    items = tree.manifest(valid, resolved, listed).checkpoint()

    not_files = items.filter(F.col("kind") != "file").select(
        "target_id", "path", F.col("kind").alias("status"), "size_bytes", "message"
    )
    chunk = F.col("chunk_bytes") if "chunk_bytes" in valid.columns else F.lit(tree.DEFAULT_CHUNK_KIB * 1024).alias("chunk_bytes")
    files = items.filter(F.col("kind") == "file").select("target_id", "path", "size_bytes")
    files = files.join(broadcast_if_bounded(valid.select("target_id", "cap_bytes", chunk)), "target_id")
    compiled = matching.compile_needles(rules.needle_rules, scan_ops.feed_order(rules))
    segments = filesystem.segments(max(compiled.longest - 1, 0))
    hits = matching.needle_hits_of_made(files, segments, filesystem.SEGMENT_SCHEMA, "content", compiled)
    # Files are read once; what they hold is kept before it is judged.
    read = blocks.whole_files(hits.withColumn("grown", F.coalesce("grown", F.lit(False))), ["target_id", "path", "grown"])
    read = read.filter(F.col("grown") | (F.col("_read_error").isNotNull()) | F.col("sha256").isNotNull()).checkpoint()
    asked = valid.select("target_id", "cap_bytes", F.col("feed_path").alias("_asked"))
    found = read.join(broadcast_if_bounded(asked), "target_id")
    too_big = found.filter("grown").select(
        "target_id",
        "path",
        F.lit("skipped").alias("status"),
        "size_bytes",
        oversize_message(F.col("cap_bytes")).alias("message"),
    )
    judged = scan_ops.judge(found.filter("NOT grown").drop("grown", "cap_bytes"), rules, 2**62, "_asked")
    judged = judged.withColumn("matches", scan_ops.matches_of(F.col("evidence"))).select(*RESULT_COLUMNS)
    rest = not_files.unionByName(too_big)
    for c in RESULT_COLUMNS:
        if c not in rest.columns:
            rest = rest.withColumn(c, F.lit(None).cast(judged.schema[c].dataType))
    return judged.unionByName(rest.select(*RESULT_COLUMNS))
