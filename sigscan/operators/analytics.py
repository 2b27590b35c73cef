"""Fleet and rule analytics over scan results and object deliveries.

All of these are aggregations: each is partial on the map side, so a host, path or
content holding a large share of the rows is reduced before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigscan.functions import clean_host, label_for_rank, threat_rank
from sigscan.session import ensure_checkpoint_dir

# Size of the distinct-count sketch, as a power of two: exact for small counts, and well
# within 5% for large ones.
SKETCH_BITS = 14

# Thresholds that one row stands for until they are listed.
THRESHOLD_BLOCK = 1 << 16


def rule_hit_stats(matches: DataFrame) -> DataFrame:
    """Per rule: distinct objects (paths) and hosts it hits.

    ``matches``: all_matches rows with ``path`` and cleaned ``host``. A rule is
    identified by its index for needles and by its digest for hashes.
    """
    rule_id = F.when(F.col("type").isin("sha256", "md5"), F.col("detail")).otherwise(
        F.col("rule_index").cast("string")
    )
    return (
        matches.withColumn("rule_id", rule_id)
        .groupBy("type", "rule_id")
        .agg(
            F.first("name").alias("name"),
            F.first("threat_level").alias("threat_level"),
            F.count_distinct("path").alias("objects"),
            F.count_distinct("host").alias("hosts"),
        )
    )


def rule_hit_trend(matches: DataFrame) -> DataFrame:
    """Per rule and arrival week, how many current objects it hits.

    ``matches``: all_matches rows with ``path`` and the object's ``ingested_at``. A
    rule is identified as in ``rule_hit_stats``; ``week`` is the Monday (UTC) of the
    week the object's current version arrived. A rule that stops appearing has gone
    stale; a sudden rise means it started firing. Counts are partial on the map side.
    """
    rule_id = F.when(F.col("type").isin("sha256", "md5"), F.col("detail")).otherwise(
        F.col("rule_index").cast("string")
    )
    return (
        matches.select("type", rule_id.alias("rule_id"), F.to_date(F.date_trunc("week", "ingested_at")).alias("week"), "path")
        .groupBy("type", "rule_id", "week")
        .agg(F.count_distinct("path").alias("objects"))
    )


def rules_never_hit(needle_rules: DataFrame, matches: DataFrame) -> DataFrame:
    """Pattern and heuristic rules with no hit at all."""
    hit = matches.filter(F.col("type").isin("pattern", "heuristic")).select("type", "rule_index").distinct()
    return needle_rules.select("type", "rule_index", "name").join(hit, ["type", "rule_index"], "left_anti")


def host_threat_rollup(results: DataFrame) -> DataFrame:
    """Per cleaned host: objects by status and the highest threat level of its scanned objects."""
    s = F.col("status")
    return results.groupBy("host").agg(
        F.count("*").alias("objects"),
        F.count_if(s == "clean").alias("clean"),
        F.count_if(s == "infected").alias("infected"),
        F.count_if(s == "suspicious").alias("suspicious"),
        F.count_if(s == "skipped").alias("skipped"),
        F.count_if(s == "error").alias("errors"),
        label_for_rank(F.max(F.when(s.isin("clean", "infected", "suspicious"), threat_rank("threat_level")))).alias(
            "max_threat_level"
        ),
    )


def infected_content_spread(delivery_results: DataFrame) -> DataFrame:
    """Per distinct infected content (SHA-256): paths, hosts, versions and first arrival."""
    return (
        delivery_results.filter(F.col("status") == "infected")
        .groupBy("sha256")
        .agg(
            F.count_distinct("path").alias("paths"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("object_id").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )


def threshold_sweep(results: DataFrame) -> DataFrame:
    """Suspicious and clean counts of uninfected scanned objects at every threshold.

    Objects are first counted per distinct score. The counts are dealt over ranges of
    scores; a running sum from the top of each range, plus the totals of the higher ranges,
    gives how many objects score at least that much. The thresholds above the next lower
    score have the same counts: they are dealt over all tasks in blocks and listed there.
    """
    scored = results.filter(F.col("status").isin("clean", "suspicious") & F.col("heuristic_score").isNotNull())
    per_score = scored.groupBy(F.col("heuristic_score").cast("long").alias("score")).agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(results.sparkSession)
    # Kept, so that both uses below see the same ranges.
    per_score = per_score.repartitionByRange("score").withColumn("part", F.spark_partition_id()).checkpoint()

    # One row per range, so these windows are short.
    higher = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = per_score.groupBy("part").agg(F.sum("n").alias("in_part"), F.max("score").alias("top")).select(
        "part",
        F.coalesce(F.sum("in_part").over(higher), F.lit(0)).alias("above"),
        F.sum("in_part").over(Window.partitionBy()).alias("total"),
        F.coalesce(F.lag("top").over(Window.orderBy("part")), F.lit(-1)).alias("below"),
    )
    in_part = Window.partitionBy("part")
    from_top = in_part.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = F.coalesce(F.lag("score").over(in_part.orderBy("score")), "below")
    spans = per_score.join(F.broadcast(parts), "part").select(
        "score",
        F.greatest(lower + 1, F.lit(0)).alias("first"),
        (F.col("above") + F.sum("n").over(from_top)).alias("suspicious"),
        "total",
    )
    blocks = spans.filter(F.col("score") >= 0).select(
        "*", F.explode(F.sequence("first", "score", F.lit(THRESHOLD_BLOCK).cast("long"))).alias("start")
    )
    blocks = blocks.repartition(results.sparkSession.sparkContext.defaultParallelism)
    end = F.least(F.col("start") + (THRESHOLD_BLOCK - 1), "score")
    return blocks.select(
        F.explode(F.sequence("start", end)).alias("threshold"),
        "suspicious",
        (F.col("total") - F.col("suspicious")).alias("clean"),
    )


def daily_findings_by_host(results: DataFrame) -> DataFrame:
    """Infected and suspicious current objects per arrival day (UTC) and cleaned host."""
    f = results.filter(F.col("status").isin("infected", "suspicious"))
    return f.groupBy(F.to_date("ingested_at").alias("day"), "host").agg(
        F.count_if(F.col("status") == "infected").alias("infected"),
        F.count_if(F.col("status") == "suspicious").alias("suspicious"),
    )


def duplicate_content_groups(current: DataFrame) -> DataFrame:
    """Contents held by two or more current paths: paths, distinct hosts and byte size.

    ``current``: path, host, sha256 (null where content is missing) and size_bytes.
    """
    return (
        current.filter(F.col("sha256").isNotNull())
        .groupBy("sha256")
        .agg(
            F.count("path").alias("paths"),
            F.count_distinct("host").alias("hosts"),
            F.max("size_bytes").alias("bytes"),
        )
        .filter(F.col("paths") >= 2)
    )


def approx_distinct_contents_per_host(scan_objects: DataFrame) -> DataFrame:
    """Estimated distinct contents per cleaned host, within 5% of the exact count.

    One sketch of the content digests per host, merged partially on the map side, so a
    host holding a third of all rows is still a handful of small sketches.
    """
    digest = F.sha2("content", 256)
    keyed = scan_objects.filter(F.col("content").isNotNull()).select(clean_host("host").alias("host"), digest.alias("digest"))
    sketches = keyed.groupBy("host").agg(F.hll_sketch_agg("digest", F.lit(SKETCH_BITS)).alias("sketch"))
    return sketches.select("host", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_contents"))


def host_scan_coverage(scan_objects: DataFrame, cap: int) -> DataFrame:
    """Per cleaned host, how much of what it delivered a scan can actually examine.

    Over every distinct delivery (a repeated ``object_id`` once): ``deliveries``;
    ``scannable`` (content present and at most ``cap`` bytes) with their
    ``bytes_scannable``; ``oversize`` (byte size above the cap: never read or never
    examined) with their declared or actual ``bytes_oversize``; ``unreadable``
    (content missing within the cap); and ``scannable_share``. Only key columns and
    byte sizes move: content is measured where it is read, copies are collapsed on
    their id, and the per-host sums are partial on the map side, so a host holding a
    third of all rows is not one task's work.
    """
    size = F.coalesce(F.octet_length("content").cast("long"), F.col("size_bytes").cast("long"))
    d = scan_objects.select(
        "object_id",
        clean_host("host").alias("host"),
        size.alias("bytes"),
        F.col("content").isNotNull().alias("has_content"),
    ).dropDuplicates(["object_id"])
    over = F.coalesce(F.col("bytes") > cap, F.lit(False))
    scannable = ~over & F.col("has_content")
    unreadable = ~over & ~F.col("has_content")
    return d.groupBy("host").agg(
        F.count("*").alias("deliveries"),
        F.count_if(scannable).alias("scannable"),
        F.coalesce(F.sum(F.when(scannable, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes_scannable"),
        F.count_if(over).alias("oversize"),
        F.coalesce(F.sum(F.when(over, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes_oversize"),
        F.count_if(unreadable).alias("unreadable"),
        (F.count_if(scannable) / F.count("*")).alias("scannable_share"),
    )


def late_deliveries(scan_objects: DataFrame) -> DataFrame:
    """Per cleaned host: deliveries, those over a day late, and the largest lag in hours."""
    d = scan_objects.select("object_id", "host", "mtime", "ingested_at").dropDuplicates(["object_id"])
    lag_s = F.unix_micros("ingested_at") - F.unix_micros("mtime")
    return d.groupBy(clean_host("host").alias("host")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("mtime").isNotNull() & (lag_s > 24 * 3600 * 1_000_000)).alias("late"),
        (F.max(lag_s) / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
    )


def orphan_results(prior_results: DataFrame, scan_objects: DataFrame) -> DataFrame:
    """Stored results whose path matches no delivered object."""
    paths = scan_objects.select("path").distinct()
    return prior_results.join(paths, "path", "left_anti").select("result_id", "path", "scanned_at")


def bulk_hash_lookup(scan_objects: DataFrame, digest_rules: DataFrame) -> DataFrame:
    """Every delivered object version against a cleaned digest list of all feeds.

    Each delivery contributes two small probe rows (md5, sha256), deduplicated per
    ``object_id`` with map-side partial aggregation; the probe is an equi-join on
    algorithm and digest, which adaptive execution splits if one digest is hot.
    """
    probes = (
        scan_objects.filter(F.col("content").isNotNull())
        .select(
            "object_id",
            F.explode(
                F.array(
                    F.struct(F.lit("md5").alias("algorithm"), F.md5("content").alias("digest")),
                    F.struct(F.lit("sha256").alias("algorithm"), F.sha2("content", 256).alias("digest")),
                )
            ).alias("p"),
        )
        .select("object_id", "p.algorithm", "p.digest")
        .distinct()
    )
    rules = digest_rules.select("feed_path", "algorithm", "digest", "name")
    return probes.join(rules, ["algorithm", "digest"]).select("object_id", "feed_path", "algorithm", "digest", "name")


# Reference SQL (DuckDB) for the analytics that need no scan.
ORPHAN_RESULTS_SQL = """
SELECT result_id, path, scanned_at FROM prior_results
WHERE path NOT IN (SELECT path FROM scan_objects)
"""

LATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM scan_objects)
SELECT lower(trim(host)) AS host, count(*) AS deliveries,
       CAST(count(*) FILTER (WHERE mtime IS NOT NULL
                               AND epoch_us(ingested_at) - epoch_us(mtime) > 86400000000) AS BIGINT) AS late,
       max(epoch_us(ingested_at) - epoch_us(mtime)) / 3600000000.0 AS max_lag_hours
FROM d GROUP BY 1
"""

DUPLICATE_CONTENT_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM scan_objects),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY path
    ORDER BY mtime IS NOT NULL DESC, mtime DESC, ingested_at DESC, object_id DESC) AS rn
  FROM d)
SELECT sha256(content) AS sha256, count(*) AS paths, count(DISTINCT lower(trim(host))) AS hosts,
       max(octet_length(content)) AS bytes
FROM r WHERE rn = 1 AND content IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

BULK_HASH_LOOKUP_SQL = """
WITH v AS (
  SELECT feed_path, algorithm, lower(digest) AS digest, name, seq
  FROM digest_rules
  WHERE ((algorithm = 'md5' AND regexp_full_match(digest, '[0-9A-Fa-f]{32}'))
      OR (algorithm = 'sha256' AND regexp_full_match(digest, '[0-9A-Fa-f]{64}')))
    AND name IS NOT NULL AND name <> ''),
rules AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_path, algorithm, digest ORDER BY seq DESC) AS rn FROM v)
  WHERE rn = 1),
o AS (SELECT DISTINCT object_id, md5(content) AS md5, sha256(content) AS sha256
      FROM scan_objects WHERE content IS NOT NULL)
SELECT o.object_id, r.feed_path, r.algorithm, r.digest, r.name
FROM o JOIN rules r
  ON (r.algorithm = 'md5' AND r.digest = o.md5) OR (r.algorithm = 'sha256' AND r.digest = o.sha256)
"""


def needle_collisions(needle_rules: DataFrame) -> DataFrame:
    """Needle rules of one feed that always hit together, so their hits double-count.

    Two rules hit exactly the same objects when their stored needles are equal and
    both match against the same view of the content (raw bytes, or ASCII-folded for
    case-insensitive heuristics). One row per such rule: feed_path, type, rule_index,
    name, needle as lowercase hex, and ``shared_by``, the number of rules of the feed
    with that needle and view. Groups are counted by aggregation (partial on the map
    side) and joined back, so one very common needle is never a single task's list.
    """
    folded = (F.col("type") == "heuristic") & (F.col("case_sensitive") == F.lit(False))
    keyed = needle_rules.select(
        "feed_path", "type", "rule_index", "name", "needle", F.coalesce(folded, F.lit(False)).alias("folded")
    )
    shared = (
        keyed.groupBy("feed_path", "needle", "folded")
        .agg(F.count("*").alias("shared_by"))
        .filter(F.col("shared_by") >= 2)
    )
    return keyed.join(shared, ["feed_path", "needle", "folded"]).select(
        "feed_path", "type", "rule_index", "name", F.lower(F.hex("needle")).alias("needle_hex"), "shared_by"
    )
