"""The scan: one verdict row per object (and feed) from digests, needles and scores.

``scan`` takes any DataFrame with a binary ``content`` column, an optional declared
``size_bytes`` and an optional ``read_error``; every other column passes through as
the object's key. Content is hashed and matched where it is read: the plan has no
shuffle of content, and the only joins are against hash rules, broadcast when their
checked size allows. One pass gives every matcher's hits (nothing short-circuits).

Verdict, per object and feed:

* ``skipped`` when the byte size exceeds the cap (content is not examined);
* ``error`` when content is null (message from ``read_error``);
* ``infected`` when any SHA-256, MD5 or pattern rule hits, whatever its level;
* ``suspicious`` when the summed score of the hit heuristics reaches the threshold
  (a threshold of 0 makes every other object suspicious);
* ``clean`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigscan.functions import byte_length, label_for_rank, oversize_message, threat_rank
from sigscan.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_bounded
from sigscan.operators.matching import (
    EVIDENCE_TYPE,
    compile_needles,
    with_needle_hits,
)
from sigscan.sources.rules import RuleSet

DEFAULT_CAP = 100 * 1024 * 1024
READ_ERROR_FALLBACK = "object content could not be read"

MATCH_TYPE = "array<struct<type:string,name:string,threat_level:string,detail:string,score:bigint>>"
RESULT_COLUMNS = [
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


def _hash_index(rules: RuleSet, feed_no: dict[str, int], algorithm: str) -> DataFrame:
    """Hash rules of one algorithm keyed by digest; each digest's hits over all feeds."""
    spark = rules.hash_rules.sparkSession
    numbers = spark.createDataFrame(list(feed_no.items()), "feed_path string, feed_no int")
    h = rules.hash_rules.filter(F.col("algorithm") == algorithm).join(F.broadcast(numbers), "feed_path")
    return h.groupBy(F.col("digest").alias(f"_{algorithm}_digest")).agg(
        F.collect_list(F.struct("feed_no", "name", "threat_level")).alias(f"_{algorithm}_rules")
    )


def _hash_evidence(algorithm: str, feed_no: Column, digest: Column) -> Column:
    order = 0 if algorithm == "sha256" else 1
    hits = F.filter(F.col(f"_{algorithm}_rules"), lambda h: h["feed_no"] == feed_no)
    return F.transform(
        F.coalesce(hits, F.array()),
        lambda h: F.struct(
            F.lit(order).alias("type_order"),
            F.lit(None).cast("int").alias("rule_index"),
            F.lit(algorithm).alias("type"),
            h["name"].alias("name"),
            h["threat_level"].alias("threat_level"),
            digest.alias("detail"),
            F.lit(None).cast("long").alias("score"),
            F.lit(None).cast("boolean").alias("folded"),
        ),
    )


def _needle_evidence(feed_no: Column) -> Column:
    ev = F.coalesce(F.col("_ev"), F.array().cast(EVIDENCE_TYPE))
    mine = F.filter(ev, lambda e: e["feed_no"] == feed_no)
    return F.transform(
        mine,
        lambda e: F.struct(
            e["type_order"].alias("type_order"),
            e["rule_index"].alias("rule_index"),
            e["type"].alias("type"),
            e["name"].alias("name"),
            e["threat_level"].alias("threat_level"),
            e["detail"].alias("detail"),
            e["score"].alias("score"),
            e["folded"].alias("folded"),
        ),
    )


def scan(
    objects: DataFrame,
    rules: RuleSet,
    cap: int = DEFAULT_CAP,
    method: str = "auto",
) -> DataFrame:
    """Scan every object against every feed of ``rules``.

    Returns the objects' other columns plus ``feed_path`` and the result columns:
    status, threat_level, size_bytes, md5, sha256, heuristic_score,
    heuristic_threshold, match_count, message, signature_hits and ``evidence`` (hits
    ordered SHA-256, MD5, patterns by index, heuristics by index, each with
    type_order, rule_index, type, name, threat_level, detail, score and ``folded``,
    true for case-insensitive heuristics). Unscanned
    rows have null digests, score, level, counts and evidence.
    """
    if cap <= 0:
        raise ValueError("the size cap must be positive")
    compiled = compile_needles(rules.needle_rules, feed_order(rules))
    cols = objects.columns
    declared = F.col("size_bytes").cast("long") if "size_bytes" in cols else F.lit(None).cast("long")
    read_error = F.col("read_error") if "read_error" in cols else F.lit(None).cast("string")
    keys = [c for c in cols if c not in ("content", "size_bytes", "read_error")]

    size = F.coalesce(byte_length("content"), declared)
    prepared = objects.select(
        *keys,
        size.alias("size_bytes"),
        read_error.alias("_read_error"),
        F.col("content").isNull().alias("_no_content"),
        F.when(F.coalesce(size <= cap, F.lit(True)), F.col("content")).alias("_content"),
    ).select(
        "*",
        F.md5("_content").alias("md5"),
        F.sha2("_content", 256).alias("sha256"),
    )
    return judge(with_needle_hits(prepared, "_content", compiled, method, memo_col="sha256"), rules, cap)


def feed_order(rules: RuleSet) -> list[str]:
    """The feeds of a rule set in the order by which needle hits number them."""
    return sorted(r.feed_path for r in rules.thresholds.collect())


def judge(hits: DataFrame, rules: RuleSet, cap: int, own_feed: str | None = None) -> DataFrame:
    """The results of ``scan`` from digests and needle hits, however these were found.

    ``hits`` has md5 and sha256 (null where nothing was examined), ``_ev`` (needle hits),
    size_bytes, _no_content and _read_error; its other columns are the object's key. With
    ``own_feed``, the name of such a column, each object is judged by the feed it holds only.
    """
    feeds = sorted(rules.thresholds.collect(), key=lambda r: r.feed_path)
    feed_no = {r.feed_path: i for i, r in enumerate(feeds)}
    own = ("md5", "sha256", "_ev", "size_bytes", "_no_content", "_read_error")
    keys = [c for c in hits.columns if c not in own]
    for algorithm in ("sha256", "md5"):
        index = _hash_index(rules, feed_no, algorithm)
        # An index has at most one row per hash rule, so a known rule count bounds it.
        if rules.hash_rule_count is not None and rules.hash_rule_count <= BROADCAST_MAX_ROWS:
            index = F.broadcast(index)
        elif rules.hash_rule_count is None:
            index = broadcast_if_bounded(index)
        hits = hits.join(index, F.col(algorithm) == F.col(f"_{algorithm}_digest"), "left").drop(
            f"_{algorithm}_digest"
        )

    feed_rows = F.array(
        *[
            F.struct(
                F.lit(feed_no[r.feed_path]).alias("no"),
                F.lit(r.feed_path).alias("path"),
                F.lit(r.heuristic_threshold).cast("long").alias("threshold"),
            )
            for r in feeds
        ]
    )
    if own_feed is not None:
        feed_rows = F.filter(feed_rows, lambda f: f["path"] == F.col(own_feed))
    per_feed = hits.withColumn("_feed", F.explode(feed_rows))
    f_no = F.col("_feed.no")
    evidence = F.array_sort(
        F.concat(
            _hash_evidence("sha256", f_no, F.col("sha256")),
            _hash_evidence("md5", f_no, F.col("md5")),
            _needle_evidence(f_no),
        )
    )
    # Digests exist exactly for the objects whose content was examined.
    per_feed = per_feed.withColumn("_scanned", F.col("sha256").isNotNull()).withColumn(
        "evidence", F.when(F.col("_scanned"), evidence)
    )

    ev = F.col("evidence")
    sig_hits = F.size(F.filter(ev, lambda e: e["type_order"] < 3)).cast("long")
    # Scores are above 0; a sum beyond 64 bits stays at their largest number.
    score = F.aggregate(
        F.filter(ev, lambda e: e["type_order"] == 3),
        F.lit(0).cast("long"),
        lambda acc, e: acc + F.least(e["score"], F.lit(2**63 - 1) - acc),
    )
    top_rank = F.coalesce(F.array_max(F.transform(ev, lambda e: threat_rank(e["threat_level"]))), F.lit(0))
    threshold = F.col("_feed.threshold")
    oversize = F.coalesce(F.col("size_bytes") > cap, F.lit(False))
    status = (
        F.when(oversize, "skipped")
        .when(F.col("_no_content"), "error")
        .when(sig_hits > 0, "infected")
        .when(score >= threshold, "suspicious")
        .otherwise("clean")
    )
    on = F.col("_scanned")
    out = per_feed.select(
        *keys,
        F.col("_feed.path").alias("feed_path"),
        status.alias("status"),
        F.when(on, label_for_rank(top_rank)).alias("threat_level"),
        "size_bytes",
        F.when(on, F.col("md5")).alias("md5"),
        F.when(on, F.col("sha256")).alias("sha256"),
        F.when(on, score).alias("heuristic_score"),
        threshold.alias("heuristic_threshold"),
        F.when(on, F.size(ev).cast("long")).alias("match_count"),
        F.when(oversize, oversize_message(cap))
        .when(F.col("_no_content"), F.coalesce(F.col("_read_error"), F.lit(READ_ERROR_FALLBACK)))
        .alias("message"),
        F.when(on, sig_hits).alias("signature_hits"),
        "evidence",
    )
    return out


def matches_of(evidence: Column) -> Column:
    """Evidence without its ordering fields: the ``matches`` list of reports."""
    return F.transform(
        evidence,
        lambda e: F.struct(
            e["type"].alias("type"),
            e["name"].alias("name"),
            e["threat_level"].alias("threat_level"),
            e["detail"].alias("detail"),
            e["score"].alias("score"),
        ),
    )


def all_matches(results: DataFrame, keys: list[str]) -> DataFrame:
    """One row per hit: keys, type_order, rule_index, type, name, threat_level, detail, score."""
    return results.select(*keys, F.explode("evidence").alias("e")).select(*keys, "e.*")


def findings(results: DataFrame) -> DataFrame:
    """Rows whose status is infected or suspicious."""
    return results.filter(F.col("status").isin("infected", "suspicious"))


def summary(results: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The six counters; 0, never null, on empty input (``count_if`` rather than ``sum``)."""
    s = F.col("status")
    aggs = [
        F.count_if(s.isin("clean", "infected", "suspicious")).alias("scanned_files"),
        F.count_if(s == "clean").alias("clean_files"),
        F.count_if(s == "infected").alias("infected_files"),
        F.count_if(s == "suspicious").alias("suspicious_files"),
        F.count_if(s == "skipped").alias("skipped_files"),
        F.count_if(s == "error").alias("errors"),
    ]
    grouped = results.groupBy(*by) if by else results
    return grouped.agg(*aggs)
