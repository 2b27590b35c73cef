"""Rule sets: the hash, pattern and heuristic rules a scan applies.

A ``RuleSet`` holds rules of one or more feeds as DataFrames. Hash rules are only
ever joined, and pattern and heuristic rules are matched shard by shard, so rule lists of any
length work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigscan.operators.matching import LOCAL_RULES
from sigscan.sources import digests, feeds

CORE_FEED = "feeds/core.json"

HASH_RULE_COLUMNS = ["feed_path", "algorithm", "digest", "name", "threat_level"]
NEEDLE_RULE_COLUMNS = [
    "feed_path",
    "type",
    "rule_index",
    "name",
    "threat_level",
    "needle",
    "score",
    "case_sensitive",
]


@dataclass
class RuleSet:
    """Rules of one or more feeds.

    ``hash_rules``: feed_path, algorithm ('md5' or 'sha256'), lowercase digest, name,
    threat_level; unique per feed, algorithm and digest.
    ``needle_rules``: feed_path, type ('pattern' or 'heuristic'), rule_index, name,
    threat_level, needle (already folded for case-insensitive heuristics), score
    (heuristics), case_sensitive (heuristics).
    ``thresholds``: feed_path, heuristic_threshold; one row per feed.
    """

    hash_rules: DataFrame
    needle_rules: DataFrame
    thresholds: DataFrame
    # Number of hash rules, once known; bounds every digest index built from them.
    hash_rule_count: int | None = None

    def materialize(self) -> "RuleSet":
        """Compute the rules once and cut their lineage.

        Thresholds, one per feed, become a local relation, and so do needle rules while
        they are few. Longer lists and all hash rules are checkpointed to the session's
        checkpoint folder; the number of hash rules is kept, so that scans can decide on a
        broadcast without counting again.
        """
        spark = self.thresholds.sparkSession
        if self.needle_rules.count() <= LOCAL_RULES:
            needles = spark.createDataFrame(self.needle_rules.collect(), self.needle_rules.schema)
        else:
            needles = self.needle_rules.checkpoint()
        thresholds = spark.createDataFrame(self.thresholds.collect(), self.thresholds.schema)
        hashes = self.hash_rules.checkpoint()
        return RuleSet(hashes, needles, thresholds, hashes.count())

    @staticmethod
    def from_tables(
        hash_rules: DataFrame | None,
        pattern_rules: DataFrame | None,
        heuristic_rules: DataFrame | None,
        thresholds: DataFrame,
    ) -> "RuleSet":
        """Build a rule set from rule tables shaped like the feed loaders' output."""
        spark = thresholds.sparkSession
        parts = []
        if pattern_rules is not None:
            parts.append(
                pattern_rules.select(
                    "feed_path",
                    F.lit("pattern").alias("type"),
                    F.col("rule_index").cast("int"),
                    "name",
                    "threat_level",
                    "needle",
                    F.lit(None).cast("long").alias("score"),
                    F.lit(None).cast("boolean").alias("case_sensitive"),
                )
            )
        if heuristic_rules is not None:
            parts.append(
                heuristic_rules.select(
                    "feed_path",
                    F.lit("heuristic").alias("type"),
                    F.col("rule_index").cast("int"),
                    "name",
                    "threat_level",
                    "needle",
                    F.col("score").cast("long"),
                    "case_sensitive",
                )
            )
        needle_schema = (
            "feed_path string, type string, rule_index int, name string, threat_level string, "
            "needle binary, score long, case_sensitive boolean"
        )
        needles = spark.createDataFrame([], needle_schema)
        for p in parts:
            needles = needles.unionByName(p)
        if hash_rules is None:
            hash_rules = spark.createDataFrame(
                [], "feed_path string, algorithm string, digest string, name string, threat_level string"
            )
        return RuleSet(hash_rules.select(*HASH_RULE_COLUMNS), needles, thresholds)


def load_feed_rules(rule_feeds: "DataFrame | feeds.ValidFeeds") -> RuleSet:
    """Rules of every valid current feed, each feed on its own (no bulk list)."""
    vf = feeds.valid_feeds(rule_feeds)
    return RuleSet.from_tables(
        vf.hash_rules(),
        vf.pattern_rules(),
        vf.heuristic_rules(),
        vf.header().select("feed_path", "heuristic_threshold"),
    ).materialize()


def load_core_rule_set(
    rule_feeds: "DataFrame | feeds.ValidFeeds", digest_rules: DataFrame | None, feed_path: str = CORE_FEED
) -> RuleSet:
    """The rule set of table scans: one feed plus its bulk digest list.

    ``rule_feeds`` is the raw feed table (only ``feed_path`` is parsed) or an already
    parsed ``ValidFeeds``. Raises ``FeedError`` when the feed has no delivery or its
    current delivery is invalid, so a scan never runs with a broken or empty rule set.
    """
    if isinstance(rule_feeds, feeds.ValidFeeds):
        vf = rule_feeds
    else:
        vf = feeds.ValidFeeds(rule_feeds, [feed_path])
    vf.require([feed_path])
    mine = F.col("feed_path") == feed_path
    hashes = vf.hash_rules().filter(mine).select(*HASH_RULE_COLUMNS, F.lit(0).alias("src"))
    if digest_rules is not None:
        listed = digests.ingest_digest_list(digest_rules.filter(F.col("feed_path") == feed_path))
        hashes = hashes.unionByName(listed.select(*HASH_RULE_COLUMNS, F.lit(1).alias("src")))
    # For the same algorithm and digest the bulk list row wins over the feed's own entry.
    hashes = (
        hashes.groupBy("feed_path", "algorithm", "digest")
        .agg(F.max_by(F.struct("name", "threat_level"), F.col("src")).alias("r"))
        .select("feed_path", "algorithm", "digest", "r.name", "r.threat_level")
    )
    return RuleSet.from_tables(
        hashes,
        vf.pattern_rules().filter(mine),
        vf.heuristic_rules().filter(mine),
        vf.header().filter(mine).select("feed_path", "heuristic_threshold"),
    ).materialize()


def rule_table(rules: RuleSet) -> DataFrame:
    """All rules of a single-feed rule set as one table, hash rules first.

    Columns: type ('sha256', 'md5', 'pattern', 'heuristic'), rule_index (null for
    hashes), digest (null for needles), name, threat_level, needle, score,
    case_sensitive (null for hashes and patterns), heuristic_threshold.
    """
    h = rules.hash_rules.select(
        "feed_path",
        F.col("algorithm").alias("type"),
        F.lit(None).cast("int").alias("rule_index"),
        "digest",
        "name",
        "threat_level",
        F.lit(None).cast("binary").alias("needle"),
        F.lit(None).cast("long").alias("score"),
        F.lit(None).cast("boolean").alias("case_sensitive"),
    )
    n = rules.needle_rules.select(
        "feed_path",
        "type",
        "rule_index",
        F.lit(None).cast("string").alias("digest"),
        "name",
        "threat_level",
        "needle",
        "score",
        "case_sensitive",
    )
    return (
        h.unionByName(n)
        .join(rules.thresholds, "feed_path")
        .drop("feed_path")
    )
