"""Ready-made jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one Parquet file per table (``<name>.parquet``): scan_objects,
tree_entries, scan_targets, rule_feeds, digest_rules, prior_results, and optionally
pages and conversations. Each job reads whole tables and returns a DataFrame; nothing
is collected except bounded rule metadata.

Rule feeds are parsed once per session and folder, and rule sets loaded once, then
reused by later jobs, as a long-running scan service would load its feeds once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.operators import analytics, containment, history, lifecycle, tree
from sigscan.operators import scan as scan_ops
from sigscan.plans import file_scan, reports, share_scan, table_scan
from sigscan.session import checkpoint_root, table
from sigscan.streaming import scan_stream
from sigscan.sources import digests, feed_files, feeds, objects, rules

CAP = scan_ops.DEFAULT_CAP
CORE_FEED = rules.CORE_FEED
# Files of deliveries that a stream scans at a time, so that many small ones share a batch's fixed cost.
FILES_PER_BATCH = 256

_RULE_SETS: dict[tuple, tuple[list, rules.RuleSet]] = {}
_FEEDS: dict[tuple, tuple[list, feeds.ValidFeeds]] = {}


def _key(spark: SparkSession, tables_dir: str, *rest) -> tuple:
    return (id(spark), spark.sparkContext.applicationId, tables_dir, *rest)


def _files(df: DataFrame) -> list[tuple]:
    """Name, length and modification time of each file that ``df`` reads."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI.create(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return found


def parsed_feeds(spark: SparkSession, tables_dir: str) -> feeds.ValidFeeds:
    """Every current feed delivery, parsed and validated once until the table's files change."""
    key, rule_feeds = _key(spark, tables_dir), table(spark, tables_dir, "rule_feeds")
    files = _files(rule_feeds)
    known = _FEEDS.get(key)
    if known is None or known[0] != files:
        if known:
            known[1].unpersist()
        _FEEDS[key] = (files, feeds.ValidFeeds(rule_feeds))
    return _FEEDS[key][1]


def core_rule_set(spark: SparkSession, tables_dir: str, feed_path: str = CORE_FEED) -> rules.RuleSet:
    """The core feed plus its bulk digest list, materialised once until either table's files change."""
    key, digest_rules = _key(spark, tables_dir, feed_path), table(spark, tables_dir, "digest_rules")
    files = _files(table(spark, tables_dir, "rule_feeds")) + _files(digest_rules)
    if key not in _RULE_SETS or _RULE_SETS[key][0] != files:
        _RULE_SETS[key] = (files, rules.load_core_rule_set(parsed_feeds(spark, tables_dir), digest_rules, feed_path))
    return _RULE_SETS[key][1]


def all_feed_rule_set(spark: SparkSession, tables_dir: str) -> rules.RuleSet:
    """Every valid feed's own rules (no bulk list), materialised once until the table's files change."""
    key, files = _key(spark, tables_dir, "*"), _files(table(spark, tables_dir, "rule_feeds"))
    if key not in _RULE_SETS or _RULE_SETS[key][0] != files:
        _RULE_SETS[key] = (files, rules.load_feed_rules(parsed_feeds(spark, tables_dir)))
    return _RULE_SETS[key][1]


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "scan_objects")


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan.scan_deliveries(_objects(spark, tables_dir), core_rule_set(spark, tables_dir), CAP)


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_scan.current_results(_deliveries(spark, tables_dir))


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _results(spark, tables_dir).filter(F.col("status").isin("clean", "infected", "suspicious"))


def _evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_ops.all_matches(_results(spark, tables_dir), ["path", "host"])


# ---------------------------------------------------------------- rule feeds


def validate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every format violation in the current delivery of each feed, one row per offending field."""
    return parsed_feeds(spark, tables_dir).violations.select("feed_path", "field", "problem")


def load_rule_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers of every valid feed; fails when the core feed, which table scans need, yields none."""
    return feeds.load_rule_feed(parsed_feeds(spark, tables_dir), requested=[CORE_FEED])


def load_hash_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The md5 and sha256 maps of each valid feed, one row per lowercase digest.

    Keys equal after lowercasing collapse; the later one in the document wins.
    """
    return feeds.load_hash_rules(parsed_feeds(spark, tables_dir))


def load_pattern_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pattern list of each valid feed in order, with hex or text turned into needle bytes."""
    return feeds.load_pattern_rules(parsed_feeds(spark, tables_dir))


def load_heuristic_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted heuristic rules of each valid feed, needles of case-insensitive rules ASCII-folded."""
    return feeds.load_heuristic_rules(parsed_feeds(spark, tables_dir))


def max_needle_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest needle in bytes over each valid feed's pattern and heuristic rules, 0 if none.

    Overlapping segments need exactly this length minus one of overlap.
    """
    return feeds.max_needle_length(parsed_feeds(spark, tables_dir))


def feed_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid feed: rules of each kind and the threshold, as a check that a feed loaded as expected."""
    return feeds.feed_rule_counts(parsed_feeds(spark, tables_dir))


def feed_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules added, removed or changed by the latest valid delivery of each feed."""
    return feeds.feed_version_diff(table(spark, tables_dir, "rule_feeds"))


def feed_delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivery of every feed: whether it is current, how many violations it has, and its version."""
    return feeds.feed_delivery_history(table(spark, tables_dir, "rule_feeds"))


def load_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules of every valid feed file in a folder; the others are reported beside it.

    The folder is first filled with the current delivery of each feed, one file each.
    """
    base = _output_dir(spark, f"feed-files/{uuid.uuid4().hex}")
    feed_files.write_feed_files(feeds.current_deliveries(table(spark, tables_dir, "rule_feeds")), f"{base}/feeds")
    found, problems = feed_files.load_feed_files(spark, f"{base}/feeds")
    problems.write.json(f"{base}/invalid")
    return found


def ingest_digest_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the bulk digest list, writing the rule table and the quarantined rows; return the rules."""
    base = _output_dir(spark, f"digest-lists/{uuid.uuid4().hex}")
    digests.write_digest_list(table(spark, tables_dir, "digest_rules"), f"{base}/rules", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/rules")


def quarantine_digest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the bulk digest list that cleaning rejects, each with the reason."""
    return digests.quarantine_digest_rows(table(spark, tables_dir, "digest_rules"))


def load_core_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule set of table scans as one table.

    The current core feed plus its bulk digest list; for one digest the list wins.
    """
    return rules.rule_table(core_rule_set(spark, tables_dir))


# ---------------------------------------------------------------- objects


def latest_object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery of each path (latest mtime, then arrival, then id), with its number of versions."""
    return objects.latest_object_versions(_objects(spark, tables_dir))


def read_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte size of each current object, ready for scanning."""
    return objects.read_objects(_objects(spark, tables_dir))


def skip_oversize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects above the size cap, as skipped rows; their content is never examined."""
    return objects.skip_oversize(objects.measured(_objects(spark, tables_dir)), CAP)


def scan_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects within the cap whose content could not be read, as error rows with the read error."""
    return objects.scan_errors(objects.measured(_objects(spark, tables_dir)), CAP, scan_ops.READ_ERROR_FALLBACK)


def fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 and SHA-256 of each scanned current object's whole content."""
    return table_scan.fingerprints(_objects(spark, tables_dir), CAP)


# ---------------------------------------------------------------- matching


def _hits_of(spark: SparkSession, tables_dir: str, where: Callable[[Column], Column]) -> DataFrame:
    """Hits on each path's current version, of the kind that ``where`` tells from the others.

    They are chosen before deliveries are reduced by path, so nothing else of a result is shuffled.
    """
    hits = F.filter("evidence", where).alias("evidence")
    found = _deliveries(spark, tables_dir).select("path", "object_id", "mtime", "ingested_at", hits)
    return scan_ops.all_matches(table_scan.current_results(found), ["path"])


def match_sha256(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned objects whose SHA-256 equals a known digest."""
    return _hits_of(spark, tables_dir, lambda e: e["type"] == "sha256").select("path", "name", "threat_level", "detail")


def match_md5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned objects whose MD5 equals a known digest, independently of SHA-256 hits."""
    return _hits_of(spark, tables_dir, lambda e: e["type"] == "md5").select("path", "name", "threat_level", "detail")


def match_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern rules whose bytes occur anywhere in each scanned object."""
    return _hits_of(spark, tables_dir, lambda e: e["type"] == "pattern").select(
        "path", "rule_index", "name", "threat_level", "detail"
    )


def match_heuristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive heuristic rules whose needle occurs in each scanned object, with their scores."""
    return _hits_of(spark, tables_dir, lambda e: (e["type"] == "heuristic") & ~e["folded"]).select(
        "path", "rule_index", "name", "threat_level", "detail", "score"
    )


def match_heuristics_nocase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive heuristic hits, where only ASCII letters fold."""
    return _hits_of(spark, tables_dir, lambda e: (e["type"] == "heuristic") & e["folded"]).select(
        "path", "rule_index", "name", "threat_level", "detail", "score"
    )


def match_segments(spark: SparkSession, tables_dir: str, segment_size: int = 1024 * 1024) -> DataFrame:
    """Pattern and heuristic hits found over overlapping segments of each object.

    One large object spreads over many tasks; the rows do not depend on ``segment_size``.
    """
    rs = core_rule_set(spark, tables_dir)
    current = objects.read_objects(_objects(spark, tables_dir))
    scanned = current.filter(F.col("content").isNotNull() & (F.col("size_bytes") <= CAP)).select("path", "content")
    return table_scan.segment_hits(scanned, rs, segment_size)


def all_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of every scanned object (hashes, patterns, heuristics) as one evidence table."""
    return scan_ops.all_matches(_results(spark, tables_dir), ["path"]).drop("folded")


def collect_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scanned object's hits nested into one list, ordered SHA-256, MD5, patterns, heuristics by index."""
    r = _scanned(spark, tables_dir).filter(F.col("match_count") > 0)
    return r.select("path", "match_count", scan_ops.matches_of(F.col("evidence")).alias("matches"))


def heuristic_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the scores of the distinct heuristic rules each scanned object hits (0 if none)."""
    return _scanned(spark, tables_dir).select("path", "heuristic_score")


def signature_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of hash and pattern hits of each scanned object, heuristics left out."""
    return _scanned(spark, tables_dir).select("path", F.col("signature_hits").alias("signature_match_count"))


def highest_threat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-ranked threat level among each scanned object's hits ('none' if no known level)."""
    return _scanned(spark, tables_dir).select("path", "threat_level")


def classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infected, suspicious or clean for each scanned object, with the counts that decide it."""
    return _scanned(spark, tables_dir).select(
        "path", F.col("signature_hits"), "heuristic_score", "status"
    )


# ---------------------------------------------------------------- full scans


def scan_objects_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every current object once as an audited run and return its results table.

    The core feed is validated before scanning. The run writes its results (one row
    per path, no content), findings, skipped, errors, summary and run record below
    the checkpoint folder; the returned DataFrame reads the written results.
    """
    out = table_scan_run(spark, tables_dir).write_tables(_output_dir(spark, f"runs/{uuid.uuid4().hex}"))
    return spark.read.parquet(f"{out}/results")


def findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The infected and suspicious rows of a full scan's results table."""
    return scan_ops.findings(table_scan.results_table(_results(spark, tables_dir))).drop("message")


def scan_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infected and suspicious objects of a full scan, with their ordered evidence."""
    return table_scan.findings_table(_results(spark, tables_dir))


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six global counters of a full scan of the object table."""
    return scan_ops.summary(_results(spark, tables_dir))


def scan_pages_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of each web page's raw HTML against the core rules."""
    pages = objects.text_objects(table(spark, tables_dir, "pages"), "html", ["page_id"])
    r = scan_ops.scan(pages, core_rule_set(spark, tables_dir), CAP)
    return r.select("page_id", "status", "threat_level", "heuristic_score", "match_count")


def scan_conversation_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation turns whose text is infected or suspicious under the core rules (worst verdict per turn)."""
    turns = table(spark, tables_dir, "conversations")
    r = scan_ops.scan(
        objects.text_objects(turns, "text", ["conv_id", "turn"]), core_rule_set(spark, tables_dir), CAP
    )
    return table_scan.worst_per_key(r, ["conv_id", "turn"])


def scan_per_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the current objects once against every valid feed and give each feed's counters."""
    d = table_scan.scan_deliveries(_objects(spark, tables_dir), all_feed_rule_set(spark, tables_dir), CAP)
    verdicts = d.select("path", "feed_path", "status", *scan_stream.VERSION_COLUMNS)
    current = table_scan.current_results(verdicts, ["path", "feed_path"])
    return scan_ops.summary(current, ["feed_path"])


def bulk_hash_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered object version checked against the cleaned digest lists of all feeds."""
    clean = digests.ingest_digest_list(table(spark, tables_dir, "digest_rules"))
    return analytics.bulk_hash_lookup(_objects(spark, tables_dir), clean)


# ---------------------------------------------------------------- analytics


def needle_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of each valid feed that always hit together (equal needle, same case handling)."""
    return analytics.needle_collisions(all_feed_rule_set(spark, tables_dir).needle_rules)


def rule_hit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, how many current objects and hosts it hits, to tune the rule set."""
    return analytics.rule_hit_stats(_evidence(spark, tables_dir))


def rule_hit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and arrival week, how many current objects it hits."""
    return analytics.rule_hit_trend(scan_ops.all_matches(_results(spark, tables_dir), ["path", "ingested_at"]))


def rules_never_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern and heuristic rules of the core feed that hit no current object."""
    rs = core_rule_set(spark, tables_dir)
    return analytics.rules_never_hit(rs.needle_rules, _evidence(spark, tables_dir))


def host_threat_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collecting host, current objects by verdict and their highest threat level."""
    return analytics.host_threat_rollup(_results(spark, tables_dir))


def infected_content_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct infected content, how many paths, hosts and versions hold it, and when it first arrived."""
    return analytics.infected_content_spread(_deliveries(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many uninfected objects would be suspicious at each threshold, to choose one."""
    return analytics.threshold_sweep(_results(spark, tables_dir))


def daily_findings_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infected and suspicious current objects per arrival day and host."""
    return analytics.daily_findings_by_host(_results(spark, tables_dir))


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents held by two or more current paths, so each is scanned once and copies are spotted."""
    digest = F.sha2("content", 256).alias("sha256")
    return analytics.duplicate_content_groups(objects.measured(_objects(spark, tables_dir), digest))


def approx_distinct_contents_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct contents each host delivered, for capacity planning."""
    return analytics.approx_distinct_contents_per_host(_objects(spark, tables_dir))


def host_scan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, deliveries a scan can examine against those too large or unreadable."""
    return analytics.host_scan_coverage(_objects(spark, tables_dir), CAP)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, deliveries that arrived over a day after the object changed, to size stream lateness."""
    return analytics.late_deliveries(_objects(spark, tables_dir))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results whose object no longer exists, for clean-up."""
    return analytics.orphan_results(table(spark, tables_dir, "prior_results"), _objects(spark, tables_dir))


def detection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detected content, the time from its first arrival to the first core feed that catches it."""
    return history.detection_lag(_objects(spark, tables_dir), table(spark, tables_dir, "feed_archive"), CORE_FEED, CAP)


def feed_verdict_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every verdict on a stored content that one archived core feed delivery changes from the last."""
    return history.verdict_changes(_objects(spark, tables_dir), table(spark, tables_dir, "feed_archive"), CORE_FEED, CAP)


def infection_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path, the periods during which it held infected content, and which still stand."""
    return history.infection_periods(_deliveries(spark, tables_dir))


def _judged_contents(spark: SparkSession, tables_dir: str) -> table_scan.JudgedContents:
    return table_scan.JudgedContents(_objects(spark, tables_dir), core_rule_set(spark, tables_dir), CAP)


def _variants(judged: table_scan.JudgedContents) -> DataFrame:
    infected = F.col("status") == "infected"
    return containment.infected_variants(judged.read(judged.verdicts.filter(infected)), judged.read(judged.verdicts.filter(~infected)))


def infected_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uninfected contents that hold most of an infected one: edited or embedded copies that the rules miss."""
    return _variants(_judged_contents(spark, tables_dir))


def propose_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A byte pattern for each content that only its digest gives away, absent from all harmless contents.

    The patterns are also written as rule feeds, below the checkpoint folder.
    """
    judged = _judged_contents(spark, tables_dir)
    variants = _variants(judged).select("sha256").checkpoint()
    by_digest = F.arrays_overlap("types", F.array(F.lit("md5"), F.lit("sha256"))) & ~F.array_contains("types", "pattern")
    uninfected = judged.verdicts.filter("status != 'infected'")
    proposed = containment.propose_patterns(
        judged.read(judged.verdicts.filter(by_digest)),
        judged.read(uninfected.join(variants, "sha256", "left_anti")),
        judged.read(uninfected.join(variants, "sha256", "left_semi")),
    ).checkpoint()
    feed_files.write_feed_files(feed_files.pattern_feeds(proposed), _output_dir(spark, f"proposed-feeds/{uuid.uuid4().hex}"))
    return proposed


# ---------------------------------------------------------------- stored results


def rescan_on_feed_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose verdict or threat level differs from their latest stored result, after a new core feed."""
    return lifecycle.verdict_changes(_results(spark, tables_dir), table(spark, tables_dir, "prior_results"))


def results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a full scan into a stored results table and write that table in place.

    The first run starts the stored table, below the checkpoint folder, from the latest
    earlier result of each path; later runs merge into it.
    """
    table_path = _state_dir(spark, tables_dir, "stored-results", "prior_results")
    if not tree.path_exists(spark, f"{table_path}/_SUCCESS"):
        earlier = lifecycle.latest_prior(table(spark, tables_dir, "prior_results"))
        columns = ["path", "status", "threat_level", "heuristic_score"]
        earlier.select(*columns, F.lit("prior").alias("origin")).write.mode("overwrite").parquet(table_path)
    return lifecycle.write_merged_results(_results(spark, tables_dir), table_path, spark.read.parquet(table_path))


def incremental_rescan_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects that need a scan because they are new, changed, or were scanned with another feed version."""
    header = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).filter(F.col("feed_path") == CORE_FEED)
    version = [r.version for r in header.select("version").collect()]
    meta = lifecycle.current_meta(_objects(spark, tables_dir))
    return lifecycle.rescan_selection(meta, table(spark, tables_dir, "prior_results"), version[0] if version else None)



# ---------------------------------------------------------------- requests and trees


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.entries(table(spark, tables_dir, "tree_entries"))


def _targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "scan_targets")


def validate_scan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every request; invalid ones are written to a quarantine folder and never scanned."""
    valid = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).select("feed_path")
    checked = tree.validate_requests(_targets(spark, tables_dir), valid)
    quarantine = _output_dir(spark, f"requests/{uuid.uuid4().hex}/quarantine")
    invalid = checked.filter(~F.col("valid")).join(_targets(spark, tables_dir).drop("target"), "target_id")
    invalid.write.parquet(quarantine)
    return checked.drop("target")


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested target classified as missing, link, file, directory or other."""
    r = tree.resolve_targets(_targets(spark, tables_dir), _entries(spark, tables_dir))
    return r.select("target_id", "target", "kind", "message")


def _listed(spark: SparkSession, tables_dir: str, resolved: DataFrame | None = None) -> DataFrame:
    ents = _entries(spark, tables_dir)
    resolved = resolved if resolved is not None else tree.resolve_targets(_targets(spark, tables_dir), ents)
    dirs = resolved.filter(F.col("kind") == "dir").select("target_id", "target")
    return tree.list_tree(dirs, ents, _state_dir(spark, tables_dir, "listing", "tree_entries", "scan_targets"))


def list_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry below each directory target, one stored level at a time, never through links.

    A stopped listing goes on after its last whole level, unless its tables have changed.
    """
    return _listed(spark, tables_dir).select(*tree.ITEM_COLUMNS)


def _manifest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ents = _entries(spark, tables_dir)
    resolved = tree.resolve_targets(_targets(spark, tables_dir), ents)
    valid_feeds = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).select("feed_path")
    requests = tree.validate_requests(_targets(spark, tables_dir), valid_feeds).filter("valid")
    items = tree.manifest(requests, resolved, _listed(spark, tables_dir, resolved))
    return requests, items


def target_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the manifest of every valid request below the checkpoint folder and return it."""
    path = _output_dir(spark, f"manifests/{uuid.uuid4().hex}")
    _manifest(spark, tables_dir)[1].select(*tree.ITEM_COLUMNS, "walk_key").write.parquet(path)
    return spark.read.parquet(path).select(*tree.ITEM_COLUMNS)


def target_manifest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request, items to scan, skip or report, and bytes to scan."""
    requests, items = _manifest(spark, tables_dir)
    return tree.manifest_counts(requests, items)


def walk_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's items numbered in the order of a sorted top-down walk of its tree."""
    return tree.walk_order(_manifest(spark, tables_dir)[1]).select("target_id", "path", "walk_rank")


def skip_symlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links skipped as targets or met while listing, each with its reason."""
    ents = _entries(spark, tables_dir)
    resolved = tree.resolve_targets(_targets(spark, tables_dir), ents)
    return tree.skipped_links(resolved, _listed(spark, tables_dir, resolved))


def file_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing root, what the tree holds: entries by type, file bytes, empty, hidden and unreadable entries."""
    return tree.inventory(table(spark, tables_dir, "tree_entries"))


# ---------------------------------------------------------------- runs and reports


def table_scan_run(spark: SparkSession, tables_dir: str) -> reports.ScanRun:
    """Scan the object table once with the core rules, as one audited run."""
    header = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).filter(F.col("feed_path") == CORE_FEED)
    rows = header.select("name", "version").collect()
    name, version = (rows[0].name, rows[0].version) if rows else (None, None)
    return reports.ScanRun(_results(spark, tables_dir), "scan_objects", CORE_FEED, name, version)


def _output_dir(spark: SparkSession, kind: str) -> str:
    """Folder below the shared checkpoint folder where jobs write what they produce."""
    return f"{checkpoint_root(spark)}/sigscan/{kind}"


def scan_run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the object table as one run and append its audit row (times, feed identity, counters) to the audit table."""
    run = table_scan_run(spark, tables_dir)
    return run.append_run_record(_output_dir(spark, "run-audit"))


def scan_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the object table and write the report as JSON Lines folders: run, findings, skipped and errors."""
    return table_scan_run(spark, tables_dir).write_json(_output_dir(spark, "json"))


def scan_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the object table and write the readable text report; returns its numbered lines."""
    return table_scan_run(spark, tables_dir).write_text(_output_dir(spark, "text"))


def scan_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every listed file from its stored blocks and write a report for each share."""
    started = dt.datetime.now(dt.timezone.utc)
    blocks_ = table(spark, tables_dir, "file_blocks")
    results = share_scan.scan_shares(table(spark, tables_dir, "tree_entries"), blocks_, core_rule_set(spark, tables_dir), CAP)
    header = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).filter(F.col("feed_path") == CORE_FEED).first()
    return share_scan.write_reports(results, _output_dir(spark, f"shares/{uuid.uuid4().hex}"), CORE_FEED, header.version, started)


# ---------------------------------------------------------------- streaming


def _state_dir(spark: SparkSession, tables_dir: str, kind: str, *inputs: str) -> str:
    """A folder for a job's state: the same again for the same tables folder and ``inputs``.

    ``inputs`` are tables whose files the state depends on; a changed one starts anew.
    """
    known = repr((tables_dir, [_files(table(spark, tables_dir, name)) for name in inputs]))
    return f"{checkpoint_root(spark)}/sigscan-state/{kind}-{hashlib.sha256(known.encode()).hexdigest()[:32]}"


def _delivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of the object table, which is a single file or a folder that files are added to."""
    schema, path = _objects(spark, tables_dir).schema, f"{tables_dir}/scan_objects.parquet"
    if tree.is_folder(spark, path):
        return scan_stream.delivery_stream(spark, path, schema, files_per_batch=FILES_PER_BATCH)
    return scan_stream.delivery_stream(spark, tables_dir, schema, file_glob="scan_objects.parquet")


def _run_stream(spark: SparkSession, tables_dir: str, kind: str, start) -> str:
    """Consume all deliveries that have arrived since the last run; return the output folder."""
    base = _state_dir(spark, tables_dir, kind, "rule_feeds", "digest_rules")
    rules_ = core_rule_set(spark, tables_dir)
    query = start(_delivery_stream(spark, tables_dir), rules_, f"{base}/output", f"{base}/checkpoint", CAP)
    query.processAllAvailable()
    query.stop()
    return f"{base}/output"


def streaming_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan deliveries as a stream and give the result of each path's current version.

    A later run with the same rules goes on where the last one stopped.
    """
    return scan_stream.current_results(spark, _run_stream(spark, tables_dir, "results", scan_stream.start_results_stream))


def streaming_findings_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan deliveries as a stream and append one finding per infected or suspicious delivery.

    A later run with the same rules goes on where the last one stopped.
    """
    return spark.read.parquet(_run_stream(spark, tables_dir, "findings", scan_stream.start_findings_stream))


def scan_file_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each valid request's target on the file system every executor sees and write its report."""
    started = dt.datetime.now(dt.timezone.utc)
    valid_feeds = feeds.load_rule_feed(parsed_feeds(spark, tables_dir)).select("feed_path")
    requests = tree.validate_requests(_targets(spark, tables_dir), valid_feeds).join(
        _targets(spark, tables_dir).select("target_id", "feed_path"), "target_id"
    )
    results = file_scan.scan_requests(requests, all_feed_rule_set(spark, tables_dir))
    return share_scan.write_reports(results, _output_dir(spark, f"targets/{uuid.uuid4().hex}"), None, None, started, by="target_id")
