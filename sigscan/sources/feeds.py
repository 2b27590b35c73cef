"""Rule feeds: JSON documents of digests, byte patterns and weighted heuristics.

A feed body is turned into one row per JSON node (``feed_nodes``); validation and the
rule tables are then ordinary Spark joins and aggregations over those rows. Parsing
keeps document order and applies "last repeated key wins", which typed ``from_json``
and ``parse_json`` cannot both do.

Feed format, by field:

* root: a JSON object. ``name`` and ``version``: strings (defaults: ``DEFAULT_FEED_NAME``
  and ``1.0``).
* ``hashes.md5`` / ``hashes.sha256``: objects from a 32 / 64 hex-digit digest to
  ``{name, threat_level, description}``. Other algorithms are ignored.
* ``patterns``: array of ``{name, threat_level, hex | string, description}``.
* ``heuristics``: ``{threshold, rules: [{name, threat_level, hex | string, score,
  case_sensitive, description}]}``; threshold defaults to 5.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigscan.functions import ascii_fold
from sigscan.operators.joins import broadcast_if_bounded

DEFAULT_FEED_NAME = "sigscan rules"
DEFAULT_FEED_VERSION = "1.0"
DEFAULT_THRESHOLD = 5
# Hex digits per digest, by algorithm a feed may list.
DIGEST_HEX_LENGTH = {"md5": 32, "sha256": 64}

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1

NODE_SCHEMA = (
    "feed_id long, path string, parent string, key string, idx int, pos int, "
    "kind string, s string, i long, b boolean, big boolean"
)


class FeedError(ValueError):
    """A requested feed is missing or violates the feed format."""


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


class _Object(list):
    """Key/value pairs of one JSON object in document order, repeated keys resolved."""


def _pairs(pairs):
    # Repeated keys: the last value wins, in the position of the first occurrence,
    # exactly as Python's dict does.
    merged: dict = {}
    for k, v in pairs:
        merged[k] = v
    return _Object(merged.items())


# The fields that the feed format knows, by place; "*" stands for any key.
_ENTRY = dict.fromkeys(["name", "threat_level", "description", "hex", "string", "score", "case_sensitive"])
_LAYOUT = {
    "name": None,
    "version": None,
    "hashes": {"md5": {"*": _ENTRY}, "sha256": {"*": _ENTRY}},
    "patterns": [_ENTRY],
    "heuristics": {"threshold": None, "rules": [_ENTRY]},
}


def _integer(digits: str) -> int:
    """An integer literal; one too long for 64 bits only needs to stay out of their range."""
    return int(digits) if len(digits) <= 20 else INT64_MIN - 1 if digits[0] == "-" else INT64_MAX + 1


def _well_formed(text: str) -> str:
    """``text`` with halves of surrogate pairs, which no UTF-8 text can hold, replaced."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _walk(feed_id, value, layout, path, parent, key, idx, pos, out):
    """Append the node of ``value`` and those of the known fields below it."""
    kind = "object" if isinstance(value, _Object) else _kind(value)
    s = _well_formed(value) if kind == "string" else None
    if key == "string" and s != value and s is not None:
        kind = "malformed"  # a needle must be exactly the bytes that its author wrote
    i = value if kind == "integer" and INT64_MIN <= value <= INT64_MAX else None
    big = kind == "integer" and i is None
    b = value if kind == "boolean" else None
    out.append((feed_id, path, parent, key, idx, pos, kind, s, i, b, big))
    if kind == "object" and isinstance(layout, dict):
        for p, (k, v) in enumerate(value):
            known = "*" if "*" in layout else k
            if known in layout:
                k = _well_formed(k)
                _walk(feed_id, v, layout[known], k if path == "$" else f"{path}.{k}", path, k, None, p, out)
    elif kind == "array" and isinstance(layout, list):
        for p, v in enumerate(value):
            _walk(feed_id, v, layout[0], f"{path}[{p}]", path, None, p, p, out)


def body_nodes(feed_id: int, body: str | None) -> list[tuple]:
    """Known JSON nodes of one feed body; a body that does not parse gives one 'invalid' root."""
    out: list[tuple] = []
    try:
        doc = json.loads(body, object_pairs_hook=_pairs, parse_int=_integer)
    except (TypeError, ValueError, RecursionError):
        return [(feed_id, "$", None, None, None, 0, "invalid", None, None, None, False)]
    _walk(feed_id, doc, _LAYOUT, "$", None, None, None, 0, out)
    return out


def _nodes_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["feed_id", "path", "parent", "key", "idx", "pos", "kind", "s", "i", "b", "big"]
    for pdf in batches:
        rows: list[tuple] = []
        for feed_id, body in zip(pdf["feed_id"], pdf["body"]):
            rows.extend(body_nodes(int(feed_id), body))
        out = pd.DataFrame.from_records(rows, columns=cols)
        yield out.astype({"idx": "Int32", "pos": "Int32", "i": "Int64", "b": "boolean"})


def deliveries(rule_feeds: DataFrame) -> DataFrame:
    """Distinct deliveries, with ``current`` set on the latest of each feed path.

    The latest delivery has the largest ``received_at``; ties go to the larger
    ``feed_id``. Repeated rows of one delivery count once.
    """
    d = rule_feeds.select("feed_id", "feed_path", "body", "received_at").dropDuplicates(["feed_id"])
    latest = Window.partitionBy("feed_path").orderBy(F.col("received_at").desc(), F.col("feed_id").desc())
    return d.withColumn("current", F.row_number().over(latest) == 1)


def current_deliveries(rule_feeds: DataFrame) -> DataFrame:
    """The current delivery of each feed path."""
    return deliveries(rule_feeds).filter("current").drop("current")


def feed_nodes(feeds: DataFrame) -> DataFrame:
    """One row per JSON node of each delivery body that the feed format knows.

    Columns: ``feed_id``, ``path`` (``$`` for the root, dotted keys with ``[index]``),
    ``parent``, ``key`` (object members), ``idx`` (array elements), ``pos`` (position
    among siblings, in document order), ``kind`` (object, array, string, integer,
    float, boolean, null, or invalid for an unparsable body) and the scalar value in
    ``s`` (string), ``i`` (64-bit integer), ``b`` (boolean); ``big`` flags integers
    beyond 64 bits.
    """
    return feeds.select("feed_id", "body").mapInPandas(_nodes_of_batches, NODE_SCHEMA)


# ---------------------------------------------------------------- validation

# One byte of a hex needle with the white space after it.
_HEX_BYTE = r"[0-9A-Fa-f]{2}[ \t\n\r\x0B\f]*"


def _is_hex_needle(hex_text: Column) -> Column:
    """Whether a text is hex digit pairs and nothing else but white space between them.

    Pairs are taken away one by one, so the length of a needle doesn't matter.
    """
    text = F.regexp_replace(F.coalesce(hex_text, F.lit("")), r"\A[ \t\n\r\x0B\f]+", "")
    return (text != "") & (F.regexp_replace(text, _HEX_BYTE, "") == "")


def _entries(nodes: DataFrame) -> DataFrame:
    """Members of digest maps and elements of rule lists, one row per entry.

    ``group`` is hashes.md5, hashes.sha256, patterns or heuristics.rules. Fields of
    object entries are pivoted into columns: for each of name, threat_level,
    description, hex, string, score and case_sensitive, ``<f>_kind`` (null when
    absent) and its value.
    """
    # Members of an object carry a key, elements of an array an index; a container of
    # the wrong kind is reported on its own and its children are not entries.
    in_map = F.col("parent").isin("hashes.md5", "hashes.sha256") & F.col("key").isNotNull()
    in_list = F.col("parent").isin("patterns", "heuristics.rules") & F.col("idx").isNotNull()
    groups = nodes.filter(in_map | in_list).select(
        "feed_id",
        F.col("path").alias("entry"),
        F.col("parent").alias("group"),
        F.col("key").alias("digest_key"),
        "idx",
        "pos",
        F.col("kind").alias("entry_kind"),
    )
    fields = ["name", "threat_level", "description", "hex", "string", "score", "case_sensitive"]
    member = nodes.filter(F.col("key").isin(fields)).select(
        "feed_id", F.col("parent").alias("entry"), "key", "kind", "s", "i", "b", "big"
    )
    agg = []
    for f in fields:
        is_f = F.col("key") == f
        agg.append(F.max(F.when(is_f, F.col("kind"))).alias(f"{f}_kind"))
        agg.append(F.max(F.when(is_f, F.col("s"))).alias(f"{f}_s"))
    agg.append(F.max(F.when(F.col("key") == "score", F.col("i"))).alias("score_i"))
    agg.append(F.max(F.when(F.col("key") == "score", F.col("big"))).alias("score_big"))
    agg.append(F.max(F.when(F.col("key") == "case_sensitive", F.col("b"))).alias("case_sensitive_b"))
    pivoted = member.groupBy("feed_id", "entry").agg(*agg)
    return groups.join(pivoted, ["feed_id", "entry"], "left")


def _violation(field: Column, problem: str) -> Column:
    return F.struct(field.alias("field"), F.lit(problem).alias("problem"))


def _optional_string_checks(prefix: Column, names: list[str]) -> list[Column]:
    out = []
    for f in names:
        kind = F.col(f"{f}_kind")
        out.append(
            F.when(kind.isNotNull() & ~kind.isin("string", "null"), _violation(F.concat(prefix, F.lit(f".{f}")), f"{f} must be a string"))
        )
    return out


def violations_by_delivery(nodes: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Every format violation of each delivery: ``feed_id, field, problem``.

    One row per delivery and offending field; several problems of one field are joined
    with ``; ``. A body that is not one JSON object gives only the root row ``$``.
    ``entries`` may pass in ``_entries(nodes)`` when it is already computed.
    """
    root = nodes.filter(F.col("path") == "$").select("feed_id", F.col("kind").alias("root_kind"))
    bad_root = root.filter(F.col("root_kind") != "object").select(
        "feed_id", F.lit("$").alias("field"), F.lit("root must be one JSON object").alias("problem")
    )
    ok = root.filter(F.col("root_kind") == "object").select("feed_id")
    n = nodes.join(ok, "feed_id", "left_semi")

    # Containers and scalars at fixed places.
    kind = F.col("kind")
    path = F.col("path")
    fixed = n.select(
        "feed_id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(path.isin("hashes", "hashes.md5", "hashes.sha256", "heuristics") & (kind != "object"),
                           _violation(path, "must be an object")),
                    F.when(path.isin("patterns", "heuristics.rules") & (kind != "array"),
                           _violation(path, "must be an array")),
                    F.when(path.isin("name", "version") & ~kind.isin("string", "null"),
                           _violation(path, "must be a string")),
                    F.when((path == "heuristics.threshold")
                           & ((kind != "integer") | F.col("big") | (F.col("i") < 0)),
                           _violation(path, "must be an integer of at least 0")),
                )
            )
        ).alias("v"),
    )

    e = (entries if entries is not None else _entries(nodes)).join(ok, "feed_id", "left_semi")
    entry = F.col("entry")
    is_hash = F.col("group").startswith("hashes.")
    is_rule = ~is_hash
    is_heur = F.col("group") == "heuristics.rules"
    digest_ok = (
        (F.col("group") == "hashes.md5") & F.col("digest_key").rlike("^[0-9A-Fa-f]{32}\\z")
    ) | ((F.col("group") == "hashes.sha256") & F.col("digest_key").rlike("^[0-9A-Fa-f]{64}\\z"))
    is_obj = F.col("entry_kind") == "object"
    name_bad = (F.col("name_kind") != "string") | F.col("name_kind").isNull() | (F.col("name_s") == "")
    needle_keys = F.col("hex_kind").isNotNull().cast("int") + F.col("string_kind").isNotNull().cast("int")
    hex_bad = F.col("hex_kind").isNotNull() & (
        (F.col("hex_kind") != "string") | ~_is_hex_needle(F.col("hex_s"))
    )
    string_bad = F.col("string_kind").isNotNull() & (
        (F.col("string_kind") != "string") | (F.col("string_s") == "")
    )
    score_bad = (F.col("score_kind") != "integer") | F.col("score_kind").isNull() | F.col("score_big") | (F.col("score_i") <= 0)
    case_bad = F.col("case_sensitive_kind").isNotNull() & ~F.col("case_sensitive_kind").isin("boolean", "null")

    checks = [
        F.when(is_hash & ~digest_ok, _violation(entry, "digest key must be 32 (md5) or 64 (sha256) hex characters")),
        F.when(~is_obj, _violation(entry, "entry must be an object")),
        F.when(is_obj & name_bad, _violation(F.concat(entry, F.lit(".name")), "name must be a non-empty string")),
        *[F.when(is_obj & c.isNotNull(), c) for c in _optional_string_checks(entry, ["threat_level", "description"])],
        F.when(is_obj & is_rule & (needle_keys != 1), _violation(entry, "must define exactly one of hex or string")),
        F.when(is_obj & is_rule & (needle_keys == 1) & hex_bad,
               _violation(F.concat(entry, F.lit(".hex")), "hex must be hex-digit pairs, optionally separated by whitespace")),
        F.when(is_obj & is_rule & (needle_keys == 1) & string_bad,
               _violation(F.concat(entry, F.lit(".string")), "string must be a non-empty string")),
        F.when(is_obj & is_heur & score_bad, _violation(F.concat(entry, F.lit(".score")), "score must be an integer above 0")),
        F.when(is_obj & is_heur & case_bad, _violation(F.concat(entry, F.lit(".case_sensitive")), "case_sensitive must be true or false")),
    ]
    per_entry = e.select("feed_id", F.explode(F.array_compact(F.array(*checks))).alias("v"))

    found = fixed.unionByName(per_entry).select("feed_id", "v.field", "v.problem")
    merged = found.groupBy("feed_id", "field").agg(
        F.concat_ws("; ", F.array_sort(F.collect_set("problem"))).alias("problem")
    )
    return bad_root.unionByName(merged)


def validate_rules(rule_feeds: DataFrame) -> DataFrame:
    """Violations of the current delivery of each feed: ``feed_path, field, problem``."""
    cur = current_deliveries(rule_feeds)
    v = violations_by_delivery(feed_nodes(cur))
    return v.join(cur.select("feed_id", "feed_path"), "feed_id").select("feed_path", "field", "problem")


# ---------------------------------------------------------------- rule tables


class ValidFeeds:
    """Node rows of the valid current feeds, parsed once and shared by the loaders.

    The parsed nodes, the per-entry fields, the violation rows and the valid feeds are
    persisted (memory, then disk), so every loader reads them instead of parsing the
    bodies again. Their lineage is one read and one parse, so a block lost with an
    executor is simply recomputed; no lineage needs cutting here.
    """

    def __init__(self, rule_feeds: DataFrame, feed_paths: list[str] | None = None, every_delivery: bool = False):
        # With ``every_delivery`` each distinct delivery is parsed and validated on its
        # own (rows then differ by feed_id); by default only the current one per feed.
        cur = deliveries(rule_feeds).drop("current") if every_delivery else current_deliveries(rule_feeds)
        if feed_paths is not None:
            cur = cur.filter(F.col("feed_path").isin(feed_paths))
        self.deliveries = cur.select("feed_id", "feed_path", "received_at").persist(StorageLevel.MEMORY_AND_DISK)
        nodes = feed_nodes(cur).persist(StorageLevel.MEMORY_AND_DISK)
        entries = _entries(nodes).persist(StorageLevel.MEMORY_AND_DISK)
        self.violations = (
            violations_by_delivery(nodes, entries)
            .join(self.deliveries.select("feed_id", "feed_path"), "feed_id")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        bad = self.violations.select("feed_id").distinct()
        self.feeds = self.deliveries.join(bad, "feed_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        self._cached = [self.deliveries, nodes, entries, self.violations, self.feeds]
        ok = broadcast_if_bounded(self.feeds.select("feed_id", "feed_path"))
        self.nodes = nodes.join(ok.select("feed_id"), "feed_id", "left_semi")
        self.entries = entries.join(ok, "feed_id")

    def unpersist(self) -> None:
        """Release the persisted parse."""
        for df in self._cached:
            df.unpersist()

    def require(self, feed_paths: list[str]) -> None:
        """Raise ``FeedError`` unless each named feed has a valid current delivery."""
        asked = self.deliveries.filter(F.col("feed_path").isin(feed_paths))
        present = {r.feed_path for r in asked.select("feed_path").distinct().collect()}
        missing = [p for p in feed_paths if p not in present]
        if missing:
            raise FeedError(f"no delivery of feed(s) {missing}")
        bad = self.violations.filter(F.col("feed_path").isin(feed_paths)).collect()
        if bad:
            detail = "; ".join(f"{r.feed_path} {r.field}: {r.problem}" for r in bad)
            raise FeedError(f"refusing to scan with an invalid feed: {detail}")

    def header(self) -> DataFrame:
        top = self.nodes.filter(F.col("parent") == "$").groupBy("feed_id").agg(
            F.max(F.when(F.col("key") == "name", F.col("s"))).alias("name"),
            F.max(F.when(F.col("key") == "version", F.col("s"))).alias("version"),
        )
        thr = self.nodes.filter(F.col("path") == "heuristics.threshold").select(
            "feed_id", F.col("i").alias("threshold")
        )
        return (
            self.feeds.join(top, "feed_id", "left")
            .join(thr, "feed_id", "left")
            .select(
                "feed_id",
                "feed_path",
                F.coalesce("name", F.lit(DEFAULT_FEED_NAME)).alias("name"),
                F.coalesce("version", F.lit(DEFAULT_FEED_VERSION)).alias("version"),
                F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)).cast("long").alias("heuristic_threshold"),
                "received_at",
            )
        )

    def _entries(self) -> DataFrame:
        return self.entries

    def hash_rows(self) -> DataFrame:
        """``hash_rules`` with the ``feed_id`` of the delivery each row comes from."""
        e = self._entries().filter(F.col("group").startswith("hashes."))
        rows = e.select(
            "feed_id",
            "feed_path",
            F.substring_index("group", ".", -1).alias("algorithm"),
            F.lower("digest_key").alias("digest"),
            "pos",
            F.col("name_s").alias("name"),
            F.coalesce("threat_level_s", F.lit("high")).alias("threat_level"),
            F.coalesce("description_s", F.lit("")).alias("description"),
        )
        # Keys equal after lowercasing collapse; the later one in the document wins.
        best = rows.groupBy("feed_id", "feed_path", "algorithm", "digest").agg(
            F.max_by(F.struct("name", "threat_level", "description"), F.col("pos")).alias("r")
        )
        return best.select("feed_id", "feed_path", "algorithm", "digest", "r.name", "r.threat_level", "r.description")

    def hash_rules(self) -> DataFrame:
        return self.hash_rows().drop("feed_id")

    def _needle_rules(self, group: str, default_level: str) -> DataFrame:
        e = self._entries().filter(F.col("group") == group)
        hex_needle = F.unhex(F.regexp_replace("hex_s", r"[ \t\n\r\x0B\f]", ""))
        needle = F.when(F.col("hex_kind").isNotNull(), hex_needle).otherwise(F.encode("string_s", "UTF-8"))
        return e.select(
            "feed_id",
            "feed_path",
            F.col("idx").cast("int").alias("rule_index"),
            F.col("name_s").alias("name"),
            F.coalesce("threat_level_s", F.lit(default_level)).alias("threat_level"),
            needle.alias("needle"),
            F.coalesce("description_s", F.lit("")).alias("description"),
            F.col("score_i").alias("score"),
            F.coalesce("case_sensitive_b", F.lit(True)).alias("case_sensitive"),
        )

    def pattern_rows(self) -> DataFrame:
        """``pattern_rules`` with the ``feed_id`` of the delivery each row comes from."""
        return self._needle_rules("patterns", "high").drop("score", "case_sensitive")

    def heuristic_rows(self) -> DataFrame:
        """``heuristic_rules`` with the ``feed_id`` of the delivery each row comes from."""
        r = self._needle_rules("heuristics.rules", "medium")
        return r.withColumn(
            "needle", F.when(F.col("case_sensitive"), F.col("needle")).otherwise(ascii_fold("needle"))
        )

    def pattern_rules(self) -> DataFrame:
        return self.pattern_rows().drop("feed_id")

    def heuristic_rules(self) -> DataFrame:
        return self.heuristic_rows().drop("feed_id")


def valid_feeds(rule_feeds: "DataFrame | ValidFeeds") -> ValidFeeds:
    """Parse ``rule_feeds``, or reuse it when it is already a parsed ``ValidFeeds``."""
    return rule_feeds if isinstance(rule_feeds, ValidFeeds) else ValidFeeds(rule_feeds)


def load_rule_feed(rule_feeds: "DataFrame | ValidFeeds", requested: list[str] | None = None) -> DataFrame:
    """Header of each valid current feed: name, version and threshold with defaults.

    With ``requested``, raise ``FeedError`` unless each of those feeds yields a row
    (it was delivered and its current delivery is valid), so a caller never goes on
    with a feed that loaded as nothing.
    """
    header = valid_feeds(rule_feeds).header().drop("feed_id")
    if requested:
        found = {r.feed_path for r in header.filter(F.col("feed_path").isin(requested)).select("feed_path").collect()}
        missing = sorted(set(requested) - found)
        if missing:
            raise FeedError(f"requested feed(s) yield no valid delivery: {missing}")
    return header


def load_hash_rules(rule_feeds: "DataFrame | ValidFeeds") -> DataFrame:
    """One row per valid feed, algorithm and lowercase digest."""
    return valid_feeds(rule_feeds).hash_rules()


def load_pattern_rules(rule_feeds: "DataFrame | ValidFeeds") -> DataFrame:
    """Pattern rules of each valid feed in list order, needles as bytes."""
    return valid_feeds(rule_feeds).pattern_rules()


def load_heuristic_rules(rule_feeds: "DataFrame | ValidFeeds") -> DataFrame:
    """Heuristic rules of each valid feed; needles of case-insensitive rules are folded."""
    return valid_feeds(rule_feeds).heuristic_rules()


def max_needle_length(rule_feeds: "DataFrame | ValidFeeds") -> DataFrame:
    """Longest needle, in bytes, over each valid feed's pattern and heuristic rules."""
    vf = valid_feeds(rule_feeds)
    needles = vf.pattern_rules().select("feed_path", "needle").unionByName(
        vf.heuristic_rules().select("feed_path", "needle")
    )
    longest = needles.groupBy("feed_path").agg(F.max(F.octet_length("needle")).alias("m"))
    return vf.feeds.join(longest, "feed_path", "left").select(
        "feed_path", F.coalesce("m", F.lit(0)).cast("long").alias("max_needle_length")
    )


def feed_rule_counts(rule_feeds: "DataFrame | ValidFeeds") -> DataFrame:
    """Per valid feed: rules of each kind and the threshold, as a load check."""
    vf = valid_feeds(rule_feeds)
    hashes = vf.hash_rules().groupBy("feed_path").agg(
        F.count_if(F.col("algorithm") == "md5").alias("md5_rules"),
        F.count_if(F.col("algorithm") == "sha256").alias("sha256_rules"),
    )
    patterns = vf.pattern_rules().groupBy("feed_path").agg(F.count("*").alias("pattern_rules"))
    heuristics = vf.heuristic_rules().groupBy("feed_path").agg(F.count("*").alias("heuristic_rules"))
    out = vf.header().select("feed_path", "heuristic_threshold")
    for part in (hashes, patterns, heuristics):
        out = out.join(part, "feed_path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "feed_path",
        F.coalesce("md5_rules", zero).cast("long").alias("md5_rules"),
        F.coalesce("sha256_rules", zero).cast("long").alias("sha256_rules"),
        F.coalesce("pattern_rules", zero).cast("long").alias("pattern_rules"),
        F.coalesce("heuristic_rules", zero).cast("long").alias("heuristic_rules"),
        "heuristic_threshold",
    )


def feed_delivery_history(rule_feeds: DataFrame) -> DataFrame:
    """Every distinct delivery with its validity, for feed auditing."""
    d = deliveries(rule_feeds)
    nodes = feed_nodes(d)
    counts = violations_by_delivery(nodes).groupBy("feed_id").agg(F.count("*").alias("violations"))
    version = nodes.filter(
        (F.col("parent") == "$") & (F.col("key") == "version") & (F.col("kind") == "string")
    ).select("feed_id", F.col("s").alias("version"))
    return (
        d.join(counts, "feed_id", "left")
        .join(version, "feed_id", "left")
        .select(
            "feed_id",
            "feed_path",
            "received_at",
            "current",
            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            "version",
        )
    )


def feed_version_diff(rule_feeds: DataFrame) -> DataFrame:
    """What the latest valid delivery of each feed changes against the one before it.

    Rules are compared by the identity a scan gives them: the algorithm and digest
    for hash rules, the kind and list position for pattern and heuristic rules. One
    row per rule that was added, removed or changed (name, threat level, needle,
    score or case flag): feed_path, old_feed_id, new_feed_id, type, rule_id (digest
    or position), change, and the old and new name and threat level. Feeds with fewer
    than two valid deliveries give no rows. Deliveries are few (feeds are documents),
    and the rule rows are joined on their identity, never collected.
    """
    vf = ValidFeeds(rule_feeds, every_delivery=True)
    latest = Window.partitionBy("feed_path").orderBy(F.col("received_at").desc(), F.col("feed_id").desc())
    ranked = vf.feeds.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= 2)
    pairs = (
        ranked.filter(F.col("_n") == 1)
        .select("feed_path", F.col("feed_id").alias("new_feed_id"))
        .join(ranked.filter(F.col("_n") == 2).select("feed_path", F.col("feed_id").alias("old_feed_id")), "feed_path")
    )
    none_long, none_bool = F.lit(None).cast("long"), F.lit(None).cast("boolean")
    hashes = vf.hash_rows().select(
        "feed_id",
        F.col("algorithm").alias("type"),
        F.col("digest").alias("rule_id"),
        "name",
        "threat_level",
        F.struct("name", "threat_level", F.col("digest").alias("detail"), none_long.alias("score"),
                 none_bool.alias("case_sensitive")).alias("fp"),
    )

    def needles(rows: DataFrame, kind: str, score: Column, case: Column) -> DataFrame:
        return rows.select(
            "feed_id",
            F.lit(kind).alias("type"),
            F.col("rule_index").cast("string").alias("rule_id"),
            "name",
            "threat_level",
            F.struct("name", "threat_level", F.lower(F.hex("needle")).alias("detail"), score.alias("score"),
                     case.alias("case_sensitive")).alias("fp"),
        )

    rules = hashes.unionByName(needles(vf.pattern_rows(), "pattern", none_long, none_bool)).unionByName(
        needles(vf.heuristic_rows(), "heuristic", F.col("score"), F.col("case_sensitive"))
    )
    keys = ["feed_path", "old_feed_id", "new_feed_id", "type", "rule_id"]

    def side(id_col: str, prefix: str) -> DataFrame:
        return pairs.join(rules.withColumnRenamed("feed_id", id_col), id_col).select(
            *keys,
            F.col("name").alias(f"{prefix}_name"),
            F.col("threat_level").alias(f"{prefix}_threat_level"),
            F.col("fp").alias(f"{prefix}_fp"),
        )

    both = side("old_feed_id", "old").join(side("new_feed_id", "new"), keys, "full_outer")
    change = (
        F.when(F.col("old_fp").isNull(), "added")
        .when(F.col("new_fp").isNull(), "removed")
        .when(F.col("old_fp") != F.col("new_fp"), "changed")
    )
    return both.select(
        *keys,
        change.alias("change"),
        "old_name",
        "new_name",
        "old_threat_level",
        "new_threat_level",
    ).filter(F.col("change").isNotNull())
