"""Substring matching of byte needles against object content.

A rule hits an object when its needle occurs anywhere in the content as a contiguous
byte sequence; case-insensitive heuristics compare against content whose ASCII
capitals were folded (their needles are folded when the feed is loaded). A rule hits
at most once per object, and rules with equal needles each hit.

Two row-local forms compute the same hit list without any shuffle:

* ``expr``: one built-in ``contains`` per rule in a single projection. Stays in the
  JVM and inside whole-stage code generation; cost grows with bytes x rules.
* ``automaton``: an Aho-Corasick automaton (Aho and Corasick, CACM 18(6), 1975) run in
  ``mapInArrow``; one pass over the bytes for all rules of a shard. Identical contents
  within one task are matched once.

Rule sets of any size work: they are cut into shards of ``SHARD_BYTES`` of needles. A task
holds some contents and one shard's automaton at a time, and applies the shards in turn.

``auto`` picks ``expr`` for small rule sets and the automaton, which needs the
``ahocorasick`` module, beyond ``EXPR_RULE_LIMIT`` rules.
"""

from __future__ import annotations

import hashlib
import importlib.util
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigscan.functions.bytes import LOWER_ASCII as LOWER
from sigscan.functions.bytes import UPPER_ASCII as UPPER

# Needles of one automaton, which takes some fifty times their size in memory.
SHARD_BYTES = 2 << 20
# Contents a task holds while several shards are applied to them.
HELD_BYTES = 64 << 20
# Hits that a task hands on at once.
HANDED_HITS = 20_000
# Up to this many needle rules are sorted on the driver instead of by a Spark job.
LOCAL_RULES = 10_000
# Above this many rules the automaton is cheaper than one contains() per rule.
EXPR_RULE_LIMIT = 48

TYPE_ORDER = {"sha256": 0, "md5": 1, "pattern": 2, "heuristic": 3}

# One needle hit: its feed, place in the evidence order, and what reports show.
EVIDENCE_TYPE = (
    "array<struct<feed_no:int,type_order:int,rule_index:int,type:string,name:string,"
    "threat_level:string,detail:string,score:bigint,folded:boolean>>"
)
EVIDENCE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("feed_no", T.IntegerType()),
            T.StructField("type_order", T.IntegerType()),
            T.StructField("rule_index", T.IntegerType()),
            T.StructField("type", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("threat_level", T.StringType()),
            T.StructField("detail", T.StringType()),
            T.StructField("score", T.LongType()),
            T.StructField("folded", T.BooleanType()),
        ]
    )
)

HAVE_AUTOMATON = importlib.util.find_spec("ahocorasick") is not None


@dataclass(frozen=True)
class NeedleRule:
    feed_no: int
    type: str
    rule_index: int
    name: str
    threat_level: str
    needle: bytes
    score: int | None
    case_sensitive: bool | None

    @property
    def folded(self) -> bool:
        """True when the rule matches against ASCII-folded content."""
        return self.type == "heuristic" and self.case_sensitive is False


@dataclass(frozen=True)
class CompiledNeedles:
    """Needle rules in a fixed order; a hit is reported as a position in ``rules``.

    ``rules`` are those of the first shard. Further shards have left the driver: each is a
    broadcast of a ``payload``, listed in ``more`` with its name.
    """

    rules: tuple[NeedleRule, ...]
    more: tuple[tuple[str, Broadcast], ...] = ()
    longest: int = 0

    @property
    def fingerprint(self) -> str:
        h = hashlib.sha256()
        for r in self.rules:
            h.update(b"%d|%d|" % (r.folded, len(r.needle)))
            h.update(r.needle)
        return h.hexdigest()

    def payload(self) -> tuple[list[tuple[bytes, bool]], list[tuple]]:
        """What a task needs of ``rules``: needles with their case handling, and evidence."""
        return [(r.needle, r.folded) for r in self.rules], self.evidence_rows()

    def evidence_rows(self) -> list[tuple]:
        """One evidence tuple per rule, in ``EVIDENCE_TYPE`` field order."""
        return [
            (
                r.feed_no,
                TYPE_ORDER[r.type],
                int(r.rule_index),
                r.type,
                r.name,
                r.threat_level,
                r.needle.hex() if r.type == "pattern" else r.needle.decode("utf-8", "replace"),
                None if r.score is None else int(r.score),
                r.folded if r.type == "heuristic" else None,
            )
            for r in self.rules
        ]

    def evidence_literals(self) -> Column:
        """Array literal of one evidence struct per rule, indexed by position + 1.

        Built as one SQL expression: thousands of separate column objects would make
        plan construction, not execution, the slowest part of a scan.
        """
        items = []
        for r in self.rules:
            detail = r.needle.hex() if r.type == "pattern" else r.needle.decode("utf-8", "replace")
            folded = "CAST(NULL AS BOOLEAN)" if r.type != "heuristic" else ("true" if r.folded else "false")
            score = "CAST(NULL AS BIGINT)" if r.score is None else f"CAST({int(r.score)} AS BIGINT)"
            items.append(
                "named_struct("
                f"'feed_no', {r.feed_no}, 'type_order', {TYPE_ORDER[r.type]}, "
                f"'rule_index', CAST({int(r.rule_index)} AS INT), 'type', {_sql_text(r.type)}, "
                f"'name', {_sql_text(r.name)}, 'threat_level', {_sql_text(r.threat_level)}, "
                f"'detail', {_sql_text(detail)}, 'score', {score}, 'folded', {folded})"
            )
        return F.expr(f"array({', '.join(items)})")


def _sql_text(value: str | None) -> str:
    """A SQL string literal for any text, written as UTF-8 bytes so nothing needs escaping."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return f"decode(X'{value.encode('utf-8').hex()}', 'UTF-8')"


def _sql_bytes(value: bytes) -> str:
    return f"X'{value.hex()}'"


def _in_order(needle_rules: DataFrame, feed_no: dict[str, int]) -> Iterator[NeedleRule]:
    """The needle rules of some feeds in evidence order; the driver holds a part at a time."""
    rows: Iterable = needle_rules.limit(LOCAL_RULES + 1).collect()
    if len(rows) > LOCAL_RULES:
        number = F.element_at(F.create_map(*[F.lit(x) for item in feed_no.items() for x in item]), F.col("feed_path"))
        kind = F.when(F.col("type") == "pattern", TYPE_ORDER["pattern"]).otherwise(TYPE_ORDER["heuristic"])
        mine = needle_rules.filter(F.col("feed_path").isin(*feed_no))
        rows = mine.orderBy(number, kind, "rule_index").toLocalIterator()
    else:
        rows = [r for r in rows if r.feed_path in feed_no]
        rows.sort(key=lambda r: (feed_no[r.feed_path], TYPE_ORDER[r.type], r.rule_index))
    for r in rows:
        yield NeedleRule(
            feed_no[r.feed_path],
            r.type,
            int(r.rule_index),
            r.name,
            r.threat_level,
            bytes(r.needle),
            r.score,
            r.case_sensitive,
        )


def _shards(rules: Iterable[NeedleRule]) -> Iterator[tuple[NeedleRule, ...]]:
    """Runs of rules with up to ``SHARD_BYTES`` of needles, at least one rule each."""
    shard: list[NeedleRule] = []
    size = 0
    for rule in rules:
        if shard and size + len(rule.needle) > SHARD_BYTES:
            yield tuple(shard)
            shard, size = [], 0
        shard.append(rule)
        size += len(rule.needle)
    yield tuple(shard)


def compile_needles(needle_rules: DataFrame, feed_paths: list[str]) -> CompiledNeedles:
    """Cut the needle rules of the given feeds into shards, in evidence order."""
    shards = _shards(_in_order(needle_rules, {p: i for i, p in enumerate(feed_paths)}))
    first, more = next(shards), []
    longest = max((len(r.needle) for r in first), default=0)
    for rules in shards:
        longest = max(longest, *(len(r.needle) for r in rules))
        shard = CompiledNeedles(rules)
        more.append((shard.fingerprint, needle_rules.sparkSession.sparkContext.broadcast(shard.payload())))
    return CompiledNeedles(first, tuple(more), longest)


def _expr_hits(content_col: str, compiled: CompiledNeedles) -> Column:
    """``contains`` per rule, as one SQL expression over ``content_col``."""
    c = f"`{content_col}`"
    if not compiled.rules:
        return F.expr(f"CASE WHEN {c} IS NOT NULL THEN CAST(array() AS ARRAY<INT>) END")
    folded = (
        f"encode(translate(decode({c}, 'ISO-8859-1'), '{UPPER}', '{LOWER}'), 'ISO-8859-1')"
    )
    hits = [
        f"CASE WHEN contains({folded if r.folded else c}, {_sql_bytes(r.needle)}) THEN {i} END"
        for i, r in enumerate(compiled.rules)
    ]
    return F.expr(f"CASE WHEN {c} IS NOT NULL THEN array_compact(array({', '.join(hits)})) END")


# Automata are built once per Python worker and rule set.
_AUTOMATA: dict[str, tuple] = {}
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MEMO_LIMIT = 4096


def _automaton_for(key: str, needles: list[tuple[bytes, bool]]):
    import ahocorasick

    built = _AUTOMATA.get(key)
    if built is not None:
        return built
    plain: dict[str, list[int]] = {}
    folded: dict[str, list[int]] = {}
    always: list[int] = []
    for pos, (needle, fold) in enumerate(needles):
        if not needle:
            always.append(pos)
            continue
        # Latin-1 maps each byte to one code point, so string matching is byte matching.
        (folded if fold else plain).setdefault(needle.decode("latin-1"), []).append(pos)

    def make(words):
        if not words:
            return None
        a = ahocorasick.Automaton()
        for w, positions in words.items():
            a.add_word(w, tuple(positions))
        a.make_automaton()
        return a

    built = (make(plain), make(folded), tuple(always))
    _AUTOMATA.clear()
    _AUTOMATA[key] = built
    return built


def _match_one(content: bytes, plain, folded, always) -> list[int]:
    found = set(always)
    if plain is not None:
        for _, positions in plain.iter(content.decode("latin-1")):
            found.update(positions)
    if folded is not None:
        for _, positions in folded.iter(content.translate(_FOLD).decode("latin-1")):
            found.update(positions)
    return sorted(found)


def _evidence_arrow_type():
    import pyarrow as pa

    return pa.list_(
        pa.struct(
            [
                ("feed_no", pa.int32()),
                ("type_order", pa.int32()),
                ("rule_index", pa.int32()),
                ("type", pa.string()),
                ("name", pa.string()),
                ("threat_level", pa.string()),
                ("detail", pa.string()),
                ("score", pa.int64()),
                ("folded", pa.bool_()),
            ]
        )
    )


EVIDENCE_FIELDS = ("feed_no", "type_order", "rule_index", "type", "name", "threat_level", "detail", "score", "folded")


def _apply_shard(key: str, shard: Broadcast, contents: list, hits: list[list]) -> None:
    """Add the evidence of one shard's rules to the hits of each content, an Arrow value.

    Contents are copied out of their batch one at a time, and all hits of a rule share its evidence.
    """
    needles, evidence = shard.value
    machine = _automaton_for(key, needles)
    known: dict[int, dict] = {}
    for content, found in zip(contents, hits):
        for p in _match_one(content.as_py(), *machine):
            if p not in known:
                known[p] = dict(zip(EVIDENCE_FIELDS, evidence[p]))
            found.append(known[p])


def _handed_on(found: list[list | None]) -> Iterator[tuple[int, int]]:
    """Runs of rows, as start and end, with about ``HANDED_HITS`` hits each."""
    start = size = 0
    for i, hits in enumerate(found):
        size += len(hits or ())
        if size >= HANDED_HITS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(found):
        yield start, len(found)


def _held(batches: Iterator, content_col: str, most: int) -> Iterator[list]:
    """Lists of batches whose contents add up to about ``most`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(batch.schema.get_field_index(content_col)).nbytes
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _automaton_mapper(shards: list[tuple[str, Broadcast]], content_col: str, memo_col: str | None):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        ev_type = _evidence_arrow_type()
        memo: dict = {}
        for held in _held(batches, content_col, HELD_BYTES if len(shards) > 1 else 0):
            # Each distinct content once, unless it was matched before.
            contents: list = []
            hits: list = []
            wanted: list[list] = []
            for batch in held:
                found = []
                keys = batch.column(memo_col).to_pylist() if memo_col else [None] * batch.num_rows
                for content, k in zip(batch.column(content_col), keys):
                    known = None if k is None else memo.get(k)
                    if known is None and content.is_valid:
                        known = []
                        contents.append(content)
                        hits.append(known)
                        if k is not None:
                            memo[k] = known
                    found.append(known if content.is_valid else None)
                wanted.append(found)
            for key, shard in shards:
                _apply_shard(key, shard, contents, hits)
                if len(shards) > 1:
                    # The next shard takes its place in memory; its file stays for the next contents.
                    vars(shard).pop("_value", None)
            for batch, found in zip(held, wanted):
                names = [n for n in batch.schema.names if n != content_col]
                for i, j in _handed_on(found):
                    rest = [batch.column(n).slice(i, j - i) for n in names]
                    yield pa.RecordBatch.from_arrays([*rest, pa.array(found[i:j], type=ev_type)], names=[*names, "_ev"])
            if len(memo) >= _MEMO_LIMIT:
                memo.clear()

    return run


def choose_method(compiled: CompiledNeedles, method: str = "auto") -> str:
    if method not in ("auto", "expr", "automaton"):
        raise ValueError(f"unknown matcher {method!r}")
    large = bool(compiled.more) or len(compiled.rules) > EXPR_RULE_LIMIT
    if method == "expr" and compiled.more:
        raise ValueError("a rule set of several shards needs the automaton")
    chosen = ("automaton" if large else "expr") if method == "auto" else method
    if chosen == "automaton" and not HAVE_AUTOMATON:
        raise RuntimeError(f"matching more than {EXPR_RULE_LIMIT} needle rules needs the module ahocorasick")
    return chosen


def with_needle_hits(
    df: DataFrame,
    content_col: str,
    compiled: CompiledNeedles,
    method: str = "auto",
    memo_col: str | None = None,
) -> DataFrame:
    """Replace ``content_col`` with ``_ev``: the evidence of every rule that occurs in it.

    ``_ev`` (``EVIDENCE_TYPE``) lists hits in rule order (feed, then SHA-256, MD5,
    patterns and heuristics by index) and is null where the content is null. The
    ``contains`` form looks evidence up in an array literal of the rules, which it
    only uses for small rule sets; the automaton carries the rules' evidence in its
    broadcast and emits it directly, so a large rule set never becomes part of the
    plan that every task receives. ``memo_col`` (for example a content digest) lets
    the automaton match identical contents of one task only once.
    """
    if choose_method(compiled, method) == "expr":
        if not compiled.rules:
            ev = F.when(F.col(content_col).isNotNull(), F.array().cast(EVIDENCE_TYPE))
        else:
            lit = compiled.evidence_literals()
            ev = F.transform(_expr_hits(content_col, compiled), lambda p: F.element_at(lit, p + 1))
        return df.withColumn("_ev", ev).drop(content_col)
    return df.mapInArrow(_automaton_mapper(_broadcast_shards(df, compiled), content_col, memo_col), _hits_schema(df.schema, content_col))


def _broadcast_shards(df: DataFrame, compiled: CompiledNeedles) -> list[tuple[str, Broadcast]]:
    return [(compiled.fingerprint, df.sparkSession.sparkContext.broadcast(compiled.payload())), *compiled.more]


def _hits_schema(schema: T.StructType, content_col: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != content_col] + [T.StructField("_ev", EVIDENCE_SCHEMA)])


def needle_hits_of_made(
    df: DataFrame, make: Callable[[Iterator], Iterator], schema: str, content_col: str, compiled: CompiledNeedles, method: str = "auto"
) -> DataFrame:
    """``with_needle_hits`` of the rows that ``make`` makes of ``df``, as in ``mapInArrow``.

    The automaton takes the rows where they are made. As two steps, each task would need
    two Python workers, and contents would be copied from one to the other.
    """
    if choose_method(compiled, method) == "expr":
        return with_needle_hits(df.mapInArrow(make, schema), content_col, compiled, method)
    match = _automaton_mapper(_broadcast_shards(df, compiled), content_col, None)
    return df.mapInArrow(lambda batches: match(make(batches)), _hits_schema(T.StructType.fromDDL(schema), content_col))


# ---------------------------------------------------------------- long-form hits


def needle_hits_long(hits_df: DataFrame, compiled: CompiledNeedles, keys: list[str]) -> DataFrame:
    """Explode ``_ev`` into one row per object and rule with the rule's fields."""
    return hits_df.select(*keys, F.explode("_ev").alias("e")).select(*keys, "e.*")


# ---------------------------------------------------------------- segments


def segments(objects: DataFrame, content_col: str, segment_size: int, overlap: int) -> DataFrame:
    """Split each content into overlapping segments so one object can span tasks.

    Segment k covers bytes [k*K, k*K + K + overlap). With ``overlap`` = longest needle
    - 1, every occurrence of a needle lies wholly inside at least one segment, and no
    segment holds a byte sequence that is not in the content, so the set of hit rules is
    the same for every K.
    """
    if segment_size <= 0:
        raise ValueError("segment size must be positive")
    size = F.octet_length(content_col)
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(segment_size))
    return objects.withColumn("_offset", F.explode(starts)).withColumn(
        content_col,
        F.substring(F.col(content_col), F.col("_offset") + 1, segment_size + overlap),
    )
