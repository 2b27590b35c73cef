"""Secret scans that link the parts of multipart credentials.

Three strong kinds are secrets on their own: a value assigned to a telling name
(``assign``), an access identifier (``access``) and a long run of hex digits (``hex``).
Three weak kinds are too common to report alone: a named account or client identifier
(``account``), a long mixed string (``opaque``) and a network address (``endpoint``).
A credential usually comes in complementary parts written near each other, so a weak
candidate is reported only when an interval join finds its counterpart in the same
scope, a stretch of ``SCOPE`` characters around it: an identifier needs a secret, while a
secret needs an identifier or an endpoint and an endpoint a secret or an identifier. A long
mixed string inside an address is part of the address, not a secret beside it.

All positions count code points from the start of the text; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigscan.llm.tables import documents, stored

SCOPE = 200

# kind: pattern, group whose length counts, least length of that group, part it plays.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "account": (r"""\b(?i:client|account|user|login)[_-]?(?i:id|name)?["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 4, "identifier"),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}", 0, 32, "secret"),
    "endpoint": (r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s"'<>]+""", 0, 8, "endpoint"),
}
KINDS = {**STRONG, **WEAK}
ORDER = {kind: n for n, kind in enumerate(KINDS)}


def measured(text: Column, kind: str) -> Column:
    """For each match of a kind: characters since the last one, its length, its value's length.

    The last entry is what follows the last match and has no length.
    """
    pattern, group, _, _ = KINDS[kind]
    p = F.lit(pattern)
    hits = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length),
        F.transform(F.regexp_extract_all(text, p, F.lit(group)), F.length),
    )
    return hits.cast("array<struct<gap:int,length:int,value:int>>")


def matched(rows: DataFrame) -> DataFrame:
    """``rows`` (``row_no, id, text``) with ``text_key`` and measured ``hits`` in place of the text."""
    text = F.col("text")
    first = [*STRONG, "account"]
    seen = rows.select("*", *[text.rlike(KINDS[k][0]).alias(k) for k in first])
    # Opaque strings and addresses matter only beside another part, which for an address may
    # be an opaque string; most texts have none.
    both = text.rlike(KINDS["endpoint"][0]) & text.rlike(KINDS["opaque"][0])
    seen = seen.withColumn("some", reduce(Column.__or__, [F.col(k) for k in first]) | both)
    when = {k: F.col(k if k in first else "some") for k in KINDS}
    hits = F.array(*[F.struct(F.lit(k).alias("kind"), F.when(when[k], measured(text, k)).alias("hits")) for k in KINDS])
    return seen.select("row_no", "id", F.xxhash64("text").alias("text_key"), F.when(F.col("some"), hits).alias("found"))


def positions(scanned: DataFrame) -> DataFrame:
    """The matches in ``scanned`` that are long enough: ``row_no, kind, part, start, end``."""
    hits = (
        scanned.where(F.col("found").isNotNull())
        .select("row_no", F.explode("found").alias("x"))
        .select("row_no", "x.kind", F.posexplode("x.hits").alias("n", "hit"))
        .select("row_no", "kind", "n", "hit.*")
    )
    before = Window.partitionBy("row_no", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before)

    def of_kind(field: int) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (k, KINDS[k][field])]), F.col("kind"))

    found = (
        hits.withColumn("end", end)
        .where(F.col("length").isNotNull() & (F.col("value") >= of_kind(2)))
        .select("row_no", "kind", of_kind(3).alias("part"), (F.col("end") - F.col("length")).alias("start"), "end")
    )
    so_far = Window.partitionBy("row_no").orderBy("start")
    in_address = (F.col("kind") == "opaque") & (F.max(F.when(F.col("kind") == "endpoint", F.col("end"))).over(so_far) > F.col("start"))
    return found.withColumn("part", F.when(in_address, "endpoint").otherwise(F.col("part")))


def linked(spans: DataFrame) -> DataFrame:
    """The weak spans that have a complementary part in scope, by an interval join.

    Positions fall into cells as wide as a scope. A span is in all cells that it covers, and a
    weak span also meets parts in the cells on either side, so a very long text is no single
    group. What counts is the gap between the end of one span and the start of the other.
    """
    first, last = F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)
    weak = spans.where(F.col("kind").isin(*WEAK)).select("*", F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    other = spans.select(
        F.col("row_no").alias("o_row"),
        F.col("part").alias("o_part"),
        F.col("start").alias("o_start"),
        F.col("end").alias("o_end"),
        F.explode(F.sequence(first, last)).alias("o_cell"),
    )
    complements = (F.col("o_part") != F.col("part")) & ~((F.col("part") == "identifier") & (F.col("o_part") == "endpoint"))
    near = (
        (F.col("row_no") == F.col("o_row"))
        & (F.col("cell") == F.col("o_cell"))
        & (F.col("o_start") - F.col("end") <= SCOPE)
        & (F.col("start") - F.col("o_end") <= SCOPE)
    )
    return weak.join(other, near & complements, "left_semi").drop("cell").distinct()


def find_secrets(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id``, ``text_key`` and ``spans`` by start, then kind.

    A span is a structure ``start, place, end, kind``, where ``place`` numbers the kinds
    in their order. ``text_key`` is a hash of the text: with the identifier it leads
    back to the rows of ``df`` even when identifiers repeat or are null. A null text
    counts as empty; a text without secrets has an empty array. Other columns of ``df``
    are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_column).alias("id"), text.alias("text"))
    scanned = stored(matched(rows))
    spans = stored(positions(scanned))
    found = spans.where(F.col("kind").isin(*STRONG)).unionByName(linked(spans))
    place = F.element_at(F.create_map(*[F.lit(x) for k, n in ORDER.items() for x in (k, n)]), F.col("kind"))
    by_row = found.groupBy("row_no").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("spans"))
    empty = F.array().cast(by_row.schema["spans"].dataType)
    return scanned.join(by_row, "row_no", "left").select("id", "text_key", F.coalesce("spans", empty).alias("spans"))


def redact(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``df`` with every reported span of its texts replaced by ``mask``; no row is lost."""
    found = find_secrets(df, id_column, text_column).where(F.size("spans") > 0)
    # Overlapping spans are masked once: each starts where the furthest before it ended.
    keys = found.dropDuplicates(["id", "text_key"]).select(F.col("id").alias("k_id"), F.col("text_key").alias("k_text"), "spans")
    rows = df.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    same = F.col("id").eqNullSafe(F.col("k_id")) & (F.xxhash64("text") == F.col("k_text"))
    masked = F.expr(
        """aggregate(spans, struct(0L AS at, cast(array() AS array<string>) AS kept),
             (a, s) -> struct(greatest(a.at, s.end) AS at,
                              if(s.start < a.at, a.kept, array_append(a.kept, substring(text, int(a.at) + 1, int(s.start - a.at)))) AS kept),
             a -> array_append(a.kept, substring(text, int(a.at) + 1)))"""
    )
    new = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(masked, mask))
    return rows.join(keys, same, "left").select(F.col("row").withField(text_column, new).alias("row")).select("row.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts of strong secrets and the places of all reported ones."""
    found = find_secrets(documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["place"] < len(STRONG))
    return found.withColumn("strong", strong).select(
        F.col("id").alias("doc_id"),
        *[count(k) for k in STRONG],
        F.sha2(listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
