"""Document fingerprints from the terms that tell documents apart (I-Match).

Terms that occur in most documents or in very few say little about likeness, so only those
in a band of inverse document frequency count: the lexicon. A text's distinct lexicon terms
are hashed once for each of several random subsets of the lexicon. An edit changes only the
hashes of subsets that hold a term it touched, so the share of equal hashes measures likeness.

The subsets come in levels, each a quarter as dense as the one before, so that a text of any
length has a level at which it is compared by a few terms at a time.

Every text is described twice, by its lexicon terms and by all its words. Two texts are
compared by their words if either has less than a third of them in the lexicon.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigscan.llm.tables import documents, small_or_shuffled, stored

# A term is in the lexicon if at least the fourth root of the number of documents have it
# (an inverse document frequency of three quarters of the highest), and at most half of them.
RAREST_POWER, COMMONEST = 0.25, 0.5
# A subset of the first level holds one in SUBSETS of the lexicon's terms.
LEVELS, SUBSETS = 5, 32


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once a row, also if ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in lower case; the first and last may be empty."""
    return F.split(F.lower(text), r"[ \t-\r]+")


def term_hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(F.filter(words(text), lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Hashes of the terms of ``df`` in the frequency band: a stored table of ``term``."""
    total = df.count()
    counts = df.select(F.explode(term_hashes(F.col(text_column))).alias("term")).groupBy("term").count()
    return stored(counts.where(F.col("count").between(max(2, total**RAREST_POWER), COMMONEST * total)).select("term"))


def subsets_with(term: Column) -> Column:
    """The numbers of the subsets that hold a term, given by its hash: one at most of each level."""

    def of_level(level: int) -> Column:
        number = F.shiftrightunsigned(term, 5 * level).bitwiseAND(SUBSETS - 1) + level * SUBSETS
        return F.when(F.shiftrightunsigned(term, 40).bitwiseAND(4**level - 1) == 0, number.cast("int"))

    return F.array_compact(F.array(*map(of_level, range(LEVELS))))


def fingerprints(df: DataFrame, terms: DataFrame, marks: dict[str, str], dealt_by: str | None = None) -> DataFrame:
    """``df`` with fingerprints in place of texts; ``marks`` names one for each text column.

    A fingerprint has for each subset of the lexicon a hash of the text's terms in it, then
    for each the hash of its words, 0 if there are none. The first number is 1 if few words
    are terms. A null text counts as empty, repeated rows stay, and other columns may have
    any name. Rows already dealt over tasks by a column, ``dealt_by``, aren't shuffled.
    """
    place = {c: f"c{i}" for i, c in enumerate(df.columns)}
    others = [c for c in df.columns if c not in marks]
    keys = ["row_no", *[place[c] for c in others if c == dealt_by]]

    def tagged(n: int, text: str) -> Column:
        hashes = term_hashes(F.coalesce(F.col(place[text]), F.lit("")))
        return F.transform(hashes, lambda t: F.struct(F.lit(n).alias("text_no"), t.alias("term")))

    rows = df.toDF(*place.values()).withColumn("row_no", F.monotonically_increasing_id())
    # A row has many groups of terms, so its other columns go with one entry that belongs to no text.
    # That has a term of its own, as equal ones would meet in one task of a shuffle join.
    own = F.array(F.struct(F.lit(None).cast("int").alias("text_no"), F.xxhash64("row_no").alias("term")))
    terms_of_all = F.concat(own, *[tagged(n, text) for n, text in enumerate(marks)])
    rest = F.struct("row_no", *[place[c] for c in others]).alias("rest")
    found = rows.select(*keys, rest, F.explode(terms_of_all).alias("x")).select(*keys, F.when(F.col("x.text_no").isNull(), F.col("rest")).alias("rest"), "x.*")
    found = found.join(small_or_shuffled(terms).withColumn("known", F.lit(True)), "term", "left")
    found = found.withColumn("subset", F.explode(subsets_with(F.col("term"))))
    # Exclusive or of the hashes: the order of terms doesn't matter.
    sums = []
    for n in range(len(marks)):
        mine = F.col("text_no") == n
        known = mine & F.col("known")
        sums += [F.bit_xor(F.when(known, F.col("term"))).alias(f"known_{n}"), F.bit_xor(F.when(mine, F.col("term"))).alias(f"all_{n}")]
        # Below 0 if less than a third are known.
        sums.append(F.sum(F.when(mine, F.when(F.col("known"), 2).otherwise(-1))).alias(f"margin_{n}"))
    by_subset = found.groupBy(*keys, "rest", "subset").agg(*sums)

    def hashes(kind: str, n: int) -> Column:
        one = F.struct("subset", F.hash(f"{kind}_{n}"))
        by = F.map_from_entries(F.collect_list(F.when(F.col(f"{kind}_{n}").isNotNull(), one)))
        subsets = F.sequence(F.lit(0), F.lit(LEVELS * SUBSETS - 1))
        return once(by, lambda found: F.transform(subsets, lambda k: F.coalesce(F.try_element_at(found, k), F.lit(0))))

    def described(n: int) -> Column:
        # Each term is in one subset of the first level.
        margin = F.sum(F.when(F.col("subset") < SUBSETS, F.col(f"margin_{n}")))
        few = F.coalesce((margin < 0).cast("int"), F.lit(0))
        return F.concat(F.array(few), hashes("known", n), hashes("all", n))

    texts = [described(n).alias(f"m{n}") for n in range(len(marks))]
    out = by_subset.groupBy(*keys).agg(F.any_value("rest", F.lit(True)).alias("rest"), *texts)
    kept = [F.col(place[c] if c == dealt_by else f"rest.{place[c]}") for c in others]
    return out.select(*kept, *[f"m{n}" for n in range(len(marks))]).toDF(*others, *marks.values())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among subsets that either text has terms in; 1 for two without any.

    Of the first level and all those with terms in half their subsets, the highest share counts.
    """
    first = F.when((a[0] == 1) | (b[0] == 1), LEVELS * SUBSETS + 2).otherwise(2)

    def share(level: Column) -> Column:
        pairs = F.arrays_zip(*[F.slice(x, first + level * SUBSETS, F.lit(SUBSETS)).alias(n) for x, n in ((a, "a"), (b, "b"))])

        def equal(used: Column) -> Column:
            share = F.try_divide(F.size(F.filter(used, lambda p: p["a"] == p["b"])), F.size(used))
            return F.when((level == 0) | (2 * F.size(used) >= SUBSETS), share)

        return once(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)), equal)

    return F.coalesce(F.array_max(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), share)), F.lit(1.0))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(F.pmod(h, F.lit(1 << 32))), 8, "0"))), "")


def next_down(column: str) -> Column:
    """``column`` of the document with the next lower identifier, in the table of ``in_ranges``."""
    return F.lead(column).over(Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("id")))


def in_ranges(df: DataFrame) -> DataFrame:
    """``df`` (``id, text``) with ``part, guest``, by which ``next_down`` finds the next lower ``id``.

    After the lowest follows the highest; rows without identifier come last. Identifiers
    are dealt over ranges, one window each; the first row of each range also visits the
    end of the range before it, as a guest.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = df.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)] or [0.5])).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("id"))), F.lit(0))
    tops = df.where("id IS NOT NULL").groupBy(part.alias("part")).agg(F.max("id").alias("top")).orderBy("part").collect()
    visits = [(low.top, high.part) for low, high in zip(tops, [*tops[1:], *tops[:1]])]
    guests = df.sparkSession.createDataFrame(visits, "top bigint, visited int")
    return df.join(F.broadcast(guests), F.col("id") == F.col("top"), "left").select(
        "id", "text", F.posexplode(F.array_compact(F.array(part, "visited"))).alias("guest", "part")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's fingerprint stands up to replacing the later half of its text."""
    docs = documents(spark, tables_dir)
    terms = lexicon(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = in_ranges(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.withColumn("next_text", F.coalesce(next_down("text"), F.lit(""))).withColumn("edited", edited)
    rows = rows.select(
        "part",
        "guest",
        "id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "text",
        "edited",
    )
    # Still dealt by range, so neither the terms nor the fingerprints are shuffled.
    rows = fingerprints(rows, terms, {"text": "marks", "edited": "edited_marks"}, dealt_by="part")
    rows = rows.withColumn("next_marks", F.coalesce(next_down("marks"), "marks")).where("guest = 0")
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
