"""What each filter of a cleaning pipeline removes, in every order the filters can take.

Every document fails some subset of the filters, so a part of the corpus is described by
how many documents fail each subset: 32 numbers for five filters. From them follows what any
coalition of filters removes together. Everything else is arithmetic on those coalitions:

* a filter applied after others removes what the coalition with it removes beyond the
  coalition without it, which gives the counts of every step of every order;
* its Shapley value, the mean of what it removes over all orders, is the solution of a least
  squares problem: find one number for each filter so that sums over coalitions come as near
  as possible to what the coalitions remove, weighted by the Shapley kernel, where the sum
  over all filters must be exact. The normal equations are solved in fractions, without
  rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import documents, stored
from sigscan.session import table

#: The filter that fails all but the first of equal texts; the others judge a text alone.
COPIES = "E"

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: too short, repetitive, shouting, or holding markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(
    df: DataFrame,
    labels: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
    filters: Callable[[Column], dict[str, Column]] = text_filters,
) -> tuple[DataFrame, str]:
    """How many documents of each part fail each set of filters, and the filters' letters.

    The table has ``part, failed, n, good, toxic``: bit ``i`` of ``failed`` stands for the
    letter at place ``i``; ``good`` and ``toxic`` count documents with these labels
    (``doc_id, quality, toxic``). A null text counts as empty and a null part as the empty
    string. Of equal texts, the row with the smallest identifier passes the filter
    ``COPIES`` and all others fail it, repeated rows too; rows without identifier come last.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    tests = filters(text)
    letters = "".join(tests) + COPIES
    rows = df.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests.values())), F.lit(0)).alias("failed"),
    )
    if labels is None:
        rows = rows.withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    else:
        marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
            F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
        )
        rows = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    first = F.struct(F.col("id").isNull().alias("missing"), "id")
    alike = ["part", "failed", "good", "toxic"]
    # A text that fills a third of the corpus is a few rows from here on.
    texts = stored(rows.groupBy("digest", *alike).agg(F.count("*").alias("n"), F.min(first).alias("first")))
    copy = 1 << len(tests)
    passing = texts.groupBy("digest").agg(F.min(F.struct("first", *alike)).alias("x")).select("x.*")
    signed = (
        texts.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", "n")
        .unionByName(passing.select(*alike, F.lit(1).cast("long").alias("n")))
        .unionByName(passing.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", F.lit(-1).cast("long").alias("n")))
    )
    counts = signed.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    return counts, letters


def coalitions(counts: dict[int, int], filters: int) -> list[int]:
    """How many documents each coalition removes: those that fail any filter in it."""
    return [sum(n for failed, n in counts.items() if failed & c) for c in range(1 << filters)]


def solved(matrix: list[list[Fraction]]) -> list[Fraction]:
    """The solution of a regular system of linear equations, right-hand sides in the last column."""
    size = len(matrix)
    for i in range(size):
        pivot = next(r for r in range(i, size) if matrix[r][i])
        matrix[i], matrix[pivot] = matrix[pivot], matrix[i]
        matrix[i] = [x / matrix[i][i] for x in matrix[i]]
        for r in range(size):
            if r != i and matrix[r][i]:
                matrix[r] = [x - matrix[r][i] * y for x, y in zip(matrix[r], matrix[i])]
    return [row[-1] for row in matrix]


def shapley_values(removed: list[int], filters: int) -> list[Fraction]:
    """The fair share of each filter in what all remove together, from what coalitions remove.

    The last equation keeps the sum exact; its multiplier is the last unknown.
    """
    members = range(filters)
    inner = range(1, len(removed) - 1)

    def weight(c: int) -> Fraction:
        k = c.bit_count()
        return Fraction(filters - 1, comb(filters, k) * k * (filters - k))

    def total(i: int, j: int, value: Callable[[int], int]) -> Fraction:
        return sum((weight(c) * value(c) for c in inner if c >> i & 1 and c >> j & 1), Fraction(0))

    rows = [[total(i, j, lambda c: 1) for j in members] + [Fraction(1), total(i, i, removed.__getitem__)] for i in members]
    rows.append([Fraction(1)] * filters + [Fraction(0), Fraction(removed[-1])])
    return solved(rows)[:filters]


def steps(counts: list[dict], letters: str) -> Iterator[tuple]:
    """``filter_order, step`` and ``MEASURES`` for every order, from one part's ``counts``."""
    size = len(letters)
    everything = sum(r["n"] for r in counts)
    removed, good, toxic = (coalitions({r["failed"]: r[k] for r in counts}, size) for k in ("n", "good", "toxic"))
    shares = [int(x * factorial(size)) for x in shapley_values(removed, size)]
    full = len(removed) - 1
    for order in permutations(range(size)):
        before, name = 0, "".join(letters[i] for i in order)
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (
                name,
                step,
                everything - removed[after],
                here,
                removed[1 << i] - here,
                removed[full] - removed[full ^ 1 << i],
                good[after] - good[before],
                toxic[after] - toxic[before],
                shares[i],
            )
            before = after


def audit(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the table of ``failures``.

    ``kept`` documents remain after the step and ``removed`` ones go in it; ``redundant``
    ones fail its filter but had gone before; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are those removed here with these labels; ``shapley``
    is what the filter removes summed over all orders. An empty table gives no rows.
    """

    def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("filter_order", "step", *MEASURES)
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("found").to_pylist()):
                columns = dict(zip(names, map(list, zip(*steps(found, letters)))))
                columns["step"] = pa.array(columns["step"], pa.int32())
                yield pa.RecordBatch.from_pydict({"part": [part] * len(columns["step"]), **columns})

    # A part has one row for each set of filters at most.
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("found"))
    measures = ", ".join(f"{m} bigint" for m in MEASURES)
    return by_part.mapInArrow(audited, f"part string, filter_order string, step int, {measures}")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in all 120 orders."""
    return audit(*failures(documents(spark, tables_dir), table(spark, tables_dir, "labels")))
