"""Infected variants and proposed patterns against plain Python on invented contents."""

import hashlib
import random

import pytest
from helpers import rule_set
from sigscan.plans.table_scan import JudgedContents
from sigscan.sources.feeds import ValidFeeds


def parts(content, width):
    return {content[i : i + width] for i in range(len(content) - width + 1)}


def invented():
    """Wanted contents, and others that hold all, most, some or nothing of them."""
    pick = random.Random(9)
    common = pick.randbytes(60)
    wanted = [common + pick.randbytes(pick.randint(0, 300)) for _ in range(12)]
    wanted += [wanted[0] + b"!", bytes(500), pick.randbytes(16), b"short", b"", pick.randbytes(300_000)]
    others = [common, bytes(90), b"", b"x" * 15, wanted[-1][:290_000] + common]
    for w in wanted[:-1]:
        for share in (0.7, 0.8, 0.85, 0.95):
            cut = int(len(w) * share)
            others.append(pick.randbytes(20) + w[cut // 2 : cut] + common[:30] + w[: cut // 2 + 15])
        others.append(w[:40] + b"?" + w[40:] + b"?")
    return wanted, sorted(set(others) - set(wanted))


def table(spark, contents):
    rows = [(hashlib.sha256(c).hexdigest(), bytearray(c)) for c in contents]
    return spark.createDataFrame(rows, "sha256 string, content binary").repartition(3)


@pytest.mark.parametrize("from_files", [True, False])
def test_contents_are_judged_and_read_once(spark, scratch, from_files):
    rows = [(f"/{i}", bytearray(c) if c is not None else None) for i, c in enumerate([b"good", b"has bad in it", None, b"", b"good", b"too long for the cap"] * 3)]
    objects = spark.createDataFrame([(*r, None, None) for r in rows], "path string, content binary, size_bytes long, read_error string")
    if from_files:
        objects.repartition(3).write.parquet(f"{scratch}/objects")
        objects = spark.read.parquet(f"{scratch}/objects")
    judged = JudgedContents(objects, rule_set(spark, patterns=[(b"bad", "bad", "high")]), cap=15)
    found = {r.sha256: (r.status, r.types) for r in judged.verdicts.collect()}
    expected = {b"good": ("clean", []), b"": ("clean", []), b"has bad in it": ("infected", ["pattern"])}
    assert found == {hashlib.sha256(c).hexdigest(): v for c, v in expected.items()}
    assert [bytes(r.content) for r in judged.read(judged.verdicts.filter("status = 'infected'")).collect()] == [b"has bad in it"]
    assert sorted(bytes(r.content) for r in judged.read(judged.verdicts).collect()) == sorted(expected)
