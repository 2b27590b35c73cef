"""Detection lag, verdict changes and infection periods against plain Python on invented deliveries."""

import datetime as dt
import hashlib
import json
import random

import pytest
from sigscan.operators.ranking import running_total

START = dt.datetime(2026, 1, 1)
CORE = "core.json"
ALPHABET = [b"aa", b"bb", b"cc", b"dd", b"EE", b"-"]


def hours(n):
    return START + dt.timedelta(hours=n)


def archive():
    """(id, feed, body, received, rules or None when the feed is broken)."""
    pick = random.Random(4)
    out = []
    for i in range(12):
        patterns = pick.sample([b"aabb", b"ccdd", b"ddaa", b"EE-"], pick.randint(0, 2))
        words = pick.sample([b"aa", b"cc", b"ee"], pick.randint(0, 2))
        digests = [hashlib.md5(b"aa-").hexdigest()] if i % 4 == 2 else []
        body = {
            "version": f"v{i}",
            "hashes": {"md5": {d.upper(): {"name": "d"} for d in digests}},
            "patterns": [{"name": "p", "hex": p.hex()} for p in patterns],
            "heuristics": {"threshold": 3, "rules": [{"name": "w", "string": w.decode(), "score": 2, "case_sensitive": False} for w in words]},
        }
        text = json.dumps(body)
        broken = i % 5 == 3
        out.append((i, CORE, text[:-2] if broken else text, hours(20 * (i // 2)), None if broken else (patterns, words, digests)))
    return out + [(50, "other.json", json.dumps({"patterns": [{"name": "x", "string": "-"}]}), START, None)]


def contents():
    pick = random.Random(5)
    blobs = [b"".join(pick.choice(ALPHABET) for _ in range(pick.randint(0, 6))) for _ in range(60)] + [b"aa-"]
    return [(i, f"/p{i % 17}", bytearray(pick.choice(blobs)), hours(pick.randint(0, 200))) for i in range(150)] + [(999, "/null", None, START)]


def judge(content, rules):
    patterns, words, digests = rules
    if any(p in content for p in patterns) or hashlib.md5(content).hexdigest() in digests:
        return "infected"
    return "suspicious" if 2 * sum(w in content.lower() for w in words) >= 3 else "clean"


@pytest.fixture(scope="module")
def tables(spark):
    rows = contents()
    objects = spark.createDataFrame(rows + rows[:30], "object_id long, path string, content binary, ingested_at timestamp")
    feeds = [r[:4] for r in archive()]
    return objects.repartition(4), spark.createDataFrame(feeds + feeds[:3], "archive_id long, feed_path string, body string, received_at timestamp")


def turns():
    return sorted((r for r in archive() if r[4]), key=lambda r: (r[3], r[0]))


def test_running_total_of_one_group(spark):
    df = spark.range(1000).selectExpr("'g' AS g", "id", "id % 7 AS n").repartition(5)
    got = {r.id: r.total for r in running_total(df, "g", ["id"], "n", "total").collect()}
    assert got == {i: sum(k % 7 for k in range(i + 1)) for i in range(1000)}
