"""Stored-results, streaming, segment and estimate jobs against plain-Python versions.

The scan verdicts come from the brute-force scan of ``test_full_scan_brute_force``;
stored results are read from the prior_results table directly.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from sigscan import jobs
from test_full_scan_brute_force import brute_scan, clean_host, current_versions, folders


@pytest.fixture(scope="module")
def scans(spark):
    out = {}
    for folder in folders():
        rows = pq.read_table(os.path.join(folder, "scan_objects.parquet")).to_pylist()
        rules = [r.asDict() for r in jobs.load_core_rules(spark, folder).collect()]
        out[folder] = (rows, rules, *brute_scan(rows, rules))
    return out


def latest_prior(folder):
    best = {}
    for r in pq.read_table(os.path.join(folder, "prior_results.parquet")).to_pylist():
        key = (r["scanned_at"], r["result_id"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: r for p, (_, r) in best.items()}


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_stored_result_jobs(spark, scans, folder):
    rows, rules, want, _ = scans[folder]
    prior = latest_prior(folder)
    (version,) = [r.version for r in jobs.load_rule_feed(spark, folder).collect() if r.feed_path == "feeds/core.json"]

    reasons = {}
    for path, cur in current_versions(rows).items():
        p = prior.get(path)
        if p is None:
            reasons[path] = "new"
        elif cur["mtime"] is None or p["object_mtime"] is None or cur["mtime"] > p["object_mtime"]:
            reasons[path] = "changed"
        elif p["feed_version"] != version:
            reasons[path] = "feed"
    assert sorted(tuple(r) for r in jobs.incremental_rescan_selection(spark, folder).collect()) == sorted(reasons.items())

    changes = sorted(
        (path, p["status"], want[path]["status"], p["threat_level"], want[path]["threat_level"], p["feed_version"])
        for path, p in prior.items()
        if path in want and (p["status"], p["threat_level"]) != (want[path]["status"], want[path]["threat_level"])
    )
    assert sorted(tuple(r) for r in jobs.rescan_on_feed_change(spark, folder).collect()) == changes

    merged = {p: (p, w["status"], w["threat_level"], w["heuristic_score"], "scan") for p, w in want.items()}
    for path, p in prior.items():
        merged.setdefault(path, (path, p["status"], p["threat_level"], p["heuristic_score"], "prior"))
    for _ in range(2):  # the second run merges into the table of the first
        assert sorted(tuple(r) for r in jobs.results_upsert(spark, folder).collect()) == sorted(merged.values())


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_streamed_results_equal_the_batch_scan(spark, scans, folder):
    rows, rules, want, _ = scans[folder]
    cols = ["path", "status", "threat_level", "size_bytes", "md5", "sha256", "heuristic_score",
            "heuristic_threshold", "match_count", "message"]
    got = {r.path: r.asDict() for r in jobs.streaming_scan(spark, folder).collect()}
    assert set(got) == set(want)
    for path, w in want.items():
        g = got[path]
        if w["status"] == "error" and w["message"] is None:
            w = {**w, "message": g["message"]}
        assert tuple(g[c] for c in cols) == tuple(w[c] for c in cols), path

    distinct = {r["object_id"]: r for r in rows}
    verdicts, _ = brute_scan([{**r, "mtime": None, "path": f"{oid}"} for oid, r in distinct.items()], rules)
    flagged = sorted(
        (oid, r["path"], verdicts[f"{oid}"]["status"], verdicts[f"{oid}"]["threat_level"], verdicts[f"{oid}"]["heuristic_score"])
        for oid, r in distinct.items()
        if verdicts[f"{oid}"]["status"] in ("infected", "suspicious")
    )
    assert sorted(tuple(r) for r in jobs.streaming_findings_append(spark, folder).collect()) == flagged


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_segment_hits_do_not_depend_on_segment_size(spark, scans, folder):
    _, _, want, evidence = scans[folder]
    hits = sorted({(p, h[0], h[1]) for p, hs in evidence.items() for h in hs if h[0] in ("pattern", "heuristic")})
    for size in (1024 * 1024, 64, 7):
        got = sorted(tuple(r) for r in jobs.match_segments(spark, folder, segment_size=size).collect())
        assert got == hits, size


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_distinct_content_estimates_are_within_five_percent(spark, folder):
    exact = {}
    for r in pq.read_table(os.path.join(folder, "scan_objects.parquet"), columns=["host", "content"]).to_pylist():
        if r["content"] is not None:
            exact.setdefault(clean_host(r["host"]), set()).add(r["content"])
    got = {r.host: r.distinct_contents for r in jobs.approx_distinct_contents_per_host(spark, folder).collect()}
    assert set(got) == set(exact)
    for host, contents in exact.items():
        assert abs(got[host] - len(contents)) <= 0.05 * len(contents), host


def test_small_hosts_are_exact_and_large_ones_close(spark):
    from sigscan.operators import analytics

    rows = [("big", bytearray(b"c%d" % i)) for i in range(3000)]
    rows += [("small", bytearray(b"x%d" % i)) for i in range(15)] + [(" SMALL", bytearray(b"x1")), ("small", None)]
    df = spark.createDataFrame(rows, "host string, content binary")
    got = {r.host: r.distinct_contents for r in analytics.approx_distinct_contents_per_host(df).collect()}
    assert got["small"] == 15.0
    assert abs(got["big"] - 3000) <= 0.05 * 3000


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_per_feed_summaries_equal_one_scan_per_feed(spark, scans, folder):
    rows = scans[folder][0]
    headers = {r.feed_path: r.heuristic_threshold for r in jobs.load_rule_feed(spark, folder).collect()}
    by_feed = {p: [] for p in headers}
    for r in jobs.load_hash_rules(spark, folder).collect():
        by_feed[r.feed_path].append(dict(type=r.algorithm, digest=r.digest, name=r.name, threat_level=r.threat_level))
    for r in jobs.load_pattern_rules(spark, folder).collect():
        by_feed[r.feed_path].append(dict(type="pattern", rule_index=r.rule_index, name=r.name, threat_level=r.threat_level,
                                         needle=r.needle, score=None, case_sensitive=None))
    for r in jobs.load_heuristic_rules(spark, folder).collect():
        by_feed[r.feed_path].append(dict(type="heuristic", rule_index=r.rule_index, name=r.name, threat_level=r.threat_level,
                                         needle=r.needle, score=r.score, case_sensitive=r.case_sensitive))
    want = []
    for feed, threshold in headers.items():
        rules = [{**r, "heuristic_threshold": threshold} for r in by_feed[feed]] or [{"type": "none", "heuristic_threshold": threshold}]
        results, _ = brute_scan(rows, rules)
        s = [w["status"] for w in results.values()]
        n = {k: s.count(k) for k in ("clean", "infected", "suspicious", "skipped", "error")}
        want.append((feed, n["clean"] + n["infected"] + n["suspicious"], n["clean"], n["infected"], n["suspicious"],
                     n["skipped"], n["error"]))
    assert sorted(tuple(r) for r in jobs.scan_per_feed_summary(spark, folder).collect()) == sorted(want)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_host_scan_coverage_equals_plain_python(spark, folder):
    cap = 100 * 1024 * 1024
    per = {}
    seen = set()
    for r in pq.read_table(os.path.join(folder, "scan_objects.parquet")).to_pylist():
        if r["object_id"] in seen:
            continue
        seen.add(r["object_id"])
        size = len(r["content"]) if r["content"] is not None else r["size_bytes"]
        h = per.setdefault(clean_host(r["host"]), [0, 0, 0, 0, 0, 0])
        h[0] += 1
        if size is not None and size > cap:
            h[3] += 1
            h[4] += size
        elif r["content"] is None:
            h[5] += 1
        else:
            h[1] += 1
            h[2] += size
    want = sorted((k, *v, v[1] / v[0]) for k, v in per.items())
    got = sorted(tuple(r) for r in jobs.host_scan_coverage(spark, folder).collect())
    assert [g[:-1] for g in got] == [w[:-1] for w in want]
    assert all(abs(g[-1] - w[-1]) < 1e-12 for g, w in zip(got, want))


def test_host_scan_coverage_edges(spark):
    from sigscan.operators import analytics

    # Made-up deliveries: a copy, an object exactly at the cap, one above it (not read),
    # an unreadable one, an empty one, and a host spelt two ways.
    rows = [
        (1, "a", 4, bytearray(b"abcd")),
        (1, "a", 4, bytearray(b"abcd")),
        (2, "a", 10, bytearray(b"0123456789")),
        (3, " A", 11, None),
        (4, "a", None, None),
        (5, "b", 0, bytearray(b"")),
    ]
    df = spark.createDataFrame(rows, "object_id long, host string, size_bytes long, content binary")
    got = {r.host: tuple(r)[1:] for r in analytics.host_scan_coverage(df, cap=10).collect()}
    assert got == {"a": (4, 2, 14, 1, 11, 1, 0.5), "b": (1, 1, 0, 0, 0, 0, 1.0)}
