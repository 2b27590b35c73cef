"""The full object-table scan against a brute-force Python scan of the same tables.

Rules come from the rule table the library loads (checked on its own in the feed
tests); everything after that — current versions, digests, substring hits, scores,
levels, verdicts and evidence — is recomputed here row by row with ``hashlib`` and
``bytes.__contains__``.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from sigscan import jobs

CAP = 100 * 1024 * 1024
RANK = {"none": 0, "low": 1, "medium": 2, "high": 3, "critical": 4}
LABELS = ["none", "low", "medium", "high", "critical"]
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def folders():
    """sf0.01, plus the small copy with nulls and repeated rows when it is there."""
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    if os.path.exists(os.path.join(base, "odd", "scan_objects.parquet")):
        out.append(os.path.join(base, "odd"))
    return out


def current_versions(rows):
    """The current delivery per path: latest mtime (null oldest), ingested_at, object_id."""
    best = {}
    for r in rows:
        key = (r["mtime"] is not None, r["mtime"] or 0, r["ingested_at"], r["object_id"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: r for p, (_, r) in best.items()}


def brute_scan(rows, rules):
    threshold = rules[0]["heuristic_threshold"]
    by_digest = {}
    for r in rules:
        if r["type"] in ("sha256", "md5"):
            by_digest.setdefault((r["type"], r["digest"]), []).append(r)
    needles = sorted(
        (r for r in rules if r["type"] in ("pattern", "heuristic")),
        key=lambda r: (r["type"] != "pattern", r["rule_index"]),
    )
    results, evidence = {}, {}
    for path, o in current_versions(rows).items():
        content = o["content"]
        size = len(content) if content is not None else o["size_bytes"]
        out = dict(path=path, size_bytes=size, heuristic_threshold=threshold, threat_level=None, md5=None,
                   sha256=None, heuristic_score=None, match_count=None, message=None)
        if size is not None and size > CAP:
            out.update(status="skipped", message=f"File is larger than max_file_size_bytes={CAP}")
        elif content is None:
            out.update(status="error", message=o["read_error"])
        else:
            md5, sha = hashlib.md5(content).hexdigest(), hashlib.sha256(content).hexdigest()
            folded = content.translate(FOLD)
            hits = [("sha256", None, h["name"], h["threat_level"], sha, None) for h in by_digest.get(("sha256", sha), [])]
            hits += [("md5", None, h["name"], h["threat_level"], md5, None) for h in by_digest.get(("md5", md5), [])]
            for r in needles:
                hay = folded if r["case_sensitive"] is False else content
                if bytes(r["needle"]) in hay:
                    detail = bytes(r["needle"]).hex() if r["type"] == "pattern" else bytes(r["needle"]).decode("utf-8", "replace")
                    hits.append((r["type"], r["rule_index"], r["name"], r["threat_level"], detail, r["score"]))
            score = sum(h[5] for h in hits if h[0] == "heuristic")
            signature = sum(1 for h in hits if h[0] != "heuristic")
            status = "infected" if signature else ("suspicious" if score >= threshold else "clean")
            level = LABELS[max((RANK.get(h[3], 0) for h in hits), default=0)]
            out.update(status=status, threat_level=level, md5=md5, sha256=sha, heuristic_score=score,
                       match_count=len(hits))
            evidence[path] = hits
        results[path] = out
    return results, evidence


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_full_scan_equals_brute_force(spark, folder):
    rows = pq.read_table(os.path.join(folder, "scan_objects.parquet")).to_pylist()
    rules = [r.asDict() for r in jobs.load_core_rules(spark, folder).collect()]
    want, want_evidence = brute_scan(rows, rules)

    got = {r.path: r.asDict() for r in jobs.scan_objects_full(spark, folder).collect()}
    assert set(got) == set(want)
    for path, w in want.items():
        g = got[path]
        if w["status"] == "error" and w["message"] is None:
            w["message"] = g["message"]  # any text may stand in for a missing read error
        assert g == w, path

    findings = {r.path: r for r in jobs.scan_findings(spark, folder).collect()}
    flagged = {p for p, w in want.items() if w["status"] in ("infected", "suspicious")}
    assert set(findings) == flagged
    for path in flagged:
        got_matches = [(m.type, m.name, m.threat_level, m.detail, m.score) for m in findings[path].matches]
        assert got_matches == [(h[0], h[2], h[3], h[4], h[5]) for h in want_evidence[path]], path

    all_hits = sorted(
        (r.path, r.type_order, r.rule_index if r.rule_index is not None else -1, r.name, r.detail, -1 if r.score is None else r.score)
        for r in jobs.all_matches(spark, folder).collect()
    )
    order = {"sha256": 0, "md5": 1, "pattern": 2, "heuristic": 3}
    assert all_hits == sorted(
        (p, order[h[0]], -1 if h[1] is None else h[1], h[2], h[4], -1 if h[5] is None else h[5])
        for p, hits in want_evidence.items()
        for h in hits
    )


def clean_host(h):
    return h.strip(" ").lower()


def naive(ts):
    """UTC timestamps as Spark returns them: without a time zone."""
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo is not None else ts


@pytest.fixture(scope="module")
def brute(spark):
    """Per folder: the raw rows, the rule table and the brute-force scan of current versions."""
    out = {}
    for folder in folders():
        rows = pq.read_table(os.path.join(folder, "scan_objects.parquet")).to_pylist()
        rules = [r.asDict() for r in jobs.load_core_rules(spark, folder).collect()]
        out[folder] = (rows, rules, *brute_scan(rows, rules))
    return out


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_per_object_queries_equal_brute_force(spark, brute, folder):
    rows, rules, want, evidence = brute[folder]
    scanned = {p: w for p, w in want.items() if w["status"] in ("clean", "infected", "suspicious")}
    assert rows_of(jobs.heuristic_score(spark, folder)) == sorted((p, w["heuristic_score"]) for p, w in scanned.items())
    assert rows_of(jobs.highest_threat(spark, folder)) == sorted((p, w["threat_level"]) for p, w in scanned.items())
    sig = {p: sum(1 for h in evidence[p] if h[0] != "heuristic") for p in scanned}
    assert rows_of(jobs.signature_match_count(spark, folder)) == sorted(sig.items())
    assert rows_of(jobs.classify(spark, folder)) == sorted(
        (p, sig[p], w["heuristic_score"], w["status"]) for p, w in scanned.items()
    )
    got = {r.path: (r.match_count, [tuple(m) for m in r.matches]) for r in jobs.collect_matches(spark, folder).collect()}
    assert got == {
        p: (len(evidence[p]), [(h[0], h[2], h[3], h[4], h[5]) for h in evidence[p]]) for p in scanned if evidence[p]
    }
    cols = ["path", "status", "threat_level", "size_bytes", "md5", "sha256", "heuristic_score", "heuristic_threshold", "match_count"]
    assert rows_of(jobs.findings(spark, folder)) == sorted(
        tuple(w[c] for c in cols) for w in want.values() if w["status"] in ("infected", "suspicious")
    )
    statuses = [w["status"] for w in want.values()]
    n = {s: statuses.count(s) for s in ("clean", "infected", "suspicious", "skipped", "error")}
    (summary,) = jobs.scan_summary(spark, folder).collect()
    assert tuple(summary) == (
        n["clean"] + n["infected"] + n["suspicious"], n["clean"], n["infected"], n["suspicious"], n["skipped"], n["error"]
    )


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_fleet_and_rule_analytics_equal_brute_force(spark, brute, folder):
    rows, rules, want, evidence = brute[folder]
    current = current_versions(rows)
    host = {p: clean_host(o["host"]) for p, o in current.items()}

    per_host = {}
    for p, w in want.items():
        h = per_host.setdefault(host[p], {"objects": 0, "clean": 0, "infected": 0, "suspicious": 0, "skipped": 0, "error": 0, "rank": None})
        h["objects"] += 1
        h[w["status"]] += 1
        if w["threat_level"] is not None:
            h["rank"] = max(h["rank"] or 0, RANK[w["threat_level"]])
    assert rows_of(jobs.host_threat_rollup(spark, folder)) == sorted(
        (k, v["objects"], v["clean"], v["infected"], v["suspicious"], v["skipped"], v["error"],
         None if v["rank"] is None else LABELS[v["rank"]])
        for k, v in per_host.items()
    )

    scores = [w["heuristic_score"] for w in want.values() if w["status"] in ("clean", "suspicious")]
    assert rows_of(jobs.threshold_sweep(spark, folder)) == [
        (t, sum(s >= t for s in scores), sum(s < t for s in scores)) for t in range(max(scores, default=-1) + 1)
    ]

    daily = {}
    for p, w in want.items():
        if w["status"] in ("infected", "suspicious"):
            d = daily.setdefault((current[p]["ingested_at"].date(), host[p]), [0, 0])
            d[w["status"] == "suspicious"] += 1
    assert rows_of(jobs.daily_findings_by_host(spark, folder)) == sorted((k[0], k[1], v[0], v[1]) for k, v in daily.items())

    stats = {}
    for p, hits in evidence.items():
        for h in hits:
            rule_id = h[4] if h[0] in ("sha256", "md5") else str(h[1])
            s = stats.setdefault((h[0], rule_id), [h[2], h[3], set(), set()])
            s[2].add(p)
            s[3].add(host[p])
    assert rows_of(jobs.rule_hit_stats(spark, folder)) == sorted(
        (k[0], k[1], v[0], v[1], len(v[2]), len(v[3])) for k, v in stats.items()
    )

    hit = {(h[0], h[1]) for hits in evidence.values() for h in hits}
    assert rows_of(jobs.rules_never_hit(spark, folder)) == sorted(
        (r["type"], r["rule_index"], r["name"])
        for r in rules
        if r["type"] in ("pattern", "heuristic") and (r["type"], r["rule_index"]) not in hit
    )

    # Every delivery (repeated rows once) whose own content scans as infected.
    distinct = {r["object_id"]: r for r in rows}
    by_id = {oid: {**r, "mtime": None, "path": f"{oid}"} for oid, r in distinct.items()}
    delivery_verdicts, _ = brute_scan(list(by_id.values()), rules)
    spread = {}
    for oid, r in distinct.items():
        v = delivery_verdicts[f"{oid}"]
        if v["status"] == "infected":
            s = spread.setdefault(v["sha256"], [set(), set(), set(), naive(r["ingested_at"])])
            s[0].add(r["path"])
            s[1].add(clean_host(r["host"]))
            s[2].add(oid)
            s[3] = min(s[3], naive(r["ingested_at"]))
    assert rows_of(jobs.infected_content_spread(spark, folder)) == sorted(
        (k, len(v[0]), len(v[1]), len(v[2]), v[3]) for k, v in spread.items()
    )


def text_rows(keyed_texts):
    """Object rows for brute_scan from (key, text) pairs: UTF-8 bytes, null text unreadable."""
    return [
        dict(path=key, object_id=i, content=None if text is None else text.encode("utf-8"), size_bytes=None,
             read_error=None, mtime=None, ingested_at=0, host="")
        for i, (key, text) in enumerate(keyed_texts)
    ]


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_text_table_scans_equal_brute_force(spark, brute, folder):
    rules = brute[folder][1]
    pages = pq.read_table(os.path.join(folder, "pages.parquet"), columns=["page_id", "html"]).to_pylist()
    want, _ = brute_scan(text_rows([(p["page_id"], p["html"]) for p in pages]), rules)
    assert rows_of(jobs.scan_pages_html(spark, folder)) == sorted(
        (k, w["status"], w["threat_level"], w["heuristic_score"], w["match_count"]) for k, w in want.items()
    )

    turns = pq.read_table(os.path.join(folder, "conversations.parquet")).to_pylist()
    distinct = sorted({tuple(sorted(t.items())) for t in turns}, key=repr)
    rows = [dict(r) for r in distinct]
    want, _ = brute_scan(text_rows([(i, r["text"]) for i, r in enumerate(rows)]), rules)
    best = {}
    for i, r in enumerate(rows):
        w = want[i]
        if w["status"] in ("infected", "suspicious"):
            rank = (w["status"] == "infected", w["heuristic_score"])
            key = (r["conv_id"], r["turn"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, w["status"], w["heuristic_score"])
    assert rows_of(jobs.scan_conversation_turns(spark, folder)) == sorted((k[0], k[1], v[1], v[2]) for k, v in best.items())


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_match_queries_equal_brute_force(spark, brute, folder):
    _, rules, _, evidence = brute[folder]
    folded = {r["rule_index"] for r in rules if r["type"] == "heuristic" and r["case_sensitive"] is False}
    hits = [(p, *h) for p, hs in evidence.items() for h in hs]
    for algo, job in (("sha256", jobs.match_sha256), ("md5", jobs.match_md5)):
        assert rows_of(job(spark, folder)) == sorted((p, n, lv, d) for p, t, _, n, lv, d, _ in hits if t == algo)
    assert rows_of(jobs.match_patterns(spark, folder)) == sorted(
        (p, i, n, lv, d) for p, t, i, n, lv, d, _ in hits if t == "pattern"
    )
    assert rows_of(jobs.match_heuristics(spark, folder)) == sorted(
        (p, i, n, lv, d, s) for p, t, i, n, lv, d, s in hits if t == "heuristic" and i not in folded
    )
    assert rows_of(jobs.match_heuristics_nocase(spark, folder)) == sorted(
        (p, i, n, lv, d, s) for p, t, i, n, lv, d, s in hits if t == "heuristic" and i in folded
    )


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_rule_hit_trend_equals_brute_force(spark, brute, folder):
    import datetime as dt

    rows, _, _, evidence = brute[folder]
    current = current_versions(rows)
    weeks = {}
    for p, hits in evidence.items():
        day = current[p]["ingested_at"].date()
        monday = day - dt.timedelta(days=day.weekday())
        for h in hits:
            rule_id = h[4] if h[0] in ("sha256", "md5") else str(h[1])
            weeks.setdefault((h[0], rule_id, monday), set()).add(p)
    assert rows_of(jobs.rule_hit_trend(spark, folder)) == sorted((*k, len(v)) for k, v in weeks.items())
