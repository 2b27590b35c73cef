"""End-to-end scan scenarios and verdict edge cases over small objects built here."""

from helpers import MARKED, rule_set, sample_rules, scan_rows


def test_evidence_is_listed_by_kind_and_rule(spark):
    texts = {
        "known": MARKED,
        "embedded": b"<<" + MARKED + b">> jump",
        "words": b"jump over the QUICK fox, LazyDog; jump again",
        "plain": b"nothing to see",
    }
    rows = scan_rows(spark, list(texts.items()), sample_rules(spark))
    found = {k: (r.status, r.threat_level, r.heuristic_score, [m.name for m in r.matches]) for k, r in rows.items()}
    assert found == {
        "known": ("infected", "critical", 0, ["known-sha", "known-md5", "tail"]),
        "embedded": ("infected", "medium", 2, ["tail", "jump"]),
        "words": ("suspicious", "high", 8, ["fox", "dog", "jump"]),
        "plain": ("clean", "none", 0, []),
    }


def test_score_at_and_below_the_threshold(spark):
    given = [("at", b"LazyDog quick fox"), ("below", b"LazyDog LazyDog"), ("none", b"")]
    assert {k: r.status for k, r in scan_rows(spark, given, sample_rules(spark)).items()} == {"at": "suspicious", "below": "clean", "none": "clean"}
    assert {r.status for r in scan_rows(spark, given, sample_rules(spark, threshold=0)).values()} == {"suspicious"}


def test_duplicate_and_overlapping_rules_each_count(spark):
    rules = rule_set(
        spark,
        heuristics=[(b"ab", 1, True, "a", "low"), (b"ab", 1, True, "b", "low"), (b"bc", 1, True, "c", "low")],
    )
    r = scan_rows(spark, [("x", b"abc")], rules)["x"]
    assert r.match_count == 3 and r.heuristic_score == 3


def test_case_insensitive_folds_ascii_only(spark):
    r = scan_rows(spark, [("x", b"QUICK Fox lazydog")], sample_rules(spark))["x"]
    assert [m.detail for m in r.matches] == ["quick fox"]
    accent = rule_set(spark, heuristics=[("É".encode(), 1, False, "e", "low")])
    assert scan_rows(spark, [("y", "é".encode())], accent)["y"].match_count == 0


def test_unknown_levels_rank_zero(spark):
    rules = rule_set(spark, patterns=[(b"zz", "p", "HIGH")])
    r = scan_rows(spark, [("x", b"zz")], rules)["x"]
    assert r.status == "infected" and r.threat_level == "none"
    assert r.matches[0].threat_level == "HIGH"


def test_details(spark):
    rules = rule_set(spark, patterns=[(b"\xa9", "p", "high")], heuristics=[(b"\xffA", 1, True, "h", "low")])
    r = scan_rows(spark, [("x", b"\xc3\xa9"), ("y", b"\x00\xffA")], rules)
    assert r["x"].matches[0].detail == "a9"
    assert r["y"].matches[0].detail == "�A"


def test_size_cap_and_empty_objects(spark):
    import hashlib

    rules = rule_set(spark, hashes=[("md5", hashlib.md5(b"").hexdigest(), "empty", "low")])
    rows = scan_rows(spark, [("zero", b""), ("eight", b"A" * 8), ("nine", b"A" * 9)], rules, cap=8)
    assert rows["zero"].status == "infected"
    assert rows["eight"].status == "clean"
    assert rows["nine"].status == "skipped"
    assert rows["nine"].message == "File is larger than max_file_size_bytes=8"
    assert rows["nine"].heuristic_score is None and rows["nine"].threat_level is None


def test_unreadable_objects_are_error_rows(spark):
    rows = scan_rows(
        spark,
        [("gone", None, 10, "[Errno 2] No such file"), ("big", None, 10**9, None), ("ok", b"x")],
        sample_rules(spark),
    )
    assert rows["gone"].status == "error" and rows["gone"].message == "[Errno 2] No such file"
    assert rows["big"].status == "skipped"
    assert rows["ok"].status == "clean"
