"""Rule feeds: validation, defaults, needles and duplicate keys, on feed bodies written here."""

import datetime as dt

from sigscan.sources import feeds

T0 = dt.datetime(2026, 1, 1)


def feed_table(spark, bodies):
    rows = [(i + 1, path, body, T0 + dt.timedelta(hours=i)) for i, (path, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_id long, feed_path string, body string, received_at timestamp")


def violations(spark, body):
    rf = feed_table(spark, [("f.json", body)])
    return {r.field for r in feeds.validate_rules(rf).collect()}


def test_needle_keys(spark):
    body = (
        '{"patterns": [{"name": "a", "hex": "de ad"}, {"name": "b", "hex": "abc"}, {"name": "c", "hex": " "},'
        ' {"name": "d", "hex": "00", "string": "x"}, {"name": "e"}, {"name": "f", "hex": null, "string": "ok"}]}'
    )
    assert violations(spark, body) == {"patterns[1].hex", "patterns[2].hex", "patterns[3]", "patterns[4]", "patterns[5]"}


def test_nulls_and_types(spark):
    assert violations(spark, "{}") == set()
    assert violations(spark, '{"name": null}') == set()
    assert violations(spark, '{"patterns": null}') == {"patterns"}
    assert violations(spark, '{"heuristics": {"rules": [{"name": "h", "string": "x", "score": 5.0}]}}') == {
        "heuristics.rules[0].score"
    }
    assert violations(spark, '{"heuristics": {"rules": [{"name": "h", "string": "x", "score": 0}]}}') == {
        "heuristics.rules[0].score"
    }
    assert violations(spark, '{"heuristics": {"threshold": true}}') == {"heuristics.threshold"}
    assert violations(spark, '{"heuristics": {"threshold": 99999999999999999999}}') == {"heuristics.threshold"}
    assert violations(spark, '{"hashes": []}') == {"hashes"}
    assert violations(spark, "[]") == {"$"}
    assert violations(spark, '{"name": "cut') == {"$"}
    assert violations(spark, "") == {"$"}


def test_digest_keys_collapse_last_wins(spark):
    body = (
        '{"hashes": {"md5": {"ABABABABABABABABABABABABABABABAB": {"name": "first"},'
        ' "abababababababababababababababab": {"name": "second"}}}}'
    )
    rf = feed_table(spark, [("f.json", body)])
    rows = feeds.load_hash_rules(rf).collect()
    assert [(r.digest, r.name, r.threat_level, r.description) for r in rows] == [
        ("abababababababababababababababab", "second", "high", "")
    ]


def test_defaults_repeated_keys_and_current_delivery(spark):
    rf = feed_table(
        spark,
        [
            ("f.json", '{"name": "old", "version": "1"}'),
            ("f.json", '{"name": "a", "name": "b", "heuristics": {}}'),
        ],
    )
    (row,) = feeds.load_rule_feed(rf).collect()
    assert (row.name, row.version, row.heuristic_threshold) == ("b", "1.0", 5)


def test_heuristic_needles_fold_only_ascii(spark):
    body = (
        '{"heuristics": {"threshold": 3, "rules": ['
        '{"name": "n1", "string": "MiXeD", "score": 3, "case_sensitive": null},'
        '{"name": "n2", "string": "\\u00c9VASION", "score": 1, "case_sensitive": false},'
        '{"name": "n3", "hex": "FF 41", "score": 1, "case_sensitive": false}]}}'
    )
    rf = feed_table(spark, [("f.json", body)])
    rows = {r.name: r for r in feeds.load_heuristic_rules(rf).collect()}
    assert bytes(rows["n1"].needle) == b"MiXeD" and rows["n1"].case_sensitive is True
    assert bytes(rows["n2"].needle) == "Évasion".encode()
    assert bytes(rows["n3"].needle) == b"\xffa"
    (m,) = feeds.max_needle_length(rf).collect()
    assert m.max_needle_length == len("ÉVASION".encode())


def test_a_requested_feed_that_loads_as_nothing_fails(spark):
    import pytest

    rf = feed_table(spark, [("good.json", '{"name": "g"}'), ("bad.json", '{"hashes": []}'), ("empty.json", "")])
    assert {r.feed_path for r in feeds.load_rule_feed(rf, requested=["good.json"]).collect()} == {"good.json"}
    for name in ("bad.json", "empty.json", "never-delivered.json"):
        with pytest.raises(feeds.FeedError):
            feeds.load_rule_feed(rf, requested=[name])


def test_odd_bodies_leave_other_feeds_alone(spark):
    """Deliberately odd bodies, made up for this test."""
    bodies = {
        "half a surrogate pair": ('{"x": "\\ud800", "name": "\\ud800"}', set()),
        "such a needle": ('{"patterns": [{"name": "n", "string": "\\ud800"}]}', {"patterns[0].string"}),
        "deep unknown key": ('{"x": ' + "[" * 1500 + "]" * 1500 + "}", set()),
        "key like the root": ('{"$": 1}', set()),
        "keys with dots": ('{"heuristics.threshold": "x", "hashes.md5": 3}', set()),
        "long number": ('{"heuristics": {"threshold": ' + "9" * 4400 + "}}", {"heuristics.threshold"}),
        "long hex": ('{"patterns": [{"name": "n", "hex": "' + "0a" * 500_000 + '"}]}', set()),
        "digest with a line break": ('{"hashes": {"md5": {"' + "0a" * 16 + '\\n": {"name": "n"}}}}', {"hashes.md5." + "0a" * 16 + "\n"}),
    }
    rf = feed_table(spark, [(name, body) for name, (body, _) in bodies.items()])
    found = {name: set() for name in bodies}
    for r in feeds.validate_rules(rf).collect():
        found[r.feed_path].add(r.field)
    assert found == {name: fields for name, (_, fields) in bodies.items()}
    assert [len(r.needle) for r in feeds.load_pattern_rules(rf).collect()] == [500_000]
