"""Every matcher form agrees with Python's ``in`` on random bytes, and segment size never matters."""

import random
from types import SimpleNamespace

import pyarrow as pa
from helpers import objects, rule_set
from sigscan.operators import matching
from sigscan.plans import table_scan

FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ALPHABET = b"aAbBzZ\x00\xc3\xa9\xff "


def random_case(seed, n_objects=60, n_rules=40):
    rnd = random.Random(seed)

    def blob(lo, hi):
        return bytes(rnd.choice(ALPHABET) for _ in range(rnd.randint(lo, hi)))

    contents = [blob(0, 120) for _ in range(n_objects)]
    patterns = [blob(1, 3) for _ in range(n_rules // 2)]
    heuristics = [(blob(1, 3), rnd.random() < 0.5) for _ in range(n_rules // 2)]
    return contents, patterns, heuristics


def brute_force(contents, patterns, heuristics):
    out = {}
    for i, c in enumerate(contents):
        hits = set()
        for j, p in enumerate(patterns):
            if p in c:
                hits.add(("pattern", j))
        for j, (h, cs) in enumerate(heuristics):
            if (h in c) if cs else (h.translate(FOLD) in c.translate(FOLD)):
                hits.add(("heuristic", j))
        out[f"o{i}"] = hits
    return out


def hits_by_form(spark, contents, patterns, heuristics, method):
    rules = rule_set(
        spark,
        patterns=[(p, f"p{j}", "low") for j, p in enumerate(patterns)],
        heuristics=[(h, 1, cs, f"h{j}", "low") for j, (h, cs) in enumerate(heuristics)],
    )
    compiled = matching.compile_needles(rules.needle_rules, ["test-feed"])
    objs = objects(spark, [(f"o{i}", c) for i, c in enumerate(contents)]).select("path", "content")
    hits = matching.with_needle_hits(objs, "content", compiled, method)
    rows = matching.needle_hits_long(hits, compiled, ["path"]).select("path", "type", "rule_index").collect()
    out = {f"o{i}": set() for i in range(len(contents))}
    for r in rows:
        out[r.path].add((r.type, r.rule_index))
    return out, rules, objs


def test_forms_agree_with_brute_force(spark):
    for seed in (1, 2):
        contents, patterns, heuristics = random_case(seed)
        expected = brute_force(contents, patterns, heuristics)
        for method in ("expr", "automaton"):
            got, _, _ = hits_by_form(spark, contents, patterns, heuristics, method)
            assert got == expected, (seed, method)


def test_shards_of_needles_give_the_hits_of_one(spark, monkeypatch):
    contents, patterns, heuristics = random_case(3)
    expected = brute_force(contents, patterns, heuristics)
    monkeypatch.setattr(matching, "LOCAL_RULES", 5)
    for size in (1, 7, 40):
        monkeypatch.setattr(matching, "SHARD_BYTES", size)
        assert hits_by_form(spark, contents, patterns, heuristics, "auto")[0] == expected, size


def test_a_million_needles(spark):
    # Made-up needles: every number below a million, written out.
    numbers = spark.range(1_000_000)
    rules = numbers.selectExpr(
        "'f' AS feed_path", "'pattern' AS type", "int(id) AS rule_index", "concat('n', id) AS name", "'low' AS threat_level",
        "encode(format_string('<%06d>', id), 'UTF-8') AS needle", "CAST(NULL AS BIGINT) AS score", "CAST(NULL AS BOOLEAN) AS case_sensitive",
    )
    compiled = matching.compile_needles(rules, ["f"])
    assert len(compiled.more) >= 3 and compiled.longest == 8
    objs = spark.createDataFrame([("a", bytearray(b"<000000><999999><5><314159>")), ("b", bytearray(b"none")), ("c", None)], "path string, content binary")
    hits = {r.path: r._ev for r in matching.with_needle_hits(objs.coalesce(1), "content", compiled).collect()}
    assert [e.rule_index for e in hits["a"]] == [0, 314159, 999999]
    assert hits["b"] == [] and hits["c"] is None


def test_segment_size_never_changes_hits(spark):
    contents, patterns, heuristics = random_case(7, n_objects=25, n_rules=20)
    expected = brute_force(contents, patterns, heuristics)
    _, rules, objs = hits_by_form(spark, contents, patterns, heuristics, "expr")
    for k in (1, 2, 5, 64):
        rows = table_scan.segment_hits(objs, rules, k).collect()
        got = {f"o{i}": set() for i in range(len(contents))}
        for r in rows:
            got[r.path].add((r.type, r.rule_index))
        assert got == expected, k


def test_case_change_of_ascii_letters_keeps_nocase_hits(spark):
    contents = [b"MiXeD ascii \xc3\x89 text", b"no match here"]
    heuristics = [(b"mixed", False), (b"\xc3\x89", False)]
    swapped = [c.swapcase() for c in contents]
    a, _, _ = hits_by_form(spark, contents, [], heuristics, "expr")
    b, _, _ = hits_by_form(spark, swapped, [], heuristics, "expr")
    assert a == b


def test_fold_expression_matches_python(spark):
    from sigscan.functions import ascii_fold, utf8_lossy

    samples = [b"", b"ABCxyz\xc3\x89\xff\x00Q", bytes(range(256))]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "b binary")
    rows = df.select(ascii_fold("b").alias("f"), utf8_lossy("b").alias("u")).collect()
    for s, r in zip(samples, rows):
        assert bytes(r.f) == s.translate(FOLD)
        assert r.u == s.decode("utf-8", "replace")


def test_hits_are_handed_on_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(matching, "HANDED_HITS", 100)
    rules = tuple(matching.NeedleRule(0, "pattern", i, f"r{i}", "low", b"x" * (i + 1), None, None) for i in range(30))
    shard = SimpleNamespace(value=matching.CompiledNeedles(rules).payload())
    rows = pa.RecordBatch.from_pydict({"k": list(range(50)), "content": [b"x" * (i % 40) if i % 7 else None for i in range(50)]})
    out = list(matching._automaton_mapper([("bounded", shard)], "content", None)(iter([rows])))
    got = [(r["k"], None if r["_ev"] is None else [e["rule_index"] for e in r["_ev"]]) for batch in out for r in batch.to_pylist()]
    assert got == [(i, None if i % 7 == 0 else list(range(min(i % 40, 30)))) for i in range(50)]
    assert max(sum(len(x or ()) for x in batch.column("_ev").to_pylist()) for batch in out) < 130
