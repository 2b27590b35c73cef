"""Rules that always hit together are reported, each with the size of its group."""

from helpers import rule_set
from sigscan.operators import analytics


def test_rules_that_always_hit_together(spark):
    rules = rule_set(
        spark,
        patterns=[(b"evil", "p0", "high"), (b"evil", "p1", "low"), (b"\x00\xff", "p2", "high")],
        heuristics=[
            # Same bytes as the patterns and matched case-sensitively: hits with them.
            (b"evil", 1, True, "h0", "low"),
            # Folded view of the content: never grouped with raw-byte rules.
            (b"EVIL", 2, False, "h1", "low"),
            (b"Evil", 3, False, "h2", "low"),
            (b"lonely", 1, True, "h3", "low"),
        ],
    )
    got = sorted(
        (r.type, r.rule_index, r.name, r.needle_hex, r.shared_by)
        for r in analytics.needle_collisions(rules.needle_rules).collect()
    )
    assert got == [
        ("heuristic", 0, "h0", "6576696c", 3),
        ("heuristic", 1, "h1", "6576696c", 2),
        ("heuristic", 2, "h2", "6576696c", 2),
        ("pattern", 0, "p0", "6576696c", 3),
        ("pattern", 1, "p1", "6576696c", 3),
    ]


def test_no_rules_no_rows(spark):
    assert analytics.needle_collisions(rule_set(spark).needle_rules).count() == 0
