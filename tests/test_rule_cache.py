"""Scans must use the rules that the tables hold now, not those of an earlier call."""

import datetime as dt
import os

from sigscan import jobs

SCHEMA = "feed_id long, feed_path string, body string, received_at timestamp"


def test_new_delivery_replaces_known_rules(spark, scratch):
    """Rules invented for this test."""
    path = os.path.join(scratch, "rule_feeds.parquet")

    def deliver(number, *needles):
        rules = ", ".join(f'{{"name": "{n}", "string": "{n}"}}' for n in needles)
        row = (number, "core.json", f'{{"patterns": [{rules}]}}', dt.datetime(2026, 1, number))
        spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(path)
        return sorted(r.name for r in jobs.load_pattern_rules(spark, scratch).collect())

    assert deliver(1, "plum") == ["plum"]
    assert deliver(2, "fig", "pear") == ["fig", "pear"]
