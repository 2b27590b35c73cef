"""Plan shapes the scan relies on at scale, read from ``explain('formatted')``."""

import re

from pyspark.sql import functions as F

from helpers import MARKED, formatted, sample_rules
from sigscan import jobs
from sigscan.plans import table_scan
from sigscan.sources import objects

SCHEMA = (
    "object_id long, path string, host string, source string, size_bytes long, content binary, "
    "read_error string, mtime timestamp, ingested_at timestamp"
)


def exchange_inputs(plan):
    """The Input column lists of every Exchange node in a formatted plan."""
    found = []
    for section in re.split(r"\n\(\d+\) ", plan):
        if section.startswith("Exchange") or section.startswith("BroadcastExchange"):
            m = re.search(r"Input \[\d+\]: \[([^\]]*)\]", section)
            found.append(m.group(1) if m else "")
    return found


def deliveries(spark, n=40):
    rows = [(i, f"/h/{i % 7}", "h", None, None, bytearray(MARKED if i % 5 == 0 else b"x" * i), None, None, None)
            for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_small_rule_sets_scan_in_the_jvm_and_never_shuffle_content(spark):
    rules = sample_rules(spark)
    plan = formatted(table_scan.scan_table(deliveries(spark), rules))
    assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    inputs = exchange_inputs(plan)
    assert inputs, "the reduction to current versions shuffles result rows"
    for cols in inputs:
        assert not re.search(r"\b_?content#", cols), cols


def test_large_rule_sets_use_one_python_pass_and_never_shuffle_content(spark):
    rules = sample_rules(spark)
    plan = formatted(table_scan.scan_table(deliveries(spark), rules, method="automaton"))
    assert plan.count("MapInArrow") >= 1
    inputs = exchange_inputs(plan)
    assert inputs
    for cols in inputs:
        assert not re.search(r"\b_?content#", cols), cols


def test_results_do_not_depend_on_partitioning_and_cover_every_path_once(spark):
    rules = sample_rules(spark)
    df = deliveries(spark, n=60)
    outs = []
    for n in (1, 3, 11):
        res = table_scan.results_table(table_scan.scan_table(df.repartition(n), rules))
        outs.append(sorted(tuple(r) for r in res.collect()))
    assert outs[0] == outs[1] == outs[2]
    paths = [r[0] for r in outs[0]]
    assert len(paths) == len(set(paths)) == df.select("path").distinct().count()


def test_content_of_old_versions_stays_where_it_is_read(spark, scratch):
    path = f"{scratch}/objects"
    rows = [(i, f"/h/{i % 9}", " H ", None, None, bytearray(b"v%d" % i) if i % 4 else None, None, None, None) for i in range(60)]
    table = spark.createDataFrame(rows * 2, SCHEMA)
    table.withColumn("ingested_at", F.timestamp_seconds("object_id")).repartition(5).write.parquet(path)
    table = spark.read.parquet(path)
    for df in (objects.read_objects(table), objects.measured(table, F.sha2("content", 256).alias("sha256"))):
        assert not [cols for cols in exchange_inputs(formatted(df)) if re.search(r"\bcontent#", cols)]
    assert {r.path: r.content for r in objects.read_objects(table).collect()} == {r[1]: r[5] for r in rows[-9:]}
    latest = {r.path: (r.object_id, r.versions, r.host) for r in objects.latest_object_versions(table).collect()}
    assert latest == {r[1]: (r[0], sum(x[1] == r[1] for x in rows), "h") for r in rows[-9:]}
    in_memory = spark.createDataFrame(table.collect(), table.schema)
    assert sorted(objects.read_objects(in_memory).collect()) == sorted(objects.read_objects(table).collect())


def test_matches_of_one_kind_shuffle_no_digests_of_deliveries(spark, data_dir):
    plan = formatted(jobs.match_sha256(spark, f"{data_dir}/sf0.001"))
    by_path = [s for s in re.split(r"\n\(\d+\) ", plan) if s.startswith("SortAggregate") and re.search(r"Keys \[1\]: \[path#", s)]
    assert by_path and not any(re.search(r"\b(md5|sha256|message)#", s) for s in by_path)
