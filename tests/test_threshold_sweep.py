"""The threshold sweep against plain Python, with many scores and with a very large one."""

import random

from sigscan.operators import analytics


def swept(spark, scores):
    rows = [("clean", s) for s in scores] + [("infected", 7), ("clean", None)]
    return analytics.threshold_sweep(spark.createDataFrame(rows, "status string, heuristic_score bigint"))


def test_every_threshold_is_counted(spark):
    pick = random.Random(2)
    for scores in ([pick.randint(-5, 900) ** 2 // 9 for _ in range(2000)], [-3, -3], [0], []):
        got = sorted(tuple(r) for r in swept(spark, scores).collect())
        top = max(scores, default=-1)
        at = [0] * (top + 2)
        for s in scores:
            if s >= 0:
                at[s] += 1
        for t in range(top, -1, -1):
            at[t] += at[t + 1]
        assert got == [(t, at[t], len(scores) - at[t]) for t in range(top + 1)]


def test_a_very_large_score_is_no_single_row(spark):
    scores = [0, 3, 3, 10**10]
    got = swept(spark, scores).take(1000)
    assert len(got) == 1000
    assert all((r.suspicious, r.clean) == (sum(s >= r.threshold for s in scores), sum(s < r.threshold for s in scores)) for r in got)
