"""Plan checks: row-level windows never run over a whole class or model in one partition."""

from __future__ import annotations

import random

from riskloom.operators import evaluate as ev
from riskloom.operators import prepare as P


def _windows(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Window [" in line]


def test_seeded_rank_windows_are_bucketed(spark):
    # Made-up applicants with a 1-in-13 positive class.
    df = spark.createDataFrame([(i, int(i % 13 == 0)) for i in range(1, 3001)], "SK_ID_CURR long, TARGET int")
    row_windows = [w for w in _windows(P.seeded_rank(df)) if "row_number" in w]
    assert row_windows and all("_bucket" in w for w in row_windows)


def test_exact_ranking_windows_are_bucketed(spark):
    rng = random.Random(1)
    # Made-up scores for two models.
    rows = [(m, i, int(rng.random() < 0.1), rng.random()) for m in ("a", "b") for i in range(2000)]
    scores = spark.createDataFrame(rows, "model string, id long, label int, score double")
    row_windows = [w for w in _windows(ev.cumulative_counts(scores, "model")) if "_score" in w]
    assert row_windows and all("_bucket" in w for w in row_windows)
