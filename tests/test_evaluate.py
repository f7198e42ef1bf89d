"""Evaluation: the worked metric example, brute-force checks with ties, sweeps and policies."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from riskloom.operators import evaluate as ev

# Made-up (score, label) pairs of the worked example, two tied score pairs included.
EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.4, 1), (0.4, 0), (0.2, 0), (0.1, 0)]


def _scores(spark, rows, model="m"):
    return spark.createDataFrame([(model, i, lab, s) for i, (s, lab) in enumerate(rows)],
                                 "model string, id long, label int, score double")


def test_worked_example(spark):
    df = _scores(spark, EXAMPLE)
    assert ev.roc_auc(df, "model").first().roc_auc == pytest.approx(0.8)
    assert ev.average_precision(df, "model").first().average_precision == pytest.approx(0.722222, abs=1e-6)
    cc = ev.confusion_counts(df, 0.5, "model").first()
    assert (cc.tp, cc.fp, cc.fn, cc.tn) == (2, 2, 1, 3)
    k = {r.threshold: r for r in ev.kpi_sweep(df, by="model").collect()}
    assert k[0.5].recall == pytest.approx(0.6667) and k[0.5].precision == 0.5
    assert k[0.5].approval_rate == 0.5 and k[0.5].default_rate == 0.25
    assert k[0.95].precision == 0.0 and k[0.95].approval_rate == 1.0


def _brute_auc(rows):
    pos = [s for s, lab in rows if lab == 1]
    neg = [s for s, lab in rows if lab == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    total_pos = sum(lab for _, lab in rows)
    ap, prev_recall = 0.0, 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for x, lab in rows if x >= s and lab == 1)
        fp = sum(1 for x, lab in rows if x >= s and lab == 0)
        recall = tp / total_pos
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    return ap


def test_ranking_metrics_match_brute_force_across_buckets(spark):
    rng = random.Random(7)
    data = {}
    for model in ("a", "b", "c"):
        # Made-up scores with many ties (two decimals) and a skewed class balance.
        data[model] = [(round(rng.random(), 2), int(rng.random() < 0.2)) for _ in range(300)]
    df = None
    for model, rows in data.items():
        part = _scores(spark, rows, model)
        df = part if df is None else df.unionByName(part)
    auc = {r.model: r.roc_auc for r in ev.roc_auc(df, "model").collect()}
    ap = {r.model: r.average_precision for r in ev.average_precision(df, "model").collect()}
    for model, rows in data.items():
        assert auc[model] == pytest.approx(_brute_auc(rows), abs=1e-12)
        assert ap[model] == pytest.approx(_brute_ap(rows), abs=1e-12)
    binned = {r.model: r.roc_auc for r in ev.binned_roc_auc(df, "model").collect()}
    for model in data:
        assert abs(binned[model] - auc[model]) <= 0.01


def test_curves_are_monotone_and_complete(spark):
    df = _scores(spark, EXAMPLE)
    roc = sorted((r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(df, "model").collect())
    assert len(roc) == len({s for s, _ in EXAMPLE})
    for (_, f1, t1), (_, f2, t2) in zip(roc, roc[1:]):
        assert f1 >= f2 and t1 >= t2
    assert roc[0][1:] == (1.0, 1.0)
    pr = ev.pr_curve(df, "model").collect()
    assert all(r.baseline == pytest.approx(3 / 8) for r in pr)


def test_empty_class_gives_null(spark):
    df = _scores(spark, [(0.3, 0), (0.6, 0)])
    assert ev.roc_auc(df, "model").first().roc_auc is None
    assert ev.average_precision(df, "model").first().average_precision is None


def test_classification_report(spark):
    rows = {r.row_label: r for r in ev.classification_report(_scores(spark, EXAMPLE), 0.5, "model").collect()}
    assert rows["1"].precision == 0.5 and rows["1"].recall == pytest.approx(2 / 3) and rows["1"].support == 3
    assert rows["0"].precision == 0.75 and rows["0"].recall == pytest.approx(0.6) and rows["0"].support == 5
    assert rows["accuracy"].f1 == pytest.approx(5 / 8) and rows["accuracy"].precision is None
    assert rows["macro avg"].recall == pytest.approx((2 / 3 + 0.6) / 2)


def test_approval_never_falls_as_threshold_rises(spark):
    rng = random.Random(3)
    df = _scores(spark, [(rng.random(), int(rng.random() < 0.1)) for _ in range(500)])
    sweep = sorted((r.threshold, r.approval_rate) for r in ev.threshold_sweep(df, by="model").collect())
    assert [t for t, _ in sweep] == [i / 100 for i in range(10, 90, 5)]
    assert all(a1 <= a2 for (_, a1), (_, a2) in zip(sweep, sweep[1:]))


# A published threshold table of a boosted credit-scoring model (threshold, approval %, default rate %).
PUBLISHED = [(0.10, 6.19, 0.84), (0.15, 14.83, 1.07), (0.20, 24.70, 1.50), (0.25, 34.46, 1.90),
             (0.30, 43.44, 2.22), (0.35, 51.63, 2.65), (0.40, 58.87, 3.01), (0.45, 65.54, 3.40),
             (0.50, 71.35, 3.76), (0.55, 76.77, 4.24), (0.60, 81.76, 4.74), (0.65, 86.15, 5.27),
             (0.70, 90.13, 5.81), (0.75, 93.48, 6.34), (0.80, 96.16, 6.86), (0.85, 98.21, 7.42),
             (0.90, 99.48, 7.85), (0.95, 99.97, 8.05)]


def test_select_threshold_on_published_table(spark):
    rows = [("xgb", t, a / 100, d / 100, a / 100 >= 0.70 and d / 100 <= 0.07) for t, a, d in PUBLISHED]
    sweep = spark.createDataFrame(rows, "model string, threshold double, approval_rate double, "
                                        "default_rate double, passes boolean")
    picked = {r.policy: r.threshold for r in ev.select_threshold(sweep, "model").collect()}
    assert picked == {"approval": 0.80, "risk": 0.50}


def test_best_model_tie_goes_to_first_name(spark):
    metrics = spark.createDataFrame([("b", 0.7), ("a", 0.7), ("c", 0.6)], "model string, roc_auc double")
    assert ev.best_model(metrics).first().model == "a"


def test_calibration_table(spark):
    rng = random.Random(9)
    # Made-up calibrated scores: each row defaults with probability equal to its score.
    rows = []
    for _ in range(4000):
        s = rng.random()
        rows.append((s, int(rng.random() < s)))
    table = ev.calibration_table(_scores(spark, rows), by="model", bins=10).orderBy("bin").collect()
    assert len(table) == 10 and sum(r.rows for r in table) == 4000
    assert all(abs(r.mean_score - r.observed_rate) < 0.08 for r in table)
    whole = ev.calibration_table(_scores(spark, rows), by=None, bins=4).collect()
    assert sum(r.rows for r in whole) == 4000


def test_binned_auc_tells_scores_in_a_narrow_range_apart(spark):
    rng = np.random.default_rng(3)
    label = rng.integers(0, 2, 4000)
    score = 0.9 + 0.0003 * rng.random(4000) + 0.0003 * label * rng.random(4000)
    df = spark.createDataFrame(list(zip(["m"] * 4000, label.tolist(), score.tolist())), "model string, label int, score double")
    exact, binned = (f(df, "model").first().roc_auc for f in (ev.roc_auc, ev.binned_roc_auc))
    assert exact > 0.6 and abs(exact - binned) < 0.01
