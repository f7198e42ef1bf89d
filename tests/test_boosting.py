"""Boosting: splits worked by hand, missing values, leaf limits, row order, resumed and parallel trainings."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import evaluate as ev
from riskloom.operators import boosting
from riskloom.operators.boosting import BoostPreset, GrowingTree, Training, block_of, grow_trees
from riskloom.operators.trees import margin

ONE_SPLIT = BoostPreset("one split", max_rounds=1, step_size=1.0, max_depth=1, weight_mode="ratio", l2=0.0)


@pytest.fixture(scope="module")
def people(spark):
    """Made-up applicants: a, b and c are inputs, a is missing for a seventh, most of whom default."""
    rng = np.random.default_rng(5)
    n = 3000
    x = rng.normal(size=(n, 3))
    missing = np.arange(n) % 7 == 0
    risk = np.where(missing, 1.5, x[:, 0]) + x[:, 1] * (x[:, 2] > 0)
    y = (risk + rng.normal(scale=0.7, size=n) > 1.3).astype(int)
    rows = [(i, int(y[i]), None if missing[i] else float(x[i, 0]), float(x[i, 1]), float(x[i, 2])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, TARGET int, a double, b double, c double").withColumn(
        "held_out", F.when(F.col("id") % 5 == 0, 0).otherwise(-1)).cache()


def fit(spark, rows, path, preset, features=("a", "b", "c"), **options):
    training = Training(spark, path, features, preset)
    training.prepare(rows, "id", "TARGET")
    return training.run(**options)


def test_one_split_worked_by_hand(spark, scratch):
    # Four rows at p = 0.5: gradients 0.5, 0.5, 0.5 and -0.5 x 3 (the positive weighs 3), hessians 0.25 and 0.75.
    rows = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0), (4, 1, None)], "id long, TARGET int, a double") \
        .withColumn("held_out", F.lit(-1))
    tree = fit(spark, rows, f"{scratch}/t", ONE_SPLIT, ["a"], early_stopping=False).model.trees[0]
    # All known values on one side, the missing one on the other: -G/H is -1.5/0.75 and 1.5/0.75.
    assert margin_of(tree, [1.0, 3.0, np.nan]) == pytest.approx([-2.0, -2.0, 2.0])
    assert tree.gain[0] == pytest.approx(1.5 ** 2 / 0.75 * 2)


def margin_of(tree, values):
    from riskloom.operators.trees import tree_predict
    return tree_predict(tree, np.array(values)[:, None]).tolist()


def test_child_hessian_of_fifty():
    """One feature with three bins and no missing values; hessians 40, 30 and 90."""
    sums = np.zeros((1, 4, 3))
    sums[0, :3] = [[-30.0, 40.0, 160], [5.0, 30.0, 120], [25.0, 90.0, 360]]
    preset = BoostPreset("hessian", 1, 1.0, max_depth=1, min_child_hessian=50.0)
    tree = GrowingTree(preset, np.array([0]), unit=1.0)
    tree.receive(sums[None])
    # The best cut by gain is after the first bin, but its hessian is only 40.
    assert tree.split[0].cut == 1
    free = GrowingTree(dataclasses.replace(preset, min_child_hessian=0.0), np.array([0]), unit=1.0)
    free.receive(sums[None])
    assert free.split[0].cut == 0


def test_leaf_limit_equals_splitting_one_leaf_at_a_time():
    """Bins with invented gradients; a plain best-first search over the bins finds the same leaves."""
    rng = np.random.default_rng(3)
    g, h = np.rint(rng.normal(size=64) * 100), np.rint(rng.random(64) * 50 + 10)
    preset = BoostPreset("leaves", 1, 1.0, max_leaves=9, l1=0.1, l2=0.1)
    tree = GrowingTree(preset, np.array([0]), unit=1.0)
    while not tree.done:
        model, sums = tree.tree(final=False), []
        for node in tree.waiting:
            lo, hi = bin_range(model, node)
            own = np.zeros((1, 65, 3))
            own[0, lo:hi] = np.stack([g[lo:hi], h[lo:hi], np.full(hi - lo, 5.0)], axis=1)
            sums.append(own)
        tree.receive(np.stack(sums))

    def strength(lo, hi):
        return max(abs(g[lo:hi].sum()) - 0.1, 0.0) ** 2 / (h[lo:hi].sum() + 0.1)

    leaves = [(0, 64)]
    while len(leaves) < 9:
        gain, lo, cut, hi = max((strength(lo, c) + strength(c, hi) - strength(lo, hi), lo, c, hi)
                                for lo, hi in leaves for c in range(lo + 1, hi))
        leaves.remove((lo, hi))
        leaves += [(lo, cut), (cut, hi)]
    grown = tree.tree()
    assert sorted(bin_range(grown, i) for i in range(len(grown.left)) if grown.left[i] < 0) == sorted(leaves)


def bin_range(tree, node):
    ranges = {0: (0, 64)}
    for i in range(len(tree.left)):
        if tree.left[i] >= 0:
            lo, hi = ranges[i]
            cut = int(tree.threshold[i]) + 1
            ranges[int(tree.left[i])], ranges[int(tree.right[i])] = (lo, cut), (cut, hi)
    return ranges[node]


PRESET = BoostPreset("small", max_rounds=12, step_size=0.3, max_leaves=12, min_rows_per_leaf=20, l1=0.1, l2=0.1,
                     row_sampling=0.8, feature_sampling=0.7, rounds_per_save=4, patience=50)


def test_resumed_and_rearranged_trainings_give_the_same_model(spark, people, scratch):
    whole = fit(spark, people, f"{scratch}/whole", PRESET)
    assert fit(spark, people, f"{scratch}/broken", PRESET, break_after=4) is None
    rounds = spark.read.parquet(f"{scratch}/broken/progress").count()
    resumed = fit(spark, people, f"{scratch}/broken", PRESET)
    assert rounds == 2 and spark.read.parquet(f"{scratch}/broken/progress").count() == 4
    shuffled = fit(spark, people.repartition(7, "c"), f"{scratch}/shuffled", PRESET)
    X = people.select("a", "b", "c").toPandas().to_numpy(dtype=float)
    want = margin(whole.model, X)
    assert np.array_equal(want, margin(resumed.model, X)) and np.array_equal(want, margin(shuffled.model, X))
    assert whole.trace == resumed.trace


def test_deep_tree_takes_two_jobs_and_equals_one_grown_level_by_level(spark, people, scratch, monkeypatch):
    Training(spark, f"{scratch}/t", ["a", "b", "c"], PRESET).prepare(people, "id", "TARGET")
    state = spark.read.parquet(f"{scratch}/t/rows_0").rdd.map(block_of).cache()
    preset = dataclasses.replace(PRESET, max_leaves=30, min_rows_per_leaf=5)

    def grow(group):
        spark.sparkContext.setJobGroup(group, group)
        tree = grow_trees(state, preset, 1, 3, [(1.0, 2.0)], 2.0 ** 30)[0].tree()
        return tree, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    tree, jobs = grow("subtrees")
    monkeypatch.setattr(boosting, "ROWS_PER_SUBTREE", 0)
    level_by_level, more_jobs = grow("levels")
    assert jobs == 2 < more_jobs
    assert all(np.array_equal(getattr(tree, name), getattr(level_by_level, name)) for name in vars(tree))


def test_trace_is_the_auc_of_the_scored_rows(spark, people, scratch):
    result = fit(spark, people, f"{scratch}/t", PRESET)
    held = people.where("held_out = 0").toPandas()
    scores = margin(result.model, held[["a", "b", "c"]].to_numpy(dtype=float))
    bad, good = scores[held.TARGET == 1], scores[held.TARGET == 0]
    want = np.mean((bad[:, None] > good) + 0.5 * (bad[:, None] == good))
    assert dict(result.trace)[result.best_round] == pytest.approx(want) and want > 0.8


def test_rows_are_spread_over_the_cores(spark, scratch):
    # 35,000 made-up rows in one partition: four cores share them.
    rows = spark.range(0, 35_000, 1, 1).selectExpr("id", "CAST(id % 3 = 0 AS int) AS TARGET", "id / 7 AS a", "-1 AS held_out")
    Training(spark, f"{scratch}/t", ["a"], PRESET).prepare(rows, "id", "TARGET")
    blocks = spark.read.parquet(f"{scratch}/t/rows_0").selectExpr("length(labels) AS n").collect()
    assert len(blocks) == 4 and sum(b.n for b in blocks) == 35_000


def test_folds_grow_side_by_side_as_they_would_alone(spark, people, scratch):
    preset = dataclasses.replace(PRESET, max_rounds=4)
    folds = people.withColumn("held_out", (F.col("id") % 3).cast("int"))
    together = Training(spark, f"{scratch}/all", ["a", "b", "c"], preset, models=3)
    together.prepare(folds, "id", "TARGET")
    together.run(early_stopping=False)
    assert {r.fold: r.roc_auc > 0.7 for r in ev.roc_auc(together.held_out_scores(), "fold").collect()} == {
        0: True, 1: True, 2: True}
    trees = [together.forest(1, model).trees[0] for model in (0, 1)]
    assert not np.array_equal(trees[0].cover, trees[1].cover)
