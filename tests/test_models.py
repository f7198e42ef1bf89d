"""Models: logistic optimum, boosted truncation, early-stopping rule and bundle round trip."""

from __future__ import annotations

import dataclasses
import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from riskloom.operators import evaluate as ev
from riskloom.operators import models as M
from riskloom.operators.boosting import stopping_round


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(21)
    n = 600
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=1.0, size=n) > 1.2).astype(int)
    cat = np.where(rng.random(n) < 0.5, "u", "v")
    # Made-up applicants: three numeric inputs (some missing) and one text input.
    rows = [(i, int(y[i]), None if i % 17 == 0 else float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), str(cat[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double, c double, t string")
    feats, cats, nums, vocab = M.fit_vocab(df)
    prep0 = M.Prep(feats, cats, nums, vocab)
    encoded = M.encode(df, prep0).cache()
    return encoded, M.fit_fill_and_scale(encoded, prep0)


def test_logistic_reaches_the_stated_optimum(labelled):
    encoded, prep = labelled
    model = M.fit_logistic(encoded, prep, dataclasses.replace(M.LOGISTIC_PRESET, tol=1e-12))
    pdf = M.linear_input(encoded, prep).select(vector_to_array("features").alias("x"), "TARGET").toPandas()
    X = np.stack(pdf.x.to_numpy())
    y = pdf.TARGET.to_numpy()
    n1, n = y.sum(), len(y)
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    c = M.LOGISTIC_PRESET.c
    Z = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(Z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ beta))
        reg = np.r_[beta[:-1], 0.0]
        grad = reg + c * Z.T @ (w * (p - y))
        hess = np.diag(np.r_[np.ones(X.shape[1]), 0.0]) + c * (Z * (w * p * (1 - p))[:, None]).T @ Z
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(model.coefficients.toArray(), beta[:-1], atol=1e-5)
    assert model.intercept == pytest.approx(beta[-1], abs=1e-5)


def test_logistic_needs_few_passes_for_inputs_that_resemble_each_other(spark):
    # Made-up applicants whose inputs are one common factor with a little of their own.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 1)) + 0.01 * rng.normal(size=(400, 6))
    y = (x[:, 0] + 20 * (x[:, 1] - x[:, 2]) + rng.normal(size=400) > 0.5).astype(int)
    names = [f"x{j}" for j in range(6)]
    encoded = spark.createDataFrame([(int(t), *map(float, row)) for t, row in zip(y, x)],
                                    "TARGET int, " + ", ".join(f"{c} double" for c in names))
    prep = M.fit_fill_and_scale(encoded, M.Prep(names, [], names, {}))
    model = M.fit_logistic(encoded, prep, M.LogisticPreset(c=1e4, max_iter=15))
    Z = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(400)])
    beta = np.append(model.coefficients.toArray(), model.intercept)
    weight = np.where(y == 1, 200 / y.sum(), 200 / (400 - y.sum()))
    slope = np.append(beta[:-1], 0.0) / 1e4 + Z.T @ (weight * (1 / (1 + np.exp(-Z @ beta)) - y))
    assert np.abs(slope).max() < 1e-6


def test_stopping_rule():
    trace = [(r, 0.6 + 0.01 * min(r, 10)) for r in range(1, 80)]
    assert stopping_round(trace, patience=50, limit=500) == (60, 10)
    assert stopping_round(trace[:30], patience=50, limit=500) == (None, 10)
    assert stopping_round(trace[:30], patience=50, limit=30) == (30, 10)


def test_bundle_round_trip_scores_identically(spark, labelled, scratch):
    encoded, prep = labelled
    models = {"lr": M.fit_logistic(encoded, prep),
              "xgb": M.fit_boosted(encoded, None, prep, dataclasses.replace(
                  M.XGB_PRESET, max_rounds=6, max_depth=3, min_child_hessian=1.0), os.path.join(scratch, "training"),
                  early_stopping=False).model}
    path = os.path.join(scratch, "bundle")
    M.save_bundle(spark, M.Bundle(prep, models, {"models": list(models)}), path)
    loaded = M.load_bundle(spark, path)
    before = M.score_encoded(models, prep, encoded).orderBy("SK_ID_CURR").toPandas()
    after = M.score_encoded(loaded.models, loaded.prep, encoded.repartition(3)).orderBy("SK_ID_CURR").toPandas()
    assert np.allclose(before.drop(columns="SK_ID_CURR").to_numpy(), after.drop(columns="SK_ID_CURR").to_numpy(),
                       atol=0, rtol=0)


def test_models_learn_a_planted_signal(spark, labelled, scratch):
    encoded, prep = labelled
    held_out = encoded.where("SK_ID_CURR % 4 = 0")
    train = encoded.where("SK_ID_CURR % 4 <> 0")
    forest = M.fit_forest(train, prep, dataclasses.replace(M.FOREST_PRESET, num_trees=60, min_rows_per_leaf=10))
    depth_wise = M.fit_boosted(train, held_out, prep, dataclasses.replace(
        M.XGB_PRESET, max_rounds=40, patience=10, min_child_hessian=5.0), f"{scratch}/depth")
    leaf_wise = M.fit_boosted(train, held_out, prep, dataclasses.replace(
        M.LGB_PRESET, max_rounds=40, patience=10, min_rows_per_leaf=10), f"{scratch}/leaf")
    linear = M.fit_logistic(train, prep)
    scored = M.score_encoded({"lr": linear, "rf": forest, "xgb": depth_wise.model, "lgb": leaf_wise.model}, prep,
                             held_out, keep=("SK_ID_CURR", "TARGET"))
    long = scored.unpivot(["SK_ID_CURR", "TARGET"], ["TARGET_lr", "TARGET_rf", "TARGET_xgb", "TARGET_lgb"], "model",
                          "score")
    auc = {r.model: r.roc_auc for r in ev.roc_auc(long, "model", "TARGET", "score").collect()}
    assert all(value > 0.7 for value in auc.values()), auc
    assert 1 <= depth_wise.best_round <= depth_wise.stop_round <= 40
