"""Tree attributions: the worked example, subset enumeration and additivity."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from riskloom.operators.trees import Forest, Tree, forest_shap, margin, staged_margins


def _example_tree():
    # x0 <= 0.5 -> 0 (50 rows); else x1 <= 0.5 -> 1 (30 rows) else 3 (20 rows).
    return Tree(feature=np.array([0, -1, 1, -1, -1]), threshold=np.array([0.5, 0, 0.5, 0, 0]),
                left=np.array([1, -1, 3, -1, -1]), right=np.array([2, -1, 4, -1, -1]),
                value=np.array([0, 0, 0, 1, 3.0]), cover=np.array([100, 50, 50, 30, 20.0]), gain=np.zeros(5))


def test_worked_example():
    phi, base = forest_shap(Forest([_example_tree()], np.array([1.0]), 2), np.array([[1.0, 1.0]]))
    assert base == pytest.approx(0.9)
    assert phi[0].tolist() == pytest.approx([1.2, 0.9])


def _random_tree(rng, p, depth):
    feat, thr, left, right, val, cov = [], [], [], [], [], []

    def build(d, rows):
        i = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), val.append(0.0), cov.append(rows)
        if d < depth and rows > 1:
            feat[i], thr[i] = int(rng.integers(p)), float(rng.random())
            split = int(rng.integers(1, rows))
            left[i] = build(d + 1, split)
            right[i] = build(d + 1, rows - split)
        else:
            val[i] = float(rng.normal())
        return i

    build(0, 1000)
    return Tree(np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(val),
                np.array(cov, dtype=float), np.zeros(len(feat)))


def _conditional(tree, x, subset, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    d = tree.feature[node]
    lc, rc = tree.left[node], tree.right[node]
    if d in subset:
        return _conditional(tree, x, subset, lc if x[d] <= tree.threshold[node] else rc)
    return (tree.cover[lc] * _conditional(tree, x, subset, lc)
            + tree.cover[rc] * _conditional(tree, x, subset, rc)) / tree.cover[node]


def test_matches_subset_enumeration_and_adds_up():
    rng = np.random.default_rng(11)
    p = 4
    trees = [_random_tree(rng, p, 4) for _ in range(3)]
    forest = Forest(trees, np.array([1.0, 0.5, 0.25]), p)
    X = rng.random((6, p))
    phi, base = forest_shap(forest, X, output_scale=2.0)
    for r in range(X.shape[0]):
        expected = np.zeros(p)
        for tree, w in zip(trees, forest.weights):
            for i in range(p):
                others = [j for j in range(p) if j != i]
                for k in range(p):
                    for subset in itertools.combinations(others, k):
                        weight = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                        expected[i] += 2.0 * w * weight * (_conditional(tree, X[r], set(subset) | {i})
                                                           - _conditional(tree, X[r], set(subset)))
        assert np.abs(expected - phi[r]).max() < 1e-9
    assert np.abs(base + phi.sum(axis=1) - 2.0 * margin(forest, X)).max() < 1e-9
    assert np.allclose(staged_margins(forest, X)[:, -1], margin(forest, X))
