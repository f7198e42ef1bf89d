"""Tree ensembles as arrays: node tables, margins and exact Shapley values.

An ensemble is a fitted parameter of bounded size (rounds × nodes). It is
stored as a table with one row per node, collected once and shipped to the
executors inside the Pandas functions, which evaluate Arrow batches of rows
with NumPy.

``tree_shap`` is path-dependent TreeSHAP (Lundberg et al., 2020), written to
process a whole batch of rows per tree walk: the walk over nodes is the
same for every row, only the "one fractions" (whether a row follows a split)
differ, so each path weight is a vector over the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

NODE_SCHEMA = ("model int, tree int, node int, feature int, threshold double, left int, right int, value double, "
               "cover double, gain double, missing_left boolean")


@dataclass
class Tree:
    """One binary tree with its root at node 0; children are -1 at leaves.

    A row goes left when x[feature] <= threshold; a missing value (NaN) goes
    left where ``missing_left`` is true, else right.
    """
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    missing_left: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.missing_left is None:
            self.missing_left = np.zeros(len(self.feature), bool)

    def goes_left(self, node, x: np.ndarray) -> np.ndarray:
        """Whether values ``x`` of the node's feature (of each row's node, if given as an array) go left."""
        return np.where(np.isnan(x), self.missing_left[node], x <= self.threshold[node])

    def compact(self) -> Tree:
        """The same tree without nodes that the root does not reach."""
        order = [0]
        for node in order:
            if self.left[node] >= 0:
                order += [int(self.left[node]), int(self.right[node])]
        number = np.full(len(self.feature) + 1, -1, np.int64)
        number[order] = np.arange(len(order))
        return Tree(self.feature[order], self.threshold[order], number[self.left[order]], number[self.right[order]],
                    self.value[order], self.cover[order], self.gain[order], self.missing_left[order])


@dataclass
class Forest:
    """A weighted sum of trees: margin(x) = Σ weight_t · tree_t(x)."""
    trees: list[Tree]
    weights: np.ndarray
    n_features: int

    def prefix(self, rounds: int) -> Forest:
        return Forest(self.trees[:rounds], self.weights[:rounds], self.n_features)


def save_forest(spark: SparkSession, forests: Sequence[Forest], path: str, first: int = 0) -> None:
    """Write the nodes of one or several ensembles as one Parquet table (a new folder).

    ``first`` is the number of the first tree, where an ensemble is written in parts.
    """
    parts = [pd.DataFrame({
        "model": m, "tree": first + t, "node": np.arange(len(tree.feature)), "feature": tree.feature,
        "threshold": tree.threshold, "left": tree.left, "right": tree.right, "value": w * tree.value,
        "cover": tree.cover, "gain": tree.gain, "missing_left": tree.missing_left})
        for m, forest in enumerate(forests) for t, (tree, w) in enumerate(zip(forest.trees, forest.weights))]
    spark.createDataFrame(pd.concat(parts), NODE_SCHEMA).coalesce(1).write.parquet(path)


def load_forest(spark: SparkSession, paths: str | list[str], n_features: int, model: int = 0) -> Forest:
    """Read one ensemble written by ``save_forest``, in one or several parts."""
    nodes = spark.read.parquet(*([paths] if isinstance(paths, str) else paths)).where(F.col("model") == model).toPandas().sort_values(["tree", "node"])
    trees = [Tree(*[t[c].to_numpy(np.int64 if c in ("feature", "left", "right") else float) for c in
                    ("feature", "threshold", "left", "right", "value", "cover", "gain")], t["missing_left"].to_numpy(bool))
             for _, t in nodes.groupby("tree")]
    return Forest(trees, np.ones(len(trees)), n_features)


def tree_predict(tree: Tree, X: np.ndarray) -> np.ndarray:
    """Leaf value reached by each row of X."""
    node = np.zeros(X.shape[0], dtype=np.int64)
    rows = np.arange(X.shape[0])
    while True:
        rows = rows[tree.left[node[rows]] >= 0]
        if not len(rows):
            return tree.value[node]
        at = node[rows]
        node[rows] = np.where(tree.goes_left(at, X[rows, tree.feature[at]]), tree.left[at], tree.right[at])


def staged_margins(forest: Forest, X: np.ndarray) -> np.ndarray:
    """(rows × rounds) cumulative margins: column r is the margin of the first r+1 trees."""
    out = np.empty((X.shape[0], len(forest.trees)))
    total = np.zeros(X.shape[0])
    for t, (tree, w) in enumerate(zip(forest.trees, forest.weights)):
        total = total + w * tree_predict(tree, X)
        out[:, t] = total
    return out


def margin(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Ensemble margin per row."""
    total = np.zeros(X.shape[0])
    for tree, w in zip(forest.trees, forest.weights):
        total += w * tree_predict(tree, X)
    return total


def expected_value(tree: Tree) -> float:
    """Expected output when every split is followed in proportion to its training rows.

    Uses the same cover ratios as ``tree_shap``, so base value plus the
    Shapley values always adds up to the tree's output.
    """
    def walk(node: int) -> float:
        if tree.left[node] < 0:
            return float(tree.value[node])
        lc, rc = int(tree.left[node]), int(tree.right[node])
        cover = tree.cover[node] if tree.cover[node] > 0 else 1.0
        return (tree.cover[lc] * walk(lc) + tree.cover[rc] * walk(rc)) / cover

    return walk(0)


# --- path-dependent TreeSHAP, vectorised over a batch of rows -------------------------------

def _extend(path, zero, one, feature):
    depth = len(path)
    n = one.shape[0]
    path.append([feature, zero, one, np.ones(n) if depth == 0 else np.zeros(n)])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] = path[i + 1][3] + one * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = zero * path[i][3] * (depth - i) / (depth + 1)


def _unwind(path, i):
    last = len(path) - 1
    one, zero = path[i][2], path[i][1]
    carry = path[last][3].copy()
    hot = one != 0
    safe_one = np.where(hot, one, 1.0)
    for j in range(last - 1, -1, -1):
        keep = path[j][3].copy()
        w_hot = carry * (last + 1) / ((j + 1) * safe_one)
        w_cold = path[j][3] * (last + 1) / (zero * (last - j)) if zero != 0 else np.zeros_like(keep)
        path[j][3] = np.where(hot, w_hot, w_cold)
        carry = np.where(hot, keep - path[j][3] * zero * (last - j) / (last + 1), carry)
    for j in range(i, last):
        path[j][0], path[j][1], path[j][2] = path[j + 1][0], path[j + 1][1], path[j + 1][2]
    path.pop()


def _unwound_sum(path, i):
    last = len(path) - 1
    one, zero = path[i][2], path[i][1]
    hot = one != 0
    safe_one = np.where(hot, one, 1.0)
    total = np.zeros_like(one)
    carry = path[last][3].copy()
    for j in range(last - 1, -1, -1):
        t_hot = carry * (last + 1) / ((j + 1) * safe_one)
        t_cold = (path[j][3] / zero) / ((last - j) / (last + 1)) if zero != 0 else np.zeros_like(total)
        total = total + np.where(hot, t_hot, t_cold)
        carry = np.where(hot, path[j][3] - t_hot * zero * (last - j) / (last + 1), carry)
    return total


def tree_shap(tree: Tree, X: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` × the exact Shapley values of one tree for each row of X into ``phi``."""
    n = X.shape[0]

    def recurse(node, path, zero, one, feature):
        path = [[e[0], e[1], e[2], e[3].copy()] for e in path]
        _extend(path, zero, one, feature)
        if tree.left[node] < 0:
            v = tree.value[node] * scale
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                phi[:, path[i][0]] += w * (path[i][2] - path[i][1]) * v
            return
        d = int(tree.feature[node])
        go_left = tree.goes_left(node, X[:, d]).astype(float)
        in_zero, in_one = 1.0, np.ones(n)
        for k in range(1, len(path)):
            if path[k][0] == d:
                in_zero, in_one = path[k][1], path[k][2]
                _unwind(path, k)
                break
        lc, rc = int(tree.left[node]), int(tree.right[node])
        cover = tree.cover[node] if tree.cover[node] > 0 else 1.0
        recurse(lc, path, in_zero * tree.cover[lc] / cover, in_one * go_left, d)
        recurse(rc, path, in_zero * tree.cover[rc] / cover, in_one * (1.0 - go_left), d)

    recurse(0, [], 1.0, np.ones(n), -1)


def forest_shap(forest: Forest, X: np.ndarray, output_scale: float = 1.0) -> tuple[np.ndarray, float]:
    """Shapley values (rows × features) and base value of ``output_scale`` × margin."""
    phi = np.zeros((X.shape[0], forest.n_features))
    base = 0.0
    for tree, w in zip(forest.trees, forest.weights):
        tree_shap(tree, X, phi, scale=w * output_scale)
        base += w * output_scale * expected_value(tree)
    return phi, base
