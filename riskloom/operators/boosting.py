"""Second-order gradient boosting over histograms, for data of any size.

Every round fits one tree to the gradients g and hessians h of the log loss.
Features are cut into at most 64 bins once. For each open node the executors
add up g, h and the row count per feature and bin; only these sums, whose size
depends on nodes, features and bins but not on rows, reach the driver, which
picks the best split of each node. Missing values have a bin of their own and
go to the side that lowers the loss more.

A tree is grown best leaf first. A depth limit alone gives the depth-wise
form, a leaf limit the leaf-wise form. Leaves that may still be split are
evaluated together, so the first levels take one pass each. Once every open
node has few enough rows for one task, its rows are brought together and the
tasks grow all that is below these nodes, in one more job however deep the
tree gets. The result is the same as when one leaf is split at a time.

Gradients are rounded to a power of two so small that all their sums are exact.
The model therefore depends on the rows alone, not on their order or
partitioning. Rows are drawn by a hash of their key and the round.

The rows are spread over all cores, since a round is a series of short passes.
Scores are kept beside the rows. Every ``rounds_per_save`` rounds they are
written to storage together with the new trees, which also cuts the lineage.
A training that was broken off continues from there; no saved round is fitted
again. Several models on the same rows (the folds of a cross-validation) grow
side by side in the same passes.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.trees import Forest, Tree, load_forest, save_forest
from riskloom.session import ensure_package_on_executors, path_exists

BIN_SAMPLE_ROWS = 20_000    # rows, drawn by key, whose quantiles set the bin edges
ROWS_PER_BLOCK = 100_000    # rows that a task works on at a time
ROWS_PER_PARTITION = 500_000
ROWS_PER_TASK = 10_000      # fewer rows are not worth a task of their own
ROWS_PER_SUBTREE = 100_000  # most rows of a node below which one task grows the tree
ROWS_PER_CHUNK = 4_096      # rows whose bins are counted at a time, so that they stay in the processor's cache
ROUNDS_PER_STEP = 5         # rounds after which scores are derived from newer ones
SUMS_AT_ONCE = 16           # partitions whose sums are added up in one step
SCORE_RANGES = 16           # ranges per unit of log-odds in which held-out scores are ranked
BLOCK_SCHEMA = "draws binary, labels binary, held_out binary, bins binary, margins binary"


@dataclass(frozen=True)
class BoostPreset:
    """Settings of one gradient-boosting configuration."""
    name: str
    max_rounds: int
    step_size: float
    max_depth: int | None = None
    max_leaves: int | None = None
    min_rows_per_leaf: int = 1
    min_child_hessian: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    weight_mode: str = "balanced"
    seed: int = 42
    patience: int = 50
    max_bins: int = 64
    rounds_per_save: int = 25


@dataclass
class Block:
    """Some rows as arrays: bins are (features × rows), margins (models × rows).

    Model m is fitted on the rows whose ``held_out`` is not m.
    """
    draws: np.ndarray
    labels: np.ndarray
    held_out: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    def to_row(self) -> tuple:
        return tuple(np.ascontiguousarray(a).tobytes()
                     for a in (self.draws, self.labels, self.held_out, self.bins, self.margins))


def block_of(row) -> Block:
    labels = np.frombuffer(row["labels"], np.int8)
    n = len(labels)
    return Block(np.frombuffer(row["draws"], np.uint64), labels, np.frombuffer(row["held_out"], np.int16),
                 np.frombuffer(row["bins"], np.uint8).reshape(-1, n),
                 np.frombuffer(row["margins"], np.float64).reshape(-1, n))


# --- bins ------------------------------------------------------------------------------------

def bin_edges(rows: DataFrame, features: Sequence[str], key: str, total: int, max_bins: int,
              seed: int) -> list[np.ndarray]:
    """Upper bin edges per feature: quantiles over ``BIN_SAMPLE_ROWS`` rows drawn by a hash of the key.

    All rows take part in training; the sample only places the edges. It has a
    fixed size and is the only part of the data that reaches the driver.
    """
    share = min(1.0, BIN_SAMPLE_ROWS / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < F.lit(int(math.ceil(share * 1e6))))
    sample = drawn.select(*features).toPandas()
    edges = []
    for name in features:
        values = sample[name].to_numpy(dtype=float)
        values = np.sort(values[~np.isnan(values)])
        distinct = np.unique(values)
        if len(distinct) > max_bins:
            distinct = np.unique(np.append(values[(np.arange(1, max_bins) * len(values)) // max_bins], distinct[-1]))
        edges.append(distinct[:-1])
    return edges


def _to_blocks(batches: Iterator[pd.DataFrame], names: list[str], edges: list[np.ndarray], missing: int,
               models: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []

    def flush() -> pd.DataFrame:
        rows = pd.concat(held)
        held.clear()
        bins = np.empty((len(names), len(rows)), np.uint8)
        for j, name in enumerate(names):
            x = rows[name].to_numpy(dtype=float, na_value=np.nan)
            bins[j] = np.where(np.isnan(x), missing, np.searchsorted(edges[j], x, side="left"))
        block = Block(rows["_draw"].to_numpy(np.int64).view(np.uint64), rows["_label"].to_numpy(np.int8),
                      rows["_held_out"].to_numpy(np.int16), bins, np.zeros((models, len(rows))))
        return pd.DataFrame([block.to_row()], columns=["draws", "labels", "held_out", "bins", "margins"])

    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= ROWS_PER_BLOCK:
            yield flush()
    if held:
        yield flush()


# --- the executors' part: sums per node, feature and bin -------------------------------------

def _leaf_of(tree: Tree, bins: np.ndarray, missing: int) -> np.ndarray:
    """The node that each row of a binned block ends in; ``tree.threshold`` holds bin numbers."""
    node = np.zeros(bins.shape[1], np.int64)
    rows = np.arange(bins.shape[1])
    while True:
        inner = tree.left[node[rows]] >= 0
        rows = rows[inner]
        if not len(rows):
            return node
        at = node[rows]
        b = bins[tree.feature[at], rows]
        left = np.where(b == missing, tree.missing_left[at], b <= tree.threshold[at])
        node[rows] = np.where(left, tree.left[at], tree.right[at])


def _drawn(draws: np.ndarray, round_number: int, share: float) -> np.ndarray:
    """A reproducible draw of ``share`` of the rows, fixed by each row's hash and the round."""
    if share >= 1.0:
        return np.ones(len(draws), bool)
    x = draws + np.uint64((round_number * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) < np.uint64(int(share * 2**64))


@dataclass
class Request:
    """What one pass computes for one model: histograms of ``nodes`` of its growing tree."""
    model: int
    tree: Tree
    nodes: list[int]
    features: np.ndarray
    weights: tuple[float, float]
    unit: float


def _gradients(block: Block, request: Request, round_number: int, share: float,
               width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The drawn rows in the request's nodes: their numbers, the place of their node, gradients and hessians."""
    slot_of = np.full(len(request.tree.left), -1, np.int64)
    slot_of[request.nodes] = np.arange(len(request.nodes))
    slot = slot_of[_leaf_of(request.tree, block.bins, width - 1)]
    rows = np.flatnonzero((slot >= 0) & (block.held_out != request.model) & _drawn(block.draws, round_number, share))
    y = block.labels[rows]
    weight = np.where(y == 1, request.weights[1], request.weights[0])
    p = 1.0 / (1.0 + np.exp(-block.margins[request.model, rows]))
    return rows, slot[rows], np.rint(weight * (p - y) * request.unit), np.rint(weight * p * (1.0 - p) * request.unit)


def _block_sums(block: Block, request: Request, round_number: int, share: float, width: int) -> np.ndarray:
    rows, slot, g, h = _gradients(block, request, round_number, share, width)
    base, size = slot * width, len(request.nodes) * width
    out = np.empty((len(request.nodes), len(request.features), width, 3))
    for j, f in enumerate(request.features):
        at = base + block.bins[f, rows]
        for k, values in enumerate((g, h, None)):
            out[:, j, :, k] = np.bincount(at, values, size).reshape(-1, width)
    return out


def _partition_sums(blocks: Iterator[Block], requests: list[Request], round_number: int, share: float,
                    width: int) -> Iterator[list[np.ndarray]]:
    total = None
    for block in blocks:
        sums = [_block_sums(block, r, round_number, share, width) for r in requests]
        total = sums if total is None else _add(total, sums)
    if total is not None:
        yield total


def _add(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    return [x + y for x, y in zip(a, b)]


def _with_trees(block: Block, rounds: list[list[Tree]], missing: int) -> Block:
    margins = block.margins
    for trees in rounds:
        margins = margins + np.stack([t.value[_leaf_of(t, block.bins, missing)] for t in trees])
    return Block(block.draws, block.labels, block.held_out, block.bins, margins)


def _total(sums: RDD) -> list[np.ndarray]:
    """The partitions' sums added up; for few partitions without a shuffle."""
    return sums.reduce(_add) if sums.getNumPartitions() <= SUMS_AT_ONCE else sums.treeReduce(_add)


# --- the driver's part: growing trees from the sums ------------------------------------------

@dataclass
class Split:
    gain: float
    feature: int
    cut: int
    missing_left: bool
    left: np.ndarray
    right: np.ndarray


class GrowingTree:
    """One tree under construction; knows which nodes' histograms it needs next."""

    def __init__(self, preset: BoostPreset, features: np.ndarray, unit: float, depth: int = 0):
        self.preset, self.features, self.unit = preset, features, unit
        self.total, self.depth, self.split, self.sums = [None], [depth], [None], {}
        self.children: dict[int, tuple[int, int]] = {}
        self.parent = [0]
        self.waiting: list[int] = [0]
        self.done = False

    def _strength(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        g = np.maximum(np.abs(gradient) / self.unit - self.preset.l1, 0.0)
        return g * g / np.maximum(hessian / self.unit + self.preset.l2, 1e-12)

    def _best_split(self, sums: np.ndarray, total: np.ndarray) -> Split | None:
        """The split with the highest gain; ties go to the first feature and the lowest cut."""
        p = self.preset
        fewest = (-math.inf, p.min_child_hessian * self.unit, p.min_rows_per_leaf)
        # One array per kind of sum: (side that missing values take × features × cuts).
        sides, allowed = [], True
        for own, whole, least in zip(np.ascontiguousarray(np.moveaxis(sums, 2, 0)), total, fewest):
            below = np.cumsum(own[:, :-1], axis=1)
            left = np.stack([below, below + own[:, -1:]])
            sides.append((left, whole - left))
            if least > 0:
                allowed = allowed & (left >= least) & (whole - left >= least)
        (g_left, g_right), (h_left, h_right), _ = sides
        gain = np.where(allowed, self._strength(g_left, h_left) + self._strength(g_right, h_right)
                        - self._strength(total[0], total[1]), -np.inf)
        gain = np.moveaxis(gain, 0, 2)
        at = np.unravel_index(int(np.argmax(gain)), gain.shape)
        if not gain[at] > 1e-9:
            return None
        left, right = (np.array([pair[side][at[2], at[0], at[1]] for pair in sides]) for side in (0, 1))
        return Split(float(gain[at]), int(self.features[at[0]]), int(at[1]), bool(at[2]), left, right)

    def _may_split(self, node: int) -> bool:
        p, total = self.preset, self.total[node]
        return ((p.max_depth is None or self.depth[node] < p.max_depth)
                and total[2] >= 2 * max(p.min_rows_per_leaf, 1) and total[1] >= 2 * p.min_child_hessian * self.unit)

    def _plan(self) -> tuple[list[int], list[int]]:
        """Nodes that best-first growth splits, and those of them whose children are not known yet."""
        limit = self.preset.max_leaves or math.inf
        heap = [(-self.split[0].gain, 0)] if self.split[0] else []
        leaves, chosen, unknown = 1, [], []
        while heap and leaves < limit:
            node = heapq.heappop(heap)[1]
            chosen.append(node)
            leaves += 1
            if node not in self.children:
                unknown.append(node)
                continue
            for child in self.children[node]:
                if self.split[child]:
                    heapq.heappush(heap, (-self.split[child].gain, child))
        return chosen, unknown

    def receive(self, sums: np.ndarray) -> None:
        """Take the histograms of the nodes in ``waiting`` and find out what is needed next."""
        for node, own in zip(self.waiting, sums):
            if node == 0:
                self.total[0] = own[0].sum(axis=0)
                pairs = [(0, own)]
            else:
                parent = self.parent[node]
                other = sum(self.children[parent]) - node
                pairs = [(node, own), (other, self.sums.pop(parent) - own)]
            for at, histogram in pairs:
                if self._may_split(at):
                    self.split[at] = self._best_split(histogram, self.total[at])
                    self.sums[at] = histogram
        self.waiting = []
        while not self.waiting:
            unknown = self._plan()[1]
            if not unknown:
                self.done = True
                return
            for node in unknown:
                self._open(node)

    def _open(self, node: int) -> None:
        split, first = self.split[node], len(self.total)
        self.children[node] = (first, first + 1)
        self.total += [split.left, split.right]
        self.depth += [self.depth[node] + 1] * 2
        self.split += [None, None]
        self.parent += [node, node]
        if self._may_split(first) or self._may_split(first + 1):
            # The other child's histogram is the parent's less this one's.
            self.waiting.append(first if split.left[2] <= split.right[2] else first + 1)

    def open_nodes(self) -> list[int]:
        """The nodes in ``waiting`` and their siblings, as far as they may be split."""
        pairs = [self.children[self.parent[node]] for node in self.waiting if node]
        return [node for pair in pairs for node in pair if self._may_split(node)]

    def fits_tasks(self) -> bool:
        """Whether each open node has few enough rows for one task. The root never has: its rows are the whole table."""
        return self.waiting != [0] and all(self.total[node][2] <= ROWS_PER_SUBTREE for node in self.open_nodes())

    def graft(self, node: int, subtree: GrowingTree) -> None:
        """Put a tree grown from the rows of ``node`` in its place.

        Its nodes keep their order, so best-first growth takes them in the same
        order as within the subtree, and never more than are known.
        """
        before = len(self.total) - 1
        self.split[node] = subtree.split[0]
        self.total += subtree.total[1:]
        self.depth += subtree.depth[1:]
        self.split += subtree.split[1:]
        self.parent += [node if p == 0 else before + p for p in subtree.parent[1:]]
        self.children |= {node if p == 0 else before + p: (before + left, before + right)
                          for p, (left, right) in subtree.children.items()}

    def tree(self, edges: list[np.ndarray] | None = None, final: bool = True) -> Tree:
        """As arrays, with bin numbers as thresholds, or with values when ``edges`` are given."""
        n = len(self.total)
        chosen = set(self._plan()[0]) if final else set(self.children)
        feature, left, right = (np.full(n, -1, np.int64) for _ in range(3))
        threshold, value, gain = np.zeros(n), np.zeros(n), np.zeros(n)
        missing_left = np.zeros(n, bool)
        for node in chosen & set(self.children):
            s = self.split[node]
            feature[node], missing_left[node], gain[node] = s.feature, s.missing_left, s.gain
            left[node], right[node] = self.children[node]
            if edges is None:
                threshold[node] = s.cut
            else:
                threshold[node] = edges[s.feature][s.cut] if s.cut < len(edges[s.feature]) else math.inf
        if final:
            totals = np.stack(self.total)
            g = totals[:, 0] / self.unit
            value = (-self.preset.step_size * np.sign(g) * np.maximum(np.abs(g) - self.preset.l1, 0.0)
                     / np.maximum(totals[:, 1] / self.unit + self.preset.l2, 1e-12))
            return Tree(feature, threshold, left, right, value, totals[:, 2], gain, missing_left=missing_left).compact()
        return Tree(feature, threshold, left, right, value, np.zeros(n), gain, missing_left=missing_left)


# --- growing the lower part of a tree in one task --------------------------------------------

def _rows_by_node(blocks: Iterator[Block], requests: list[Request], round_number: int, share: float,
                  width: int) -> Iterator[tuple]:
    """((request, place of the node), (bins, gradients, hessians)) of the rows in the requested nodes."""
    for block in blocks:
        for i, request in enumerate(requests):
            rows, slot, g, h = _gradients(block, request, round_number, share, width)
            order = np.argsort(slot, kind="stable")
            ends = np.searchsorted(slot[order], np.arange(len(request.nodes) + 1))
            for k in range(len(request.nodes)):
                own = order[ends[k]:ends[k + 1]]
                if len(own):
                    yield (i, k), (block.bins[np.ix_(request.features, rows[own])].T.copy(), g[own], h[own])


def _histogram(bins: np.ndarray, rows: np.ndarray, g: np.ndarray, h: np.ndarray, width: int) -> np.ndarray:
    """Sums of g, h and rows per feature and bin; ``bins`` is (rows × features)."""
    count = bins.shape[1]
    first, out = np.arange(count) * width, np.zeros((3, count * width))
    for start in range(0, len(rows), ROWS_PER_CHUNK):
        own = rows[start:start + ROWS_PER_CHUNK]
        at = (bins[own] + first).ravel()
        for k, values in enumerate((g, h, None)):
            out[k] += np.bincount(at, None if values is None else np.repeat(values[own], count), count * width)
    return np.moveaxis(out.reshape(3, count, width), 0, 2)


def grow_subtree(tree: GrowingTree, bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> GrowingTree:
    """Grow a tree to its end from all rows of its root."""
    width = tree.preset.max_bins + 1
    rows = {0: np.arange(len(g))}
    while not tree.done:
        for node in tree.waiting:
            if node:
                parent = tree.parent[node]
                own, split = rows.pop(parent), tree.split[parent]
                b = bins[own, np.searchsorted(tree.features, split.feature)]
                left = np.where(b == width - 1, split.missing_left, b <= split.cut)
                rows |= dict(zip(tree.children[parent], (own[left], own[~left])))
        tree.receive([_histogram(bins, rows[node], g, h, width) for node in tree.waiting])
    tree.sums.clear()
    return tree


def _grow_subtrees(groups: Iterator[tuple], roots: dict[tuple[int, int], GrowingTree]) -> Iterator[tuple]:
    parts = defaultdict(list)
    for key, rows in groups:
        parts[key].append(rows)
    while parts:
        key, own = parts.popitem()
        yield key, grow_subtree(roots[key], *map(np.concatenate, zip(*own)))


def _finish(state: RDD, growing: list[GrowingTree], requests: list[Request], round_number: int) -> None:
    """Grow everything below the requested nodes, the rows of each node in one task."""
    preset = growing[0].preset
    roots = {(i, k): GrowingTree(preset, r.features, r.unit, growing[r.model].depth[node])
             for i, r in enumerate(requests) for k, node in enumerate(r.nodes)}
    rows = {(i, k): growing[requests[i].model].total[requests[i].nodes[k]][2] for i, k in roots}
    parts = max(min(len(roots), state.context.defaultParallelism), math.ceil(sum(rows.values()) / ROWS_PER_SUBTREE))
    part_of = {key: n % parts for n, key in enumerate(sorted(rows, key=rows.get, reverse=True))}
    by_node = state.mapPartitions(partial(_rows_by_node, requests=requests, round_number=round_number,
                                          share=preset.row_sampling, width=preset.max_bins + 1))
    grown = by_node.partitionBy(parts, part_of.get).mapPartitions(partial(_grow_subtrees, roots=roots)).collect()
    for (i, k), subtree in sorted(grown, key=lambda pair: pair[0]):
        growing[requests[i].model].graft(requests[i].nodes[k], subtree)
    for request in requests:
        growing[request.model].waiting, growing[request.model].done = [], True


def grow_trees(state: RDD, preset: BoostPreset, round_number: int, n_features: int,
               weights: list[tuple[float, float]], unit: float) -> list[GrowingTree]:
    """One new tree for every model, all models in the same passes over the rows."""
    rng = np.random.default_rng([preset.seed, round_number])
    count = max(1, int(preset.feature_sampling * n_features))
    features = np.sort(rng.choice(n_features, count, replace=False))
    growing = [GrowingTree(preset, features, unit) for _ in weights]
    while not all(t.done for t in growing):
        active = [m for m, t in enumerate(growing) if not t.done]
        small = all(growing[m].fits_tasks() for m in active)
        requests = [Request(m, growing[m].tree(final=False), growing[m].open_nodes() if small else growing[m].waiting,
                            features, weights[m], unit) for m in active]
        if small:
            _finish(state, growing, requests, round_number)
            break
        passed = partial(_partition_sums, requests=requests, round_number=round_number, share=preset.row_sampling,
                         width=preset.max_bins + 1)
        for m, sums in zip(active, _total(state.mapPartitions(passed))):
            growing[m].receive(sums)
    return growing


# --- training --------------------------------------------------------------------------------

@dataclass
class BoostResult:
    """A fitted model, its validation trace and the rounds at which it stopped and was best."""
    model: Forest
    trace: list[tuple[int, float]]
    stop_round: int
    best_round: int


def stopping_round(trace: list[tuple[int, float]], patience: int, limit: int) -> tuple[int | None, int]:
    """(stop round, best round) of a round-by-round AUC trace, or (None, best) if more rounds are needed.

    Boosting stops once ``patience`` rounds pass without a higher AUC than the
    best so far; the kept round is the earliest with the best AUC.
    """
    best_round, best, last = 0, -math.inf, 0
    for last, auc in sorted(trace):
        value = -math.inf if auc is None or math.isnan(auc) else auc
        if value > best:
            best, best_round = value, last
        elif last - best_round >= patience:
            return last, best_round
    return (last if last >= limit else None), best_round


def _staged_counts(blocks: Iterator[Block], trees: list[Tree], first: int, missing: int) -> Iterator[tuple]:
    """((round, range of scores), distinct held-out scores with their rows per class) after each round."""
    for block in blocks:
        rows = np.flatnonzero(block.held_out == 0)
        if not len(rows):
            continue
        margins, bins, bad = block.margins[0, rows], block.bins[:, rows], block.labels[rows] == 1
        for i, tree in enumerate(trees):
            margins = margins + tree.value[_leaf_of(tree, bins, missing)]
            scores, at = np.unique(margins, return_inverse=True)
            counts = np.stack([scores, np.bincount(at, bad, len(scores)), np.bincount(at, ~bad, len(scores))], axis=1)
            part = np.floor(scores * SCORE_RANGES).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
            yield from zip([(first + i, int(p)) for p in part[starts]], np.split(counts, starts[1:]))


def _ranked(counts: Sequence[np.ndarray]) -> tuple[float, float, float]:
    """Rows per class in one range of scores, and the pairs in it that are ranked rightly (ties count one half)."""
    scores, bad, good = np.concatenate(list(counts)).T
    values, at = np.unique(scores, return_inverse=True)
    bad, good = np.bincount(at, bad, len(values)), np.bincount(at, good, len(values))
    return float(bad.sum()), float(good.sum()), float(bad @ (np.cumsum(good) - 0.5 * good))


def staged_auc(blocks: RDD, trees: list[Tree], first: int, missing: int) -> list[tuple[int, float | None]]:
    """Exact ROC-AUC of the held-out rows after each of the new trees, None where a class is missing.

    Scores are ranked range by range, each range in one task; only the totals
    of the ranges reach the driver.
    """
    counts = blocks.mapPartitions(partial(_staged_counts, trees=trees, first=first, missing=missing))
    rounds = defaultdict(list)
    for (number, _), totals in sorted(counts.groupByKey(blocks.context.defaultParallelism, hash).mapValues(_ranked).collect()):
        rounds[number].append(totals)
    trace = []
    for number, totals in rounds.items():
        bad, good, wins = np.array(totals).T
        wins, pairs = wins.sum() + bad @ (np.cumsum(good) - good), bad.sum() * good.sum()
        trace.append((number, float(wins / pairs) if pairs else None))
    return trace


class Training:
    """A boosting run that keeps its progress under ``path`` and can be continued from there.

    ``rows`` has the key, the label, the features as doubles (NULL or NaN when
    missing) and ``held_out``: the number of the model that must not see the
    row, -1 for none. Every part of the progress is written to a new folder
    and noted in ``progress`` last, so a broken write is never read.
    """

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str], preset: BoostPreset, models: int = 1):
        self.spark, self.path, self.features, self.preset, self.models = spark, path, list(features), preset, models
        self.missing = preset.max_bins
        ensure_package_on_executors(spark)

    def prepare(self, rows: DataFrame, key: str, label: str) -> None:
        """Cut the features into bins and write the rows with a score of 0; unless that was done before."""
        if path_exists(self.spark, f"{self.path}/progress"):
            return
        counts = [(r["held_out"], r[label], r["n"]) for r in
                  rows.groupBy("held_out", label).agg(F.count(F.lit(1)).alias("n")).collect()]
        weights = []
        for m in range(self.models):
            n0, n1 = (sum(n for held, y, n in counts if held != m and y == c) for c in (0, 1))
            weights.append(class_weight_pair(n0, n1, self.preset.weight_mode))
        total = sum(n for *_, n in counts)
        edges = bin_edges(rows.where(F.col("held_out") < 0) if self.models == 1 else rows, self.features, key,
                          total, self.preset.max_bins, self.preset.seed)
        most = max([max(w) for w in weights], default=1.0) * max(total, 1)
        unit = 2.0 ** min(40, 51 - math.ceil(math.log2(max(most, 1.0))))
        inputs = rows.select(F.xxhash64(F.lit(self.preset.seed), F.col(key)).alias("_draw"), F.col(label).alias("_label"),
                             F.col("held_out").cast("int").alias("_held_out"), *[F.col(f"`{f}`") for f in self.features])
        cores = self.spark.sparkContext.defaultParallelism
        tasks = max(min(cores, math.ceil(total / ROWS_PER_TASK)), math.ceil(total / ROWS_PER_PARTITION), 1)
        blocks = inputs.repartition(tasks).mapInPandas(
            partial(_to_blocks, names=self.features, edges=edges, missing=self.missing, models=self.models), BLOCK_SCHEMA)
        blocks.write.parquet(f"{self.path}/rows_0")
        self.spark.createDataFrame([(0, unit, [list(w) for w in weights], [e.tolist() for e in edges], [])],
                                   "round int, unit double, weights array<array<double>>, edges array<array<double>>, "
                                   "trace array<struct<round:int,auc:double>>").write.parquet(f"{self.path}/progress")

    def _progress(self):
        return self.spark.read.parquet(f"{self.path}/progress").orderBy(F.col("round").desc()).first()

    def forest(self, rounds: int | None = None, model: int = 0) -> Forest:
        """The saved trees of one model, up to ``rounds``."""
        saved = [r["round"] for r in self.spark.read.parquet(f"{self.path}/progress").select("round").collect()]
        parts = [f"{self.path}/trees_{r}" for r in saved if r]
        return load_forest(self.spark, parts, len(self.features), model).prefix(rounds or max(saved))

    def run(self, early_stopping: bool = True, break_after: int | None = None) -> BoostResult | None:
        """Fit rounds until the stopping rule ends the training, and return the model.

        ``break_after`` leaves the training after that many rounds; it returns
        nothing then, and a later ``run`` goes on from the last saved round.
        """
        p = self.preset
        while True:
            now = self._progress()
            done, trace = now["round"], [(r["round"], r["auc"]) for r in now["trace"]]
            stop, best = stopping_round(trace, p.patience, p.max_rounds) if early_stopping else (
                done if done >= p.max_rounds else None, p.max_rounds)
            if stop is not None:
                kept = max(best, 1)
                return BoostResult(self.forest(kept), [t for t in trace if t[0] <= stop], stop, kept)
            if break_after is not None and done >= break_after:
                return None
            self._fit_more(now, min(p.max_rounds, done + p.rounds_per_save), trace, early_stopping)

    def held_out_scores(self) -> DataFrame:
        """(fold, label, score) of every row from the model that did not see it, as log-odds."""
        def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, row in batch.iterrows():
                    block = block_of(row)
                    rows = np.flatnonzero(block.held_out >= 0)
                    fold = block.held_out[rows].astype(np.int32)
                    yield pd.DataFrame({"fold": fold, "label": block.labels[rows].astype(np.int32),
                                        "score": block.margins[fold, rows]})

        saved = self.spark.read.parquet(f"{self.path}/rows_{self._progress()['round']}")
        return saved.mapInPandas(scores, "fold int, label int, score double")

    def _fit_more(self, now, until: int, trace: list[tuple[int, float]], early_stopping: bool) -> None:
        done, edges = now["round"], [np.array(e) for e in now["edges"]]
        weights = [tuple(w) for w in now["weights"]]
        saved = self.spark.read.parquet(f"{self.path}/rows_{done}")
        start = state = saved.rdd.map(block_of).persist(StorageLevel.MEMORY_AND_DISK)
        binned, trees, newest = [], [], []
        for r in range(done + 1, until + 1):
            grown = grow_trees(state, self.preset, r, len(self.features), weights, now["unit"])
            binned.append([t.tree() for t in grown])
            trees.append([t.tree(edges) for t in grown])
            # Scores are derived from those of a few rounds ago, so a lost block costs few passes over new trees.
            if len(newest) == ROUNDS_PER_STEP:
                start.unpersist()
                start, newest = state, []
            elif state is not start:
                state.unpersist()
            newest.append(binned[-1])
            state = start.map(partial(_with_trees, rounds=list(newest), missing=self.missing)).persist(
                StorageLevel.MEMORY_AND_DISK)
        self.spark.createDataFrame(state.map(Block.to_row), BLOCK_SCHEMA).write.parquet(f"{self.path}/rows_{until}")
        for rdd in (start, state):
            rdd.unpersist()
        save_forest(self.spark, [Forest([t[m] for t in trees], np.ones(len(trees)), len(self.features))
                                 for m in range(self.models)], f"{self.path}/trees_{until}", first=done)
        if early_stopping:
            trace = trace + staged_auc(saved.rdd.map(block_of), [b[0] for b in binned], done + 1, self.missing)
        self.spark.createDataFrame([(until, now["unit"], now["weights"], now["edges"], sorted(trace))],
                                   "round int, unit double, weights array<array<double>>, edges array<array<double>>, "
                                   "trace array<struct<round:int,auc:double>>").write.mode("append").parquet(
            f"{self.path}/progress")


def class_weight_pair(n0: int, n1: int, mode: str) -> tuple[float, float]:
    """Weights of the classes 0 and 1: 'ratio' (1 and n0/n1) or 'balanced' (n/(2·n_c)); 1 for an empty class."""
    if mode == "ratio":
        return 1.0, (n0 / n1) if n1 else 1.0
    n = n0 + n1
    return (n / (2.0 * n0)) if n0 else 1.0, (n / (2.0 * n1)) if n1 else 1.0
