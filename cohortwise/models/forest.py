"""Random forests (Breiman, 2001), with all trees grown together one level per pass.

MLlib's forest scans every row for every tree at every level. This one uses rows deduplicated after
binning: the bootstrap count of n identical rows is a single Poisson draw with mean n. Non-zero
class counts are shuffled by tree, and the executors select the splits. Sampling depends only on the
seed, tree and row, and all sums are integers, so the fitted forest is independent of partitioning
and cluster size.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from cohortwise.models.blocks import Block, TrainingBlocks
from cohortwise.models.bootstrap import bootstrap_counts, row_slices
from cohortwise.models.growth import Bins, GrowingTree, Splits
from cohortwise.models.routing import Routes, get_leaf_positions, build_router
from cohortwise.models.trees import TreeEnsembleModel, check_node_count
from cohortwise.stage import HasLabel, declare_param

# Each pass processes many trees, so it is worth using more tasks with fewer rows each.
MIN_TASK_ROWS = 8_192

# Maximum histogram cells per pass, across all trees. Other leaves are deferred to the next pass.
CELLS_PER_PASS = 120_000_000

# A packed count is one integer: the count in this many low bits, and the cell index above them.
_COUNT_BITS = 40
_COUNT_MASK = (1 << _COUNT_BITS) - 1

# Active tree index -> (current routes, batch of leaves to split, candidate features per leaf).
Frontier = Mapping[int, tuple[Routes, np.ndarray, np.ndarray]]


def _gini(counts: np.ndarray) -> np.ndarray:
    return 2 * counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1)


def _entropy(counts: np.ndarray) -> np.ndarray:
    def n_log_n(n: np.ndarray) -> np.ndarray:
        return n * np.log2(np.maximum(n, 1))

    return n_log_n(counts[0] + counts[1]) - n_log_n(counts[0]) - n_log_n(counts[1])


# Each function maps the two class counts to the impurity weighted by row count.
IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _merged(counts: np.ndarray) -> np.ndarray:
    """Sum packed counts by cell. The input must be sorted."""
    starts = _run_starts(counts >> _COUNT_BITS)
    return counts[starts] & ~_COUNT_MASK | np.add.reduceat(counts & _COUNT_MASK, starts)


def _add_counts(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return _merged(np.sort(np.concatenate([some, others]), kind="stable"))


def _class_counts(
    seed: int, top_bins: np.ndarray, frontier: Frontier, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Count each tree's bootstrap sample of the block by leaf, candidate feature, bin and class."""
    stride = 2 * (int(top_bins.max()) + 1)
    slices = row_slices(len(block.labels))
    code_batches = []
    for rows in slices:
        imputed = np.where(
            block.values[:, rows] > 0, block.values[:, rows], top_bins[:, None]
        )
        code_batches.append(
            (imputed * 2 + block.labels[rows]).T.astype(np.uint16, order="C")
        )
    samples = bootstrap_counts(block, seed, frontier)
    for (tree_id, (routes, leaves, candidates)), sample_counts in zip(
        frontier.items(), samples
    ):
        router = build_router(routes, get_leaf_positions(routes, leaves), block.values)
        counts = np.zeros(candidates.size * stride, np.int64)
        features = candidates.T.astype(np.intp, order="C")
        for rows, codes in zip(slices, code_batches):
            leaf_pos = router(block.values[:, rows])
            in_bag = np.flatnonzero((leaf_pos >= 0) & (sample_counts[rows] > 0))
            leaf_pos = leaf_pos.take(in_bag)
            weights = sample_counts[rows].take(in_bag)
            cell_offset = leaf_pos * (len(features) * stride)
            code_offset = in_bag * len(top_bins)
            for i, feature in enumerate(features):
                cells = cell_offset + codes.take(code_offset + feature.take(leaf_pos))
                np.add.at(counts[i * stride :], cells, weights)
        nonzero = np.flatnonzero(counts > 0)
        yield tree_id, nonzero << _COUNT_BITS | counts[nonzero]


def _find_best_splits(
    impurity: str, n_tried: int, width: int, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the class counts, best cut, gain and left counts per leaf and candidate feature.

    The gain is ``-inf`` where the feature is constant.
    """
    counts = counts if len(counts) else np.arange(n_tried) * (2 * width) << _COUNT_BITS
    cells, labels = np.divmod(counts >> _COUNT_BITS, 2)
    ends = np.append(_run_starts(cells)[1:], len(cells)) - 1
    groups, bins = np.divmod(cells[ends], width)
    cumulative = np.cumsum(
        (counts & _COUNT_MASK) * np.stack([1 - labels, labels]), axis=1
    )
    cumulative = cumulative.take(ends, axis=1)
    first = _run_starts(groups)
    last = np.append(first[1:], len(groups)) - 1
    totals = np.diff(cumulative[:, last], prepend=0)
    right = (cumulative[:, last].take(groups, axis=1) - cumulative).astype(float)
    left = totals.take(groups, axis=1) - right
    impurity_fn = IMPURITIES[impurity]
    child_impurity = impurity_fn(left) + impurity_fn(right)
    child_impurity[last] = np.inf
    minima = np.flatnonzero(
        child_impurity == np.minimum.reduceat(child_impurity, first)[groups]
    )
    best = minima[_run_starts(groups[minima])]
    gains = impurity_fn(totals.astype(float)) - child_impurity[best]
    results = totals.T, bins[best] - 1, gains, left[:, best].T
    return tuple(array.reshape(-1, n_tried, *array.shape[1:]) for array in results)


class _TreeBuilder:
    """A growing tree, and a queue of its impure leaves with their known constant features."""

    def __init__(self, seed: list[int], n_features: int, max_depth: int):
        self.tree = GrowingTree(np.zeros(2))
        self.max_depth = max_depth
        self.random = np.random.default_rng(seed)
        self.leaves = np.zeros(1, np.int32)
        self.constant = np.zeros((1, n_features), bool)

    def next_search(self, limit: int) -> tuple[Routes, np.ndarray, np.ndarray]:
        """Return the routes, up to ``limit`` queued leaves and their sampled candidate features.

        Features known to be constant in a leaf are sampled last.
        """
        constant = self.constant[:limit]
        shuffled = (
            (self.random.random(constant.shape) + constant).argsort().astype(np.int32)
        )
        return (
            self.tree.routes,
            self.leaves[:limit],
            shuffled[:, : math.isqrt(constant.shape[1])],
        )

    def grow(self, candidates: np.ndarray, split_stats: tuple[np.ndarray, ...]) -> None:
        """Split the evaluated leaves, requeuing those with only constant candidates to resample."""
        totals, cuts, gains, left_counts = split_stats
        leaves, pending_leaves = np.split(self.leaves, [len(candidates)])
        constant, pending_constant = np.split(self.constant, [len(candidates)])
        np.put_along_axis(constant, candidates, np.isinf(gains), axis=1)
        best = np.arange(len(leaves)), gains.argmax(axis=1)
        splits = Splits(
            candidates[best], cuts[best], 0 * cuts[best], gains[best], left_counts[best]
        )
        split_mask = np.isfinite(splits.gain)
        self.tree.sums[leaves] = totals[:, 0]
        children = self.tree.divide(leaves[split_mask], splits.where(split_mask))

        # Replace split leaves with their children in place, so batching does not affect the order.
        nodes, constant = (
            np.repeat(array, split_mask + 1, axis=0) for array in (leaves, constant)
        )
        nodes[np.repeat(split_mask, split_mask + 1)] = children
        is_splittable = self.tree.sums[nodes].all(axis=1) & ~constant.all(axis=1)
        is_splittable &= self.tree.depths[nodes] < self.max_depth
        self.leaves = np.append(pending_leaves, nodes[is_splittable])
        self.constant = np.vstack([pending_constant, constant[is_splittable]])


class RandomForest(Estimator, HasLabel):
    """Random forest for a 0/1 label. Predicts the leaf positive rate averaged over all trees.

    Each tree is trained on a bootstrap sample, and each split considers a random ``floor(sqrt(d))``
    of the d features. Trees grow until their leaves are pure, all features are constant, or
    ``max_depth`` is reached. The depth limit bounds the model size regardless of the data size; a
    forest too large to broadcast raises an error. Missing values go in the highest bin.
    """

    n_trees = declare_param("n_trees", "the number of trees")
    impurity = declare_param("impurity", "gini or entropy")
    max_depth = declare_param("max_depth", "the most splits on the way to a leaf")
    max_bins = declare_param("max_bins", "the most quantile bins per feature")
    seed = declare_param("seed", "the seed of the samples of rows and features")
    DEFAULTS = {
        "n_trees": 100,
        "impurity": "gini",
        "max_depth": 10,
        "max_bins": 256,
        "seed": 0,
    }

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        features = list(self["features"])
        label = self["label"]
        if self["impurity"] not in IMPURITIES:
            raise ValueError(f"impurity must be one of {', '.join(IMPURITIES)}")
        bins = Bins(dataset, features, self["max_bins"])
        binned_df = bins.apply(dataset, label)
        with TrainingBlocks(
            binned_df, features, label, "short", MIN_TASK_ROWS
        ) as blocks:
            if not blocks.rows:
                raise ValueError("there are no rows to train on")
            grown_trees = self._grow(blocks, bins)

        trees = []
        for tree in grown_trees:
            negatives, positives = tree.sums.T
            sizes = negatives + positives
            # A tiny table can produce an empty sample, so fall back to the overall positive rate.
            overall_rate = blocks.positives / blocks.rows
            positive_rates = np.where(
                sizes > 0, positives / np.maximum(sizes, 1), overall_rate
            )
            trees.append(tree.finish(bins, positive_rates, sizes))
        return TreeEnsembleModel(features=features, trees=trees, averaged=True)

    def _grow(self, blocks: TrainingBlocks, bins: Bins) -> list[GrowingTree]:
        n_features = len(bins.features)
        n_candidates = math.isqrt(len(bins.features))
        top_bins = np.array([len(cuts) + 1 for cuts in bins.cuts])
        builders = [
            _TreeBuilder([self["seed"], tree_id], n_features, self["max_depth"])
            for tree_id in range(self["n_trees"])
        ]
        while active := {
            i: builder for i, builder in enumerate(builders) if len(builder.leaves)
        }:
            max_cells = min(CELLS_PER_PASS // len(active), 1 << 63 - _COUNT_BITS)
            max_leaves = max(max_cells // (n_candidates * bins.width * 2), 1)
            frontier = {
                i: builder.next_search(max_leaves) for i, builder in active.items()
            }
            split_stats = blocks.total_by_key(
                partial(_class_counts, self["seed"], top_bins, frontier),
                _add_counts,
                partial(_find_best_splits, self["impurity"], n_candidates, bins.width),
            )
            for tree_id, (_, _, candidates) in frontier.items():
                builders[tree_id].grow(candidates, split_stats[tree_id])
            check_node_count(sum(len(builder.tree.sums) for builder in builders))
        return [builder.tree for builder in builders]
