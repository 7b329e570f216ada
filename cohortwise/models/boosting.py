"""Second-order gradient boosting of regularised trees with logistic loss (Chen and Guestrin, 2016).

MLlib's ``GBTClassifier`` is not a substitute, as it supports no split penalty, leaf penalties or
missing values. Trees grow one level per pass: the executors build gradient histograms by node and
bin and select the best splits from them. Only the splits are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from cohortwise.models.blocks import Block, PrepickledFunction, Tally, TrainingBlocks
from cohortwise.models.growth import (
    Bins,
    GrowingTree,
    Splits,
    check_histogram_size,
    with_right_siblings,
)
from cohortwise.models.routing import (
    ROOT_ONLY_ROUTES,
    Routes,
    get_leaf_positions,
    build_router,
)
from cohortwise.models.trees import Node, TreeEnsembleModel
from cohortwise.stage import HasLabel, declare_param

# Indices of the per-bin statistics along a histogram's first axis.
GRADIENT, HESSIAN, ROWS = range(3)

_MIN_CLASS_SHARE = 1e-9

# Model index -> (routes of the tree being grown, leaves that need histograms).
LeafRequests = Mapping[int, tuple[Routes, np.ndarray]]


@PrepickledFunction
def _updated_margins(
    trees: Sequence[tuple[Routes, np.ndarray]], block: Block
) -> np.ndarray:
    """Return the block's margins (one row per model) plus the output of each model's new tree."""
    deltas = [
        build_router(routes, values, block.values)(block.values)
        for routes, values in trees
    ]
    return block.margins + np.stack(deltas)


@PrepickledFunction
def _build_histograms(
    base_margin: float, wanted: LeafRequests, width: int, block: Block
) -> np.ndarray:
    """Build the histograms of all requested leaves, concatenated in model order."""
    histograms = []
    for model_id, (routes, leaves) in wanted.items():
        margins = (
            block.margins[model_id]
            if np.ndim(block.margins)
            else np.zeros(len(block.labels))
        )
        histograms.append(
            _leaf_histograms(routes, leaves, width, block, margins + base_margin)
        )
    return np.concatenate(histograms)


def _leaf_histograms(
    routes: Routes, leaves: np.ndarray, width: int, block: Block, margins: np.ndarray
) -> np.ndarray:
    """Sum gradients, Hessians and row counts by leaf, feature and bin."""
    leaf_pos = build_router(routes, get_leaf_positions(routes, leaves), block.values)(
        block.values
    )
    rows = np.flatnonzero(leaf_pos >= 0)
    bins = block.values.take(rows, axis=1)
    weights = block.weights[rows]
    margins = margins[rows]
    probability = 0.5 + 0.5 * np.tanh(margins / 2)
    row_stats = (
        weights * (probability - block.labels[rows]),
        weights * probability * (1 - probability),
        weights,
    )
    cell_ids = leaf_pos[rows] * width + bins
    n_cells = len(leaves) * width
    sums = [[np.bincount(ids, stat, n_cells) for ids in cell_ids] for stat in row_stats]
    return np.moveaxis(
        np.reshape(sums, (len(row_stats), len(bins), len(leaves), width)), 2, 0
    )


def _soft_threshold_gradient(sums: np.ndarray, l1: float) -> np.ndarray:
    return sums[GRADIENT] - np.clip(sums[GRADIENT], -l1, l1)


def _regularised_hessian(sums: np.ndarray, l2: float) -> np.ndarray:
    return np.maximum(sums[HESSIAN] + l2, math.ulp(1.0))


def _deepest_level_histograms(
    divided: Sequence[np.ndarray], measured: Sequence[np.ndarray]
) -> np.ndarray:
    """Derive the deepest level's histograms by histogram subtraction.

    ``divided`` masks the nodes split at each level. ``measured`` holds the histograms of the root,
    followed by those of each level's left children.
    """
    histograms, *left_histograms = measured
    for split_mask, left in zip(divided, left_histograms, strict=True):
        histograms = with_right_siblings(left, histograms[split_mask])
        # Zero out the floating-point error that subtraction leaves in empty bins.
        histograms *= histograms[:, [ROWS]] > 0
    return histograms


@PrepickledFunction
def _find_best_splits(
    penalties: Sequence[float],
    is_cut: np.ndarray,
    totals: np.ndarray | None,
    divided: Sequence[np.ndarray],
    measured: Sequence[np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Return the ``totals`` and the highest-gain split of each node at the deepest level.

    ``totals`` is None for the root, where it is not yet known. Missing values go right on a tie.
    """
    l1, l2, min_hessian = penalties

    def score(sums: np.ndarray) -> np.ndarray:
        return _soft_threshold_gradient(sums, l1) ** 2 / _regularised_hessian(sums, l2)

    histograms = _deepest_level_histograms(divided, measured)
    totals = histograms[:, :, 0].sum(axis=-1) if totals is None else totals
    sums = histograms.swapaxes(0, 1)
    missing = sums[..., :1]
    cumulative = np.cumsum(sums[..., 1:-1], axis=-1)
    # Axes from here on: (statistic, node, missing-value direction, feature, cut).
    left = np.stack(
        [cumulative, cumulative + missing] if missing.any() else [cumulative], axis=2
    )
    right = totals.T[..., None, None, None] - left
    child_min = np.minimum(left, right)
    is_valid = is_cut & (child_min[HESSIAN] >= min_hessian) & (child_min[ROWS] > 0)
    scores = np.where(is_valid, score(left) + score(right), -np.inf)
    node = np.arange(len(scores))
    best = scores.reshape(len(scores), -1).argmax(axis=1)
    missing_left, feature, cut = np.unravel_index(best, scores.shape[1:])
    gain = scores[node, missing_left, feature, cut] - score(totals.T)
    return (
        totals,
        feature,
        cut,
        missing_left,
        gain,
        left[:, node, missing_left, feature, cut].T,
    )


class BoostedTrees(Estimator, HasLabel):
    """Gradient-boosted trees for a 0/1 label. Each split learns a direction for missing values.

    Let G and H be a node's gradient and Hessian sums, and T be G soft-thresholded by ``l1``. The
    node's score is ``T^2 / (H + l2)`` and its leaf value is ``-rate * T / (H + l2)``. A split's
    gain is the sum of the children's scores minus the parent's score.
    """

    n_trees = declare_param("n_trees", "the number of trees")
    max_depth = declare_param("max_depth", "the most splits on the way to a leaf")
    rate = declare_param("rate", "the factor by which each leaf is shrunk")
    l2 = declare_param("l2", "the L2 penalty on leaf values")
    l1 = declare_param("l1", "the L1 penalty on leaf values")
    min_gain = declare_param("min_gain", "the gain that a split must exceed")
    min_hessian = declare_param(
        "min_hessian", "the sum of Hessians that each child of a split needs"
    )
    max_bins = declare_param("max_bins", "the most quantile bins per feature")
    DEFAULTS = {
        "n_trees": 100,
        "max_depth": 6,
        "rate": 0.3,
        "l2": 1.0,
        "l1": 0.0,
        "min_gain": 1e-6,
        "min_hessian": 1.0,
        "max_bins": 256,
    }

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        return fit_multiple([self], dataset)[0]

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Compute leaf values (margin contributions) from the nodes' gradient and Hessian sums."""
        steps = _soft_threshold_gradient(sums, self["l1"]) / _regularised_hessian(
            sums, self["l2"]
        )
        return 0.0 - self["rate"] * steps


def _grow(
    estimators: Mapping[int, BoostedTrees], tally: Tally, base_margin: float, bins: Bins
) -> dict[int, GrowingTree]:
    """Grow one tree per estimator, deriving right-child histograms as parent minus left child."""
    trees: dict[int, GrowingTree] = {}
    levels = dict.fromkeys(estimators, np.array([0]))
    split_masks: dict[int, list[np.ndarray]] = {i: [] for i in estimators}
    while levels:
        requests, split_finders = {}, {}
        for i, level in levels.items():
            tree = trees.get(i)
            routes, totals = (
                (tree.routes, tree.sums[level]) if tree else (ROOT_ONLY_ROUTES, None)
            )
            penalties = [estimators[i][name] for name in ("l1", "l2", "min_hessian")]
            requests[i] = routes, level[::2]
            split_finders[i] = partial(
                _find_best_splits, penalties, bins.is_cut, totals, split_masks[i]
            )
        lengths = {i: len(leaves) for i, (_, leaves) in requests.items()}
        results = tally.add(
            partial(_build_histograms, base_margin, requests, bins.width),
            lengths,
            split_finders,
        )
        for i, (totals, *split_fields) in results.items():
            estimator = estimators[i]
            splits = Splits(*split_fields)
            tree = trees.setdefault(i, GrowingTree(totals[0]))
            split_mask = splits.gain > estimator["min_gain"]
            children = tree.divide(levels.pop(i)[split_mask], splits.where(split_mask))
            if split_mask.any() and tree.depths[-1] < estimator["max_depth"]:
                levels[i] = children
                split_masks[i].append(split_mask)
    return trees


def fit_multiple(
    estimators: Sequence[BoostedTrees], dataset: DataFrame
) -> list[TreeEnsembleModel]:
    """Fit several estimators together, sharing passes over one cached copy of the data."""
    shared_params = {
        (tuple(est["features"]), est["label"], est["max_bins"]) for est in estimators
    }
    if len(shared_params) != 1:
        raise ValueError("the estimators must agree on features, label and max_bins")
    features, label, max_bins = shared_params.pop()
    max_depth = max(est["max_depth"] for est in estimators)
    check_histogram_size(max_depth, len(estimators) * len(features), max_bins)
    bins = Bins(dataset, features, max_bins)
    ensembles: list[list[list[Node]]] = [[] for _ in estimators]

    with TrainingBlocks(bins.apply(dataset, label), features, label, "short") as blocks:
        if not blocks.rows:
            raise ValueError("there are no rows to train on")
        positive_rate = np.clip(
            blocks.positives / blocks.rows, _MIN_CLASS_SHARE, 1 - _MIN_CLASS_SHARE
        )
        base_margin = math.log(positive_rate / (1 - positive_rate))

        def count_remaining_trees(model_id: int) -> int:
            return estimators[model_id]["n_trees"] - len(ensembles[model_id])

        while unfinished := {
            i: est for i, est in enumerate(estimators) if count_remaining_trees(i) > 0
        }:
            updates = [(ROOT_ONLY_ROUTES, np.zeros(1))] * len(estimators)
            with Tally(blocks, len(estimators)) as tally:
                new_trees = _grow(unfinished, tally, base_margin, bins)
            for model_id, tree in new_trees.items():
                values = estimators[model_id].leaf_values(tree.sums.T)
                # If a tree leaves the margins unchanged, all remaining trees would be identical.
                repeats = 1 if values.any() else count_remaining_trees(model_id)
                ensembles[model_id] += [
                    tree.finish(bins, values, tree.sums[:, ROWS])
                ] * repeats
                updates[model_id] = tree.routes, values
            blocks.update_margins(partial(_updated_margins, updates))
    return [
        TreeEnsembleModel(features=bins.features, trees=t, base_margin=base_margin)
        for t in ensembles
    ]
