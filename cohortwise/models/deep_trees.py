"""Scoring for large trees, with a cost that scales with depth rather than node count."""

from collections.abc import Sequence

import numpy as np

from cohortwise.models.routing import Routes, Stride, build_strides, take_strides

# The leaves of smaller trees fit in so few machine words that testing them all is just as fast.
MIN_MEAN_NODES = 256

# Broadcast budget in words. Each tree's largest table is limited to an equal share of it.
_MAX_WORDS = 8_000_000

# (thresholds per feature, strides per tree)
DeepTables = tuple[list[np.ndarray], list[list[Stride]]]


def _tree_to_arrays(tree: Sequence[Sequence], features: Sequence[str]) -> np.ndarray:
    """Return each node's feature index (-1 for a leaf), threshold, three children and value."""
    names, *numeric_fields = zip(*tree)
    feature_ids = [-1 if name is None else features.index(name) for name in names]
    return np.array([feature_ids, *numeric_fields[:5]], float)


def _build_routes(columns: np.ndarray, cuts: Sequence[np.ndarray]) -> Routes | None:
    """Build a tree's routes, or return None if the tree is unsupported.

    Requires the layout produced by fitting: siblings are adjacent and come after their parent.
    """
    node = np.flatnonzero(columns[0] >= 0)
    feature, threshold, left, right, missing = columns[:5, node]
    is_paired = (
        (left > node) & (right == left + 1) & ((missing == left) | (missing == right))
    )
    children = np.sort(np.append(left, right))
    is_tree = is_paired.all() and np.array_equal(
        children, np.arange(1, columns.shape[1])
    )
    if not is_tree or np.isnan(threshold).any():
        return None
    cut = sum(
        (feature == i) * edges.searchsorted(threshold) for i, edges in enumerate(cuts)
    )
    rules = np.column_stack([node, left, feature, cut, missing == left]).astype(
        np.int32
    )
    depth, level = 0, [0]
    while len(left_children := rules[np.isin(node, level), 1]):
        depth = depth + 1
        level = np.append(left_children, left_children + 1)
    return depth, rules


def build_deep_tables(
    trees: Sequence[Sequence], features: Sequence[str]
) -> DeepTables | None:
    """Build lookup tables for trees given as node lists, or return None for unsuitable trees."""
    if sum(map(len, trees)) <= MIN_MEAN_NODES * len(trees):
        return None
    tree_arrays = [_tree_to_arrays(tree, features) for tree in trees]
    feature, threshold = np.hstack([columns[:2] for columns in tree_arrays])
    cuts = [np.unique(threshold[feature == i]) for i in range(len(features))]
    limits = (len(features), max(map(len, cuts)) + 2, _MAX_WORDS // len(trees))
    tree_strides = []
    for columns in tree_arrays:
        routes = _build_routes(columns, cuts)
        if not routes or not (strides := build_strides(routes, columns[5], *limits)):
            return None
        tree_strides.append(strides)
    return cuts, tree_strides


def deep_sums(tables: DeepTables, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    cuts, trees = tables
    bin_ids = [
        edges.searchsorted(column, "right") + 1 for edges, column in zip(cuts, columns)
    ]
    bins = np.where(np.isnan(columns), 0, bin_ids)
    return sum(take_strides(strides, bins) for strides in trees)
