"""Tree traversal for binned rows.

Bin 0 holds missing values, and cut ``i`` is the exclusive upper bound of bin ``i + 1``.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

# Compact tree encoding sent to tasks: (depth, split rules). Each rule holds the node, its left
# child, the feature, the cut and whether missing values go left.
Routes = tuple[int, np.ndarray]
ROOT_ONLY_ROUTES: Routes = (0, np.empty((0, 5), np.int32))

# Lookup tables for consecutive tree levels: bitmasks of excluded exits by (feature, subtree, bin),
# and targets by (subtree, exit). A target is a subtree index in the next stride or a leaf value.
Stride = tuple[np.ndarray, np.ndarray]

# A subtree of this depth has one exit per bit of a 64-bit word.
_LEVELS_PER_STRIDE = 6

# Below this row count, direct traversal is faster than building lookup tables.
_MIN_ROWS_FOR_LOOKUP_TABLES = 8_192


def walk(routes: Routes, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node that each row reaches. ``bins`` has shape (n_features, n_rows)."""
    depth, rules = routes
    parent, left, feature, cut, missing_left = rules.T
    n_rows = bins.shape[1]
    n_nodes = 2 * len(rules) + 1
    # Leaves point to themselves, as no bin exceeds their limit. Subtracting 1 wraps the
    # missing-value bin to the uint16 maximum, which sends it right.
    left_children = np.arange(n_nodes)
    offsets = np.zeros(n_nodes, np.intp)
    shifts = np.zeros(n_nodes, np.uint16)
    limits = np.full(n_nodes, 2**16 - 1, np.uint16)
    left_children[parent], offsets[parent] = left, feature.astype(np.intp) * n_rows
    shifts[parent], limits[parent] = 1 - missing_left, cut + missing_left
    node = np.zeros(n_rows, np.intp)
    row = np.arange(n_rows)
    unsigned = bins.view(np.uint16)
    for _ in range(depth):
        shifted = unsigned.take(offsets.take(node) + row) - shifts.take(node)
        node = left_children.take(node) + (shifted > limits.take(node))
    return node


def _build_stride(
    rules: np.ndarray, roots: np.ndarray, levels: int, n_features: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-bin exclusion bitmasks and the exit nodes of the subtrees at ``roots``.

    Branching right at a node excludes the exits of its left subtree. A row takes the first exit
    that none of its bins excludes (Lucchese et al., 2015).
    """
    rule_by_node = np.full(2 * len(rules) + 1, -1)
    rule_by_node[rules[:, 0]] = np.arange(len(rules))
    table = np.zeros((n_features, len(roots), width), np.uint64)
    nodes = roots[:, None]
    for levels_below in reversed(range(levels)):
        root, position = np.nonzero(rule_by_node[nodes] >= 0)
        _, left, feature, cut, missing_left = rules[
            rule_by_node[nodes[root, position]]
        ].T
        left_mask = np.uint64(2**2**levels_below - 1) << (
            position << levels_below + 1
        ).astype(np.uint64)
        np.bitwise_or.at(table, (feature, root, cut + 2), left_mask)
        np.bitwise_or.at(table, (feature, root, 0), left_mask * (missing_left == 0))
        nodes = np.repeat(nodes, 2, axis=1)
        nodes[root, 2 * position], nodes[root, 2 * position + 1] = left, left + 1
    table[..., 1:] = np.bitwise_or.accumulate(table[..., 1:], axis=-1)
    return table, nodes


def build_strides(
    routes: Routes, values: np.ndarray, n_features: int, width: int, max_words: int
) -> list[Stride] | None:
    """Build the stride tables that map binned rows to leaf ``values``.

    Returns None for a root-only tree or if a table would exceed ``max_words``.
    """
    (depth, rules), roots, strides = routes, np.zeros(1, np.intp), []
    while depth and len(roots) * n_features * width <= max_words:
        levels = (depth - 1) % _LEVELS_PER_STRIDE + 1
        table, exits = _build_stride(rules, roots, levels, n_features, width)
        if not (depth := depth - levels):
            return [*strides, (table, values[exits])]
        roots, subtrees = np.unique(exits, return_inverse=True)
        strides.append((table, subtrees.reshape(exits.shape)))
    return None


def take_strides(strides: Sequence[Stride], bins: np.ndarray) -> np.ndarray:
    """Look up each row's leaf value in the stride tables."""
    current = np.intp(0)
    for table, targets in strides:
        excluded = np.zeros(bins.shape[1], np.uint64)
        offset = current * table.shape[-1]
        for masks, column in zip(table, bins):
            excluded |= masks.take(offset + column)
        exit_idx = np.bitwise_count(excluded & ~(excluded + 1))
        current = targets.take(current * targets.shape[-1] + exit_idx)
    return current


def build_router(
    routes: Routes, values: np.ndarray, bins: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps any subset of the rows in ``bins`` to their leaf ``values``.

    Uses lookup tables, six levels at a time, if there are enough rows for the size of the tree.
    """
    n_features, n_rows = bins.shape
    width = max(int(bins.max(initial=0)), int(routes[1][:, 3].max(initial=0)) + 2) + 1
    strides = n_rows >= _MIN_ROWS_FOR_LOOKUP_TABLES and build_strides(
        routes, values, n_features, width, n_rows
    )
    return (
        partial(take_strides, strides)
        if strides
        else lambda batch: values[walk(routes, batch)]
    )


def get_leaf_positions(routes: Routes, leaves: np.ndarray) -> np.ndarray:
    """Return each node's position in ``leaves``, or -1 if it is absent."""
    positions = np.full(2 * len(routes[1]) + 1, -1)
    positions[leaves] = np.arange(len(leaves))
    return positions
