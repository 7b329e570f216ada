"""Tree ensemble scoring with bitmask lookups instead of traversal (after Lucchese et al., 2015).

Each leaf is defined by one value interval per feature. For every interval between two thresholds, a
lookup table stores a bitmask of the leaves that cover it. The bitwise AND of a row's masks across
all features identifies its leaves, testing 64 leaves per word.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import chain, product

import numpy as np

_WORD_BITS = 64

# Table size is quadratic in the leaf count, so large models are split across multiple tables.
_LEAVES_PER_TABLE = 64 * _WORD_BITS

# Sized so that a batch's bitmasks fit in the CPU cache.
_BATCH_ROWS = 512

# (interval lower bounds and bitmasks per feature, leaf values per word)
LeafTable = tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]


def _leaf_bounds(
    trees: Sequence[Sequence], features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return each leaf's tree index, value, and per-feature bounds and missing-value flags.

    Comparisons with NaN are false, so a NaN ``high`` excludes no values and a NaN ``low`` all.
    """
    names, *numeric_fields = zip(*chain.from_iterable(trees))
    threshold, below, not_below, missing, value = np.array(numeric_fields[:5], float)
    feature = np.array([-1 if name is None else features.index(name) for name in names])
    sizes = [len(tree) for tree in trees]
    roots = np.cumsum([0, *sizes[:-1]])
    tree = np.repeat(np.arange(len(trees)), sizes)
    shape = len(names), max(len(features), 1)
    low = np.full(shape, -np.inf)
    high = np.full(shape, np.nan)
    allows_nan = np.ones(shape, bool)

    # Traverse all trees breadth-first. Children inherit parent bounds, narrowed on one feature.
    level, visits = roots, len(roots)
    while len(splits := level[feature[level] >= 0]) and visits <= len(names):
        left, right, default = (
            roots[tree[splits]] + idx[splits].astype(np.intp)
            for idx in (below, not_below, missing)
        )
        # Missing values usually go to the left or right child, but may have a separate branch.
        axis = feature[splits]
        separate = (default != left) & (default != right)
        for child in (left, right, default):
            low[child], high[child], allows_nan[child] = (
                low[splits],
                high[splits],
                allows_nan[splits],
            )
            allows_nan[child, axis] &= child == default
        high[left, axis] = np.fmin(high[left, axis], threshold[splits])
        low[right, axis] = np.maximum(low[right, axis], threshold[splits])
        low[default[separate], axis[separate]] = np.nan
        level = np.concatenate([left, right, default[separate]])
        visits += len(level)
    if visits != len(names):
        raise ValueError("every node of a tree must be reached in exactly one way")
    return tuple(array[feature < 0] for array in (tree, value, low, high, allows_nan))


def _build_feature_table(
    low: np.ndarray, high: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one feature's lookup table. NaN sorts last, so the last entry is for missing values."""
    starts = np.unique(np.concatenate([low, high, [-np.inf, np.nan]]))
    covered = (starts[:, None] >= low) & ~(starts[:, None] >= high)
    covered[-1] = gaps
    return starts, np.packbits(covered, axis=1, bitorder="little").view("<u8")


def build_leaf_tables(
    trees: Sequence[Sequence], features: Sequence[str]
) -> list[LeafTable]:
    """Build lookup tables from trees given as node lists, padding each tree to a word boundary."""
    tree, *leaf_arrays = _leaf_bounds(trees, features)
    padding = -np.bincount(tree) % _WORD_BITS
    slots = np.arange(len(tree)) + (np.cumsum(padding) - padding)[tree]

    def pad_and_split(array: np.ndarray, fill_value: float) -> list[np.ndarray]:
        padded = np.full((len(tree) + padding.sum(), *array.shape[1:]), fill_value)
        padded[slots] = array
        return np.split(
            padded, range(_LEAVES_PER_TABLE, len(padded), _LEAVES_PER_TABLE)
        )

    tables = []
    for values, low, high, allows_nan in zip(
        *map(pad_and_split, leaf_arrays, (0.0, np.nan, np.nan, False))
    ):
        feature_tables = list(
            map(_build_feature_table, low.T.copy(), high.T.copy(), allows_nan.T)
        )
        # Append a sentinel value of 0 per word for rows that match none of its leaves.
        tables.append(
            (feature_tables, np.pad(values.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))))
        )
    return tables


def leaf_sums(tables: Sequence[LeafTable], columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    sums = np.zeros(len(columns[0]))
    for (feature_tables, values), start in product(
        tables, range(0, len(sums), _BATCH_ROWS)
    ):
        rows = slice(start, start + _BATCH_ROWS)
        feature_masks = (
            masks.take(starts.searchsorted(column[rows], "right") - 1, axis=0)
            for (starts, masks), column in zip(feature_tables, columns)
        )
        # At most one bit per word remains set, so popcount(word - 1) gives its index.
        leaf_idx = np.bitwise_count(reduce(operator.iand, feature_masks) - 1)
        sums[rows] += values.take(
            leaf_idx + np.arange(0, values.size, values.shape[1])
        ).sum(axis=1)
    return sums
