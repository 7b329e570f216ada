"""Tests for depth-wise scoring of large trees."""

from types import SimpleNamespace

import numpy as np
import pytest

from cohortwise.models.deep_trees import deep_sums, build_deep_tables
from cohortwise.models.trees import TreeEnsembleModel
from tests import brute_force
from tests.test_routing import random_tree

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture
def trees():
    rng = np.random.default_rng(0)
    bins = SimpleNamespace(features=FEATURE_NAMES, cuts=[range(20)] * 3)
    random_trees = [random_tree(rng, depth) for depth in (3, 10, 13)]
    return [
        tree.finish(bins, rng.random(len(tree.sums)), tree.depths)
        for tree in random_trees
    ]


def test_large_trees_use_depthwise_scoring_and_match_reference_traversal(trees):
    values = [*np.arange(-1, 21, 0.5), np.nan, np.inf, -np.inf]
    rows = np.random.default_rng(1).choice(values, (1000, 3))
    score_fn, tables = TreeEnsembleModel(
        features=FEATURE_NAMES, trees=trees
    )._leaf_tables()
    expected = [
        brute_force.leaf_sum(trees, dict(zip(FEATURE_NAMES, row))) for row in rows
    ]
    assert score_fn is deep_sums
    assert score_fn(tables, rows.T) == pytest.approx(expected, rel=1e-12)


def test_build_deep_tables_returns_none_for_unsupported_node_layout(trees):
    trees[1][0] = trees[1][0]._replace(if_below=2, if_not_below=1)
    assert build_deep_tables(trees, FEATURE_NAMES) is None
