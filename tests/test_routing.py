"""Tests that routing and bootstrap lookup tables match tree traversal and search-based sampling."""

import numpy as np
import pytest

from cohortwise.models import blocks, bootstrap, routing
from cohortwise.models.blocks import Block, TrainingBlocks
from cohortwise.models.growth import GrowingTree, Splits
from tests.support import settings


def random_tree(rng, depth: int) -> GrowingTree:
    """Build a random unbalanced tree over three features with 20 split thresholds each."""
    tree, leaves = GrowingTree(np.zeros(2)), np.zeros(1, int)
    for level in range(depth):
        leaves = leaves[(rng.random(len(leaves)) < 0.9) | (level < 2)]
        split_fields = (rng.integers(0, high, len(leaves)) for high in (3, 20, 2, 1))
        leaves = tree.divide(leaves, Splits(*split_fields, np.zeros((len(leaves), 2))))
    return tree


@pytest.mark.parametrize("depth", [1, 6, 7, 10, 13])
def test_large_batches_are_routed_without_tree_traversal(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    tree = random_tree(rng, depth)
    bins = rng.integers(0, 22, (3, 20_000), np.int16)
    expected = routing.walk(tree.routes, bins)
    monkeypatch.delattr(routing, "walk")
    actual = routing.build_router(tree.routes, np.arange(len(tree.sums)), bins)(bins)
    assert actual.tolist() == expected.tolist()


def test_bootstrap_lookup_table_matches_search(monkeypatch):
    rows = np.arange(30_000, dtype=np.int16)
    block = Block(
        rows[None], np.zeros(len(rows), np.int8), (rows % 255 + 1).astype(np.uint8)
    )
    (lookup_counts,) = bootstrap.bootstrap_counts(block, 0, [0])
    monkeypatch.setattr(bootstrap, "_TABLE_WEIGHTS", 1)
    assert (
        lookup_counts.tolist()
        == next(bootstrap.bootstrap_counts(block, 0, [0])).tolist()
    )


def test_task_aggregates_once_per_key_regardless_of_block_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BATCHES_PER_BLOCK", 1)
    df = spark.range(1000).selectExpr("id a", "id % 2 y")
    with settings(spark, execution_arrow_maxRecordsPerBatch="50"):
        with TrainingBlocks(df, ["a"], "y") as training_blocks:
            totals = training_blocks.total_by_key(
                lambda block: [(0, np.array([1, len(block.labels)]))], np.add, list
            )
    assert totals == {0: [training_blocks.tasks, 1000]}
