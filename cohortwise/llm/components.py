"""Distributed connected components using randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import coalesce_batches
from cohortwise.llm.frames import salted_join
from cohortwise.runtime import materialise


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on edges ``(left, right)``, mapping each node to its component's minimum."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(edges: DataFrame, iteration: int, batch_size: int) -> DataFrame:
    """Return each ``node`` with its ``local`` root per batch and their minimum as ``root``."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, batch_size):
            a, b, hash_a, hash_b = (values.to_numpy() for values in table.columns)
            hashes = np.concatenate([hash_a, hash_b])
            _, first_indices, endpoints = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            roots = merge(np.arange(len(nodes)), *np.split(endpoints, 2))
            yield pa.record_batch({"node": nodes, "local": nodes[roots]})

    # XXH64 is bijective on single 64-bit values, so each hash uniquely identifies its node.
    hashes = [F.xxhash64(F.lit(iteration), name).alias(f"draw_{name}") for name in "ab"]
    return (
        edges.select("a", "b", *hashes)
        .withColumn("later", F.greatest("draw_a", "draw_b"))
        .hint("rebalance", "later")
        .drop("later")
        .mapInArrow(find_local_roots, "node long, local long")
        .withColumn("root", F.min("local").over(Window.partitionBy("node")))
    )


def connected_components(edges: DataFrame, batch_size: int = 500_000) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``: non-null longs) to its component's ``root``.

    Tasks run union-find on batches of up to about ``batch_size`` edges. When batches assign a node
    different roots, those roots are connected in a smaller graph for the next iteration. Roots are
    re-randomised each time, so the iteration count is logarithmic even for a path graph. The edges
    of a high-degree node may span any number of tasks. The choice of root depends on partitioning.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        contracted = materialise(_contract_edges(edges, len(mappings), batch_size))
        mappings.append(contracted.select("node", "root").distinct())
        conflicts = contracted.where("local != root")
        edges = conflicts.select(F.col("local").alias("a"), F.col("root").alias("b"))
    roots = mappings.pop()
    for mapping in reversed(mappings):
        final_roots = roots.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        joined = salted_join(mapping, final_roots, ["root"], F.col("node"), "left")
        roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return roots
