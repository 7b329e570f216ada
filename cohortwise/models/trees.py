"""Scoring for boosted or averaged decision tree ensembles."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import null_to_nan
from cohortwise.models.deep_trees import deep_sums, build_deep_tables
from cohortwise.models.leaves import leaf_sums, build_leaf_tables
from cohortwise.runtime import create_literal_df
from cohortwise.stage import HasFeatures, declare_param

# Models are broadcast to every executor, at about 50 bytes per node.
MAX_TREE_NODES = 2_000_000


def check_node_count(nodes: int) -> None:
    """Raise ``ValueError`` if the ensemble has too many nodes to broadcast."""
    if nodes > MAX_TREE_NODES:
        raise ValueError(f"the trees have more than {MAX_TREE_NODES} nodes")


class Node(NamedTuple):
    """A decision tree node. Trees are stored as lists of nodes with the root first.

    A leaf has no ``feature``. The ``if_`` fields are indices into the list. ``n_rows`` and ``gain``
    are set only for trees fitted by this package.
    """

    feature: str | None = None
    threshold: float | None = None
    if_below: int | None = None
    if_not_below: int | None = None
    if_missing: int | None = None
    leaf_value: float | None = None
    n_rows: int | None = None
    gain: float | None = None


def _enumerate_nodes(tree: Sequence[Node]) -> Iterator[tuple[int, Node]]:
    """Yield (node number, node) pairs. The root is 1, and node k has children 2k and 2k + 1."""
    stack = [(1, tree[0])]
    while stack:
        node_no, node = stack.pop()
        yield node_no, node
        if node.feature is not None:
            children = tree[node.if_below], tree[node.if_not_below]
            stack += enumerate(children, 2 * node_no)


class TreeEnsembleModel(Model, HasFeatures):
    """Adds ``probability`` and ``prediction``, which is 1 only if the probability exceeds 0.5.

    A null or NaN feature follows a node's ``if_missing``. The leaves are broadcast as lookup tables
    and applied to whole Arrow batches, since a SQL expression for thousands of nodes is too large
    for the JVM to compile well.
    """

    trees = declare_param("trees", "the trees, each a list of nodes")
    averaged = declare_param(
        "averaged", "whether the probability is the mean leaf, not a sum of log-odds"
    )
    base_margin = declare_param("base_margin", "the log-odds before the first tree")
    DEFAULTS = {"averaged": False, "base_margin": 0.0}

    _tabulated = None

    def _leaf_tables(self) -> tuple[Callable, Sequence]:
        """Return a leaf-sum function and its tables, cached until the trees or features change."""
        cache_key = self["trees"], list(self["features"])
        if self._tabulated is None or self._tabulated[0] != cache_key:
            deep_tables = build_deep_tables(*cache_key)
            lookup = (
                (deep_sums, deep_tables)
                if deep_tables
                else (leaf_sums, build_leaf_tables(*cache_key))
            )
            self._tabulated = cache_key, lookup
        return self._tabulated[1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = list(self["features"])
        trees = self["trees"]
        check_node_count(sum(map(len, trees)))
        sum_fn, tables = self._leaf_tables()
        bc_tables = dataset.sparkSession.sparkContext.broadcast(tables)

        @F.arrow_udf("double")
        def leaf_sum(*columns: pa.Array) -> pa.Array:
            return pa.array(
                sum_fn(bc_tables.value, [column.to_numpy() for column in columns])
            )

        # Root-only trees use no features, but the UDF needs at least one input column.
        total = leaf_sum(
            *([null_to_nan(F.col(name)) for name in features] or [F.lit(0.0)])
        )
        if self["averaged"]:
            probability = total / len(trees)
        else:
            probability = 1 / (1 + F.exp(-(total + self["base_margin"])))
        scored_df = dataset.withColumn("probability", probability)
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node for auditing. Values below ``threshold`` go left, to node 2k."""
        rows = [
            (
                tree_no,
                node_no,
                node.n_rows,
                node.feature,
                node.threshold,
                None if node.feature is None else node.if_missing == node.if_below,
                node.gain,
                node.leaf_value,
            )
            for tree_no, tree in enumerate(self["trees"], 1)
            for node_no, node in _enumerate_nodes([Node(*node) for node in tree])
        ]
        return create_literal_df(
            spark,
            rows,
            "tree_no int, node_no int, n_rows bigint, feature string, threshold double, "
            "missing_left boolean, gain double, leaf_value double",
        )
