"""Quantile binning and level-wise tree growth, shared by random forests and boosting.

Rows with identical bins are aggregated before training. This reduces a table of any size to at most
one row per combination of bins, and histograms over the bins have a size that is known in advance.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.gaps import finite_or_null, null_to_nan
from cohortwise.models.routing import ROOT_ONLY_ROUTES
from cohortwise.models.trees import Node
from cohortwise.operators.quantiles import quantile_cuts

# Maximum number of histogram entries for one level of one tree.
MAX_HISTOGRAM_SIZE = 50_000_000


class Bins:
    """Per-feature quantile cuts. Bin 0 holds missing values; bin ``i + 1`` ends below cut ``i``.

    ``width`` is the largest bin count of any feature. ``is_cut`` is a per-feature mask of which of
    the ``width - 2`` possible cut positions exist.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], max_bins: int):
        cuts_by_feature = quantile_cuts(df, features, max_bins)
        self.features = list(features)
        # Bucketizer needs at least one cut, even for a constant feature.
        self.cuts = [cuts_by_feature[name] or [0.0] for name in features]
        n_cuts = np.array([len(cuts) for cuts in self.cuts])
        self.width = int(n_cuts.max()) + 2
        self.is_cut = np.arange(n_cuts.max()) < n_cuts[:, None]

    def apply(self, df: DataFrame, label: str) -> DataFrame:
        """Return a DataFrame with each feature's bin index and the label."""
        values = [
            null_to_nan(finite_or_null(F.col(name))).alias(name)
            for name in self.features
        ]
        bucketizer = Bucketizer(
            splitsArray=[[-math.inf, *cuts, math.inf] for cuts in self.cuts],
            inputCols=self.features,
            outputCols=[f"{name}_bucket" for name in self.features],
            handleInvalid="keep",
        )
        # Bucketizer puts missing values in the last bucket; rotate by one to move them to bin 0.
        bins = [
            ((F.col(f"{name}_bucket") + 1) % (len(cuts) + 2)).alias(name)
            for name, cuts in zip(self.features, self.cuts)
        ]
        return bucketizer.transform(df.select(*values, label)).select(*bins, label)


def check_histogram_size(max_depth: int, n_features: int, max_bins: int) -> None:
    """Raise ``ValueError`` if the deepest level's histograms would be too large for one task."""
    if 2**max_depth * n_features * max_bins > MAX_HISTOGRAM_SIZE:
        raise ValueError(
            "the histograms would be too large; lower max_depth or max_bins"
        )


class Splits(NamedTuple):
    """Split rules for several nodes, stored as one array per field.

    Values below the ``feature``'s ``cut`` go left, as do missing values if ``missing_left`` is set.
    ``left_sums`` holds the statistics of the left child.
    """

    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    gain: np.ndarray
    left_sums: np.ndarray

    def where(self, mask: np.ndarray) -> "Splits":
        """Return the splits selected by ``mask``."""
        return Splits(*(field[mask] for field in self))


class GrowingTree:
    """A tree with nodes indexed in creation order. ``sums`` holds each node's statistics."""

    def __init__(self, root_sums: np.ndarray):
        self.sums = root_sums[None, :]
        self.routes = ROOT_ONLY_ROUTES
        self.depths = np.zeros(1, int)
        self.gains: list[float] = []

    def divide(self, leaves: np.ndarray, splits: Splits) -> np.ndarray:
        """Split ``leaves`` and return their child indices, alternating left and right."""
        children = len(self.sums) + np.arange(2 * len(leaves))
        rules = np.column_stack([leaves, children[::2], *splits[:3]]).astype(np.int32)
        self.depths = np.append(self.depths, np.repeat(self.depths[leaves] + 1, 2))
        self.routes = int(self.depths.max()), np.vstack([self.routes[1], rules])
        self.sums = np.vstack(
            [self.sums, with_right_siblings(splits.left_sums, self.sums[leaves])]
        )
        self.gains += splits.gain.tolist()
        return children

    def finish(self, bins: Bins, values: np.ndarray, n_rows: np.ndarray) -> list[Node]:
        """Build nodes with feature names and thresholds, given each node's value and row count."""
        sizes = n_rows.round().astype(int).tolist()
        nodes = [
            Node(leaf_value=value, n_rows=size)
            for value, size in zip(values.tolist(), sizes)
        ]
        for rule, gain in zip(self.routes[1].tolist(), self.gains):
            node, left, feature, cut, missing_left = rule
            condition = bins.features[feature], bins.cuts[feature][cut]
            children = left, left + 1, left if missing_left else left + 1
            nodes[node] = Node(*condition, *children, None, sizes[node], gain)
        return nodes


def with_right_siblings(left: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Interleave each left child's statistics with its right sibling's (parent minus left)."""
    return np.stack([left, parents - left], axis=1).reshape(-1, *left.shape[1:])
