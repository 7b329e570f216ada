"""Spatial partitioning of rows into cells for the nearest-neighbour search."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.draws import random_below
from cohortwise.operators.boxtree import BoxTree
from cohortwise.runtime import parallelism

MIN_CELL_ROWS = 2_048
MAX_CELL_ROWS = 32_768

# These two limit the size of the sample, the trees sent to tasks, and every per-cell table.
MAX_CELLS = 131_072
SAMPLE_PER_CELL = 32

# Approximate search probes cells within this fraction of the expected k-th neighbour distance.
OVERLAP = 0.6

# A search space is an independently searched set of candidates, defined by its distance columns.
Space = Sequence[str]


def to_point_array(rows: pa.Table, axes: Sequence[str]) -> np.ndarray:
    """Convert non-null double columns to a NumPy array with one row per axis."""
    return np.stack([rows[name].to_numpy() for name in axes])


def _build_cell_lists(
    pairs: list[tuple[np.ndarray, np.ndarray]], rows: int
) -> pa.Array:
    """Group batches of (row index, cell ID) pairs into one list of cell IDs per row."""
    row_indices, cell_ids = map(np.concatenate, zip(*pairs))
    order = np.argsort(row_indices)
    offsets = np.searchsorted(row_indices[order], np.arange(rows + 1))
    return pa.ListArray.from_arrays(offsets, cell_ids[order].astype(np.int32))


class SpatialPartitioner:
    """Partitions each search space into cells with roughly equal candidate counts.

    Cell IDs are consecutive across all spaces. Input rows must have ``space`` (an index into
    ``spaces``), the double ``columns``, and the tie-breaking hash ``_tie``. ``total`` is the number
    of candidates, and ``cell_rows`` is the approximate number per cell.
    """

    def __init__(
        self,
        candidates: DataFrame,
        total: int,
        columns: Sequence[str],
        spaces: Sequence[Space],
    ):
        self.columns, self.spaces = list(columns), spaces
        per_core = min(
            max(total // (2 * parallelism(candidates)), MIN_CELL_ROWS), MAX_CELL_ROWS
        )
        self.cell_rows = max(per_core, total / MAX_CELLS)
        stride = math.ceil(self.cell_rows / SAMPLE_PER_CELL)
        sampled_df = candidates.where(
            random_below(stride, "sample", 0, "space", "_tie") == 0
        )
        sample = sampled_df.select("space", "_tie", *columns).toArrow().sort_by("_tie")
        tie_breakers = sample["_tie"].to_numpy()
        self.trees = []
        self.spacings = []
        for rows, points in self._by_space(sample):
            tree = BoxTree(points, tie_breakers[rows], SAMPLE_PER_CELL)
            # The full candidate set is ``stride`` times as dense as the sample.
            self.spacings.append(tree.spacing(points) / stride ** (1 / len(points)))
            # Trees are serialised with the tasks, which need only the splits and bounding boxes.
            del tree.members
            self.trees.append(tree)
        self.starts = np.cumsum([0, *(tree.leaves for tree in self.trees)])

    def _by_space(self, table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the table's row indices and points for each search space, in order."""
        space_ids = table["space"].to_numpy()
        for space, axes in enumerate(self.spaces):
            rows = np.flatnonzero(space_ids == space)
            yield rows, to_point_array(table.select(axes).take(rows), axes)

    def home(self) -> Column:
        """Return the ID of each row's home cell, the cell that contains it."""

        @F.arrow_udf("int")
        def home_cell(batch: pa.Array) -> pa.Array:
            table = pa.Table.from_struct_array(batch)
            tie_breakers = table["_tie"].to_numpy()
            cell_ids = np.zeros(len(table), np.int32)
            for tree, start, (rows, points) in zip(
                self.trees, self.starts, self._by_space(table)
            ):
                cell_ids[rows] = start + tree.leaf_of(points, tie_breakers[rows])
            return pa.array(cell_ids)

        return home_cell(F.struct("space", "_tie", *self.columns))

    def nearby(self, k: int) -> Column:
        """Return each row's home cell and other cells likely to hold its ``k`` nearest rows."""

        @F.arrow_udf("array<int>")
        def nearby_cells(batch: pa.Array) -> pa.Array:
            table = pa.Table.from_struct_array(batch)
            tie_breakers, pairs = table["_tie"].to_numpy(), []
            for space, (rows, points) in enumerate(self._by_space(table)):
                margins = OVERLAP * self.spacings[space] * k ** (1 / len(points))
                point_idx, leaf = self.trees[space].leaves_near(
                    points, tie_breakers[rows], margins
                )
                pairs.append((rows[point_idx], self.starts[space] + leaf))
            return _build_cell_lists(pairs, len(table))

        return nearby_cells(F.struct("space", "_tie", *self.columns))

    def measure(self, candidates: DataFrame) -> None:
        """Update the trees with the exact bounding box of the candidates in each ``_cell``."""
        bound_exprs = [
            aggregate(name).alias(f"{side}_{name}")
            for side, aggregate in (("low", F.min), ("high", F.max))
            for name in self.columns
        ]
        boxes = candidates.groupBy("_cell").agg(*bound_exprs).toArrow().to_pandas()
        boxes = boxes.set_index("_cell").reindex(range(self.starts[-1]))
        for tree, start, axes in zip(self.trees, self.starts, self.spaces):
            tree_boxes = boxes.iloc[start : start + tree.leaves]
            low = tree_boxes[[f"low_{name}" for name in axes]].fillna(math.inf)
            high = tree_boxes[[f"high_{name}" for name in axes]].fillna(-math.inf)
            tree.enclose(low.to_numpy().T, high.to_numpy().T)

    def others_within(
        self,
        space: int,
        home_cells: np.ndarray,
        points: np.ndarray,
        squared_radii: np.ndarray,
    ) -> pa.Array:
        """Return the cells of ``space`` within each point's radius, excluding its home cell.

        Uses the bounding boxes computed by :meth:`measure`.
        """
        pairs = []
        for point_idx, leaf in self.trees[space].leaves_within(points, squared_radii):
            cell_ids = self.starts[space] + leaf
            is_other_cell = cell_ids != home_cells[point_idx]
            pairs.append((point_idx[is_other_cell], cell_ids[is_other_cell]))
        return _build_cell_lists(pairs, len(home_cells))
