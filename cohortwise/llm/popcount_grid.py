"""Link 64-bit fingerprints within a Hamming radius, using a grid join on per-segment popcounts.

Each fingerprint is split into segments, whose popcounts (numbers of set bits) are the coordinates
of its *point*. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within Manhattan distance r differ on at most r axes. If the axes are partitioned into r + 1
sets, such points agree on all axes of some set, and so share a cell of the unit grid on that set.
Oversized cells are subdivided recursively on the remaining axes: first by Spark until they fit in
a task, then within the task until pairwise comparison is cheap. No link is lost at any level.

A point is packed into one long, with each popcount stored in the bits of its segment. A grid is
the bit mask of its axes, and a cell is ``point & grid``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import coalesce_batches, find_runs
from cohortwise.llm.components import merge
from cohortwise.runtime import materialise

# Cells with up to this many points are compared pairwise instead of being subdivided.
SEARCHED_CELL = 96


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


@dataclass(frozen=True)
class PopcountSpace:
    """The popcount space for segments of ``segment_bits`` bits, with a search ``radius``.

    Popcounts cluster around their mean, so narrow segments are the most selective: two random
    fingerprints share a point with probability 2^-45 at 2 bits per segment, 2^-30 at 4, 2^-19 at 8.
    """

    radius: int = 3
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.radius < 64 // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4 or 8 bits, and must outnumber the bit distance"
            )

    def free_axes(self, grid: int = 0) -> list[int]:
        """Return the bit masks of the segments that are not part of ``grid``."""
        mask = (1 << self.segment_bits) - 1
        return [
            mask << shift
            for shift in range(0, 64, self.segment_bits)
            if not grid >> shift & 1
        ]

    def can_divide(self, grid: int) -> bool:
        """Return whether enough axes remain to justify replicating points into finer grids."""
        return len(self.free_axes(grid)) >= 3 * (self.radius + 1)

    def finer_grids(self, grid: int) -> list[int]:
        """Return subgrids such that close points in a ``grid`` cell collide in at least one."""
        axes = self.free_axes(grid)
        n_grids = self.radius + 1
        return [grid | sum(axes[start::n_grids]) for start in range(n_grids)]

    def point(self, fingerprint: str) -> Column:
        """Compute the packed per-segment popcounts of a fingerprint column."""
        mask = (1 << self.segment_bits) - 1
        popcount_exprs = (
            f"shiftleft(bigint(bit_count(shiftright({fingerprint}, {shift}) & {mask})), {shift})"
            for shift in range(0, 64, self.segment_bits)
        )
        return F.expr(" | ".join(popcount_exprs))

    def byte_distances(self) -> np.ndarray:
        """Build a lookup table of Manhattan distances between any two bytes of packed popcounts."""
        shifts = np.arange(0, 8, self.segment_bits)
        counts = (
            np.arange(256)[:, None] >> shifts & (1 << self.segment_bits) - 1
        ).astype(np.int16)
        return np.abs(counts[:, None] - counts).sum(axis=2, dtype=np.uint8)


def _candidate_pairs(
    space: PopcountSpace, points: np.ndarray, indices: np.ndarray, grid: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs among ``indices``, in batches of at most ``len(indices)`` pairs."""
    indices = indices[np.argsort(points[indices] & np.uint64(grid))]
    starts, sizes = find_runs(points[indices] & np.uint64(grid))
    needs_split = np.repeat((sizes > SEARCHED_CELL) & space.can_divide(grid), sizes)
    ends = np.repeat(starts + sizes, sizes)
    positions = np.flatnonzero(~needs_split)
    offset = 1
    while len(positions := positions[positions + offset < ends[positions]]):
        yield indices[positions], indices[positions + offset]
        offset += 1
    if needs_split.any():
        for subgrid in space.finer_grids(grid):
            yield from _candidate_pairs(space, points, indices[needs_split], subgrid)


def _spanning_links(space: PopcountSpace, cells: pa.Table) -> pa.RecordBatch:
    """Return a spanning forest of the pairs within the radius, with at most one link per row."""
    fingerprints, points, grids = (
        cells[name].to_numpy().view(np.uint64)
        for name in ("fingerprint", "point", "grid")
    )
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    point_bytes = points.view(np.uint8).reshape(-1, 8)
    distances = space.byte_distances()
    for grid in np.unique(grids):
        for a, b in _candidate_pairs(
            space, points, np.flatnonzero(grids == grid), int(grid)
        ):
            in_range = (
                distances[point_bytes[a], point_bytes[b]].sum(axis=1) <= space.radius
            )
            a, b = a[in_range], b[in_range]
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= space.radius
            )
            if is_match.any():
                roots = merge(roots, node_ids[a[is_match]], node_ids[b[is_match]])
    has_parent = roots != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by cell, so that no cell spans two batches."""
    carryover = []
    for table in coalesce_batches(batches, rows):
        table = pa.concat_tables([*carryover, table])
        last_cell_start = find_runs(table["grid"].to_numpy(), table["cell"].to_numpy())[
            0
        ][-1]
        yield table.slice(0, last_cell_start)
        carryover = [table.slice(last_cell_start)]
    yield from carryover


def _assign_cells(space: PopcountSpace, points: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each point to a cell in every grid, subdividing cells of over ``cell_rows`` points."""
    assigned_dfs, grids, join_keys = [], [0], ["grid", "cell"]
    points = points.withColumn("grid", F.lit(0).cast("long"))
    while True:
        subgrids = {grid: space.finer_grids(grid) for grid in grids}
        lookup = F.map_from_arrays(
            F.lit([_to_signed_int64(grid) for grid in subgrids]).cast("array<long>"),
            F.lit(
                [list(map(_to_signed_int64, masks)) for masks in subgrids.values()]
            ).cast("array<array<long>>"),
        )
        points = points.withColumn("grid", F.explode(lookup[F.col("grid")]))
        points = points.withColumn("cell", F.expr("point & grid"))
        grids = sorted({grid for masks in subgrids.values() for grid in masks})
        if not all(map(space.can_divide, grids)):
            break
        cell_sizes = points.groupBy(*join_keys).count()
        oversized = materialise(
            cell_sizes.where(F.col("count") > cell_rows).select(*join_keys)
        )
        if oversized.isEmpty():
            break
        assigned_dfs.append(points.join(oversized, join_keys, "left_anti"))
        points = materialise(points.join(oversized, join_keys, "left_semi"))
    return reduce(DataFrame.unionByName, assigned_dfs, points)


def find_links_within_radius(
    fingerprints: DataFrame, space: PopcountSpace, cell_rows: int = 100_000
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as all pairs in the radius.

    ``fingerprints`` must have distinct non-null longs in ``fingerprint``. Each task holds about
    ``cell_rows`` points at a time and emits a spanning forest rather than all pairs in a group.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches, cell_rows):
            yield _spanning_links(space, cells)

    points = fingerprints.select(
        "fingerprint", space.point("fingerprint").alias("point")
    )
    cells = _assign_cells(space, points, cell_rows).repartition("grid", "cell")
    return cells.sortWithinPartitions("grid", "cell").mapInArrow(
        link_partition, "a long, b long"
    )
