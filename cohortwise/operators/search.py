"""Distributed exact k-nearest-neighbour join used for imputation and resampling.

A *probe* is a query point, and a *candidate* is a row that may be one of its neighbours.

1. Among candidates with identical coordinates, only the ``k`` lowest keys can be selected, so the
   rest are dropped before the shuffle. This prevents duplicate points from causing skew.
2. A bounded sample is used to partition the space into cells with similar candidate counts.
3. Each probe searches its home cell, giving an upper bound on the distance to its true neighbours.
4. The probe then searches only the other cells whose bounding box lies within that bound.

The approximate search skips step 3 and estimates the bound from the sample. It needs one join
instead of two, and shuffles the candidates once.

Tasks have a fixed maximum size. Oversized cells are salted: their probes are split into *lanes*
and their candidates into *shards*, as needed. Each task joins one lane with one shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from cohortwise.functions.draws import random_long
from cohortwise.operators.boxtree import (
    Matches,
    distance_upper_bound,
    find_nearest,
    quantise_distance,
)
from cohortwise.operators.cells import (
    MAX_CELLS,
    SAMPLE_PER_CELL,
    SpatialPartitioner,
    Space,
    to_point_array,
)
from cohortwise.runtime import (
    collect_bounded,
    materialise,
    parallelism,
    create_literal_df,
)

# A task holds its probes and all of their matches at once, so this bounds a worker's memory.
PROBES_PER_TASK = 100_000
CANDIDATES_PER_TASK = 1_000_000

_TASKS_PER_PARTITION = 4

# Internal columns that route rows to tasks and are excluded from the result.
_ROUTING_COLUMNS = ("space", "_tie", "_cell", "_bound", "_task")


def limit_rows_per_point(
    df: DataFrame, point_columns: Sequence[Column | str], keys: Sequence[str], k: int
) -> DataFrame:
    """Materialise the ``k`` rows with the lowest keys per point, numbered from 1 in ``_place``.

    Spark applies the window limit within each partition before the shuffle.
    """
    # Sorting by a hash first avoids most coordinate comparisons.
    point_window = Window.partitionBy(
        F.xxhash64(*point_columns), *point_columns
    ).orderBy(*keys)
    ranked = df.withColumn("_place", F.row_number().over(point_window))
    return materialise(ranked.where(F.col("_place") <= k))


def _group_by_task(rows: DataFrame, task_id: Column, n_tasks: int = 0) -> GroupedData:
    n_partitions = max(parallelism(rows), n_tasks // _TASKS_PER_PARTITION)
    rows = rows.withColumn("_task", task_id).drop("_first", "_lanes")
    # Probes and candidates may share a source, so re-alias columns to avoid self-join ambiguity.
    return (
        rows.toDF(*rows.columns).repartitionById(n_partitions, "_task").groupBy("_task")
    )


def _group_by_salted_cell(
    probes: DataFrame, candidates: DataFrame, shards: int
) -> tuple[GroupedData, GroupedData]:
    """Group both sides so that each probe-candidate pair in a cell belongs to exactly one task.

    A cell's tasks are numbered from ``_first`` in lane order. Cells without probes get no tasks.
    """
    layout, n_tasks = [], 0
    for cell, n_probes in collect_bounded(
        probes.groupBy("_cell").count(), 2 * MAX_CELLS, "cells"
    ):
        n_lanes = math.ceil(n_probes / PROBES_PER_TASK)
        layout.append((cell, n_tasks, n_lanes))
        n_tasks += n_lanes * shards
    layout_df = create_literal_df(
        probes.sparkSession, layout, "_cell int, _first int, _lanes int"
    )

    def route_to_tasks(rows: DataFrame, task_ids: Column) -> GroupedData:
        joined = rows.join(F.broadcast(layout_df), "_cell", "left")
        return _group_by_task(
            joined.select(*rows.columns, "_first", "_lanes"),
            F.explode(task_ids),
            n_tasks,
        )

    first_task = F.col("_first")
    lane_count = F.col("_lanes")
    salt = F.col("_tie")
    lane_start = first_task + F.pmod(salt, lane_count).cast("int") * shards
    shard_start = first_task + F.pmod(salt, F.lit(shards)).cast("int")
    probe_tasks = F.sequence(lane_start, lane_start + shards - 1)
    candidate_tasks = F.sequence(
        shard_start, first_task + lane_count * shards - 1, F.lit(shards)
    )
    return route_to_tasks(probes, probe_tasks), route_to_tasks(
        candidates, candidate_tasks
    )


def _merged(answers: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Merge task results into one row per probe, with up to k matches from each task."""
    sorted_matches = F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    return answers.groupBy("_tie", *identity).agg(sorted_matches).drop("_tie")


def matches_type(neighbour_schema: StructType) -> ArrayType:
    """Return the Spark type of the ``matches`` column for the given neighbour schema."""
    match_schema = (
        StructType()
        .add("rank", "double")
        .add("neighbour", neighbour_schema.toNullable())
    )
    return ArrayType(match_schema.add("squared", "double"))


def build_match_lists(
    nearest: Matches, neighbours: pa.Table, n_probes: int
) -> pa.ListArray:
    """Build one list of matches per probe. The input matches must be sorted by probe."""
    probe_indices, candidate_indices, sq_distances = nearest
    columns = [column.combine_chunks().take(candidate_indices) for column in neighbours]
    fields = [
        quantise_distance(sq_distances),
        pa.StructArray.from_arrays(columns, neighbours.column_names),
    ]
    matches = pa.StructArray.from_arrays(
        [*fields, sq_distances], ["rank", "neighbour", "squared"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(probe_indices, np.arange(n_probes + 1)), matches
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each probe's ``k`` nearest candidates in one or more ``spaces``.

    Distances are sums of squared differences, or their means if ``averaged``. They are ranked to
    six decimal places, and ties are broken by the candidates' unique ``keys``.

    An ``approximate`` search returns as many matches, but may miss true neighbours in other cells.
    """

    columns: Sequence[str]
    keys: Sequence[str]
    spaces: Sequence[Space]
    k: int
    averaged: bool = False
    approximate: bool = False

    def __post_init__(self):
        if self.k < 1 or self.approximate and self.k > SAMPLE_PER_CELL // 2:
            raise ValueError(
                f"k runs from 1, and if approximate up to {SAMPLE_PER_CELL // 2}"
            )

    def run(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return one row per probe with the ``matches`` from all of its spaces, nearest first.

        Both inputs are read several times and should be materialised. They must contain ``space``
        (an index into ``spaces``) and ``columns`` as doubles. Probes must be distinct within a
        space and may be NaN on some of its axes. Candidates must come from
        :func:`limit_rows_per_point` and be finite on all of those axes.

        Each match contains the quantised distance as ``rank``, the full candidate row as
        ``neighbour``, and the ``squared`` distance.
        """
        identity = probes.drop("space").columns
        non_key_columns = candidates.drop("_place", *self.keys).columns
        probes = probes.withColumn("_tie", random_long("tie", 0, *identity))
        candidates = candidates.select(*self.keys, *non_key_columns).withColumn(
            "_tie", random_long("tie", 0, *self.keys)
        )
        max_probes, n_candidates = self._sizes(probes, candidates)
        cells = SpatialPartitioner(candidates, n_candidates, self.columns, self.spaces)
        shards = math.ceil(cells.cell_rows / CANDIDATES_PER_TASK)
        # With small inputs no cell can exceed the task limits, so skip the per-cell probe count.
        needs_salting = (
            max_probes > PROBES_PER_TASK or n_candidates > CANDIDATES_PER_TASK
        )

        candidates = candidates.withColumn("_cell", cells.home())
        probes = probes.withColumn("_bound", F.lit(math.inf))
        search_cells = partial(
            self._meet, candidates=candidates, shards=shards, crowded=needs_salting
        )
        if self.approximate:
            routed_probes = probes.withColumn("_cell", F.explode(cells.nearby(self.k)))
            return _merged(search_cells(routed_probes), identity)

        cells.measure(candidates)
        home_matches = materialise(
            search_cells(probes.withColumn("_cell", cells.home()), cells=cells)
        )
        # Each shard returns a row per probe; the first shard's bound is valid for all of them.
        first_shard = home_matches.where(F.pmod("_task", F.lit(shards)) == 0)
        routed_probes = first_shard.select(
            *probes.columns, F.explode("_away").alias("_cell")
        )
        cross_cell_matches = search_cells(routed_probes).where(F.size("matches") > 0)
        if shards > 1 or len(self.spaces) > 1:
            return _merged(
                home_matches.drop("_away").unionByName(cross_cell_matches), identity
            )
        # Most probes search only their home cell, so their single result can skip the merge shuffle.
        is_home_only = F.size("_away") == 0
        final_matches = home_matches.where(is_home_only).select(
            *identity, F.sort_array("matches").alias("matches")
        )
        partial_matches = (
            home_matches.where(~is_home_only)
            .drop("_away")
            .unionByName(cross_cell_matches)
        )
        return final_matches.union(_merged(partial_matches, identity))

    def _sizes(self, probes: DataFrame, candidates: DataFrame) -> tuple[int, int]:
        """Return the maximum probe count in any space and the total candidate count."""
        space_ids = probes.select("space").union(candidates.select(F.lit(-1)))
        counts = dict(space_ids.groupBy("space").count().collect())
        n_candidates = counts.pop(-1, 0)
        return max(counts.values(), default=0), n_candidates

    def _meet(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        shards: int,
        crowded: bool,
        cells: SpatialPartitioner | None = None,
    ) -> DataFrame:
        """Find each probe's ``matches`` within ``_bound`` in its ``_cell``, one row per shard.

        If ``cells`` is given, also list the remaining cells to search in ``_away``. This requires
        a prior call to ``cells.measure``.
        """
        schema = probes.schema.toNullable().add("_task", "integer")
        schema.add("matches", matches_type(candidates.drop(*_ROUTING_COLUMNS).schema))
        if cells:
            schema.add("_away", ArrayType(IntegerType()))
        if crowded:
            left, right = _group_by_salted_cell(probes, candidates, shards)
        else:
            left = _group_by_task(probes, F.col("_cell"))
            right = _group_by_task(candidates, F.col("_cell"))
        return left.cogroup(right).applyInArrow(
            lambda a, b: self._search_cell(a, b, cells), schema
        )

    def _search_cell(
        self, probes: pa.Table, candidates: pa.Table, cells: SpatialPartitioner | None
    ) -> pa.Table:
        """Run one task's search and tighten the distance bound of probes with ``k`` matches."""
        # Workers are reused, and Arrow would otherwise retain memory from earlier tasks.
        pa.default_memory_pool().release_unused()
        space = (probes if len(probes) else candidates)["space"][0].as_py()
        axes = self.spaces[space]
        neighbours = candidates.select(
            [x for x in candidates.column_names if x not in _ROUTING_COLUMNS]
        )
        neighbours = neighbours.sort_by([(key, "ascending") for key in self.keys])
        points = to_point_array(probes, axes)
        bounds = probes["_bound"].to_numpy().copy()
        nearest = find_nearest(
            points, bounds, to_point_array(neighbours, axes), self.k, self.averaged
        )
        matches = build_match_lists(nearest, neighbours, len(probes))
        offsets = matches.offsets.to_numpy()
        has_k_matches = np.diff(offsets) == self.k
        bounds[has_k_matches] = distance_upper_bound(
            nearest[2][offsets[1:][has_k_matches] - 1]
        )

        result_columns = {"_bound": bounds, "matches": matches}
        if cells:
            radius = (
                bounds * (~np.isnan(points)).sum(axis=0) if self.averaged else bounds
            )
            home_cells = probes["_cell"].to_numpy()
            result_columns["_away"] = cells.others_within(
                space, home_cells, points, radius
            )
        return pa.table(
            dict(zip(probes.column_names, probes.combine_chunks())) | result_columns
        )
