"""Tests for the exact neighbour search passes that follow the search of each probe's own cell."""

import numpy as np
import pytest

from cohortwise.operators import cells, search
from cohortwise.operators.neighbours import mutual_neighbours, with_neighbours
from tests import brute_force
from tests.support import get_physical_plan
from tests.test_neighbours import AXES, make_points_df, collect_neighbours

POINTS = dict(enumerate(map(tuple, np.random.default_rng(6).random((600, 3)).tolist())))


@pytest.fixture(autouse=True)
def several_cells(monkeypatch):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 128)
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 128)


def get_nearest_ids(neighbours_by_key: dict) -> dict:
    return {key: neighbours[0][0] for key, neighbours in neighbours_by_key.items()}


def test_finding_candidate_cells_needs_no_extra_pass(spark):
    df = with_neighbours(make_points_df(spark, POINTS), ["id"], AXES, 1)
    assert get_physical_plan(df).count(") ArrowEvalPython") == 1
    assert get_nearest_ids(collect_neighbours(df)) == get_nearest_ids(
        brute_force.find_nearest_neighbours(POINTS, 1)
    )


def test_single_cell_probes_skip_merge(spark, monkeypatch):
    row_counts, original_merge = [], search._merged

    def count_and_merge(results_df, key_cols):
        row_counts.append(results_df.count())
        return original_merge(results_df, key_cols)

    monkeypatch.setattr(search, "_merged", count_and_merge)
    pairs = mutual_neighbours(make_points_df(spark, POINTS), ["id"], AXES).collect()
    nearest = get_nearest_ids(brute_force.find_nearest_neighbours(POINTS, 1))
    expected = [(a, b) for a, b in nearest.items() if a < b and nearest[b] == a]
    assert sorted((pair.first.id, pair.second.id) for pair in pairs) == sorted(expected)
    assert 0 < sum(row_counts) < len(POINTS) / 2


def test_duplicate_row_is_not_its_own_neighbour(spark):
    df = make_points_df(spark, {1: (0.0, 0.0, 0.0)})
    assert mutual_neighbours(df.union(df), ["id"], AXES).collect() == []
