"""Tests for nearest-neighbour search against brute force, including heavily partitioned runs."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.operators import boxtree, cells, search, skew
from cohortwise.operators.donors import plan_donor_groups, with_donors
from cohortwise.operators.impute import knn_impute
from cohortwise.operators.neighbours import with_neighbours
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, settings

AXES = ["a", "b", "c"]
SCHEMA = "id bigint, a double, b double, c double"


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower task size limits so a few hundred rows exercise the same code paths as billions."""
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 32)
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 32)
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 8)
    monkeypatch.setattr(search, "PROBES_PER_TASK", 20)
    monkeypatch.setattr(search, "CANDIDATES_PER_TASK", 25)


def make_edge_case_points(n: int) -> dict:
    """Generate grid points with many ties and two outliers; about a third are identical."""
    rng = np.random.default_rng(1)
    points = rng.integers(0, 12, (n, 3)) / [1, 1, 10]
    points[rng.random(n) < 0.4, 1] = 5
    points[rng.random(n) < 0.33] = 3, 5, 0.4
    points[:2] = [[1e6, 0, 0], [-1e6, 3, 1]]
    return dict(zip(rng.permutation(10 * n)[:n].tolist(), map(tuple, points.tolist())))


def make_points_df(spark, points: dict):
    return spark.createDataFrame(
        [(key, *point) for key, point in points.items()], SCHEMA
    )


def collect_neighbours(df) -> dict:
    return {
        row.id: [(x.neighbour.id, x.distance) for x in row.neighbours]
        for row in df.collect()
    }


@hypothesis_settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.integers(1, 5), st.integers(1, 7))
def test_single_task_search_matches_brute_force(seed, size, n_axes, k):
    rng = np.random.default_rng(seed)
    candidates = rng.integers(0, 9, (n_axes, size)) / 10
    probes = rng.integers(-3, 12, (n_axes, 40)) / 10
    probes[1:][rng.random((n_axes - 1, 40)) < 0.3] = np.nan
    probe, candidate, _ = boxtree.find_nearest(
        probes, np.full(40, np.inf), candidates, k, averaged=True
    )
    squared_distances = np.nanmean(
        (probes[:, :, None] - candidates[:, None, :]) ** 2, axis=0
    )
    expected = np.argsort(squared_distances.round(6), axis=1, kind="stable")[:, :k]
    assert candidate.tolist() == expected.ravel().tolist()
    assert probe.tolist() == np.repeat(np.arange(40), expected.shape[1]).tolist()


def test_cells_stay_balanced_with_skewed_values():
    points = np.zeros((2, 1024))
    points[0, :100] = np.arange(100)
    tie_breakers = np.random.default_rng(0).permutation(1024)
    tree = boxtree.BoxTree(points, tie_breakers, 64)
    assert np.bincount(tree.leaf_of(points, tie_breakers)).tolist() == [64] * 16


def test_neighbours_match_brute_force_across_partitions(spark, tiny_tasks):
    points = make_edge_case_points(900)
    actual = collect_neighbours(
        with_neighbours(make_points_df(spark, points), ["id"], AXES, 5)
    )
    expected = brute_force.find_nearest_neighbours(points, 5)
    assert_same_rows(
        *(
            [
                (key, rank, *entry)
                for key in result
                for rank, entry in enumerate(result[key])
            ]
            for result in (actual, expected)
        )
    )


def test_approximate_search_uses_one_cogroup_and_has_high_recall(spark, tiny_tasks):
    points = dict(
        enumerate(map(tuple, np.random.default_rng(2).random((800, 3)).tolist()))
    )
    df = with_neighbours(
        make_points_df(spark, points), ["id"], AXES, 5, approximate=True
    )
    assert get_physical_plan(df).count(
        ") FlatMapCoGroupsInArrow"
    ) == 1 and "Union" not in get_physical_plan(df)
    approx = collect_neighbours(df)
    exact = brute_force.find_nearest_neighbours(points, 5)
    approx_dist, exact_dist = (
        np.array([[d for _, d in x[key]] for key in points]) for x in (approx, exact)
    )
    assert 0.9 <= (approx_dist <= exact_dist[:, -1:] + 1e-9).mean() < 1


def test_approximate_donors_have_high_recall_across_many_cells(spark, tiny_tasks):
    rng = np.random.default_rng(4)
    values = np.where(
        rng.random((900, 3)) < [0.03, 0.03, 0.4], None, rng.random((900, 3))
    )
    points = dict(enumerate(map(tuple, values.tolist())))
    df, hits = make_points_df(spark, points), []
    for row in with_donors(df, df, ["id"], AXES, ["c"], 3, approximate=True).collect():
        expected = (
            brute_force.find_nearest_donors(points[row.id], 2, points, 3)
            if row.c is None
            else []
        )
        actual = [entry.donor.id for entry in (row.donors or {}).get("c", [])]
        assert len(set(actual)) == len(expected)
        hits += [donor in expected for donor in actual]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_returns_all_other_rows_when_fewer_than_k(spark, size):
    points = {key: (float(key), 0.0, -0.0) for key in range(size)}
    actual = collect_neighbours(
        with_neighbours(make_points_df(spark, points), ["id"], AXES, 5)
    )
    assert actual == brute_force.find_nearest_neighbours(points, 5)


@pytest.mark.parametrize(
    "answered",
    [
        lambda df: with_neighbours(df.drop("b"), ["id"], ["a"], 1),
        lambda df: knn_impute(df, ["id"], ["a", "b"]),
    ],
    ids=["neighbours", "donors"],
)
def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, answered):
    monkeypatch.setattr(skew, "parallelism", lambda df: 200)
    skewed_col = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 3000).cast("double")
    )
    sparse_col = F.when(F.col("id") % 7 == 0, 1.0)
    df = spark.range(0, 60_000, 1, 8).select(
        "id", skewed_col.alias("a"), sparse_col.alias("b")
    )
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        result = (
            answered(df).select("*", F.spark_partition_id().alias("task")).toArrow()
        )
    assert len(result) == 60_000
    partition_ids = result.select(["a", "task"]).to_pandas().query("a == 0").task
    assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_only_frequent_missingness_patterns_get_dedicated_donor_groups():
    recipient_counts = {0b011: 400_000, 0b101: 2_000, 0b001: 50}
    groups = plan_donor_groups(
        recipient_counts, {0b111: 500_000, **recipient_counts}, target_bits=0b111
    )
    patterns_by_axes = {
        group.axes: group.needs for group in groups if group.offer == 0b111
    }
    assert patterns_by_axes == {0b011: [0b011], 0b111: [0b101, 0b001]}


@pytest.mark.parametrize("gap_share", [0.04, 0.3])
def test_donors_match_brute_force_for_every_missingness_pattern(
    spark, tiny_tasks, gap_share
):
    rng = np.random.default_rng(3)
    points = {
        key: tuple(None if rng.random() < gap_share else value for value in point)
        for key, point in make_edge_case_points(600).items()
    }
    df = make_points_df(spark, points)
    actual = {
        (row.id, name): [entry.donor.id for entry in entries]
        for row in with_donors(df, df, ["id"], AXES, AXES, 3).collect()
        for name, entries in (row.donors or {}).items()
    }
    expected = {
        (key, name): donors
        for key, row in points.items()
        for target, name in enumerate(AXES)
        if row[target] is None
        and (donors := brute_force.find_nearest_donors(row, target, points, 3))
    }
    assert actual == expected


def test_knn_impute_falls_back_to_fewer_donors_then_mean_then_null(spark):
    rows = {
        1: (1.0, 10.0, None),
        2: (2.0, 30.0, math.nan),
        3: (None, 80.0, None),
        4: (1.5, None, math.inf),
        5: (None, None, None),
    }
    imputed_df = knn_impute(make_points_df(spark, rows), ["id"], AXES).select(
        "id", *AXES
    )
    expected = [
        (1, 1.0, 10.0, None),
        (2, 2.0, 30.0, None),
        (3, 1.5, 80.0, None),
        (4, 1.5, 20.0, None),
        (5, 1.5, 40.0, None),
    ]
    assert_same_rows(imputed_df, expected)


@pytest.mark.parametrize("rows", [{}, {1: (1.0, 2.0, 3.0), 2: (4.0, 5.0, 6.0)}])
def test_knn_impute_is_noop_without_missing_values(spark, rows):
    df = make_points_df(spark, rows)
    assert_same_rows(knn_impute(df, ["id"], AXES).select("id", *AXES), df)
