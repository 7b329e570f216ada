"""Tests for SMOTE oversampling and Tomek link removal."""

from collections import Counter

import numpy as np
import pytest

from cohortwise.operators import resample
from tests import brute_force
from tests.support import assert_same_rows

FEATURES = ["x", "age"]
SCHEMA = "id bigint, x double, age int, y int"
COLUMN_ARGS = (["id"], FEATURES, "y")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    labels = (rng.random(500) < 0.25).astype(int)
    xs = (rng.normal(size=500) + labels).round(1)
    ages = rng.integers(20, 40, 500)
    xs[::3], ages[::3] = 0.5, 30
    return list(zip(range(0, 1500, 3), xs.tolist(), ages.tolist(), labels.tolist()))


@pytest.fixture(scope="module")
def resampled(spark, rows):
    return resample.smote_tomek(
        spark.createDataFrame(rows, SCHEMA), *COLUMN_ARGS
    ).collect()


def test_smote_interpolates_between_parent_and_neighbour(rows, resampled):
    minority = {key: (x, age) for key, x, age, label in rows if label == 1}
    neighbours = brute_force.find_nearest_neighbours(minority, 5)
    synthetic = [row for row in resampled if row.draw_no]
    deficit = len(rows) - 2 * len(minority)
    assert sorted(row.draw_no for row in synthetic) == list(range(1, deficit + 1))
    rank_counts = Counter()
    for row in synthetic:
        rank_counts[[key for key, _ in neighbours[row.id]].index(row.toward.id)] += 1
        start = np.array(minority[row.id])
        end = np.array(minority[row.toward.id])
        assert (row.x, row.age) == pytest.approx(start + row.fraction * (end - start))
        assert row.y == 1 and 0 <= row.fraction < 1
    assert abs(np.mean([row.fraction for row in synthetic]) - 0.5) < 1.5 / np.sqrt(
        deficit
    )
    assert len(rank_counts) == 5 and min(rank_counts.values()) > deficit / 10
    assert len({row.id for row in synthetic}) > 0.7 * len(minority)


def test_tomek_links_cover_original_and_synthetic_rows(resampled):
    rows_by_key = {(row.draw_no, row.id): row for row in resampled}
    linked_keys = brute_force.find_tomek_link_keys(
        {key: (row.x, row.age) for key, row in rows_by_key.items()},
        {key: row.y for key, row in rows_by_key.items()},
    )
    assert (
        linked_keys
        and {key for key, row in rows_by_key.items() if not row.kept} == linked_keys
    )
    class_counts = Counter(row.y for row in resampled if row.kept)
    assert class_counts[0] == class_counts[1]


def test_smote_is_independent_of_row_order_and_partitioning(spark, rows, resampled):
    shuffled_df = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    samples = resample.generate_smote_samples(shuffled_df, *COLUMN_ARGS).collect()
    assert sorted(samples) == sorted(row[:-1] for row in resampled if row.draw_no)


def test_rebalance_restores_dtypes_and_can_oversample_class_zero(spark, rows):
    flipped_df = spark.createDataFrame([(*row[:3], 1 - row[3]) for row in rows], SCHEMA)
    balanced_df = resample.rebalance(flipped_df, *COLUMN_ARGS)
    assert dict(balanced_df.dtypes)["age"] == "int"
    assert {row.y for row in balanced_df.where("is_synthetic").collect()} == {0}


def test_only_mutual_neighbours_of_different_classes_are_removed(spark):
    rows = [(1, 0.0, 0, 0), (2, 1.0, 0, 0), (3, 1.1, 0, 1), (4, 5.0, 0, 1)]
    cleaned_df = resample.remove_tomek_links(
        spark.createDataFrame(rows, SCHEMA), *COLUMN_ARGS
    )
    assert_same_rows(cleaned_df, [rows[0], rows[3]])


def test_duplicate_points_link_only_the_two_lowest_keys(spark):
    duplicates = [(key, 2.0, 30, key % 2) for key in (7, 8, 9, 10)]
    links_df = resample.tomek_links(
        spark.createDataFrame(duplicates, SCHEMA), *COLUMN_ARGS
    )
    assert_same_rows(
        links_df.select("negative.id", "positive.id", "distance"), [(8, 7, 0.0)]
    )


@pytest.mark.parametrize("size", [0, 4])
def test_smote_generates_no_samples_for_balanced_classes(spark, size):
    balanced_df = spark.createDataFrame(
        [(i, float(i), i, i % 2) for i in range(size)], SCHEMA
    )
    assert resample.generate_smote_samples(balanced_df, *COLUMN_ARGS).isEmpty()


def test_smote_raises_on_too_few_minority_rows(spark):
    df = spark.createDataFrame(
        [(i, float(i), i, int(i < 5)) for i in range(20)], SCHEMA
    )
    with pytest.raises(ValueError, match="over 5 minority rows, not 5"):
        resample.generate_smote_samples(df, *COLUMN_ARGS)
