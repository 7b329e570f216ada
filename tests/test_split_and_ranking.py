"""Tests for the holdout split and row numbering."""

import pytest
from pyspark.sql import functions as F

from cohortwise.operators import split
from cohortwise.operators.ranking import head, tail, with_row_index
from tests.support import get_physical_plan, settings


def held_out(df, keys=("id",), seed=300, **options) -> set:
    flagged_df = split.with_holdout(df, keys, seed, **options)
    return set(flagged_df.where("is_test").select(*keys).collect())


@pytest.mark.parametrize(("n", "n_test"), [(0, 0), (1, 1), (5, 1), (15, 3), (768, 154)])
def test_default_test_size_is_20_percent_rounded_up(spark, n, n_test):
    train_df, test_df = split.train_test_split(spark.range(n), ["id"], 300)
    assert (train_df.count(), test_df.count()) == (n - n_test, n_test)
    assert train_df.intersect(test_df).isEmpty()


@pytest.mark.parametrize(("test_size", "n_test"), [(0, 0), (0.07, 7), (1, 100)])
def test_custom_test_size_is_exact(spark, test_size, n_test):
    assert len(held_out(spark.range(100), test_size=test_size)) == n_test


def test_split_depends_only_on_seed_and_keys(spark):
    df = spark.range(0, 6000, 3)
    baseline = held_out(df)
    assert held_out(df.orderBy(F.desc("id")).repartition(5)) == baseline
    assert len(held_out(df, seed=7) & baseline) / len(baseline) == pytest.approx(
        0.2, abs=0.06
    )


def test_multi_pass_cutoff_search_matches_single_pass(spark, monkeypatch):
    lines_df = spark.range(30_000).selectExpr(
        "id div 7 AS file_id", "int(id % 7) AS line_no"
    )
    keys = ("file_id", "line_no")
    single_pass_holdout = held_out(lines_df, keys)
    monkeypatch.setattr(split, "_ROWS_TO_RANK", 0)
    assert (
        len(single_pass_holdout) == 6000
        and held_out(lines_df, keys) == single_pass_holdout
    )


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        split.with_holdout(spark.range(100), ["id"], 1)
    )


@pytest.mark.parametrize("n", [0, 3, 5000])
def test_rows_are_numbered_in_key_order_across_partitions(spark, n):
    lines_df = spark.range(n).selectExpr(
        "if(id % 3 = 0, 4, id % 9) AS file_id", "-id AS line_no"
    )
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        indexed_rows = sorted(
            with_row_index(lines_df, ["file_id", "line_no"]).collect()
        )
    assert [row.row_index for row in indexed_rows] == list(range(n))


def test_head_and_tail_are_both_ascending(spark):
    df = spark.range(7).repartition(3)
    assert [row.id for row in head(df, ["id"]).collect()] == [0, 1, 2, 3, 4]
    assert [row.id for row in tail(df, ["id"]).collect()] == [2, 3, 4, 5, 6]
