"""Test the shared DataFrame utilities against pure Python references."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import frames
from cohortwise.llm.components import connected_components
from cohortwise.runtime import create_literal_df
from tests.support import settings


def test_prefix_sums_for_varying_array_lengths(spark):
    rows = [(list(range(1, n + 1)),) for n in range(19)]
    df = create_literal_df(spark, rows, "numbers array<int>")
    for numbers, sums in df.select(
        "numbers", frames.prefix_sums(F.col("numbers"))
    ).collect():
        assert sums == list(accumulate(numbers))


def test_running_total_accumulates_across_slices(spark):
    df = spark.range(300).selectExpr("id", "id % 3 = 0 AS key", "id % 7 AS weight")
    totals_df = frames.running_total(
        df, ["key"], ["id"], F.expr("id div 16"), df.weight, "before"
    )
    for row in totals_df.collect():
        assert row.before == sum(
            i % 7 for i in range(row.id) if (i % 3 == 0) == row.key
        )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = skewed_df.select("key").distinct().withColumn("twice", F.col("key") * 2)
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        joined_df = frames.salted_join(skewed_df, lookup_df, ["key"], F.col("id"))
        result = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert (
        sorted(result.id) == list(range(6000))
        and (result.twice == result.key * 2).all()
    )
    assert result[result.key == 0].task.value_counts(normalize=True).max() < 0.25


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_connected_components_on_chain_star_and_pairs(spark, adaptive):
    edges = [(i, i + 1) for i in range(60)] + [(-(2**63), i) for i in range(100, 200)]
    edges += [(300, 301), (301, 300), (400, 400)]
    random.Random(0).shuffle(edges)
    with settings(spark, adaptive_enabled=adaptive):
        result = connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    components = {
        root: sorted(row.node for row in result if row.root == root)
        for _, root in result
    }
    expected = [[-(2**63), *range(100, 200)], list(range(61)), [300, 301], [400]]
    assert sorted(components.values()) == expected
