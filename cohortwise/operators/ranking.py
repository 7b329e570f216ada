"""Distributed ranking that avoids moving a whole table or a large group into a single task.

Rows are range-partitioned and ranked within each partition, so only the partition totals are
accumulated. The partitions are materialised because their boundaries come from a sample.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.runtime import materialise


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order."""
    return df.orderBy(*order_by).limit(n)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ascending order."""
    return df.orderBy(*map(F.desc, order_by)).limit(n).orderBy(*order_by)


def with_row_index(
    df: DataFrame, keys: Sequence[str], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by the unique ``keys``."""
    partitioned_df = materialise(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min(name)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = {
        part_id: start - min_id
        for (part_id, _, min_id), start in zip(partition_stats, starts)
    }
    # Build one SQL literal, because a list of columns costs a JVM call per partition.
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    return partitioned_df.withColumn(
        name, F.col(name) + F.expr(f"array({offsets_sql})[_slice]")
    ).drop("_slice")


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative counts to a frequency table with the columns ``by``, ``value`` and ``n``.

    Adds ``below``, the number of observations in the group with a smaller value, and the group's
    ``total`` and ``mean``. Null values are not counted as observations.
    """
    weight = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    # A struct makes the join key null-safe, because null struct fields compare as equal.
    partitioned_df = materialise(
        counts.repartitionByRange(*by, "value").withColumns(
            {"_group": F.struct(*by), "_slice": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("size"), F.sum(weight * F.col("value")).alias("sum"))
        .select(
            "_group",
            "_slice",
            (F.sum("size").over(group_window.orderBy("_slice")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("total"),
            F.try_divide(
                F.sum("sum").over(group_window), F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets, ["_group", "_slice"])
        .withColumn(
            "below", F.col("below") + F.sum(weight).over(cumulative_window) - weight
        )
        .drop("_group", "_slice")
    )
