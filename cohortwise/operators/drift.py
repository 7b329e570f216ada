"""Per-group distribution drift relative to a baseline table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.columns import map_positions_to_names, to_long
from cohortwise.operators.ranking import with_cumulative_counts


def _value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return (
        to_long(df, columns, by)
        .groupBy(*by, "position", "value")
        .agg(F.count("*").alias("n"))
    )


def drift_report(
    df: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compare each ``feature`` with the baseline, per group. Nulls count as missing on both sides.

    Returns ``n_rows``, ``n_gaps``, ``baseline_gap_rate``, ``n_outside`` (values outside the
    baseline range) and the exact Kolmogorov-Smirnov ``distance``. The last two are null if either
    side has no values.

    A group's empirical CDF is constant between its own values, so the distance peaks at or just
    below one of them. Only those values are looked up in the baseline, which is ranked once.
    """
    ranked_df = with_cumulative_counts(
        _value_counts(df, columns, by), [*by, "position"]
    )
    probe_df = ranked_df.select("position", "value", F.lit(0).alias("n"))
    by_value = (
        _value_counts(baseline, columns).union(probe_df).groupBy("position", "value")
    )
    join_key = F.struct("position", "value").alias("point")
    lookup_df = with_cumulative_counts(
        by_value.agg(F.sum("n").alias("n")), ["position"]
    ).select(join_key, F.struct("below", "n", "total").alias("base"))

    def cdf_diff(group_expr: str, base_expr: str) -> Column:
        return F.abs(
            F.try_divide(F.expr(group_expr), "total")
            - F.try_divide(F.expr(base_expr), "base.total")
        )

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_observed = F.isnotnull("value")
    n_baseline = baseline.count()
    is_out_of_range = is_observed & F.expr(
        "base.below + base.n = 0 OR base.below = base.total"
    )
    cdf_diffs = cdf_diff("below", "base.below"), cdf_diff(
        "below + n", "base.below + base.n"
    )
    distance = F.max(F.when(is_observed, F.greatest(*cdf_diffs)))
    report_df = (
        ranked_df.select("*", join_key)
        .join(lookup_df, "point")
        .groupBy(*by, "position")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_counts_where(~is_observed).alias("n_gaps"),
            F.try_divide(n_baseline - F.max("base.total"), F.lit(n_baseline)).alias(
                "baseline_gap_rate"
            ),
            F.when(distance.isNotNull(), sum_counts_where(is_out_of_range)).alias(
                "n_outside"
            ),
            distance.alias("distance"),
        )
    )
    return map_positions_to_names(report_df, columns, "feature")
