"""Column statistics, missing value counts, class counts and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.bins import bin_index, equal_width_edges
from cohortwise.functions.gaps import finite_or_null, null_count
from cohortwise.operators.columns import (
    nullify_non_finite,
    map_positions_to_names,
    to_long,
)
from cohortwise.operators.quantiles import exact_quantiles
from cohortwise.operators.ranking import with_cumulative_counts
from cohortwise.runtime import create_literal_df

SUMMARY_COLUMNS = ("n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value")


def _count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` per ``column_name``, with missing values as null.

    Without ``by``, every column appears even if the table is empty.
    """
    long_df = to_long(df, columns, by).select(
        *by,
        "position",
        finite_or_null(F.col("value")).alias("value"),
        F.lit(1).alias("n")
    )
    if not by:
        placeholders = [(position, None, 0) for position in range(len(columns))]
        long_df = long_df.union(
            create_literal_df(
                df.sparkSession, placeholders, "p int, value double, n int"
            )
        )
    counts = long_df.groupBy(*by, "position", "value").agg(F.sum("n").alias("n"))
    return map_positions_to_names(counts, columns)


def _quantile(fraction: float) -> Column:
    """Aggregate cumulative counts into the value interpolated at rank ``fraction * (total - 1)``."""
    rank = (F.col("total") - 1) * fraction
    lower = F.max(F.when(F.col("below") <= F.floor(rank), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(rank), F.col("value")))
    weight = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _summarise(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise any number of groups from value counts, ranked using range partitioning."""
    value, n = F.col("value"), F.max("total")
    deviation = value - F.col("mean")
    sum_squares = F.sum(F.col("n") * deviation * deviation)
    sum_cubes = F.sum(F.col("n") * deviation * deviation * deviation)
    skew = F.try_divide(sum_cubes / n, F.pow(sum_squares / n, 1.5))
    return (
        with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            (F.sum("n") - n).alias("n_gaps"),
            n.alias("n"),
            F.max("mean").alias("mean"),
            F.when(n > 1, F.sqrt(sum_squares / (n - 1))).alias("std"),
            F.min(value).alias("min_value"),
            _quantile(0.25).alias("q25"),
            _quantile(0.5).alias("q50"),
            _quantile(0.75).alias("q75"),
            F.max(value).alias("max_value"),
            F.when(F.min(value) < F.max(value), skew).alias("skew"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_gaps``, the ``SUMMARY_COLUMNS`` and ``skew`` for each group and column.

    ``std`` is the sample standard deviation. Quartiles are exact and linearly interpolated, and no
    column or group has to fit in a single task. Without ``by``, distinct values are not shuffled.
    """
    if by:
        return _summarise(_count_values(df, columns, by), [*by, "column_name"])
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = [(name, *values) for name, values in quartiles.items()]
    return (
        create_literal_df(
            df.sparkSession,
            rows,
            "column_name string, q25 double, q50 double, q75 double",
        )
        .join(moments(df, columns), "column_name", "left")
        .fillna(0, ["n_gaps", "n"])
        .select("column_name", "n_gaps", *SUMMARY_COLUMNS, "skew")
    )


def describe_raw_and_marked(
    df: DataFrame, columns: Sequence[str], zero_coded: Sequence[str]
) -> DataFrame:
    """Summarise in one scan, with ``zero_coded`` zeros as values (``raw``) and missing (``marked``)."""
    value = F.col("value")
    is_missing = (
        (F.col("stage") == "marked")
        & F.col("column_name").isin(*zero_coded)
        & (value == 0)
    )
    counts = (
        _count_values(df, columns)
        .withColumn("stage", F.explode(F.lit(["raw", "marked"])))
        .withColumn("value", F.when(~is_missing, value))
    )
    keys = ["stage", "column_name"]
    return _summarise(counts, keys).select(*keys, *SUMMARY_COLUMNS)


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe` statistics that need only constant state. Supports streaming."""
    value = F.col("value")
    profile = (
        to_long(df, columns)
        .withColumn("value", finite_or_null(value))
        .groupBy("position")
        .agg(
            F.count_if(value.isNull()).alias("n_gaps"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.when(F.min(value) < F.max(value), F.skewness(value)).alias("skew"),
        )
    )
    return map_positions_to_names(profile, columns)


def gap_counts(
    df: DataFrame, columns: Sequence[str], zero_coded: Sequence[str]
) -> DataFrame:
    """Count missing values per column, before and after treating ``zero_coded`` zeros as missing."""
    column_stats = []
    for name in columns:
        n_missing = F.count("*") - F.count(finite_or_null(F.col(name)))
        n_zeros = F.count_if(F.col(name) == 0)
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                n_missing.alias("missing_before"),
                n_zeros.alias("zeros"),
                (n_missing + n_zeros if name in zero_coded else n_missing).alias(
                    "missing_after"
                ),
            )
        )
    return df.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))


def _global_aggregate(counts: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, avoiding a single-partition window."""
    return counts.agg(aggregate).scalar()


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Return each label's row count ``n``, ``share`` and ``shortfall`` from the majority class."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    return counts.select(
        "*",
        (F.col("n") / _global_aggregate(counts, F.sum("n"))).alias("share"),
        (_global_aggregate(counts, F.max("n")) - F.col("n")).alias("shortfall"),
    )


def missing_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each label's count, rate and share of the rows with a null in any of ``columns``."""
    counts = df.groupBy(label).agg(
        F.count("*").alias("n_rows"),
        F.count_if(null_count(columns) > 0).alias("n_incomplete"),
    )
    n_incomplete = F.col("n_incomplete")
    return counts.select(
        "*",
        (n_incomplete / F.col("n_rows")).alias("incomplete_rate"),
        F.try_divide(
            n_incomplete, _global_aggregate(counts, F.sum(n_incomplete))
        ).alias("share_of_incomplete"),
    )


def missing_patterns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count rows for each observed combination of null columns, in total and by 0/1 label."""
    pattern = F.concat_ws(",", *(F.when(F.isnull(name), name) for name in columns))
    counts = df.groupBy(pattern.alias("pattern")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )
    share = F.col("n_rows") / _global_aggregate(counts, F.sum("n_rows"))
    return counts.replace("", "none", "pattern").select("*", share.alias("share"))


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's finite minimum and maximum, omitting columns with no finite values."""
    if not columns:
        return {}
    min_max_exprs = [
        F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns
    ]
    ranges = nullify_non_finite(df, columns).agg(*min_max_exprs).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, ranges)
        if low is not None
    }


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram per column, keeping empty bins and ignoring missing values.

    The last bin includes the maximum. A constant column gets a range of width 1 around its value.
    """
    edges = {}
    for name, (low, high) in value_ranges(df, columns).items():
        margin = 0.5 if low == high else 0.0
        edges[name] = equal_width_edges(low - margin, high + margin, bins)
    bins_df = create_literal_df(
        df.sparkSession,
        [
            (name, i, edges[name][i], edges[name][i + 1])
            for name in edges
            for i in range(bins)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    if not edges:
        return bins_df.withColumn("n", F.lit(0).cast("bigint"))
    bin_indices = F.array(*(bin_index(name, edges[name]) for name in edges))
    counts = (
        nullify_non_finite(df, columns)
        .select(F.posexplode(bin_indices).alias("position", "bin"))
        .groupBy("position", "bin")
        .agg(F.count("*").alias("n"))
    )
    named_counts = map_positions_to_names(counts, list(edges))
    return bins_df.join(named_counts, ["column_name", "bin"], "left").fillna(0, "n")
