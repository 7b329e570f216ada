"""Column quantiles: exact values, cut points for binning, and sketch-based estimates.

Spark's ``percentile`` holds all distinct values of a column in one task. This module instead counts
values in narrow log-scale buckets, and refines only the relevant buckets that contain more than one
distinct value. No input rows are shuffled. Measurements with about three significant digits need
one scan, and no column needs more than five.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.gaps import finite_or_null, is_finite
from cohortwise.operators.columns import to_long
from cohortwise.runtime import create_literal_df

DEFAULT_RANK_ERROR = 0.001

# Buckets per unit of the natural logarithm for each scan. The last scan counts individual values.
# A column therefore starts with at most 2,358 buckets for each power of ten that it spans.
_RESOLUTIONS = (2**10, 2**20, 2**30, 2**40, None)
_LOG_OF_SMALLEST_DOUBLE = -745


def _bucket(value: Column, resolution: int | None) -> Column:
    """Return a bucket ID that is monotonic in ``value``. Finer buckets nest within coarser ones."""
    if resolution is None:
        return value
    magnitude = F.floor((F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * resolution)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _refine_buckets(
    df: DataFrame,
    columns: Sequence[str],
    should_refine: Callable[[pd.DataFrame], pd.Series],
) -> pd.DataFrame:
    """Return sorted buckets, splitting those matching ``should_refine`` down to one distinct value.

    Each bucket has its column's ``position`` and ``total``, its ``low`` and ``high`` value, its
    count ``n``, and the number of values ``below`` it.
    """
    value, resolved_buckets = F.col("value"), []
    long_df = to_long(df, columns).where(is_finite(value))
    for resolution in _RESOLUTIONS:
        long_df = long_df.withColumn("bucket", _bucket(value, resolution))
        bucket_stats = long_df.groupBy("position", "bucket").agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("n"),
        )
        buckets = pd.concat([*resolved_buckets, bucket_stats.toArrow().to_pandas()])
        buckets = buckets.sort_values(["position", "low"], ignore_index=True)
        counts = buckets.groupby("position").n
        buckets = buckets.assign(
            below=counts.cumsum() - buckets.n, total=counts.transform("sum")
        )
        needs_split = (buckets.low < buckets.high) & should_refine(buckets)
        if not needs_split.any():
            break
        resolved_buckets = [buckets[~needs_split]]
        pending_keys = zip(buckets.position[needs_split], buckets.bucket[needs_split])
        pending_df = create_literal_df(
            df.sparkSession, pending_keys, "position int, bucket double"
        )
        long_df = long_df.join(
            F.broadcast(pending_df), ["position", "bucket"], "left_semi"
        )
    return buckets


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, interpolated at rank ``fraction * (n - 1)``, or None if empty."""

    def contains_target_rank(buckets: pd.DataFrame) -> pd.Series:
        mask = pd.Series(False, buckets.index)
        end_rank = buckets.below + buckets.n
        for fraction in fractions:
            rank = fraction * (buckets.total - 1)
            mask |= (buckets.below <= np.ceil(rank)) & (np.floor(rank) < end_rank)
        return mask

    quantiles = {name: [None] * len(fractions) for name in columns}
    for position, buckets in _refine_buckets(df, columns, contains_target_rank).groupby(
        "position"
    ):
        ranks = np.multiply(fractions, buckets.n.sum() - 1)
        values = buckets.low.to_numpy()
        lower = values[buckets.below.searchsorted(np.floor(ranks), "right") - 1]
        upper = values[buckets.below.searchsorted(np.ceil(ranks), "right") - 1]
        interpolated = lower * (1 - ranks % 1) + upper * (ranks % 1)
        quantiles[columns[position]] = np.where(
            lower == upper, lower, interpolated
        ).tolist()
    return quantiles


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no values."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return observed values that split each column into at most ``n_bins`` similarly sized bins.

    A bucket starts a new bin if its rank range contains a multiple of ``total / n_bins``. Since the
    counts are exact, the cut points do not depend on how the table is partitioned.
    """
    buckets = _refine_buckets(df, columns, lambda stats: stats.n * n_bins > stats.total)

    def rank_to_bin(rank: pd.Series) -> pd.Series:
        return rank * n_bins // buckets.total

    starts_bin = rank_to_bin(buckets.below + buckets.n - 1) > rank_to_bin(
        buckets.below - 1
    )
    cuts = buckets[starts_bin & (buckets.below > 0)]
    return {
        name: cuts.low[cuts.position == i].tolist() for i, name in enumerate(columns)
    }


def approx_quantile(
    name: str, fractions: float | list[float], rank_error: float
) -> Column:
    """Estimate quantiles as observed values with a relative rank error of at most ``rank_error``."""
    values = finite_or_null(F.col(name)).cast("double")
    return F.percentile_approx(values, fractions, math.ceil(2 / rank_error))


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (25, 50, 75),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Return one ``estimate`` per column and ``pct``, in a single scan that shuffles only sketches."""
    fractions = [percent / 100 for percent in percents]
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_or_null(F.col(name))).alias("n"),
            approx_quantile(name, fractions, rank_error).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "pct"))
        .select(
            "column_name", "pct", "n", F.get("estimates", "position").alias("estimate")
        )
    )
