"""Deterministic random splits with exact sizes.

``randomSplit`` only gives approximate sizes and depends on the partitioning. Here each row's key is
hashed with the seed, and the rows with the lowest hashes are held out. The threshold is computed
from aggregated counts, so the rows themselves are never sorted or shuffled.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.draws import random_long

_BITS_PER_PASS = 12
_ROWS_TO_RANK = 100_000


def _exact_sample_condition(
    df: DataFrame, keys: Sequence[str], draw: Column, share: Fraction
) -> Column:
    """Return a predicate matching exactly the ``share`` of rows with the lowest ``draw`` hashes.

    Each pass counts rows by a longer hash prefix and narrows to the bucket containing the
    threshold, until that bucket is small enough to sort. Ties are broken by key.
    """
    shift, remaining, bucket_size = 64, None, math.inf
    while bucket_size > _ROWS_TO_RANK and shift > 0:
        shift = max(shift - _BITS_PER_PASS, 0)
        buckets = sorted(df.groupBy(F.shiftright(draw, shift)).count().collect())
        if remaining is None:
            remaining = math.ceil(share * sum(count for _, count in buckets))
        if remaining == 0:
            return F.lit(False)
        for prefix, bucket_size in buckets:
            if remaining <= bucket_size:
                df = df.where(F.shiftright(draw, shift) == prefix)
                break
            remaining -= bucket_size

    sort_key = F.struct(draw.alias("_draw"), *keys)
    sort_keys_df = df.select(sort_key.alias("ticket"))
    threshold = (
        sort_keys_df.orderBy("ticket").limit(remaining).agg(F.max("ticket")).first()[0]
    )
    return sort_key <= F.struct(*map(F.lit, threshold)).cast(
        sort_keys_df.schema["ticket"].dataType
    )


def with_holdout(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    test_size: float = 0.2,
    name: str = "is_test",
) -> DataFrame:
    """Flag ``ceil(test_size * n)`` test rows, based only on the seed and their unique ``keys``."""
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    row_hash = random_long("holdout", seed, *keys)
    return df.withColumn(
        name, _exact_sample_condition(df, keys, row_hash, Fraction(str(test_size)))
    )


def train_test_split(
    df: DataFrame, keys: Sequence[str], seed: int, test_size: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets using :func:`with_holdout`."""
    flagged_df = with_holdout(df, keys, seed, test_size, "_is_test")
    is_test = F.col("_is_test")
    return flagged_df.where(~is_test).drop("_is_test"), flagged_df.where(is_test).drop(
        "_is_test"
    )


def with_folds(df: DataFrame, keys: Sequence[str], seed: int, folds: int) -> DataFrame:
    """Assign each row a random 1-based ``fold``. Fold sizes differ by at most one row."""
    row_hash = random_long("fold", seed, *keys)
    conditions = (
        _exact_sample_condition(df, keys, row_hash, Fraction(i, folds))
        for i in range(1, folds)
    )
    return df.withColumn(
        "fold", sum(((~condition).cast("int") for condition in conditions), F.lit(1))
    )
