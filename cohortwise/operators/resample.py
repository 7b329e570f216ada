"""Binary class rebalancing with SMOTE (Chawla et al., 2002) and Tomek links (Tomek, 1976).

The input must have unique ``keys``, finite ``features`` and a ``label`` of 0 or 1.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.draws import random_below, random_fraction
from cohortwise.operators.neighbours import (
    NeighbourIndex,
    get_key_struct,
    mutual_neighbours,
)
from cohortwise.operators.ranking import with_row_index
from cohortwise.runtime import run_concurrently, materialise, parallelism

DEFAULT_N_NEIGHBOURS = 5
DEFAULT_SEED = 139

_DRAWS_PER_TASK = 5_000_000


class ClassImbalance(NamedTuple):
    """The minority label (1 on a tie), its row count, and its deficit against the majority class."""

    minority: int
    size: int
    deficit: int


def compute_class_imbalance(df: DataFrame, label: str) -> ClassImbalance:
    """Compare the row counts of classes 0 and 1."""
    counts = df.agg(*(F.count_if(F.col(label) == value) for value in (0, 1))).first()
    return ClassImbalance(
        int(counts[1] <= counts[0]), min(counts), max(counts) - min(counts)
    )


def generate_smote_samples(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int = DEFAULT_N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic minority rows to balance the classes, numbered by ``draw_no`` from 1.

    Each sample is interpolated by a random ``fraction`` between a random minority row and one of
    its ``k`` nearest minority neighbours, also chosen at random. It keeps the parent row's ``keys``
    and stores the neighbour's keys in ``toward``.
    """
    minority, n_minority, deficit = compute_class_imbalance(df, label)
    if deficit and n_minority <= k:
        raise ValueError(
            f"SMOTE with {k} neighbours needs over {k} minority rows, not {n_minority}"
        )
    features_df = df.select(
        *keys, *(F.col(name).cast("double") for name in features), label
    )
    minority_df = features_df.where(
        F.col(label) == minority if deficit else F.lit(False)
    )
    neighbour_index, numbered_df = run_concurrently(
        df.sparkSession,
        lambda: NeighbourIndex(minority_df.drop(label), keys, features, k),
        lambda: with_row_index(minority_df, keys, "_parent"),
    )

    n_partitions = max(parallelism(df), deficit // _DRAWS_PER_TASK)
    draws_df = df.sparkSession.range(1, deficit + 1, numPartitions=n_partitions).select(
        F.col("id").alias("draw_no"),
        random_below(max(n_minority, 1), "parent", seed, "id").alias("_parent"),
        random_below(k, "neighbour", seed, "id").cast("int").alias("_choice"),
        random_fraction("fraction", seed, "id").alias("fraction"),
    )
    neighbour = F.get("neighbours", "_choice")["neighbour"]
    return neighbour_index.look_up(draws_df.join(numbered_df, "_parent")).select(
        "draw_no",
        *keys,
        get_key_struct(neighbour, keys).alias("toward"),
        "fraction",
        *(
            (F.col(x) + F.col("fraction") * (neighbour[x] - F.col(x))).alias(x)
            for x in features
        ),
        label,
    )


def oversample(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int = DEFAULT_N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Union the original rows (``draw_no`` 0) with the output of :func:`generate_smote_samples`."""
    original_df = df.select(F.lit(0).alias("draw_no"), *keys, *features, label)
    synthetic_df = generate_smote_samples(df, keys, features, label, k, seed)
    return materialise(synthetic_df.unionByName(original_df, allowMissingColumns=True))


def tomek_links(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Find pairs of mutual nearest neighbours with different labels.

    Each link has the keys of its two rows as ``negative`` and ``positive``, and their ``distance``.
    """
    first, second = F.col("first"), F.col("second")

    def get_key_for_label(value: int) -> Column:
        return get_key_struct(
            F.when(first[label] == value, first).otherwise(second), keys
        )

    pair_keys = get_key_for_label(0).alias("negative"), get_key_for_label(1).alias(
        "positive"
    )
    pairs = mutual_neighbours(df.select(*keys, *features, label), keys, features)
    return pairs.where(first[label] != second[label]).select(*pair_keys, "distance")


def _tomek_link_keys(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    return tomek_links(df, keys, features, label).select(
        F.inline(F.array("negative", "positive"))
    )


def flag_tomek_links(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Add a ``kept`` flag that is false for both rows of every Tomek link."""
    link_keys_df = _tomek_link_keys(df, keys, features, label).withColumn(
        "kept", F.lit(False)
    )
    return (
        df.join(link_keys_df, list(keys), "left")
        .fillna(True, "kept")
        .select(*df.columns, "kept")
    )


def remove_tomek_links(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Drop both rows of every Tomek link, in a single pass."""
    link_keys_df = _tomek_link_keys(df, keys, features, label)
    return df.join(link_keys_df, list(keys), "left_anti").select(df.columns)


def smote_tomek(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int = DEFAULT_N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply :func:`oversample`, then :func:`flag_tomek_links` across original and synthetic rows.

    Distance ties favour original rows. Both classes have the same number of ``kept`` rows.
    """
    balanced_df = oversample(df, keys, features, label, k, seed)
    return materialise(
        flag_tomek_links(balanced_df, ["draw_no", *keys], features, label)
    )


def restore_types(
    resampled_df: DataFrame, original_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Cast features to their original types, which truncates synthetic values in integer columns."""
    types = {name: original_df.schema[name].dataType for name in features}
    return resampled_df.withColumns(
        {name: F.col(name).cast(types[name]) for name in features}
    )


def rebalance(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int = DEFAULT_N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training set after :func:`smote_tomek`, with features, label and ``is_synthetic``."""
    resampled_df = smote_tomek(df, keys, features, label, k, seed).where("kept")
    is_synthetic = (F.col("draw_no") > 0).alias("is_synthetic")
    return restore_types(resampled_df, df, features).select(
        *features, label, is_synthetic
    )
