"""Projections and filters: column selection, missing-value marking and feature assembly."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.gaps import (
    all_finite,
    finite_or_null,
    nan_to_null,
    missing_to_null,
)
from cohortwise.stage import Stage, declare_param


def select_range(
    df: DataFrame, start: int | None, stop: int | None, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns and a positional slice of the remaining columns."""
    return df.select(
        *keys, *[name for name in df.columns if name not in keys][start:stop]
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``ValueError`` if one does not exist."""
    if unknown := [name for name in columns if name not in df.columns]:
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    return df.drop(*columns)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null. Zeros are preserved."""
    return df.withColumns({name: finite_or_null(F.col(name)) for name in columns})


def nullify_missing(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Replace the missing-value sentinel, NaN and infinities with null, preserving column types."""
    return df.withColumns(
        {name: missing_to_null(F.col(name), sentinel) for name in columns}
    )


def null_mask(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with a boolean indicating whether its value is null or NaN."""
    return df.withColumns({name: F.isnull(name) | F.isnan(name) for name in columns})


def complete_cases(
    df: DataFrame, columns: Sequence[str], zero_coded: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all ``columns`` are finite and all ``zero_coded`` columns are non-zero."""
    for name in zero_coded:
        df = df.where(F.col(name) != 0)
    return df.where(all_finite(columns))


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def assemble_features(
    df: DataFrame, features: Sequence[str], vector_col: str = "features"
) -> DataFrame:
    """Add the features as one array of doubles, which is null if any feature is not finite."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    return df.withColumn(vector_col, F.when(all_finite(features), values))


def expand_vector(df: DataFrame, vector_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with a ``well_formed`` flag and one double column per element.

    Arrays of the wrong length yield all nulls and are never truncated or padded. NaN becomes null.
    """
    is_well_formed = F.col("well_formed")
    values = {
        name: F.when(
            is_well_formed, nan_to_null(F.get(vector_col, position).cast("double"))
        )
        for position, name in enumerate(names)
    }
    validated_df = df.withColumn(
        "well_formed", F.size(vector_col).eqNullSafe(len(names))
    )
    return validated_df.withColumns(values).drop(vector_col)


def explode_with_position(df: DataFrame, column: str) -> DataFrame:
    """Explode an array column into ``entry`` and its 1-based position ``place``."""
    # With a plain explode, Spark infers a filter that would evaluate the array a second time.
    exploded_df = df.select(
        "*", F.posexplode_outer(column).alias("place", "entry")
    ).drop(column)
    return exploded_df.where(F.isnotnull("place")).withColumn(
        "place", F.col("place") + 1
    )


def stack(tag_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by name, adding each table's key as a leading ``tag_col`` column."""
    tagged_dfs = (
        df.select(F.lit(key).alias(tag_col), "*") for key, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def to_long(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to long format: ``by``, the ``position`` in ``columns``, and a double ``value``."""
    values = F.array(*columns).cast("array<double>")
    return df.select(*by, F.posexplode(values).alias("position", "value"))


def map_positions_to_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Map ``position`` from :func:`to_long`, which is cheaper to group by, to the column name."""
    named_df = df.withColumn("position", F.lit(list(columns))[F.col("position")])
    return named_df.withColumnRenamed("position", output_col)


class MissingValueMarker(Transformer, Stage):
    """Wraps :func:`nullify_missing` as a pipeline stage so the rule is saved with the model."""

    columns = declare_param("columns", "the columns in which the sentinel means a gap")
    sentinel = declare_param("sentinel", "the code for a value that was not measured")
    DEFAULTS = {"sentinel": 0}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return nullify_missing(dataset, self["columns"], self["sentinel"])
