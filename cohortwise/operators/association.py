"""Association between columns: contingency tables, chi-square, phi-K and feature ranking.

Numeric columns are split into equal-width bins over their own range; other columns get one bin per
distinct value. Missing values are dropped pairwise. All pairs are counted in one scan.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortwise.functions.bins import bin_index, equal_width_edges
from cohortwise.functions.phik import phik
from cohortwise.operators.columns import nullify_non_finite
from cohortwise.operators.profile import value_ranges
from cohortwise.runtime import materialise, create_literal_df

Pairs = Sequence[tuple[str, str]]


def _bin_columns(
    df: DataFrame, columns: Sequence[str], bins: int, categorical: Sequence[str]
) -> DataFrame:
    numeric_cols = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, NumericType) and name not in categorical
    ]
    ranges = value_ranges(df, numeric_cols)
    edges = {
        name: equal_width_edges(*ranges.get(name, (0.0, 0.0)), bins)
        for name in numeric_cols
    }
    binned_df = nullify_non_finite(df, numeric_cols).withColumns(
        {name: bin_index(name, edges[name]) for name in numeric_cols}
    )
    bin_type = "int" if len(numeric_cols) == len(columns) else "string"
    return binned_df.select(*(F.col(name).cast(bin_type) for name in columns))


def _count_contingency_cells(
    df: DataFrame, pairs: Pairs, bins: int, categorical: Sequence[str]
) -> DataFrame:
    """Count the rows in each non-empty contingency cell. ``pair`` is an index into ``pairs``.

    Rows with identical bins are pre-aggregated before being exploded into one row per pair.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    cells = [
        F.struct(F.col(a).alias("bin_a"), F.col(b).alias("bin_b")) for a, b in pairs
    ]
    return (
        _bin_columns(df, columns, bins, categorical)
        .groupBy(*columns)
        .agg(F.count("*").alias("_rows"))
        .select("_rows", F.posexplode(F.array(*cells)).alias("pair", "cell"))
        .select("_rows", "pair", "cell.*")
        .dropna()
        .groupBy("pair", "bin_a", "bin_b")
        .agg(F.sum("_rows").alias("n"))
    )


def _pair_names(pairs: Pairs) -> list[Column]:
    names_a, names_b = zip(*pairs)
    return [
        F.lit(list(names_a))[F.col("pair")].alias("col_a"),
        F.lit(list(names_b))[F.col("pair")].alias("col_b"),
    ]


def contingency(
    df: DataFrame, pairs: Pairs, bins: int = 10, categorical: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each observed bin combination for each column pair.

    ``categorical`` lists numeric columns to treat as category codes.
    """
    return _count_contingency_cells(df, pairs, bins, categorical).select(
        *_pair_names(pairs), "bin_a", "bin_b", "n"
    )


def chi_square(
    df: DataFrame, pairs: Pairs, bins: int = 10, categorical: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``chi2`` and ``dof`` for each column pair.

    Also returns the row count ``n`` and the non-empty bin counts ``bins_a`` and ``bins_b``.
    ``n * (sum(cell^2 / (row total * column total)) - 1)`` accounts for empty cells without
    materialising them.
    """
    cells_df = materialise(_count_contingency_cells(df, pairs, bins, categorical))
    joined_df = cells_df
    for side in ("a", "b"):
        totals_df = cells_df.groupBy("pair", f"bin_{side}").agg(
            F.sum("n").alias(f"total_{side}")
        )
        joined_df = joined_df.join(totals_df, ["pair", f"bin_{side}"])
    row_fraction = F.col("n") / F.col("total_a")
    column_fraction = F.col("n") / F.col("total_b")
    # Fractions sum to 1 within each contingency row, so their total is the non-empty bin count.
    sums_df = joined_df.groupBy("pair").agg(
        F.sum("n").alias("n"),
        F.round(F.sum(row_fraction)).cast("bigint").alias("bins_a"),
        F.round(F.sum(column_fraction)).cast("bigint").alias("bins_b"),
        F.sum(row_fraction * column_fraction).alias("overlap"),
    )
    has_multiple_bins = F.least("bins_a", "bins_b") >= 2
    chi2 = F.greatest(F.col("n") * (F.col("overlap") - 1), F.lit(0.0))
    dof = (F.col("bins_a") - 1) * (F.col("bins_b") - 1)
    return (
        create_literal_df(
            df.sparkSession, [(pair,) for pair in range(len(pairs))], "pair int"
        )
        .join(sums_df, "pair", "left")
        .fillna(0)
        .select(
            *_pair_names(pairs),
            "n",
            "bins_a",
            "bins_b",
            F.when(has_multiple_bins, chi2).otherwise(0.0).alias("chi2"),
            F.when(has_multiple_bins, dof).otherwise(0).alias("dof"),
        )
    )


def phik_pairs(
    df: DataFrame, pairs: Pairs, bins: int = 10, categorical: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`chi_square` plus ``phik``, which is null if either column is constant."""
    stats_df = chi_square(df, pairs, bins, categorical)
    return stats_df.withColumn("phik", phik("chi2", "n", "bins_a", "bins_b"))


def phik_matrix(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Return ``phik`` for each ordered pair ``col_a``, ``col_b``, mirroring the upper triangle."""
    upper_df = phik_pairs(
        df, list(combinations_with_replacement(columns, 2)), bins, categorical
    )
    a = F.col("col_a")
    b = F.col("col_b")
    value = F.col("phik")
    mirrored_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("col_a"), a.alias("col_b"))
    )
    exact_diagonal = F.when((a == b) & value.isNotNull(), 1.0).otherwise(value)
    return upper_df.select(
        F.inline(F.array_distinct(mirrored_pairs)), exact_diagonal.alias("phik")
    )


def pivot_phik_matrix(matrix_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot a :func:`phik_matrix` result to wide format, with one row per ``column_name``."""
    grouped = matrix_df.groupBy(F.col("col_a").alias("column_name"))
    return grouped.pivot("col_b", list(columns)).agg(F.max("phik"))


def rank_features(
    df: DataFrame,
    candidates: Sequence[str],
    label: str,
    keep: int | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return each candidate's ``phik`` with the label, rank (``place``) and ``selected`` flag.

    A feature is selected if it ranks in the top ``keep`` and meets ``threshold``, where given.
    Constant features rank last, and ties are broken by name.
    """
    pairs_df = phik_pairs(df, [(name, label) for name in candidates])
    scores = dict(pairs_df.select("col_a", "phik").collect())
    strength = {
        name: -1.0 if score is None else score for name, score in scores.items()
    }
    ranked = sorted(scores, key=lambda name: (-strength[name], name))
    selected = [
        name
        for name in ranked[:keep]
        if threshold is None or strength[name] >= threshold
    ]
    return create_literal_df(
        df.sparkSession,
        [
            (name, scores[name], rank, name in selected)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, phik double, place int, selected boolean",
    )


def select_features(df: DataFrame, ranking_df: DataFrame) -> DataFrame:
    """Drop the candidates that :func:`rank_features` did not select."""
    return df.drop(*(row.feature for row in ranking_df.collect() if not row.selected))
