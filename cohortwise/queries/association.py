"""Queries for column association and feature selection."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import association
from cohortwise.plans import cohort
from cohortwise.queries.inputs import load_marked_screenings
from cohortwise.queries.profiling import LINE_ITEM_AMOUNTS
from cohortwise.runtime import new_shared_path
from cohortwise.schema import MEASUREMENT_COLUMNS
from cohortwise.sources.tables import read_table, table_path

MEASURED_PAIRS = tuple(combinations(MEASUREMENT_COLUMNS, 2))
LINE_ITEM_FLAGS = ("l_returnflag", "l_linestatus")


def pair_contingency(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 10x10 contingency table for every pair of measurement columns."""
    return association.contingency(
        load_marked_screenings(spark, tables), MEASURED_PAIRS
    )


def pair_chi_square(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Pearson's chi-square on binned values for every pair of measurement columns."""
    statistics = association.chi_square(
        load_marked_screenings(spark, tables), MEASURED_PAIRS
    )
    return statistics.select("col_a", "col_b", "n", "chi2", F.col("dof").cast("int"))


def phik_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute phi-K, which also captures non-linear dependence, between all measurement columns."""
    return association.phik_matrix(
        load_marked_screenings(spark, tables), MEASUREMENT_COLUMNS
    )


def phik_square_table(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the phi-K matrix into a square table for display or plotting as a heat map."""
    return association.pivot_phik_matrix(
        phik_matrix(spark, tables), MEASUREMENT_COLUMNS
    )


def phik_feature_selection(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rank the candidate features by phi-K with the outcome and write out the top four."""
    output = output or new_shared_path(spark, "feature-selection")
    source = table_path(tables, "screenings")
    return cohort.select_features(spark, source, output)


def phik_mixed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise phi-K across the numeric amounts and categorical flags of line items."""
    pairs = list(combinations(LINE_ITEM_AMOUNTS + LINE_ITEM_FLAGS, 2))
    statistics = association.phik_pairs(read_table(spark, tables, "lineitem"), pairs)
    chi2 = F.when(F.col("dof") > 0, F.col("chi2"))
    return statistics.select("col_a", "col_b", "n", chi2.alias("chi2"), "phik")
