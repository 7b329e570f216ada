"""Data profiling queries: summary statistics, missing values, class counts and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import profile
from cohortwise.operators.impute import impute
from cohortwise.operators.quantiles import approx_percentiles
from cohortwise.plans.prepare import imputation_histograms
from cohortwise.queries.inputs import load_marked_screenings
from cohortwise.schema import (
    FEATURES,
    LAB_VALUES,
    LABEL,
    MEASUREMENT_COLUMNS,
    ZERO_AS_MISSING_COLUMNS,
)
from cohortwise.sources.tables import read_table

LINE_ITEM_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def describe_screenings(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each measurement column before and after treating zeros as missing."""
    return profile.describe_raw_and_marked(
        read_table(spark, tables, "screenings"),
        MEASUREMENT_COLUMNS,
        ZERO_AS_MISSING_COLUMNS,
    )


def describe_continuous_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact summary statistics for line items, whose prices have high cardinality."""
    summary = profile.describe(read_table(spark, tables, "lineitem"), LINE_ITEM_AMOUNTS)
    return summary.select("column_name", *profile.SUMMARY_COLUMNS)


def site_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the features per site, to trace missing values and outliers to their source."""
    return profile.describe(
        load_marked_screenings(spark, tables), FEATURES, ["site_id"]
    ).drop("skew")


def approx_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles within 0.1% rank error, for fast profiling of very large tables."""
    return approx_percentiles(
        load_marked_screenings(spark, tables), MEASUREMENT_COLUMNS
    )


def fill_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each column's mean and median for imputation, and skewness to choose between them."""
    return profile.describe(
        load_marked_screenings(spark, tables), ZERO_AS_MISSING_COLUMNS
    ).select(
        "column_name",
        F.col("n").alias("n_observed"),
        F.col("mean").alias("mean_value"),
        F.col("q50").alias("median_value"),
        "skew",
    )


def gap_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per column before and after treating zeros as missing."""
    return profile.gap_counts(
        read_table(spark, tables, "screenings"),
        MEASUREMENT_COLUMNS,
        ZERO_AS_MISSING_COLUMNS,
    )


def gap_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Return each combination of missing measurements with its outcome distribution."""
    return profile.missing_patterns(
        load_marked_screenings(spark, tables), ZERO_AS_MISSING_COLUMNS, LABEL
    )


def missing_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Count incomplete screenings per outcome, to decide whether to drop or impute them."""
    return profile.missing_by_class(
        load_marked_screenings(spark, tables), FEATURES, LABEL
    )


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Report the cohort's class imbalance. Null and invalid labels count as separate classes."""
    return profile.class_counts(read_table(spark, tables, "cohort"), LABEL)


def raw_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute ten-bin histograms of the raw columns, where placeholder zeros show as spikes."""
    return profile.histograms(
        read_table(spark, tables, "screenings"), MEASUREMENT_COLUMNS
    )


def histograms_before_after_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Compare histograms of the complete cases with those of the median-imputed screenings."""
    screenings = load_marked_screenings(spark, tables)
    return imputation_histograms(screenings, impute(screenings, LAB_VALUES))


def class_means_after_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feature means per outcome after imputing missing values with the global medians."""
    imputed = impute(load_marked_screenings(spark, tables), LAB_VALUES)
    means = (F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    return imputed.groupBy(LABEL).agg(F.count("*").alias("n"), *means)
