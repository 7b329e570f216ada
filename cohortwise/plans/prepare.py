"""Prepare the cleaned training table from raw measurement files."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import profile
from cohortwise.operators.association import phik_matrix
from cohortwise.operators.columns import (
    complete_cases,
    drop_columns,
    nullify_missing,
    stack,
)
from cohortwise.operators.impute import (
    fill_missing,
    compute_fill_values,
    impute,
    knn_impute,
)
from cohortwise.operators.ranking import with_row_index
from cohortwise.plans.ingest import ingest_measurements, select_valid_lines
from cohortwise.runtime import run_concurrently, materialise
from cohortwise.schema import (
    FEATURES,
    LAB_VALUES,
    LABEL,
    MEASUREMENT_COLUMNS,
    WEAK_PREDICTORS,
    ZERO_AS_MISSING_COLUMNS,
)
from cohortwise.sources.csv_lines import LINE_KEY
from cohortwise.sources.output import Output

CLEANED_COLUMNS = (*FEATURES, LABEL)

EXPORT_IMPUTE_STRATEGIES = {"glucose": "mean", "insulin": "median", "bmi": "median"}


def reduce_to_features(measurements: DataFrame) -> DataFrame:
    """Drop the weak predictors and set missing values in the remaining features to null."""
    return nullify_missing(drop_columns(measurements, WEAK_PREDICTORS), FEATURES)


def imputation_histograms(features_df: DataFrame, imputed_df: DataFrame) -> DataFrame:
    """Compute histograms by ``stage``: ``complete`` cases and the imputed (``filled``) table."""
    before_df, after_df = run_concurrently(
        features_df.sparkSession,
        lambda: profile.histograms(
            complete_cases(features_df, CLEANED_COLUMNS), CLEANED_COLUMNS
        ),
        lambda: profile.histograms(imputed_df, CLEANED_COLUMNS),
    )
    return stack("stage", {"complete": before_df, "filled": after_df})


def knn_impute_lines(lines: DataFrame) -> DataFrame:
    """Impute missing features from the three nearest neighbours, returning all values as doubles.

    The distance includes the outcome. That is fine for descriptive analysis, but it leaks the label
    into the features, so test scores on this table are optimistic.
    """
    imputed_df = knn_impute(
        reduce_to_features(lines), LINE_KEY, FEATURES, CLEANED_COLUMNS
    )
    return materialise(
        imputed_df.select(*LINE_KEY, *FEATURES, F.col(LABEL).cast("double"))
    )


def _write_results(
    out: Output, cleaned_df: DataFrame, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    run_concurrently(
        out.spark,
        lambda: out.csv("cleaned", cleaned_df.select(*CLEANED_COLUMNS)),
        *(lambda name=name: out.table(name, reports[name]()) for name in reports),
    )


def prepare_with_medians(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Profile raw files and write their median-imputed features as CSV.

    The lab values are skewed, so the median is more representative than the mean. Age is not
    imputed. Alongside ``cleaned``, the job writes data quality reports: ``statistics`` and
    ``gap_counts`` before and after treating zeros as missing, the ``phik_matrix`` of all columns,
    and ``histograms`` before and after imputation.
    """
    raw_df = select_valid_lines(ingest_measurements(spark, source, output))
    features_df = reduce_to_features(raw_df)
    imputed_df = impute(features_df, LAB_VALUES)
    reports = {
        "statistics": lambda: profile.describe_raw_and_marked(
            raw_df, MEASUREMENT_COLUMNS, ZERO_AS_MISSING_COLUMNS
        ),
        "gap_counts": lambda: profile.gap_counts(
            raw_df, MEASUREMENT_COLUMNS, ZERO_AS_MISSING_COLUMNS
        ),
        "phik_matrix": lambda: phik_matrix(
            nullify_missing(raw_df, ZERO_AS_MISSING_COLUMNS), MEASUREMENT_COLUMNS
        ),
        "histograms": lambda: imputation_histograms(features_df, imputed_df),
    }
    _write_results(Output(spark, output), imputed_df, reports)
    return imputed_df


def prepare_with_neighbours(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the KNN-imputed features of raw files as CSV.

    Unlike median imputation, this avoids a spike in the distribution of a column with many missing
    values. The histograms of the raw and imputed tables show the effect.
    """
    raw_df = select_valid_lines(ingest_measurements(spark, source, output))
    imputed_df = knn_impute_lines(raw_df)
    reports = {
        "raw_histograms": lambda: profile.histograms(raw_df, MEASUREMENT_COLUMNS),
        "filled_histograms": lambda: profile.histograms(imputed_df, CLEANED_COLUMNS),
    }
    _write_results(Output(spark, output), imputed_df, reports)
    return imputed_df


def prepare_hand_off(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export raw files as indexed CSV, imputing mean glucose and median insulin and BMI.

    This is the training input format. The index is 0-based and ordered by file and line number.
    """
    features_df = reduce_to_features(
        select_valid_lines(ingest_measurements(spark, source, output))
    )
    fill_values, indexed_df = run_concurrently(
        spark,
        lambda: compute_fill_values(features_df, EXPORT_IMPUTE_STRATEGIES),
        lambda: with_row_index(features_df, LINE_KEY),
    )
    export_df = fill_missing(indexed_df, fill_values).select(
        "row_index", *CLEANED_COLUMNS
    )
    return Output(spark, output).csv("cleaned", export_df, indexed=True)
