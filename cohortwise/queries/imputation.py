"""Queries that impute missing values in screenings and new records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import null_count
from cohortwise.operators.columns import (
    filter_labelled,
    nullify_missing,
    explode_with_position,
)
from cohortwise.operators.donors import with_donors
from cohortwise.operators.impute import (
    DEFAULT_N_DONORS,
    KnnImputer,
    StatImputer,
    get_donors,
    imputation_errors,
    impute,
    knn_impute,
)
from cohortwise.operators.split import with_holdout
from cohortwise.plans.train import REBALANCED_SPLIT_SEED
from cohortwise.queries.inputs import load_marked_screenings, load_new_records
from cohortwise.schema import (
    FEATURES,
    LAB_VALUES,
    LABEL,
    SCREENING_KEY,
    ZERO_AS_MISSING_COLUMNS,
)


def _impute_with_counts(
    screenings: DataFrame, columns: Sequence[str], strategy: str
) -> DataFrame:
    with_null_counts = screenings.select(
        *SCREENING_KEY, *columns, null_count(columns).alias("n_gaps")
    )
    return impute(with_null_counts, columns, strategy)


def median_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing screening values with each column's exact median."""
    return _impute_with_counts(
        load_marked_screenings(spark, tables), ZERO_AS_MISSING_COLUMNS, "median"
    )


def approx_median_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Impute glucose, insulin and BMI with approximate medians from a single-pass sketch."""
    return _impute_with_counts(
        load_marked_screenings(spark, tables), LAB_VALUES, "approx_median"
    )


def split_then_impute(spark: SparkSession, tables: str) -> DataFrame:
    """Split the screenings, then impute both sets with training medians to avoid data leakage."""
    screenings = filter_labelled(load_marked_screenings(spark, tables), LABEL)
    split_df = with_holdout(screenings, SCREENING_KEY, REBALANCED_SPLIT_SEED).select(
        *SCREENING_KEY,
        "is_test",
        *FEATURES,
        LABEL,
        null_count(FEATURES).alias("n_gaps"),
    )
    imputer = StatImputer(strategies=dict.fromkeys(FEATURES, "median"))
    return imputer.fit(split_df.where(~F.col("is_test"))).transform(split_df)


def nearest_donors(spark: SparkSession, tables: str) -> DataFrame:
    """For each missing value, return the three nearest screenings where that feature is non-null.

    ``distance`` is computed over the features present in both rows and rescaled to all four.
    """
    screenings = load_marked_screenings(spark, tables)
    matched_df = with_donors(
        screenings, screenings, SCREENING_KEY, FEATURES, FEATURES, DEFAULT_N_DONORS
    )
    donors_by_column = matched_df.select(
        *SCREENING_KEY, F.explode_outer("donors").alias("column_name", "donors")
    )
    return explode_with_position(donors_by_column, "donors").select(
        *SCREENING_KEY,
        "column_name",
        "place",
        F.col("entry.donor.screening_id").alias("donor_id"),
        F.col("entry.value").alias("donor_value"),
        F.sqrt(len(FEATURES) * F.col("entry.mean_square")).alias("distance"),
    )


def knn_impute_without_label(spark: SparkSession, tables: str) -> DataFrame:
    """Impute screenings from their three nearest donors, excluding the label from the distance."""
    imputed_df = knn_impute(
        load_marked_screenings(spark, tables), SCREENING_KEY, FEATURES
    )
    return imputed_df.select(*SCREENING_KEY, *FEATURES, LABEL)


def knn_impute_new_records(spark: SparkSession, tables: str) -> DataFrame:
    """Impute new records from their nearest screenings. New records are never used as donors."""
    records = nullify_missing(
        load_new_records(spark, tables).where("well_formed"), FEATURES
    )
    imputer = KnnImputer(columns=FEATURES, keys=SCREENING_KEY).fit(
        load_marked_screenings(spark, tables)
    )
    return imputer.transform(records).select("record_id", *FEATURES)


def approx_nearest_donors(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing insulin values using approximate nearest neighbour search.

    The single-join search is cheaper than the exact one but may miss a few donors.
    """
    screenings = load_marked_screenings(spark, tables)
    recipients = screenings.where(F.isnull("insulin"))
    donors = screenings.where(F.isnotnull("insulin"))
    imputed_df = knn_impute(
        recipients, SCREENING_KEY, ["insulin"], FEATURES, donors, approximate=True
    )
    nullable_donor_ids = get_donors(F.lit("insulin"))["donor"]["screening_id"]
    donor_ids = F.coalesce(nullable_donor_ids, F.array().cast("array<bigint>"))
    return imputed_df.select(
        *SCREENING_KEY,
        F.size(donor_ids).alias("n_donors"),
        donor_ids.alias("donor_ids"),
        "insulin",
    )


def imputer_error_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the errors of mean, median and KNN imputation on observed values."""
    return imputation_errors(
        load_marked_screenings(spark, tables), SCREENING_KEY, LAB_VALUES, FEATURES
    )
