"""Queries that preview, reshape and split tables and mark their missing values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.gaps import nan_to_null
from cohortwise.operators import columns
from cohortwise.operators.ranking import head, tail
from cohortwise.operators.split import with_holdout
from cohortwise.plans.train import REBALANCED_SPLIT_SEED, UNBALANCED_SPLIT_SEED
from cohortwise.queries.inputs import load_new_records
from cohortwise.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS, SCREENING_KEY
from cohortwise.sources.tables import read_table


def preview_head_tail(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five and last five screenings without a global sort."""
    measurements = (
        nan_to_null(F.col(name)).alias(name) for name in MEASUREMENT_COLUMNS
    )
    screenings = read_table(spark, tables, "screenings").select(
        *SCREENING_KEY, *measurements
    )
    previews = {
        "head": head(screenings, SCREENING_KEY),
        "tail": tail(screenings, SCREENING_KEY),
    }
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(*SCREENING_KEY))
    return columns.stack("side", previews).select(
        "side", row_number.alias("place"), *screenings.columns
    )


def mark_zero_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Replace missing-value placeholders with null in all measurements but the first and last."""
    screenings = read_table(spark, tables, "screenings").select(
        *SCREENING_KEY, *MEASUREMENT_COLUMNS
    )
    zero_coded_measurements = columns.select_range(
        screenings.drop(*SCREENING_KEY), 1, -1
    )
    return columns.nullify_missing(screenings, zero_coded_measurements.columns)


def null_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Flag null and NaN measurements. Placeholder zeros are not flagged."""
    screenings = read_table(spark, tables, "screenings")
    return columns.null_mask(screenings, MEASUREMENT_COLUMNS).select(
        *SCREENING_KEY, *MEASUREMENT_COLUMNS
    )


def complete_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the features and outcome of the screenings in which none of them is missing."""
    screenings = read_table(spark, tables, "screenings").select(
        *SCREENING_KEY, *FEATURES, LABEL
    )
    return columns.complete_cases(screenings, [*FEATURES, LABEL], zero_coded=FEATURES)


def assemble_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each patient's features into an ordered array, with a separate binary label."""
    patients = columns.assemble_features(read_table(spark, tables, "cohort"), FEATURES)
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))
    return patients.select("patient_id", "features", label.alias("label"))


def expand_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Expand feature arrays into named columns, flagging arrays of the expected length."""
    return load_new_records(spark, tables)


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the screenings in the 20% holdout set for each of the two training seeds."""
    ids = read_table(spark, tables, "screenings").select(*SCREENING_KEY)
    for seed in (REBALANCED_SPLIT_SEED, UNBALANCED_SPLIT_SEED):
        ids = with_holdout(ids, SCREENING_KEY, seed, name=f"test_{seed}")
    return ids
