"""Ingest uploaded CSV files as typed rows, and export typed tables back to CSV.

Lines are parsed and written once, to ``lines/verdict=valid`` and ``lines/verdict=quarantined``. A
quarantined line retains its file name, line number, raw text and error.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.columns import nullify_non_finite
from cohortwise.operators.parsing import parse_training_lines, parse_typed_lines
from cohortwise.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS, MEASUREMENT_TYPES
from cohortwise.sources.csv_lines import LINE_KEY, read_lines
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as


def to_stored_lines(parsed_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Project parsed lines to the storage schema. Only invalid lines keep file name and text."""
    is_invalid = F.isnotnull("error")
    return parsed_df.select(
        *LINE_KEY,
        *value_columns,
        "error",
        *(
            F.when(is_invalid, F.col(name)).alias(name)
            for name in ("file_name", "text")
        ),
        F.when(is_invalid, "quarantined").otherwise("valid").alias("verdict"),
    )


def select_valid_lines(stored_lines: DataFrame) -> DataFrame:
    """Return the key and value columns of the valid stored lines."""
    return stored_lines.where(F.col("verdict") == "valid").drop(
        "error", "file_name", "text", "verdict"
    )


def parse_measurements(lines: DataFrame) -> DataFrame:
    """Parse raw file lines using the nine-column measurement schema."""
    return parse_typed_lines(lines, MEASUREMENT_TYPES)


def parse_training(lines: DataFrame) -> DataFrame:
    """Parse cleaned file lines: an optional index, followed by the features and the outcome."""
    return parse_training_lines(lines, FEATURES, LABEL)


def ingest_measurements(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest raw measurement files using the nine-column schema, quarantining invalid lines."""
    parsed_df = read_lines(spark, source, "raw_files", parse_measurements)
    return Output(spark, output).table(
        "lines", to_stored_lines(parsed_df, MEASUREMENT_COLUMNS), "verdict"
    )


def ingest_training_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest cleaned training files, with or without an index, quarantining invalid lines."""
    parsed_df = read_lines(spark, source, "cleaned_files", parse_training)
    lines = to_stored_lines(parsed_df, ["row_index", *FEATURES, LABEL])
    return Output(spark, output).table("lines", lines, "verdict")


def export_screenings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export screenings to CSV losslessly, with the screening id as the unnamed index column."""
    screenings = nullify_non_finite(
        read_as(spark, source, "screenings"), MEASUREMENT_COLUMNS
    )
    export_df = screenings.select(
        F.col("screening_id").alias("row_id"), *MEASUREMENT_COLUMNS
    )
    return Output(spark, output).csv("screenings", export_df, indexed=True)
