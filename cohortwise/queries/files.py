"""Queries that ingest, clean and export CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.parsing import infer_types, parse_typed_lines
from cohortwise.plans import ingest, prepare
from cohortwise.runtime import new_shared_path
from cohortwise.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS, MEASUREMENT_TYPES
from cohortwise.sources.csv_lines import LINE_KEY, split_upload_lines
from cohortwise.sources.tables import read_table, table_path


def ingest_raw_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw files, returning each data line's source and typed values or parse error."""
    output = output or new_shared_path(spark, "raw-lines")
    source_path = table_path(tables, "raw_files")
    return ingest.ingest_measurements(spark, source_path, output).select(
        *LINE_KEY, *MEASUREMENT_COLUMNS, "error"
    )


def ingest_cleaned_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the cleaned files' data lines, keeping any index column separate from the features."""
    output = output or new_shared_path(spark, "cleaned-lines")
    source_path = table_path(tables, "cleaned_files")
    lines = ingest.ingest_training_files(spark, source_path, output)
    return lines.select(
        *LINE_KEY, F.isnull("error").alias("valid"), "row_index", *FEATURES, LABEL
    )


def rejected_lines_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected line count and first line number for each uploaded file and error."""
    lines = parse_typed_lines(
        split_upload_lines(read_table(spark, tables, "raw_files")), MEASUREMENT_TYPES
    )
    error_counts = lines.groupBy("file_id", "file_name", "error").agg(
        F.count("error").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
    # Filter on the count: a predicate on the error column would be pushed down and repeat parsing.
    return error_counts.where(F.col("n_lines") > 0)


def infer_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each raw file's column types and compare them with the declared schema."""
    return infer_types(
        split_upload_lines(read_table(spark, tables, "raw_files")), MEASUREMENT_TYPES
    )


def export_screenings_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the screenings to CSV with an index column and read them back."""
    output = output or new_shared_path(spark, "export")
    source_path = table_path(tables, "screenings")
    return ingest.export_screenings(spark, source_path, output)


def prepare_median_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the training table from the raw files using median imputation."""
    output = output or new_shared_path(spark, "median-fill")
    source_path = table_path(tables, "raw_files")
    return prepare.prepare_with_medians(spark, source_path, output)


def prepare_knn_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the training table from the raw files using KNN imputation."""
    output = output or new_shared_path(spark, "neighbour-fill")
    source_path = table_path(tables, "raw_files")
    return prepare.prepare_with_neighbours(spark, source_path, output)


def prepare_indexed_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the indexed training table to CSV and read it back."""
    output = output or new_shared_path(spark, "hand-off")
    source_path = table_path(tables, "raw_files")
    return prepare.prepare_hand_off(spark, source_path, output)
