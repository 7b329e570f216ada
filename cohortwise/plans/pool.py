"""Combine folders of raw and cleaned CSV files into one training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.columns import nullify_missing, stack
from cohortwise.operators.impute import impute
from cohortwise.operators.ranking import with_row_index
from cohortwise.plans.ingest import (
    parse_measurements,
    parse_training,
    select_valid_lines,
    to_stored_lines,
)
from cohortwise.plans.train import filter_trainable
from cohortwise.runtime import run_concurrently
from cohortwise.schema import CSV_HEADERS, FEATURES, LAB_VALUES, LABEL
from cohortwise.sources.csv_lines import LINE_KEY, Parser, read_file_lines
from cohortwise.sources.csv_tables import read_csv
from cohortwise.sources.output import Output

LINEAGE_COLUMNS = ("source", *LINE_KEY)


def _read_numbered_files(spark: SparkSession, folder: str, parser: Parser) -> DataFrame:
    """Read and parse files named like ``17.csv``, using the number as the ``file_id``."""
    file_id = F.regexp_extract("file_name", r"/(0|-?[1-9][0-9]*)\.csv\z", 1).try_cast(
        "bigint"
    )
    file_name_error = F.raise_error(
        F.concat("file_name", F.lit(" is not named by a file id"))
    )
    lines = read_file_lines(spark, folder, parser).withColumn(
        "file_id", F.coalesce(file_id, file_name_error)
    )
    feature_exprs = (F.col(name).cast("double") for name in FEATURES)
    return lines.select(*LINE_KEY, *feature_exprs, LABEL, "error", "file_name", "text")


def _check_readable(spark: SparkSession, folder: str, expected_count: int) -> None:
    valid_count = (
        read_file_lines(spark, folder, parse_training).where(F.isnull("error")).count()
    )
    if valid_count != expected_count:
        raise RuntimeError(
            f"training would accept {valid_count} of the {expected_count} rows in {folder}"
        )


def pool_csv_folders(
    spark: SparkSession, raw: str, cleaned: str, output: str
) -> DataFrame:
    """Combine a folder of raw CSV files and one of cleaned files into an indexed training table.

    Files must be named by id. Missing lab values in raw lines are imputed with medians, and cleaned
    lines are left unchanged. The job writes ``lines`` (including invalid ones), the ``cleaned``
    table, and ``origins``: that table as read back, with each row's source, file and line number.
    """
    out = Output(spark, output)
    raw_lines, cleaned_lines = run_concurrently(
        spark,
        lambda: _read_numbered_files(spark, raw, parse_measurements),
        lambda: _read_numbered_files(spark, cleaned, parse_training),
    )
    all_lines = stack("source", {"raw": raw_lines, "cleaned": cleaned_lines})
    stored_lines = out.table(
        "lines", to_stored_lines(all_lines, ["source", *FEATURES, LABEL]), "verdict"
    )
    lines = select_valid_lines(stored_lines)
    is_raw = F.col("source") == "raw"
    imputed_df = impute(nullify_missing(lines.where(is_raw), FEATURES), LAB_VALUES)
    indexed_df = with_row_index(
        filter_trainable(imputed_df.unionByName(lines.where(~is_raw))), LINEAGE_COLUMNS
    )

    out.csv("cleaned", indexed_df.select("row_index", *FEATURES, LABEL), indexed=True)
    reloaded_df, _ = run_concurrently(
        spark,
        lambda: read_csv(spark, out.path("cleaned"), index="row_index"),
        lambda: _check_readable(spark, out.path("cleaned"), indexed_df.count()),
    )
    value_exprs = (
        reloaded_df[CSV_HEADERS[name]]
        .cast(indexed_df.schema[name].dataType)
        .alias(name)
        for name in (*FEATURES, LABEL)
    )
    lineage_df = indexed_df.select(*LINEAGE_COLUMNS, "row_index").join(
        reloaded_df, "row_index"
    )
    return out.table(
        "origins", lineage_df.select(*LINEAGE_COLUMNS, "row_index", *value_exprs)
    )
