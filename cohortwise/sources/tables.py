"""Schemas and readers for the screening service's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.columns import expand_vector
from cohortwise.schema import FEATURES, MEASUREMENT_TYPES

MEASUREMENT_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in MEASUREMENT_TYPES.items()
)

SCHEMAS = {
    "raw_files": "file_id bigint, file_name string, written_at timestamp_ntz, csv_text string",
    "cleaned_files": "file_id bigint, file_name string, csv_text string",
    "screenings": f"screening_id bigint, site_id bigint, taken_at timestamp_ntz, {MEASUREMENT_SCHEMA}",
    "cohort": "patient_id bigint, glucose double, insulin double, bmi double, age int, outcome int",
    "patient_vectors": "record_id bigint, features array<double>",
    "score_requests": "request_id bigint, site_id bigint, received_at timestamp_ntz, body string",
    "form_entries": (
        "entry_id bigint, site_id bigint, entered_at timestamp_ntz, "
        "glucose string, bmi string, insulin string, age string"
    ),
    "model_trees": (
        "tree_key string, model_name string, nodes array<struct<feature string, threshold double, "
        "if_below int, if_not_below int, if_missing int, leaf_value double>>"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir``, using its stored schema if none is declared."""
    path = table_path(tables_dir, name)
    return read_as(spark, path, name) if name in SCHEMAS else spark.read.parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read feature arrays into ``record_id``, ``well_formed`` and one column per feature."""
    return expand_vector(read_as(spark, path, "patient_vectors"), "features", FEATURES)
