"""Input loaders shared by the query modules."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.columns import nullify_missing
from cohortwise.plans.train import filter_trainable
from cohortwise.schema import ZERO_AS_MISSING_COLUMNS
from cohortwise.sources.model_store import load_model
from cohortwise.sources.tables import read_records, read_table, table_path


def load_marked_screenings(spark: SparkSession, tables: str) -> DataFrame:
    """Load the screenings with missing measurements set to null."""
    return nullify_missing(
        read_table(spark, tables, "screenings"), ZERO_AS_MISSING_COLUMNS
    )


def load_trainable_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Load the cohort patients with finite features and an outcome of 0 or 1."""
    return filter_trainable(read_table(spark, tables, "cohort"))


def load_new_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the unlabelled records with one named column per feature."""
    return read_records(spark, table_path(tables, "patient_vectors"))


def served_model(spark: SparkSession, tables: str) -> Transformer:
    """Load the saved model that serves scoring requests."""
    return load_model(spark, table_path(tables, "model_trees"))
