"""Nearest-neighbour search and SMOTE-Tomek resampling queries for the cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import resample
from cohortwise.operators.columns import explode_with_position
from cohortwise.operators.neighbours import with_neighbours
from cohortwise.plans import cohort
from cohortwise.queries.inputs import load_trainable_patients
from cohortwise.runtime import new_shared_path
from cohortwise.schema import FEATURES, LABEL, PATIENT_KEY
from cohortwise.sources.tables import table_path


def _minority_neighbours(patients: DataFrame, approximate: bool) -> DataFrame:
    minority = patients.where(
        F.col(LABEL) == resample.compute_class_imbalance(patients, LABEL).minority
    )
    neighbours = with_neighbours(
        minority, PATIENT_KEY, FEATURES, resample.DEFAULT_N_NEIGHBOURS, approximate
    )
    neighbour_id = F.col("entry.neighbour.patient_id").alias("neighbour_id")
    pairs = explode_with_position(neighbours, "neighbours")
    return pairs.select("patient_id", "place", neighbour_id, "entry.distance")


def minority_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find each minority-class patient's five nearest neighbours within that class."""
    return _minority_neighbours(
        load_trainable_patients(spark, tables), approximate=False
    )


def approx_minority_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the minority-class neighbours with a cheaper, high-recall single-join search."""
    return _minority_neighbours(
        load_trainable_patients(spark, tables), approximate=True
    )


def smote_oversample(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the SMOTE samples needed to balance the classes, each with its provenance."""
    patients = load_trainable_patients(spark, tables)
    synthetic = resample.generate_smote_samples(patients, PATIENT_KEY, FEATURES, LABEL)
    return resample.restore_types(synthetic, patients, FEATURES).select(
        "draw_no",
        F.col("patient_id").alias("parent_id"),
        F.col("toward.patient_id").alias("neighbour_id"),
        "fraction",
        *FEATURES,
        LABEL,
    )


def tomek_links(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of patients who are mutual nearest neighbours with different outcomes."""
    links = resample.tomek_links(
        load_trainable_patients(spark, tables), PATIENT_KEY, FEATURES, LABEL
    )
    id_columns = (
        F.col(f"{side}.patient_id").alias(f"{side}_id")
        for side in ("negative", "positive")
    )
    return links.select(*id_columns, "distance")


def remove_tomek_links(spark: SparkSession, tables: str) -> DataFrame:
    """Remove Tomek links from the trainable patients for a cleaner class boundary."""
    return resample.remove_tomek_links(
        load_trainable_patients(spark, tables), PATIENT_KEY, FEATURES, LABEL
    )


def smote_tomek_rebalance(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return all real and synthetic patients, flagging those kept in the balanced training table.

    Also writes that table and the class counts before and after resampling.
    """
    output = output or new_shared_path(spark, "rebalanced")
    source_path = table_path(tables, "cohort")
    return cohort.rebalance_cohort(spark, source_path, output)
