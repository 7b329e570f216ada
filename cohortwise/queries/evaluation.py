"""Queries that evaluate the saved models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.gaps import null_count
from cohortwise.operators import metrics
from cohortwise.operators.columns import (
    complete_cases,
    filter_labelled,
    nullify_missing,
)
from cohortwise.operators.impute import fill_missing, impute
from cohortwise.operators.quantiles import medians
from cohortwise.operators.scoring import score_with_models
from cohortwise.queries.inputs import (
    load_marked_screenings,
    load_new_records,
    served_model,
    load_trainable_patients,
)
from cohortwise.runtime import spread
from cohortwise.schema import FEATURES, LAB_VALUES, LABEL
from cohortwise.sources.model_store import load_tree_models
from cohortwise.sources.tables import table_path


def _cohort_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute every saved model's full confusion matrix in one scan of the trainable patients."""
    models = load_tree_models(spark, table_path(tables, "model_trees"))
    scored_df = score_with_models(
        spread(load_trainable_patients(spark, tables), "patient_id"), models
    )
    counts = metrics.confusion_matrix_by_model(scored_df, LABEL, list(models))
    return metrics.complete_confusion_matrix(counts, list(models))


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each saved model's confusion matrix on the cohort."""
    return _cohort_confusion(spark, tables).withColumnRenamed("actual", LABEL)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each saved model's per-class precision, recall and F1, plus accuracy and averages."""
    counts = _cohort_confusion(spark, tables).where(F.col("n") > 0)
    return metrics.classification_report(counts, ["model_name"])


def saved_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the saved models by accuracy and include the majority-class baseline."""
    accuracy_df = metrics.accuracy(_cohort_confusion(spark, tables), ["model_name"])
    return accuracy_df.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc("n_correct")))
    )


def decision_threshold_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Return each saved model's false negatives and false positives per threshold, with ROC AUC."""
    models = load_tree_models(spark, table_path(tables, "model_trees"))
    patients = spread(load_trainable_patients(spark, tables), "patient_id")
    probability_cols = (F.col(f"{name}_probability").alias(name) for name in models)
    scored_df = score_with_models(patients, models, ["probability"]).select(
        LABEL, *probability_cols
    )
    unpivoted_df = scored_df.unpivot(LABEL, list(models), "model_name", "probability")
    return metrics.threshold_curves(unpivoted_df, LABEL, ["model_name"])


def site_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the served model per site, on screenings preprocessed like its training data."""
    imputed_df = filter_labelled(
        impute(load_marked_screenings(spark, tables), LAB_VALUES), LABEL
    )
    scored_df = served_model(spark, tables).transform(
        spread(imputed_df, "screening_id")
    )
    return metrics.binary_scores(
        metrics.confusion_matrix(scored_df, LABEL, ["site_id"]), ["site_id"]
    )


def zero_handling_at_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predictions when placeholder zeros are kept, set to null or imputed with medians.

    Callers send zeros for unmeasured values, but the served model's training data had none.
    """
    model = served_model(spark, tables)
    feature_medians = medians(load_marked_screenings(spark, tables), FEATURES)
    records = spread(
        complete_cases(load_new_records(spark, tables), FEATURES), "record_id"
    )
    records = score_with_models(records, {"as_sent": model})
    records = nullify_missing(records, FEATURES).withColumn(
        "n_zeros", null_count(FEATURES)
    )
    records = score_with_models(records, {"as_missing": model})
    records = score_with_models(
        fill_missing(records, feature_medians), {"as_filled": model}
    )
    group_cols = ["n_zeros", "as_sent", "as_missing", "as_filled"]
    return records.groupBy(*group_cols).agg(F.count("*").alias("n"))
