"""Queries that train and apply a single classifier."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import is_finite
from cohortwise.models.bayes import GaussianNaiveBayes
from cohortwise.models.linear import LogisticRegression
from cohortwise.operators import metrics
from cohortwise.operators.columns import MissingValueMarker, filter_labelled
from cohortwise.operators.impute import StatImputer
from cohortwise.plans import cohort, train
from cohortwise.queries.inputs import (
    load_marked_screenings,
    load_new_records,
    load_trainable_patients,
)
from cohortwise.runtime import new_shared_path
from cohortwise.schema import FEATURES, LABEL
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_table, table_path

EMBEDDING_SIZE = 64


def _fit(
    spark: SparkSession,
    tables: str,
    output: str | None,
    classifier: str,
    rebalanced: bool,
) -> DataFrame:
    source_path = table_path(tables, "cohort")
    output = output or new_shared_path(spark, "classifier")
    return cohort.fit_classifier(spark, classifier, source_path, output, rebalanced)


def gini_forest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a 150-tree Gini random forest without rebalancing and score all patients."""
    return _fit(spark, tables, output, "forest", rebalanced=False)


def entropy_forest_rebalanced(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a 100-tree entropy random forest on rebalanced data and score all patients."""
    return _fit(spark, tables, output, "forest", rebalanced=True)


def boosted_trees_default(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees with default settings and no rebalancing, and score all patients."""
    return _fit(spark, tables, output, "boosted", rebalanced=False)


def boosted_trees_regularised(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the served model configuration on rebalanced data and score all patients."""
    return _fit(spark, tables, output, "boosted", rebalanced=True)


def cubic_svm(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Train a cubic-kernel SVM on rebalanced data and return each patient's margin."""
    return _fit(spark, tables, output, "svm", rebalanced=True)


def sigmoid_svm(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a sigmoid-kernel SVM without rebalancing and return the test set margins."""
    return (
        _fit(spark, tables, output, "svm", rebalanced=False)
        .where("is_test")
        .drop("is_test")
    )


def boosted_tree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Train the served model configuration on unimputed screenings and return its tree nodes."""
    screenings = filter_labelled(load_marked_screenings(spark, tables), LABEL)
    return train.build_served_classifier().fit(screenings).node_table(spark)


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cohort's L2 logistic regression coefficients on the original feature scale."""
    model = LogisticRegression(**train.COLUMN_PARAMS).fit(
        load_trainable_patients(spark, tables)
    )
    return model.coefficient_table(spark)


def gaussian_nb_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score new records with Gaussian naive Bayes trained on the cohort.

    Scores are null unless the training data contains both classes.
    """
    model = GaussianNaiveBayes(**train.COLUMN_PARAMS).fit(
        load_trainable_patients(spark, tables)
    )
    has_both_classes = F.lit(model["classes"] == [0, 1])
    score_cols = (
        F.when(has_both_classes, F.col(name)).alias(name)
        for name in ("probability", "prediction")
    )
    return model.transform(load_new_records(spark, tables)).select(
        "record_id", *score_cols
    )


def complement_nb_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score new records with complement naive Bayes trained on the cohort.

    The model requires non-negative features. Patients excluded from training for that reason
    are written to the output directory.
    """
    output = output or new_shared_path(spark, "complement-bayes")
    source_path = table_path(tables, "cohort")
    records_path = table_path(tables, "patient_vectors")
    return cohort.score_by_complement(spark, source_path, records_path, output)


def save_reload_with_cleaning(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save and reload a fitted pipeline, then use it to score raw records.

    The pipeline marks missing values and imputes them with the training medians.
    """
    output = output or new_shared_path(spark, "cleaning-model")
    stages = [
        MissingValueMarker(columns=FEATURES),
        StatImputer(strategies=dict.fromkeys(FEATURES, "median")),
        GaussianNaiveBayes(**train.COLUMN_PARAMS),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        filter_labelled(read_table(spark, tables, "screenings"), LABEL)
    )
    reloaded_model = Output(spark, output).model("model", pipeline_model)
    column_names = (*FEATURES, "probability", "prediction")
    result_cols = (
        F.when(F.col("well_formed"), F.col(name)).alias(name) for name in column_names
    )
    return reloaded_model.transform(load_new_records(spark, tables)).select(
        "record_id", *result_cols
    )


def multiclass_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-class Gaussian naive Bayes metrics on high-dimensional, multiclass embeddings."""
    features = [f"x{i}" for i in range(EMBEDDING_SIZE)]
    is_valid_embedding = (F.size("embedding") == EMBEDDING_SIZE) & F.forall(
        "embedding", is_finite
    )
    vectors = (
        read_table(spark, tables, "embeddings")
        .where(F.isnotnull("label") & is_valid_embedding)
        .selectExpr(
            "label",
            *(f"double(embedding[{i}]) AS {name}" for i, name in enumerate(features)),
        )
    )
    model = GaussianNaiveBayes(features=features, label="label").fit(vectors)
    report = metrics.classification_report(
        metrics.confusion_matrix(model.transform(vectors), "label")
    )
    return report.where(F.col("row_name") != metrics.ACCURACY_ROW)
