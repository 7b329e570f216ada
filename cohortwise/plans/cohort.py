"""Jobs on typed tables: single-classifier training, feature selection and class rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.bayes import ComplementNaiveBayes, all_non_negative
from cohortwise.operators import association, metrics, resample
from cohortwise.operators.columns import filter_labelled, nullify_missing
from cohortwise.operators.split import with_holdout
from cohortwise.plans import train
from cohortwise.runtime import spread
from cohortwise.schema import (
    FEATURES,
    LABEL,
    MEASUREMENT_COLUMNS,
    PATIENT_KEY,
    PREDICTORS,
    SCREENING_KEY,
    ZERO_AS_MISSING_COLUMNS,
)
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as, read_records

CLASSIFIERS = ("forest", "boosted", "svm")


def fit_classifier(
    spark: SparkSession,
    classifier: str,
    source: str,
    output: str,
    rebalanced: bool = False,
) -> DataFrame:
    """Fit one classifier on 80% of a cohort, score all rows, and evaluate on the held-out 20%.

    ``rebalanced`` selects the hyperparameters of the rebalanced or the unbalanced model comparison.
    """
    out = Output(spark, output)
    seed = train.REBALANCED_SPLIT_SEED if rebalanced else train.UNBALANCED_SPLIT_SEED
    estimators = (
        train.build_rebalanced_classifiers()
        if rebalanced
        else train.build_unbalanced_classifiers()
    )
    split_df = with_holdout(
        train.filter_trainable(read_as(spark, source, "cohort")), PATIENT_KEY, seed
    )
    train_df = split_df.where(~F.col("is_test"))
    if rebalanced:
        train_df = train.rebalance_and_count(out, train_df, PATIENT_KEY)
    scored_df = (
        estimators[classifier].fit(train_df).transform(spread(split_df, *PATIENT_KEY))
    )
    score_column = "probability" if "probability" in scored_df.columns else "margin"
    columns = [*PATIENT_KEY, LABEL, "is_test", score_column, "prediction"]
    predictions = out.table("predictions", scored_df.select(*columns))
    confusion_counts = metrics.confusion_matrix(predictions.where("is_test"), LABEL)
    out.table("report", metrics.classification_report(confusion_counts))
    return predictions


def score_by_complement(
    spark: SparkSession, source: str, records: str, output: str
) -> DataFrame:
    """Fit complement naive Bayes on a cohort and use it to score records.

    The model requires non-negative features, so patients with negative values are excluded from
    training and written to ``rejected_patients``.
    """
    out = Output(spark, output)
    is_non_negative = all_non_negative(FEATURES)
    patients = train.filter_trainable(read_as(spark, source, "cohort"))
    out.table("rejected_patients", patients.where(~is_non_negative))
    model = ComplementNaiveBayes(**train.COLUMN_PARAMS).fit(
        patients.where(is_non_negative)
    )
    score_columns = ("score_0", "score_1", "prediction")
    score_exprs = (
        F.when(is_non_negative, F.col(name)).alias(name) for name in score_columns
    )
    scored_df = model.transform(read_records(spark, records))
    return out.table("scores", scored_df.select("record_id", *score_exprs))


def select_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rank the screening predictors by phi-K with the outcome and select the top four."""
    out = Output(spark, output)
    nullified_df = nullify_missing(
        read_as(spark, source, "screenings"), ZERO_AS_MISSING_COLUMNS
    )
    screenings = filter_labelled(nullified_df, LABEL).select(
        *SCREENING_KEY, *MEASUREMENT_COLUMNS
    )
    ranking = association.rank_features(
        screenings, PREDICTORS, LABEL, keep=len(FEATURES)
    )
    ranking = out.table("ranking", ranking)
    out.table("screenings", association.select_features(screenings, ranking))
    return ranking


def rebalance_cohort(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rebalance a cohort with SMOTE, remove Tomek links, and write the result to ``training``.

    Returns all real and synthetic patients, with a ``kept`` flag marking the retained rows.
    """
    patients = train.filter_trainable(read_as(spark, source, "cohort"))
    is_synthetic = F.col("draw_no") > 0
    resampled_df = resample.smote_tomek(patients, PATIENT_KEY, FEATURES, LABEL).select(
        is_synthetic.alias("is_synthetic"),
        F.when(is_synthetic, F.col("draw_no"))
        .otherwise(F.col("patient_id"))
        .alias("row_id"),
        F.when(is_synthetic, F.col("patient_id")).alias("parent_id"),
        F.col("toward.patient_id").alias("neighbour_id"),
        *FEATURES,
        LABEL,
        "kept",
    )
    out = Output(spark, output)
    balanced_df = resample.restore_types(
        resampled_df.where("kept").drop("kept"), patients, FEATURES
    )
    train.write_class_counts(out, patients, out.table("training", balanced_df))
    return resampled_df
