"""End-to-end training runs and comparisons of preprocessing and modelling choices."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.bayes import GaussianNaiveBayes
from cohortwise.models.linear import LogisticRegression
from cohortwise.operators import metrics, resample
from cohortwise.operators.columns import complete_cases, filter_labelled, stack
from cohortwise.operators.impute import fill_missing, impute, knn_impute
from cohortwise.operators.scoring import score_with_models
from cohortwise.operators.split import train_test_split, with_holdout
from cohortwise.plans import train, tune
from cohortwise.plans.end_to_end import clean_train_and_answer
from cohortwise.queries.inputs import load_marked_screenings, load_trainable_patients
from cohortwise.runtime import (
    run_concurrently,
    materialise,
    new_shared_path,
    create_literal_df,
)
from cohortwise.schema import (
    FEATURES,
    LABEL,
    PATIENT_KEY,
    PREDICTORS,
    SCREENING_KEY,
    WEAK_PREDICTORS,
)
from cohortwise.sources.tables import table_path

FEATURE_SETS = {"all": PREDICTORS, "kept": FEATURES, "dropped": WEAK_PREDICTORS}


def compare_unbalanced_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the cleaned files' rows with test set predictions from four classifiers."""
    output = output or new_shared_path(spark, "unbalanced")
    source_path = table_path(tables, "cleaned_files")
    records_path = table_path(tables, "patient_vectors")
    return train.compare_unbalanced(spark, source_path, records_path, output)


def train_and_save_served_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train five classifiers on rebalanced data and save the boosted tree model.

    Returns the cleaned files' rows with each classifier's test set predictions.
    """
    output = output or new_shared_path(spark, "served-model")
    source_path = table_path(tables, "cleaned_files")
    return train.train_served_model(spark, source_path, output)


def knn_prepare_and_compare_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the raw files' KNN-imputed rows with test set predictions from five classifiers."""
    output = output or new_shared_path(spark, "neighbour-models")
    source_path = table_path(tables, "raw_files")
    return train.compare_after_neighbour_fill(spark, source_path, output)


def raw_files_to_served_answers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a model on the raw files, save it and return a response for each scoring request."""
    output = output or new_shared_path(spark, "end-to-end")
    source_path = table_path(tables, "raw_files")
    requests_path = table_path(tables, "score_requests")
    return clean_train_and_answer(spark, source_path, requests_path, output)


def tune_served_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cross-validate four regularisation settings.

    Returns each patient's probability under each setting and flags the selected settings.
    """
    output = output or new_shared_path(spark, "tuning")
    source_path = table_path(tables, "cohort")
    return tune.tune_served_model(spark, source_path, output)


def _test_scores(
    test_df: DataFrame, models: Mapping[str, Transformer], name: str
) -> DataFrame:
    counts = metrics.confusion_matrix_by_model(
        score_with_models(test_df, models), LABEL, list(models)
    )
    scores = metrics.binary_scores(
        metrics.complete_confusion_matrix(counts, list(models)), ["model_name"]
    )
    return scores.withColumnRenamed("model_name", name)


def gap_treatment_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare strategies for handling missing values.

    For each strategy, naive Bayes is trained on the screenings and evaluated on the cohort.
    """
    screenings = filter_labelled(load_marked_screenings(spark, tables), LABEL)
    strategies = {
        "zero": lambda: fill_missing(screenings, dict.fromkeys(FEATURES, 0.0)),
        "drop": lambda: screenings,
        "mean": lambda: impute(screenings, FEATURES, "mean"),
        "median": lambda: impute(screenings, FEATURES, "median"),
        "knn": lambda: knn_impute(screenings, SCREENING_KEY, FEATURES),
    }

    def fit_with_strategy(name: str) -> Transformer:
        return GaussianNaiveBayes(**train.COLUMN_PARAMS).fit(
            complete_cases(strategies[name](), FEATURES)
        )

    fit_tasks = (partial(fit_with_strategy, name) for name in strategies)
    models = dict(zip(strategies, run_concurrently(spark, *fit_tasks)))
    train_sizes = [(name, sum(model["counts"])) for name, model in models.items()]
    return (
        _test_scores(load_trainable_patients(spark, tables), models, "treatment")
        .join(
            create_literal_df(spark, train_sizes, "treatment string, n_train bigint"),
            "treatment",
        )
        .select("treatment", "n_train", *metrics.BINARY_CELLS, "accuracy")
    )


def label_leak_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much label leakage in KNN imputation inflates test set metrics.

    Missing values are imputed with and without the outcome in the distance metric. A logistic
    regression is then trained and evaluated on each result, using the same train/test split.
    """
    screenings = filter_labelled(load_marked_screenings(spark, tables), LABEL)
    split_df = with_holdout(screenings, SCREENING_KEY, train.REBALANCED_SPLIT_SEED)
    distance_cols = {"features": FEATURES, "features_and_outcome": (*FEATURES, LABEL)}

    def fit_and_evaluate(name: str) -> DataFrame:
        imputed_df = knn_impute(split_df, SCREENING_KEY, FEATURES, distance_cols[name])
        valid_df = train.filter_trainable(
            materialise(imputed_df.select(*FEATURES, LABEL, "is_test"))
        )
        model = LogisticRegression(**train.COLUMN_PARAMS).fit(
            valid_df.where(~F.col("is_test"))
        )
        return metrics.confusion_matrix(
            model.transform(valid_df.where("is_test")), LABEL
        )

    counts = run_concurrently(
        spark, *(partial(fit_and_evaluate, name) for name in distance_cols)
    )
    return metrics.binary_scores(
        stack("distance", dict(zip(distance_cols, counts))), ["distance"]
    )


def feature_set_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic regression per feature set to measure the cost of dropping weak predictors."""
    # An all-null column has no median. Filling it with a constant 0 does not affect the fit.
    imputed_df = impute(
        filter_labelled(load_marked_screenings(spark, tables), LABEL), PREDICTORS
    ).fillna(0.0)
    classifiers = {
        name: LogisticRegression(features=features, label=LABEL)
        for name, features in FEATURE_SETS.items()
    }
    scored_df = score_with_models(
        imputed_df, train.fit_all(classifiers, imputed_df), ["margin"]
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("feature_set"),
            F.count("*").alias("n"),
            F.avg(metrics.log_loss(F.col(f"{name}_margin"), F.col(LABEL))).alias(
                "log_loss"
            ),
            F.avg((F.col(name) == F.col(LABEL)).cast("int")).alias("accuracy"),
        )
        for name in FEATURE_SETS
    ]
    return scored_df.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )


def rebalancing_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare logistic regression with SMOTE, Tomek link removal, both and neither on one split."""
    patients = load_trainable_patients(spark, tables)
    train_df, test_df = train_test_split(
        patients, PATIENT_KEY, train.REBALANCED_SPLIT_SEED
    )
    oversampled_df, tomek_df = run_concurrently(
        spark,
        lambda: resample.smote_tomek(train_df, PATIENT_KEY, FEATURES, LABEL),
        lambda: materialise(
            resample.remove_tomek_links(train_df, PATIENT_KEY, FEATURES, LABEL)
        ),
    )
    oversampled_df = resample.restore_types(oversampled_df, train_df, FEATURES)
    variants = {
        "none": train_df,
        "smote": oversampled_df,
        "tomek": tomek_df,
        "smote_tomek": oversampled_df.where("kept"),
    }
    fit_tasks = (
        partial(LogisticRegression(**train.COLUMN_PARAMS).fit, df)
        for df in variants.values()
    )
    models = dict(zip(variants, run_concurrently(spark, *fit_tasks)))
    class_counts = {
        name: df.agg(
            *(
                F.count_if(F.col(LABEL) == label).alias(f"fit_{label}")
                for label in (0, 1)
            )
        )
        for name, df in variants.items()
    }
    n_test = sum(map(F.col, metrics.BINARY_CELLS))
    return (
        _test_scores(test_df, models, "variant")
        .join(stack("variant", class_counts), "variant")
        .select(
            "variant", n_test.alias("n_test"), "fit_0", "fit_1", *metrics.BINARY_CELLS
        )
    )
