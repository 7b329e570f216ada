"""Split and rebalance data, fit and compare classifiers, and save the serving model."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.bayes import ComplementNaiveBayes, GaussianNaiveBayes
from cohortwise.models.boosting import BoostedTrees
from cohortwise.models.forest import RandomForest
from cohortwise.models.linear import LogisticRegression
from cohortwise.models.svm import PolynomialSvm, SigmoidSvm
from cohortwise.operators.columns import complete_cases, filter_labelled, stack
from cohortwise.operators.metrics import (
    classification_report,
    confusion_matrix_by_model,
)
from cohortwise.operators.profile import class_counts
from cohortwise.operators.resample import rebalance
from cohortwise.operators.scoring import score_with_models
from cohortwise.operators.split import train_test_split
from cohortwise.plans.ingest import (
    ingest_measurements,
    ingest_training_files,
    select_valid_lines,
)
from cohortwise.plans.prepare import knn_impute_lines
from cohortwise.runtime import run_concurrently, materialise, spread
from cohortwise.schema import FEATURES, LABEL
from cohortwise.sources.csv_lines import LINE_KEY
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_records

UNBALANCED_SPLIT_SEED = 7
REBALANCED_SPLIT_SEED = 300

COLUMN_PARAMS = {"features": FEATURES, "label": LABEL}


def build_served_classifier(min_gain: float = 5.0, l1: float = 0.85) -> BoostedTrees:
    """Build the serving classifier: boosted trees with a split penalty and L1 regularisation."""
    return BoostedTrees(**COLUMN_PARAMS, min_gain=min_gain, l1=l1)


def build_unbalanced_classifiers() -> dict[str, Estimator]:
    """Build the candidate classifiers for the original class distribution."""
    return {
        "forest": RandomForest(**COLUMN_PARAMS, n_trees=150, impurity="gini"),
        "boosted": BoostedTrees(**COLUMN_PARAMS),
        "svm": SigmoidSvm(**COLUMN_PARAMS),
        "bayes": ComplementNaiveBayes(**COLUMN_PARAMS, skip_unfit=True),
    }


def build_rebalanced_classifiers(forest_trees: int = 100) -> dict[str, Estimator]:
    """Build the candidate classifiers for rebalanced classes."""
    return {
        "forest": RandomForest(
            **COLUMN_PARAMS, n_trees=forest_trees, impurity="entropy"
        ),
        "boosted": build_served_classifier(),
        "svm": PolynomialSvm(**COLUMN_PARAMS),
        "bayes": GaussianNaiveBayes(**COLUMN_PARAMS),
        "logistic": LogisticRegression(**COLUMN_PARAMS),
    }


def filter_trainable(df: DataFrame) -> DataFrame:
    """Keep rows with finite features and an outcome of 0 or 1."""
    return filter_labelled(complete_cases(df, FEATURES), LABEL)


def write_class_counts(out: Output, before_df: DataFrame, after_df: DataFrame) -> None:
    """Write the class counts before and after rebalancing."""
    labels = stack(
        "stage", {"before": before_df.select(LABEL), "after": after_df.select(LABEL)}
    )
    out.table(
        "class_counts", labels.groupBy("stage", LABEL).agg(F.count("*").alias("n"))
    )


def rebalance_and_count(
    out: Output, train_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rebalance the training set and write the class counts before and after."""
    balanced_df = rebalance(train_df, keys, FEATURES, LABEL)
    write_class_counts(out, train_df, balanced_df)
    return balanced_df


def fit_all(
    classifiers: Mapping[str, Estimator], train_df: DataFrame
) -> dict[str, Transformer]:
    """Fit Spark ML estimators concurrently, so that short jobs do not leave cores idle."""
    fit_tasks = (
        partial(classifier.fit, train_df) for classifier in classifiers.values()
    )
    return dict(zip(classifiers, run_concurrently(train_df.sparkSession, *fit_tasks)))


def write_report(out: Output, scored_df: DataFrame, model_names: Sequence[str]) -> None:
    """Write the accuracy and per-class metrics for each model's prediction column."""
    confusion_counts = confusion_matrix_by_model(scored_df, LABEL, model_names)
    out.table("report", classification_report(confusion_counts, ["model_name"]))


def evaluate(
    out: Output, models: Mapping[str, Transformer], test_df: DataFrame
) -> DataFrame:
    """Write the models' test predictions and classification report, and return the predictions."""
    scored_df = out.table("test_predictions", score_with_models(test_df, models))
    write_report(out, scored_df, list(models))
    return scored_df


def save_and_verify_model(
    out: Output, name: str, model: Transformer, test_df: DataFrame
) -> Transformer:
    """Save and reload a model, raising an error if any test prediction changes."""
    reloaded_model = out.model(name, model)
    scored_df = score_with_models(
        test_df, {"fitted": model, "reloaded": reloaded_model}
    )
    if mismatch_count := scored_df.where(
        ~F.col("fitted").eqNullSafe(F.col("reloaded"))
    ).count():
        raise RuntimeError(
            f"reloading {out.path(name)} changed {mismatch_count} predictions"
        )
    return reloaded_model


def _union_train_test(train_df: DataFrame, scored_test_df: DataFrame) -> DataFrame:
    """Union both sets with an ``is_test`` flag. Training rows have null predictions."""
    test_df = scored_test_df.withColumn("is_test", F.lit(True))
    return test_df.unionByName(
        train_df.withColumn("is_test", F.lit(False)), allowMissingColumns=True
    )


def compare_unbalanced(
    spark: SparkSession, source: str, records: str, output: str
) -> DataFrame:
    """Compare four classifiers on cleaned files, then save the tree models and apply them.

    The classes are not rebalanced, and 20% of the rows are held out for the ``report``. The boosted
    model and the random forest are saved, reloaded, verified on the test set and used to score the
    unlabelled ``records``.
    """
    out = Output(spark, output)
    lines = select_valid_lines(ingest_training_files(spark, source, output))
    train_df, test_df = train_test_split(lines, LINE_KEY, UNBALANCED_SPLIT_SEED)
    classifiers = build_unbalanced_classifiers()
    names_to_save = ("boosted", "forest")

    # Save each model as soon as it is fitted, while slower ones are still training.
    def fit_and_save(name: str) -> Transformer:
        model = classifiers[name].fit(train_df)
        return (
            save_and_verify_model(out, f"{name}_model", model, test_df)
            if name in names_to_save
            else model
        )

    _, *fitted_models = run_concurrently(
        spark,
        lambda: out.table("class_counts", class_counts(lines, LABEL)),
        *(partial(fit_and_save, name) for name in classifiers),
    )
    models = dict(zip(classifiers, fitted_models))
    new_records = spread(
        complete_cases(read_records(spark, records), FEATURES), "record_id"
    )
    record_predictions = score_with_models(
        new_records, {name: models[name] for name in names_to_save}
    )
    scored_df, _ = run_concurrently(
        spark,
        lambda: evaluate(out, models, test_df),
        lambda: out.table(
            "record_predictions", record_predictions.select("record_id", *names_to_save)
        ),
    )
    return _union_train_test(train_df, scored_df).select(
        *LINE_KEY, LABEL, "is_test", *models
    )


def train_served_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compare five classifiers on rebalanced cleaned files, and save the boosted one for serving.

    Only about a third of the patients are diabetic, so training on the original distribution gives
    low recall. The training set is therefore rebalanced with SMOTE and Tomek link removal, while
    the 20% test set is left unchanged. The boosted ``model`` is saved regardless of which performs
    best, because it is small and can score requests with missing values.
    """
    out = Output(spark, output)
    lines = select_valid_lines(ingest_training_files(spark, source, output))
    train_df, test_df = train_test_split(lines, LINE_KEY, REBALANCED_SPLIT_SEED)
    models = fit_all(
        build_rebalanced_classifiers(), rebalance_and_count(out, train_df, LINE_KEY)
    )
    models["boosted"] = save_and_verify_model(out, "model", models["boosted"], test_df)
    scored_df = evaluate(out, models, test_df)
    return _union_train_test(train_df, scored_df).select(
        *LINE_KEY, LABEL, "is_test", *models
    )


def compare_after_neighbour_fill(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Apply KNN imputation to raw files, and compare five classifiers on the written table.

    Uses the same split and rebalancing as :func:`train_served_model`. No model is saved.
    """
    out = Output(spark, output)
    raw_df = select_valid_lines(ingest_measurements(spark, source, output))
    imputed_df = out.csv("filled_lines", knn_impute_lines(raw_df))
    cleaned_df = materialise(
        filter_trainable(imputed_df).withColumn(LABEL, F.col(LABEL).cast("int"))
    )
    train_df, test_df = train_test_split(cleaned_df, LINE_KEY, REBALANCED_SPLIT_SEED)
    classifiers = build_rebalanced_classifiers(forest_trees=200)
    models = fit_all(classifiers, rebalance_and_count(out, train_df, LINE_KEY))
    scored_df = evaluate(out, models, test_df)
    return _union_train_test(train_df, scored_df).select(
        *LINE_KEY, *FEATURES, LABEL, "is_test", *models
    )
