"""Classification metrics, derived from confusion counts computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import ratio_or_zero
from cohortwise.runtime import create_literal_df

ACCURACY_ROW = "accuracy"

# The (actual, prediction) pair for each cell of a binary confusion matrix.
BINARY_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def confusion_matrix(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each (``actual``, ``prediction``) pair, per group."""
    prediction = F.col("prediction").cast(scored_df.schema[label].dataType)
    cell_cols = [F.col(label).alias("actual"), prediction.alias("prediction")]
    return scored_df.groupBy(*by, *cell_cols).agg(F.count("*").alias("n"))


def confusion_matrix_by_model(
    scored_df: DataFrame, label: str, models: Sequence[str]
) -> DataFrame:
    """Compute :func:`confusion_matrix` by ``model_name`` from one prediction column per model."""
    unpivoted_df = scored_df.unpivot(label, list(models), "model_name", "prediction")
    return confusion_matrix(unpivoted_df, label, ["model_name"])


def complete_confusion_matrix(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Zero-fill :func:`confusion_matrix_by_model` so each model has all four ``BINARY_CELLS``."""
    zero_counts = create_literal_df(
        counts.sparkSession,
        [(name, *cell, 0) for name in models for cell in BINARY_CELLS.values()],
        "model_name string, actual int, prediction int, n bigint",
    )
    cell_cols = ["model_name", "actual", "prediction"]
    return (
        counts.unionByName(zero_counts).groupBy(*cell_cols).agg(F.sum("n").alias("n"))
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_correct``, ``accuracy`` and ``baseline`` per group of confusion counts.

    The baseline is the accuracy of always predicting the majority class.
    """
    correct = _sum_counts_where(F.col("actual") == F.col("prediction"))
    class_counts = counts.groupBy(*by, "actual").agg(
        F.sum("n").alias("size"), correct.alias("correct")
    )
    return class_counts.groupBy(*by).agg(
        F.sum("size").alias("n"),
        F.sum("correct").alias("n_correct"),
        F.try_divide(F.sum("correct"), F.sum("size")).alias("accuracy"),
        F.try_divide(F.max("size"), F.sum("size")).alias("baseline"),
    )


def log_loss(margin: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log) from log-odds, in a form that cannot overflow."""
    wrong_class_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def binary_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``BINARY_CELLS``, accuracy, recall and precision per group of confusion counts."""
    cell_counts = [
        _sum_counts_where(
            (F.col("actual") == actual) & (F.col("prediction") == predicted)
        ).alias(name)
        for name, (actual, predicted) in BINARY_CELLS.items()
    ]
    tp, fp, tn, fn = map(F.col, BINARY_CELLS)
    scores = {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "precision_score": ratio_or_zero(tp, tp + fp),
    }
    return counts.groupBy(*by).agg(*cell_counts).withColumns(scores)


def threshold_curves(scored_df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points per group and ``cutoff``, plus the group's ``auc``.

    A score is ``probability`` in millionths, and scores at or above the cutoff predict 1. Rows are
    pre-aggregated by score, so a window partition has at most 1,000,001 rows for any input size.
    """
    cutoff = F.floor(F.col("probability") * 1_000_000 + 0.5).cast("int").alias("cutoff")
    counts = scored_df.groupBy(*by, cutoff).agg(
        F.count_if(F.col(label) == 1).alias("ones"),
        F.count_if(F.col(label) == 0).alias("zeros"),
    )
    window = Window.partitionBy(*by)
    cumulative_window = window.orderBy(F.desc("cutoff"))
    tp, fp, tn, fn = map(F.col, BINARY_CELLS)
    confusion_df = counts.withColumns(
        {
            "tp": F.sum("ones").over(cumulative_window),
            "fp": F.sum("zeros").over(cumulative_window),
        }
    ).withColumns(
        {"tn": F.sum("zeros").over(window) - fp, "fn": F.sum("ones").over(window) - tp}
    )
    mann_whitney_u = F.sum(F.col("zeros") * (tp - F.col("ones") / 2)).over(window)
    return confusion_df.select(
        *by,
        "cutoff",
        *BINARY_CELLS,
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(fp, fp + tn).alias("false_alarm_rate"),
        F.try_divide(mann_whitney_u, (tp + fn).cast("double") * (fp + tn)).alias("auc"),
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support from confusion counts, for any number of classes.

    ``row_name`` is an actual or predicted class, ``macro avg``, ``weighted avg`` or ``accuracy``.
    Accuracy is reported in the ``f1_score`` column. A zero denominator gives a score of 0.
    """
    is_actual, is_predicted = (
        F.col(name) == F.col("class") for name in ("actual", "prediction")
    )
    class_labels = F.array_distinct(F.array_compact(F.array("actual", "prediction")))
    class_counts = (
        counts.withColumn("class", F.explode(class_labels))
        .groupBy(*by, "class")
        .agg(
            _sum_counts_where(is_actual).alias("support"),
            _sum_counts_where(is_predicted).alias("predicted"),
            _sum_counts_where(is_actual & is_predicted).alias("correct"),
        )
    )

    # Every report row is a weighted mean over classes; a per-class row averages a single class.
    support = F.col("support")
    predicted = F.col("predicted")
    correct = F.col("correct")
    summaries = map(F.lit, ("macro avg", "weighted avg", ACCURACY_ROW))
    report_rows = F.array(F.col("class").cast("string"), *summaries)
    weight = F.when(F.col("row_name") == "weighted avg", support).otherwise(1)

    def weighted_mean(score: Column) -> Column:
        value = ratio_or_zero(F.sum(weight * score), F.sum(weight))
        return F.when(F.col("row_name") != ACCURACY_ROW, value)

    f1 = weighted_mean(ratio_or_zero(2 * correct, support + predicted))
    return (
        class_counts.withColumn("row_name", F.explode(report_rows))
        .groupBy(*by, "row_name")
        .agg(
            weighted_mean(ratio_or_zero(correct, predicted)).alias("precision_score"),
            weighted_mean(ratio_or_zero(correct, support)).alias("recall_score"),
            f1.otherwise(ratio_or_zero(F.sum(correct), F.sum(support))).alias(
                "f1_score"
            ),
            F.sum(support).alias("support"),
        )
    )
