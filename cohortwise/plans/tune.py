"""Tune the serving model's regularisation parameters with cross-validation."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.boosting import fit_multiple
from cohortwise.operators import metrics
from cohortwise.operators.split import with_folds
from cohortwise.plans import train
from cohortwise.runtime import run_concurrently, create_literal_df
from cohortwise.schema import LABEL, PATIENT_KEY
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as

N_FOLDS = 3

# Maps each setting id to its (minimum split gain, L1 penalty).
PARAM_GRID = dict(enumerate(product((0.0, 5.0), (0.0, 0.85)), 1))

_PARAM_COLUMNS = ("setting", "min_gain", "l1")


def _predict_fold(out: Output, patients: DataFrame, fold: int) -> DataFrame:
    """Score one fold for every parameter setting, using models trained only on the other folds."""
    fold_out = Output(out.spark, out.path(f"fold_{fold}"))
    train_df = train.rebalance_and_count(
        fold_out, patients.where(F.col("fold") != fold), PATIENT_KEY
    )
    models = fit_multiple(
        [train.build_served_classifier(*params) for params in PARAM_GRID.values()],
        train_df,
    )
    scored_dfs = (
        model.transform(patients.where(F.col("fold") == fold)).withColumns(
            dict(zip(_PARAM_COLUMNS, map(F.lit, (setting_id, *PARAM_GRID[setting_id]))))
        )
        for setting_id, model in zip(PARAM_GRID, models)
    )
    return reduce(DataFrame.union, scored_dfs)


def tune_served_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Cross-validate the serving model's parameter grid on a cohort, then refit and save the best.

    Only each fold's training rows are rebalanced, so held-out rows never leak into synthetic ones.
    The most accurate setting is selected, with ties going to stronger regularisation. The job
    writes ``predictions``, a ``report`` per setting and fold, each ``fold_N/class_counts``, and the
    ``model`` together with its ``setting``.
    """
    out = Output(spark, output)
    patients = train.filter_trainable(read_as(spark, source, "cohort"))
    split_df = with_folds(patients, PATIENT_KEY, train.REBALANCED_SPLIT_SEED, N_FOLDS)
    fold_predictions = run_concurrently(
        spark, *(partial(_predict_fold, out, split_df, n + 1) for n in range(N_FOLDS))
    )
    columns = [*PATIENT_KEY, *_PARAM_COLUMNS, LABEL, "fold", "probability"]
    scored_df = out.table(
        "predictions",
        reduce(DataFrame.union, fold_predictions).select(*columns, "prediction"),
    )

    group_keys = ["setting", "fold"]
    out.table(
        "report",
        metrics.classification_report(
            metrics.confusion_matrix(scored_df, LABEL, group_keys), group_keys
        ),
    )
    correct_counts_df = (
        scored_df.where(F.col("prediction") == F.col(LABEL)).groupBy("setting").count()
    )
    correct_counts = dict(correct_counts_df.collect())
    best_id = max(
        PARAM_GRID,
        key=lambda setting_id: (correct_counts.get(setting_id, 0), setting_id),
    )

    balanced_df = train.rebalance_and_count(out, patients, PATIENT_KEY)
    out.model(
        "model", train.build_served_classifier(*PARAM_GRID[best_id]).fit(balanced_df)
    )
    schema = "setting int, min_gain double, l1 double"
    best_params_df = create_literal_df(spark, [(best_id, *PARAM_GRID[best_id])], schema)
    best_params_df.write.parquet(out.path("model/setting"))
    return scored_df.select(*columns, (F.col("setting") == best_id).alias("chosen"))
