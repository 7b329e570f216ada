"""Update a data profile and a model from a stream. State is a few mergeable moments per column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwise.models.bayes import GaussianModel, class_moments
from cohortwise.operators.columns import nullify_missing
from cohortwise.operators.profile import moments
from cohortwise.plans.train import filter_trainable
from cohortwise.runtime import create_literal_df
from cohortwise.schema import (
    FEATURES,
    LABEL,
    MEASUREMENT_COLUMNS,
    ZERO_AS_MISSING_COLUMNS,
)
from cohortwise.sources.model_store import load_model
from cohortwise.sources.output import Output
from cohortwise.streaming.control import (
    SMALL_STATE_SETTINGS,
    read_parquet_stream,
    start,
)

_PROFILE_SCHEMA = (
    "column_name string, n_gaps bigint, n bigint, "
    "mean double, std double, min_value double, max_value double"
)


def maintain_profile(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain each measurement's running missing count, mean, standard deviation and range."""
    screenings = nullify_missing(
        read_parquet_stream(spark, source, "screenings"), ZERO_AS_MISSING_COLUMNS
    )
    out = Output(spark, output)

    def write_profile(batch_df: DataFrame, batch_id: int) -> None:
        stats_by_column = {row.column_name: row for row in batch_df.collect()}
        rows = [
            stats_by_column.get(name, (name, 0, 0, None, None, None, None))
            for name in MEASUREMENT_COLUMNS
        ]
        out.table(
            "profile", create_literal_df(spark, rows, _PROFILE_SCHEMA).coalesce(1)
        )

    column_stats = moments(screenings, MEASUREMENT_COLUMNS).drop("skew")
    writer = column_stats.writeStream.outputMode("complete").foreachBatch(write_profile)
    return start(spark, writer, progress, continuous, SMALL_STATE_SETTINGS)


def read_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the profile written by :func:`maintain_profile`."""
    return spark.read.schema(_PROFILE_SCHEMA).parquet(f"{output}/profile")


def maintain_bayes_model(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """After each batch, save a Gaussian naive Bayes model fitted on all trainable rows so far."""
    patients = filter_trainable(read_parquet_stream(spark, source, "cohort"))
    out = Output(spark, output)

    def write_model(batch_df: DataFrame, batch_id: int) -> None:
        out.model("model", GaussianModel.from_moments(batch_df, FEATURES))

    class_stats = class_moments(patients, FEATURES, LABEL)
    writer = class_stats.writeStream.outputMode("complete").foreachBatch(write_model)
    return start(spark, writer, progress, continuous, SMALL_STATE_SETTINGS)


def read_bayes_model(spark: SparkSession, output: str) -> GaussianModel:
    """Load the latest model saved by :func:`maintain_bayes_model`."""
    return load_model(spark, f"{output}/model").stages[0]
