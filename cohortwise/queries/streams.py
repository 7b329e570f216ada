"""Queries that backfill the streaming jobs from the stored tables in several micro-batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwise.runtime import new_shared_path
from cohortwise.schema import LABEL
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_table, table_path
from cohortwise.streaming import requests, statistics, uploads
from cohortwise.streaming.control import backfill

Job = Callable[..., StreamingQuery]


def _run(
    spark: SparkSession,
    tables: str,
    output: str | None,
    name: str,
    job: Job,
    order: str | None = None,
) -> str:
    """Backfill a job from the table ``name`` into a new directory and return its output path."""
    run_dir = Output(spark, output or new_shared_path(spark, "stream")).claim("stream")
    output = f"{run_dir}/output"
    start_query = partial(job, spark, output=output, progress=f"{run_dir}/progress")
    source_df = read_table(spark, tables, name)
    source_path = table_path(tables, name)
    backfill(source_df, source_path, start_query, order=order)
    return output


def _run_request_stream(
    spark: SparkSession, tables: str, output: str | None, job: Job
) -> str:
    job_with_model = partial(job, model=table_path(tables, "model_trees"))
    return _run(spark, tables, output, "score_requests", job_with_model)


def score_request_stream(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the request stream and return one response per delivery."""
    output = _run_request_stream(spark, tables, output, requests.answer_arrivals)
    return requests.read_responses(spark, output)


def upsert_responses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert one response per request, deduplicating deliveries within and across micro-batches."""
    output = _run_request_stream(spark, tables, output, requests.upsert_answers)
    return requests.read_request_statuses(spark, output)


def stream_daily_status_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count distinct requests per day and status. Late and redelivered requests each count once."""
    output = _run_request_stream(spark, tables, output, requests.count_daily_statuses)
    return requests.read_daily_counts(spark, output)


def stream_ingest_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, appending the features of every valid line."""
    output = _run(spark, tables, output, "raw_files", uploads.ingest_uploads)
    return uploads.read_ingested(spark, output)


def merge_reuploaded_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge uploads incrementally, keeping the valid lines of each file's latest version."""
    output = _run(
        spark, tables, output, "raw_files", uploads.merge_uploads, order="file_id"
    )
    return uploads.read_current_lines(spark, output)


def stream_running_profile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the screenings and return each column's final missing count, mean, std and range."""
    output = _run(spark, tables, output, "screenings", statistics.maintain_profile)
    return statistics.read_profile(spark, output)


def stream_gaussian_nb(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit naive Bayes incrementally on the cohort and return the final saved model's parameters."""
    output = _run(spark, tables, output, "cohort", statistics.maintain_bayes_model)
    return statistics.read_bayes_model(spark, output).parameter_table(spark, LABEL)
