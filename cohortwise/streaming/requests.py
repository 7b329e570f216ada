"""Streaming jobs that score the request log, which has at-least-once delivery.

``model`` is the path to a saved model, or to a tree table containing a model named ``served``. It
is loaded once, when the job starts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.operators.scoring import score_json
from cohortwise.plans.serve import score_and_deduplicate_requests
from cohortwise.schema import REQUEST_FIELDS
from cohortwise.sources.model_store import load_model
from cohortwise.sources.output import Output
from cohortwise.streaming.control import (
    LARGE_STATE_SETTINGS,
    read_parquet_stream,
    start,
)
from cohortwise.streaming.merged_table import MergedTable

REJECTED_STATUS = "Rejected"

_RESPONSES_SCHEMA = "request_id bigint, site_id bigint, response string, error string"
_REQUEST_STATUS_SCHEMA = (
    "request_id bigint, site_id bigint, status string, deliveries bigint"
)


def _read_scored_stream(spark: SparkSession, model: str, source: str) -> DataFrame:
    requests = read_parquet_stream(spark, source, "score_requests")
    return score_json(requests, load_model(spark, model), REQUEST_FIELDS)


def answer_arrivals(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Append one response or error for every delivery of a request."""
    scored = _read_scored_stream(spark, model, source)
    responses = scored.select("request_id", "site_id", "response", "error")
    writer = responses.writeStream.format("parquet").option(
        "path", f"{output}/responses"
    )
    return start(spark, writer, progress, continuous)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses written by :func:`answer_arrivals`."""
    return spark.read.schema(_RESPONSES_SCHEMA).parquet(f"{output}/responses")


def _merge_deliveries(answers: DataFrame) -> DataFrame:
    """Sum deliveries per request and keep the first status, even if the model has since changed."""
    first = F.min(F.struct("version", "site_id", "status")).alias("first")
    merged = answers.groupBy("request_id").agg(
        first, F.sum("deliveries").alias("deliveries")
    )
    return merged.select("request_id", "first.*", "deliveries")


def _request_status_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, f"{output}/answers", _REQUEST_STATUS_SCHEMA, _merge_deliveries
    )


def upsert_answers(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Upsert one row per request with its status and delivery count."""
    scoring_model = load_model(spark, model)
    table = _request_status_table(spark, output)

    def upsert_batch(requests: DataFrame, batch_id: int) -> None:
        table.merge(
            score_and_deduplicate_requests(requests, scoring_model), batch_id, progress
        )

    writer = read_parquet_stream(
        spark, source, "score_requests"
    ).writeStream.foreachBatch(upsert_batch)
    return start(spark, writer, progress, continuous)


def read_request_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the request status table maintained by :func:`upsert_answers`."""
    return _request_status_table(spark, output).read()


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` alone would send every duplicate of a request to the same task.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def count_daily_statuses(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain distinct request counts per day and status, including rejected requests.

    No watermark is used because it would drop late requests and double-count late redeliveries.
    Instead, all previously seen IDs are kept in an on-disk state store.
    """
    statuses = _read_scored_stream(spark, model, source).select(
        "request_id",
        F.to_date("received_at").alias("received_on"),
        F.coalesce("status", F.lit(REJECTED_STATUS)).alias("status"),
    )
    counts = (
        statuses.mapInArrow(_deduplicate_within_partition, statuses.schema.toNullable())
        .dropDuplicates(["request_id"])
        .groupBy("received_on", "status")
        .agg(F.count("*").alias("n_requests"))
    )
    out = Output(spark, output)

    def write_counts(batch_df: DataFrame, batch_id: int) -> None:
        out.table("daily_counts", batch_df)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_counts)
    return start(spark, writer, progress, continuous, LARGE_STATE_SETTINGS)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by :func:`count_daily_statuses`."""
    return spark.read.parquet(f"{output}/daily_counts")
