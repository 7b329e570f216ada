"""Batch-score requests with a saved model. Invalid requests are flagged and never fail the job.

``model`` is the path to a saved model, or to a tree table containing a model named ``served``.
"""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.scoring import score_form, score_json, score_text
from cohortwise.runtime import spread
from cohortwise.schema import REQUEST_FIELDS
from cohortwise.sources.model_store import load_model
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as


def score_and_deduplicate_requests(
    requests: DataFrame, model: Transformer
) -> DataFrame:
    """Return one row per request with its ``status`` (null if invalid) and ``deliveries`` count.

    Scoring runs before deduplication, so request bodies are never shuffled.
    """
    responses = score_json(requests, model, REQUEST_FIELDS)
    return responses.groupBy("request_id", "site_id", "status").agg(
        F.count("*").alias("deliveries")
    )


def answer_requests(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Score JSON requests and quarantine the rejected ones with their body and error.

    ``responses`` has one row per delivery, partitioned by ``verdict``: answered or rejected.
    """
    requests = spread(read_as(spark, source, "score_requests"), "request_id")
    is_rejected = F.isnotnull("error")
    columns = ["request_id", "status", "response", "error"]
    responses = score_json(requests, load_model(spark, model), REQUEST_FIELDS).select(
        *columns,
        F.when(is_rejected, F.col("body")).alias("body"),
        F.when(is_rejected, "rejected").otherwise("answered").alias("verdict"),
    )
    return (
        Output(spark, output).table("responses", responses, "verdict").select(*columns)
    )


def answer_text_entries(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Score form entries with four text fields, each of which must parse fully as a number."""
    entries = spread(read_as(spark, source, "form_entries"), "entry_id")
    responses = score_text(entries, load_model(spark, model), REQUEST_FIELDS)
    return Output(spark, output).table(
        "answers", responses.select("entry_id", "status", "error")
    )


def answer_web_forms(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Convert web form entries to the JSON payloads that the form sends, and score them.

    The form parses each field's numeric prefix and rounds decimals to one place. A blank lab value
    is passed to the model as missing, but a blank age is an error.
    """
    entries = spread(read_as(spark, source, "form_entries"), "entry_id")
    exchanges = score_form(entries, load_model(spark, model), REQUEST_FIELDS)
    columns = ["entry_id", "payload", "response", "error"]
    return Output(spark, output).table("exchanges", exchanges.select(*columns))
