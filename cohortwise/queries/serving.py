"""Queries that score patients, records, requests and form entries with the saved models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions.messages import status_text
from cohortwise.operators.columns import filter_labelled, nullify_missing
from cohortwise.operators.drift import drift_report
from cohortwise.operators.scoring import (
    coerce_json,
    normalize_form,
    score_form,
    score_text,
    score_with_models,
)
from cohortwise.plans import donor_model, serve
from cohortwise.queries.inputs import (
    load_marked_screenings,
    load_new_records,
    served_model,
)
from cohortwise.runtime import materialise, new_shared_path, spread
from cohortwise.schema import FEATURES, LABEL, REQUEST_FIELDS
from cohortwise.sources.model_store import load_tree_models
from cohortwise.sources.tables import read_table, table_path


def _load_coerced_requests(spark: SparkSession, tables: str) -> DataFrame:
    requests = spread(read_table(spark, tables, "score_requests"), "request_id")
    return coerce_json(requests, REQUEST_FIELDS)


def coerce_request_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct request's typed fields and the names of any that failed validation."""
    failed_fields = F.nullif(F.array_join("failed", ","), F.lit("")).alias("failed")
    return (
        _load_coerced_requests(spark, tables)
        .select("request_id", *FEATURES, failed_fields)
        .distinct()
    )


def request_failures_by_site(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests by site and validation result: ``ok``, ``body`` or the first invalid field."""
    validation_result = F.coalesce(F.get("failed", 0), F.lit("ok")).alias("verdict")
    site_total = F.sum("n_requests").over(Window.partitionBy("site_id"))
    return (
        _load_coerced_requests(spark, tables)
        .groupBy("site_id", validation_result, "request_id")
        .agg(F.count("*").alias("deliveries"))
        .groupBy("site_id", "verdict")
        .agg(
            F.count("*").alias("n_requests"), F.sum("deliveries").alias("n_deliveries")
        )
        .withColumn("share", F.col("n_requests") / site_total)
    )


def request_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report feature drift in requests per site and month, relative to the labelled screenings."""
    month = F.trunc(F.to_date("received_at"), "month").alias("month_start")
    coerced = _load_coerced_requests(spark, tables)
    # Checkpoint before filtering on failures, or predicate pushdown would repeat the parsing.
    columns = ["request_id", "site_id", month, *FEATURES, "failed"]
    requests = materialise(coerced.select(*columns).distinct())
    valid_requests = nullify_missing(requests.where(F.size("failed") == 0), FEATURES)
    baseline = filter_labelled(load_marked_screenings(spark, tables), LABEL)
    report = drift_report(
        valid_requests, baseline, FEATURES, ["site_id", "month_start"]
    )
    return report.withColumnRenamed("n_rows", "n_requests")


def serve_with_saved_donors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model on the screenings, then reload it to KNN-impute and score requests."""
    output = output or new_shared_path(spark, "donor-model")
    donor_model.fit_with_donors(spark, table_path(tables, "screenings"), output)
    requests_path = table_path(tables, "score_requests")
    return donor_model.answer_with_donors(
        spark, f"{output}/model", requests_path, output
    )


def normalize_form_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw form entries into numbers using the web form's rules."""
    entries = read_table(spark, tables, "form_entries")
    return normalize_form(entries, REQUEST_FIELDS).select("entry_id", *FEATURES)


def score_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Score all patients with the served model, including those with missing or invalid values."""
    patients = spread(read_table(spark, tables, "cohort"), "patient_id")
    scored = served_model(spark, tables).transform(patients)
    status = status_text(F.col("prediction")).alias("status")
    return scored.select("patient_id", "probability", "prediction", status)


def score_with_two_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the saved boosted and random forest models' predictions on the same records."""
    models = load_tree_models(
        spark, table_path(tables, "model_trees"), ["boosted", "forest"]
    )
    scored = score_with_models(
        spread(load_new_records(spark, tables), "record_id"), models, ["probability"]
    )
    result_columns = {}
    for name in models:
        result_columns[f"{name}_probability"] = F.col(f"{name}_probability")
        result_columns[f"{name}_prediction"] = F.col(name)
    result_columns["agree"] = F.col("boosted") == F.col("forest")
    masked_columns = (
        F.when(F.col("well_formed"), column).alias(name)
        for name, column in result_columns.items()
    )
    return scored.select("record_id", *masked_columns)


def score_json_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the service's response or validation error for every delivery in the request log."""
    output = output or new_shared_path(spark, "responses")
    model_path = table_path(tables, "model_trees")
    source_path = table_path(tables, "score_requests")
    return serve.answer_requests(spark, model_path, source_path, output)


def score_text_entries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Strictly parse and score each form entry, returning its status or first invalid field."""
    output = output or new_shared_path(spark, "text-answers")
    model_path = table_path(tables, "model_trees")
    source_path = table_path(tables, "form_entries")
    return serve.answer_text_entries(spark, model_path, source_path, output)


def score_web_forms(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the web form's request payload and the service's response for each form entry."""
    output = output or new_shared_path(spark, "form-answers")
    model_path = table_path(tables, "model_trees")
    source_path = table_path(tables, "form_entries")
    return serve.answer_web_forms(spark, model_path, source_path, output)


def front_end_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate entry statuses from the strict text front end and the web form.

    The form rounds numbers and tolerates blanks and units, so the two can differ. A null status
    means that the entry was rejected.
    """
    model = served_model(spark, tables)
    entries = read_table(spark, tables, "form_entries")
    raw_entries = spread(entries, "entry_id").withColumn("boxes", F.struct(*FEATURES))
    text_scored = score_text(raw_entries, model, REQUEST_FIELDS).selectExpr(
        "boxes.*", "status AS text_status"
    )
    statuses = score_form(text_scored, model, REQUEST_FIELDS).withColumnRenamed(
        "status", "form_status"
    )
    return statuses.groupBy("text_status", "form_status").agg(F.count("*").alias("n"))
