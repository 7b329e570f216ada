"""Pipeline from raw measurement files to scored requests. Stages share data only via storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.impute import impute
from cohortwise.operators.split import train_test_split
from cohortwise.plans import train
from cohortwise.plans.ingest import ingest_measurements, select_valid_lines
from cohortwise.plans.prepare import reduce_to_features
from cohortwise.plans.serve import score_and_deduplicate_requests
from cohortwise.runtime import materialise, spread
from cohortwise.schema import LAB_VALUES
from cohortwise.sources.csv_lines import LINE_KEY
from cohortwise.sources.csv_tables import read_csv
from cohortwise.sources.model_store import load_model
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as

STAGES = ("clean", "train", "answer")

_IMPUTED_SCHEMA = "file_id bigint, line_no int, glucose double, insulin double, bmi double, age int, outcome int"


def run_clean_stage(out: Output, source: str) -> None:
    """Apply median imputation to the raw files and write the trainable rows to ``filled_lines``."""
    raw_df = select_valid_lines(ingest_measurements(out.spark, source, out.folder))
    out.csv(
        "filled_lines",
        train.filter_trainable(impute(reduce_to_features(raw_df), LAB_VALUES)),
    )


def run_train_stage(out: Output) -> None:
    """Train on ``filled_lines``, then write ``model`` and its test set report."""
    # Splitting and rebalancing scan the table many times, so materialise it to parse it only once.
    cleaned_df = materialise(
        read_csv(out.spark, out.path("filled_lines"), _IMPUTED_SCHEMA)
    )
    train_df, test_df = train_test_split(
        cleaned_df, LINE_KEY, train.REBALANCED_SPLIT_SEED
    )
    model = train.build_served_classifier().fit(
        train.rebalance_and_count(out, train_df, LINE_KEY)
    )
    train.evaluate(out, {"boosted": out.model("model", model)}, test_df)


def run_scoring_stage(out: Output, requests: str) -> DataFrame:
    """Score each distinct request using only the saved ``model``, and write ``answers``."""
    request_log = spread(read_as(out.spark, requests, "score_requests"), "request_id")
    responses = score_and_deduplicate_requests(
        request_log, load_model(out.spark, out.path("model"))
    )
    is_valid = F.isnotnull("status").alias("valid")
    return out.table("answers", responses.select("request_id", is_valid, "status"))


def clean_train_and_answer(
    spark: SparkSession,
    source: str,
    requests: str,
    output: str,
    first_stage: str = "clean",
) -> DataFrame:
    """Run all pipeline stages, or resume at ``first_stage`` from previously stored results.

    ``clean`` imputes missing values in the raw files with medians. ``train`` fits the serving
    classifier on a rebalanced 80% split of that table and saves it. ``answer`` loads the model the
    same way the service does and scores each distinct request.
    """
    if first_stage not in STAGES:
        raise ValueError(f"first_stage must be one of {', '.join(STAGES)}")
    out = Output(spark, output)
    stages = STAGES[STAGES.index(first_stage) :]
    if "clean" in stages:
        run_clean_stage(out, source)
    if "train" in stages:
        run_train_stage(out)
    return run_scoring_stage(out, requests)
