"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwise.plans import (
    cohort,
    donor_model,
    end_to_end,
    ingest,
    pool,
    prepare,
    serve,
    train,
    tune,
)
from cohortwise.queries import (
    association,
    classifiers,
    evaluation,
    experiments,
    files,
    imputation,
    profiling,
    rebalancing,
    serving,
    shaping,
    streams,
)
from cohortwise.runtime import build_session
from cohortwise.sources.output import Output
from cohortwise.streaming import requests, statistics, uploads

_QUERY_MODULES = (
    files,
    shaping,
    profiling,
    association,
    imputation,
    rebalancing,
    classifiers,
    experiments,
    serving,
    evaluation,
    streams,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a built-in query on a directory of tables and write the result as Parquet.

    Reports, models and any other artifacts are written alongside the result.
    """
    query_fn = QUERIES[name]
    kwargs = (
        {"output": output} if "output" in inspect.signature(query_fn).parameters else {}
    )
    Output(spark, output).table(name, query_fn(spark, tables, **kwargs))


JOBS = (
    ingest.ingest_measurements,
    ingest.ingest_training_files,
    ingest.export_screenings,
    prepare.prepare_with_medians,
    prepare.prepare_with_neighbours,
    prepare.prepare_hand_off,
    pool.pool_csv_folders,
    cohort.select_features,
    cohort.rebalance_cohort,
    cohort.fit_classifier,
    cohort.score_by_complement,
    tune.tune_served_model,
    donor_model.fit_with_donors,
    donor_model.answer_with_donors,
    train.compare_unbalanced,
    train.train_served_model,
    train.compare_after_neighbour_fill,
    serve.answer_requests,
    serve.answer_text_entries,
    serve.answer_web_forms,
    end_to_end.clean_train_and_answer,
    uploads.ingest_uploads,
    uploads.merge_uploads,
    requests.answer_arrivals,
    requests.upsert_answers,
    requests.count_daily_statuses,
    statistics.maintain_profile,
    statistics.maintain_bayes_model,
    query,
)

_OPTIONS = {
    "source": {
        "help": "the input: Parquet data, or for batch jobs a folder or pattern of CSV"
    },
    "output": {"help": "the folder for the results"},
    "progress": {"help": "the folder in which a stream records how far it has come"},
    "model": {"help": "a saved model, or a tree table that holds one named 'served'"},
    "records": {"help": "Parquet data of unlabelled feature lists"},
    "requests": {"help": "Parquet data of JSON requests"},
    "tables": {"help": "the folder that holds the tables"},
    "name": {
        "help": f"one of {', '.join(QUERIES)}",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "first_stage": {"help": "the stage to start at", "choices": end_to_end.STAGES},
    "continuous": {"help": "keep waiting for new input", "action": "store_true"},
    "raw": {"help": "a folder of raw CSV files, each named by its id"},
    "cleaned": {"help": "a folder of cleaned CSV files, each named by its id"},
    "classifier": {"help": "the kind of classifier", "choices": cohort.CLASSIFIERS},
    "rebalanced": {
        "help": "even out the training classes first",
        "action": "store_true",
    },
}


def _add_job_parser(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    job_parser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_OPTIONS[name],
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and wait for it to finish."""
    parser = argparse.ArgumentParser(prog="cohortwise")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_job_parser(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result = job(
        SparkSession.getActiveSession() or build_session(job.__name__), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
