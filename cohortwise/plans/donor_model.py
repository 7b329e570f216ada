"""A model that bundles a KNN imputer so it can score requests with missing measurements."""

from pyspark.ml import Pipeline, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.gaps import null_count
from cohortwise.functions.messages import status_text
from cohortwise.models.linear import LogisticRegression
from cohortwise.operators.columns import (
    MissingValueMarker,
    filter_labelled,
    nullify_missing,
)
from cohortwise.operators.impute import KnnImputer
from cohortwise.operators.scoring import coerce_json
from cohortwise.plans.train import COLUMN_PARAMS, filter_trainable
from cohortwise.runtime import materialise, spread
from cohortwise.schema import FEATURES, LABEL, REQUEST_FIELDS, SCREENING_KEY
from cohortwise.sources.model_store import load_model
from cohortwise.sources.output import Output
from cohortwise.sources.tables import read_as


def fit_with_donors(spark: SparkSession, source: str, output: str) -> Transformer:
    """Fit a KNN imputer and a logistic regression on screenings, and save them as one pipeline.

    ``model`` stores the feature order, missing-value rule, donor rows, their means and the
    classifier. The job fails if reloading changes any training row's imputed values or prediction.
    """
    out = Output(spark, output)
    screenings = filter_labelled(read_as(spark, source, "screenings"), LABEL)
    train_df = screenings.select(*SCREENING_KEY, *FEATURES, LABEL)
    stages = [
        MissingValueMarker(columns=FEATURES),
        KnnImputer(columns=FEATURES, keys=SCREENING_KEY),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    imputed_df = materialise(model.transform(train_df))
    classifier = LogisticRegression(**COLUMN_PARAMS).fit(filter_trainable(imputed_df))
    model.stages.append(classifier)

    reloaded_model = out.model("model", model)
    if (
        mismatch_count := classifier.transform(imputed_df)
        .exceptAll(reloaded_model.transform(train_df))
        .count()
    ):
        raise RuntimeError(
            f"reloading {out.path('model')} changed {mismatch_count} rows"
        )
    return reloaded_model


def answer_with_donors(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Score each distinct JSON request with a saved model that first imputes missing values.

    ``answers`` contains the imputed features, or only the id for an invalid request. The body and
    error of each invalid request are stored in the ``verdict=rejected`` partition of ``requests``.
    """
    out = Output(spark, output)
    is_valid = F.size("failed") == 0
    request_log = spread(read_as(spark, source, "score_requests"), "request_id")
    parsed_df = coerce_json(request_log, REQUEST_FIELDS).select(
        "request_id",
        *FEATURES,
        F.get("failed", 0).alias("error"),
        F.when(~is_valid, F.col("body")).alias("body"),
        F.when(is_valid, "valid").otherwise("rejected").alias("verdict"),
    )
    requests = out.table("requests", parsed_df.distinct(), "verdict")
    valid_df = nullify_missing(requests.where("verdict = 'valid'"), FEATURES)
    records = valid_df.select(
        "request_id", null_count(FEATURES).alias("n_gaps"), *FEATURES
    )
    status = status_text((F.col("probability") > 0.5).cast("int")).alias("status")
    scored_df = load_model(spark, model).transform(records)
    rejected_df = requests.where("verdict = 'rejected'").select("request_id")
    responses = scored_df.select(*records.columns, "probability", status)
    return out.table(
        "answers", responses.unionByName(rejected_df, allowMissingColumns=True)
    )
