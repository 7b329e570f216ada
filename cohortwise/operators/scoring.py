"""Model scoring for tabular records, text input, JSON requests and web forms.

Every operation is a projection, so it needs no shuffle and supports streaming. A model is any
Spark ML transformer that reads features by name and adds ``prediction``. ``fields`` maps request
field names to ``int`` or ``double``.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions import messages
from cohortwise.functions.numbers import (
    parse_leading_number,
    round_to_tenth,
    parse_strict_number,
    trim_whitespace,
)

FieldTypes = Mapping[str, str]

INVALID_BODY_ERROR = "body"


def score_with_models(
    df: DataFrame, models: Mapping[str, Transformer], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each model's prediction as ``<name>`` and its ``extra_cols`` as ``<name>_<column>``."""
    for name, model in models.items():
        prefixed_cols = [
            F.col(column).alias(f"{name}_{column}") for column in extra_cols
        ]
        df = model.transform(df).select(
            *df.columns, *prefixed_cols, F.col("prediction").alias(name)
        )
    return df


def coerce_text(df: DataFrame, fields: FieldTypes) -> DataFrame:
    """Strictly parse text columns as numbers, listing invalid fields in the ``failed`` array.

    A ``double`` field accepts NaN (case-insensitive) as a missing value rather than a parse failure.
    """
    text_cols = {name: f"{name}_text" for name in fields}
    failure_exprs = []
    for name, type_name in fields.items():
        is_invalid = F.isnull(name)
        if type_name == "double":
            is_invalid &= ~F.col(text_cols[name]).rlike(r"(?i)\Anan\z").eqNullSafe(True)
        failure_exprs.append(F.when(is_invalid, name))
    return (
        df.withColumns(
            {text_cols[name]: trim_whitespace(F.col(name)) for name in fields}
        )
        .withColumns(
            {
                name: parse_strict_number(F.col(text_cols[name]), fields[name])
                for name in fields
            }
        )
        .withColumn("failed", F.array_compact(F.array(*failure_exprs)))
        .drop(*text_cols.values())
    )


def coerce_json(df: DataFrame, fields: FieldTypes, body_col: str = "body") -> DataFrame:
    """Parse top-level JSON fields into typed columns, with ``failed`` as in :func:`coerce_text`.

    Numeric strings are accepted, unknown keys are ignored, and duplicate keys use the last value.
    If the body is not a JSON object, ``failed`` contains only ``INVALID_BODY_ERROR``.
    """
    request = F.col("_request")
    text_exprs = {
        name: (
            messages.integer_text(request[name])
            if type_name == "int"
            else request[name]
        )
        for name, type_name in fields.items()
    }
    extracted_df = (
        df.withColumn("_request", messages.parse_body(F.col(body_col), fields))
        .withColumn("_request", messages.extract_single_object(request))
        .withColumns(text_exprs)
    )
    failed = F.when(request.isNull(), F.lit([INVALID_BODY_ERROR])).otherwise(
        F.col("failed")
    )
    return (
        coerce_text(extracted_df, fields).withColumn("failed", failed).drop("_request")
    )


def normalize_form(df: DataFrame, fields: FieldTypes) -> DataFrame:
    """Parse each field's leading number and round doubles to one decimal, as the web form does."""
    parsed_df = df.withColumns(
        {name: parse_leading_number(F.col(name), fields[name]) for name in fields}
    )
    return parsed_df.withColumns(
        {
            name: round_to_tenth(F.col(name))
            for name in fields
            if fields[name] == "double"
        }
    )


def answer(coerced_df: DataFrame, model: Transformer) -> DataFrame:
    """Score coerced records, adding ``status`` and ``response``, or the first failure as ``error``."""
    status = F.when(F.isnull("error"), messages.status_text(F.col("prediction")))
    return (
        model.transform(coerced_df.withColumn("error", F.get("failed", 0)))
        .withColumn("status", status)
        .withColumn("response", messages.response_json(F.col("status")))
        .select(*coerced_df.columns, "status", "response", "error")
    )


def score_text(df: DataFrame, model: Transformer, fields: FieldTypes) -> DataFrame:
    """Parse and score records whose fields are text columns."""
    return answer(coerce_text(df, fields), model)


def score_json(
    df: DataFrame, model: Transformer, fields: FieldTypes, body_col: str = "body"
) -> DataFrame:
    """Parse and score JSON requests."""
    return answer(coerce_json(df, fields, body_col), model)


def score_form(df: DataFrame, model: Transformer, fields: FieldTypes) -> DataFrame:
    """Build and score the JSON ``payload`` that the web form sends for each submission."""
    requests = normalize_form(df, fields).withColumn(
        "payload", messages.request_json(fields)
    )
    return score_json(requests, model, fields, "payload")
