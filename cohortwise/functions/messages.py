"""Parse and serialise the scoring service's JSON requests and responses."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.numbers import format_tenths
from cohortwise.schema import NEGATIVE_STATUS, POSITIVE_STATUS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Use an unguessable key so that a request body cannot spoof its envelope.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def parse_body(body: Column, fields: Mapping[str, str]) -> Column:
    """Parse a request body once, for use with :func:`extract_single_object`.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array with a sentinel, which is the second element only if nothing trails the body.

    All fields are read as strings, since that works for any JSON value. String values are first
    prefixed with a space to distinguish them from numbers. Inserting a space after a quote never
    affects JSON validity.
    """
    fields_ddl = ", ".join(f"`{name}` string" for name in fields)
    marked = F.regexp_replace(body, r':[ \t\r\n]*+"', "$0 ")
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        marked,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    schema = f"{_SENTINEL_FIELD} array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, corrupt string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed fields, or null unless the body is exactly one valid JSON object."""
    items = parsed[_SENTINEL_FIELD]
    return F.when(
        parsed["corrupt"].isNull() & F.get(items, 1)[_SENTINEL_FIELD], F.get(items, 0)
    )


def integer_text(field: Column) -> Column:
    """Return text for integer parsing: JSON strings unchanged, numbers truncated toward zero."""
    truncated = field.try_cast("double").try_cast("int").cast("string")
    return F.when(field.startswith(" "), field).otherwise(truncated)


def request_json(fields: Mapping[str, str]) -> Column:
    """Build the web form's JSON request: decimals as strings, integers as numbers or null."""
    field_columns = [
        F.col(name) if type_name == "int" else format_tenths(F.col(name)).alias(name)
        for name, type_name in fields.items()
    ]
    return F.to_json(F.struct(*field_columns), {"ignoreNullFields": "false"})


def status_text(
    prediction: Column, positive: str = POSITIVE_STATUS, negative: str = NEGATIVE_STATUS
) -> Column:
    """Map a prediction to its status text, or null if the prediction is null."""
    return F.when(prediction != 0, positive).when(prediction == 0, negative)


def response_json(status: Column) -> Column:
    """Build the JSON response, or return null if the status is null."""
    return F.when(status.isNotNull(), F.to_json(F.struct(status.alias("status"))))
