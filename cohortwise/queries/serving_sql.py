"""DuckDB reference queries for :mod:`cohortwise.queries.serving`.

DuckDB accepts trailing commas in JSON and uses the first occurrence of a duplicate key, so these
queries are only valid for request bodies that contain neither.
"""

from cohortwise.queries.inputs_sql import (
    DECIMAL_PATTERN,
    LABELLED_SCREENINGS,
    NEW_RECORDS,
    INTEGER_PATTERN,
    cells,
    each,
    marked,
    number,
    tree_scores,
)
from cohortwise.schema import FEATURES, LAB_VALUES

_STATUS = "if(prediction = 1, 'Diabetic', 'Undiabetic')"


def _coerce_features(source: str) -> str:
    """Strictly cast string features to numbers, listing invalid fields in ``failed``."""
    trimmed = each("trim(@, ' ' || chr(9) || chr(10) || chr(13)) AS @", FEATURES)
    decimal_expr = number("@", "double")
    age_expr = number("age", "int")
    failure_template = (
        f"if({decimal_expr} IS NULL AND lower(@) IS DISTINCT FROM 'nan', '@', NULL)"
    )
    return f"""(
        SELECT * REPLACE ({each(f"{decimal_expr} AS @", LAB_VALUES)}, {age_expr} AS age),
               [name FOR name IN [{each(failure_template, LAB_VALUES)}, if({age_expr} IS NULL, 'age', NULL)]
                IF name IS NOT NULL] AS failed
        FROM (SELECT * REPLACE ({trimmed}) FROM {source}))"""


def _score_records(records: str) -> str:
    return f"""(
        SELECT *, failed[1] AS error, CASE WHEN error IS NULL THEN {_STATUS} END AS status,
               '{{"status":"' || status || '"}}' AS response
        FROM {tree_scores(records)})"""


_JSON_FIELDS = f"""(
    SELECT request_id, site_id, received_at, object IS NULL AS bad_body,
           {each("json_extract_string(object, '$.@') AS @", LAB_VALUES)},
           CASE WHEN json_type(object, '$.age') = 'DOUBLE'
                THEN TRY_CAST(trunc(json_extract(object, '$.age')::DOUBLE) AS INT)::VARCHAR
                ELSE json_extract_string(object, '$.age') END AS age
    FROM (SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
                         WHEN json_type(body) = 'OBJECT' THEN body END AS object
          FROM score_requests))"""

_REQUESTS = f"""(
    SELECT * REPLACE (if(bad_body, ['body'], failed) AS failed) FROM {_coerce_features(_JSON_FIELDS)})"""

SCORED_REQUESTS = _score_records(_REQUESTS)

COERCE_REQUEST_FIELDS = f"""
    SELECT DISTINCT request_id, {each("@", FEATURES)},
           nullif(array_to_string(failed, ','), '') AS failed
    FROM {_REQUESTS}"""

REQUEST_FAILURES_BY_SITE = f"""
    SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY site_id) AS share
    FROM (SELECT site_id, coalesce(failed[1], 'ok') AS verdict,
                 count(DISTINCT request_id) AS n_requests, count(*) AS n_deliveries
          FROM {_REQUESTS} GROUP BY ALL)"""

_VALID_REQUESTS = f"""(
    SELECT DISTINCT *, date_trunc('month', received_at)::DATE AS month_start
    FROM {marked(_REQUESTS, FEATURES)} WHERE len(failed) = 0)"""

REQUEST_DRIFT_REPORT = f"""
    WITH sent AS (
        SELECT site_id, month_start, column_name AS feature, count(*) AS n_requests,
               count(*) - count(value) AS n_gaps, list(value) FILTER (value IS NOT NULL) AS ours
        FROM {cells(_VALID_REQUESTS, FEATURES, "site_id, month_start,")} GROUP BY ALL),
    baseline AS (
        SELECT column_name AS feature, avg((value IS NULL)::INT) AS baseline_gap_rate,
               list(value) FILTER (value IS NOT NULL) AS theirs, min(value) low, max(value) high
        FROM {cells(LABELLED_SCREENINGS, FEATURES)} GROUP BY ALL)
    SELECT * EXCLUDE (ours, theirs, low, high),
           if(low IS NULL, NULL, len([x FOR x IN ours IF x < low OR x > high])) AS n_outside,
           list_max([abs(len([y FOR y IN ours IF y <= x]) / len(ours)
                         - len([y FOR y IN theirs IF y <= x]) / len(theirs))
                     FOR x IN list_distinct(ours || theirs)]) AS distance
    FROM sent LEFT JOIN baseline USING (feature)"""

_LEADING_DECIMAL = (
    rf"TRY_CAST(regexp_extract(@, '^[ \t\r\n]*({DECIMAL_PATTERN})', 1) AS DOUBLE) AS @"
)

# printf rounds the exact binary value, but rounds ties (odd multiples of 0.25) half to even.
_ROUND_TO_TENTHS = (
    "if(@ * 4 = trunc(@ * 4), round(@, 1), printf('%.1f', @)::DOUBLE) AS @"
)

NORMALIZE_FORM_ENTRIES = rf"""
    SELECT entry_id, {each(_ROUND_TO_TENTHS, LAB_VALUES)}, age
    FROM (SELECT entry_id, {each(_LEADING_DECIMAL, LAB_VALUES)},
                 TRY_CAST(regexp_extract(age, '^[ \t\r\n]*({INTEGER_PATTERN})', 1) AS INT) AS age
          FROM form_entries)"""

SCORE_COHORT = f"""
    SELECT patient_id, probability, prediction, {_STATUS} AS status FROM {tree_scores("cohort")}"""

_PER_MODEL_AGGREGATES = """
    max(probability) FILTER (well_formed AND model_name = '@') AS @_probability,
    max(prediction) FILTER (well_formed AND model_name = '@') AS @_prediction"""

SCORE_WITH_TWO_MODELS = f"""
    SELECT record_id, {each(_PER_MODEL_AGGREGATES, ["boosted", "forest"])},
           boosted_prediction = forest_prediction AS agree
    FROM {tree_scores(NEW_RECORDS, "model_name <> 'served'")} GROUP BY record_id"""

SCORE_JSON_REQUESTS = (
    f"SELECT request_id, status, response, error FROM {SCORED_REQUESTS}"
)

SCORE_TEXT_ENTRIES = f"SELECT entry_id, status, error FROM {_score_records(_coerce_features('form_entries'))}"

_JSON_FIELD_TEMPLATE = """'"@":"' || coalesce(printf('%.1f', @), 'NaN') || '",'"""

SCORE_WEB_FORMS = f"""
    WITH entries AS (
        SELECT *, if(age IS NULL, ['age'], []) AS failed FROM ({NORMALIZE_FORM_ENTRIES}))
    SELECT entry_id,
           '{{' || {each(_JSON_FIELD_TEMPLATE, LAB_VALUES, " || ")}
                || '"age":' || coalesce(age::VARCHAR, 'null') || '}}' AS payload,
           response, error
    FROM {_score_records("entries")}"""

FRONT_END_AGREEMENT = f"""
    SELECT status AS text_status, json_extract_string(response, '$.status') AS form_status,
           count(*) AS n
    FROM ({SCORE_TEXT_ENTRIES}) JOIN ({SCORE_WEB_FORMS}) USING (entry_id) GROUP BY ALL"""
