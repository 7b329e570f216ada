"""DuckDB SQL equivalents of the closed-form queries in :mod:`cohortwise.queries.classifiers`."""

from cohortwise.queries.inputs_sql import (
    ALL_FINITE,
    LABELLED_SCREENINGS,
    NEW_RECORDS,
    TRAINABLE_PATIENTS,
    cells,
    class_report,
    each,
    filled,
    gaussian_model,
    gaussian_scores,
    marked,
)
from cohortwise.schema import FEATURES

_NON_NEGATIVE = f"{ALL_FINITE} AND least({each('@', FEATURES)}) >= 0"


def outcome_nb_model(patients_sql: str) -> str:
    """Build SQL that fits Gaussian naive Bayes to predict the outcome from the four features."""
    return gaussian_model(cells(patients_sql, FEATURES, "outcome AS class,"))


def _record_scores(patients_sql: str) -> str:
    records_sql = cells("records", FEATURES, "record_id,")
    return gaussian_scores(outcome_nb_model(patients_sql), records_sql, "record_id")


GAUSSIAN_NB_SCORES = f"""
    WITH records AS (SELECT * FROM {NEW_RECORDS} WHERE {ALL_FINITE})
    SELECT record_id, probability, prediction
    FROM patient_vectors LEFT JOIN {_record_scores(TRAINABLE_PATIENTS)} USING (record_id)"""

COMPLEMENT_NB_SCORES = f"""
    WITH patients AS (SELECT * FROM {TRAINABLE_PATIENTS} WHERE {_NON_NEGATIVE}),
    records AS (SELECT * FROM {NEW_RECORDS} WHERE {_NON_NEGATIVE}),
    weights AS (
        SELECT 1 - outcome AS class, column_name,
               -ln((1 + sum(value)) / sum(1 + sum(value)) OVER (PARTITION BY outcome)) AS weight
        FROM {cells("patients", FEATURES, "outcome,")} GROUP BY outcome, column_name),
    scores AS (
        SELECT record_id, {each("sum(value * weight) FILTER (class = @) AS score_@", "01")}
        FROM {cells("records", FEATURES, "record_id,")} JOIN weights USING (column_name)
        GROUP BY record_id)
    SELECT record_id, score_0, score_1, (score_1 > score_0)::INT AS prediction
    FROM patient_vectors LEFT JOIN scores USING (record_id)"""

SAVE_RELOAD_WITH_CLEANING = f"""
    WITH training AS MATERIALIZED {LABELLED_SCREENINGS},
    records AS MATERIALIZED (
        SELECT * FROM {filled(marked(NEW_RECORDS, FEATURES), FEATURES, donor="training")}
        WHERE well_formed)
    SELECT record_id, {each("@", FEATURES)}, probability, prediction
    FROM patient_vectors LEFT JOIN records USING (record_id)
    LEFT JOIN {_record_scores(filled("training", FEATURES))} USING (record_id)"""

_LABEL_MODEL = gaussian_model("(SELECT label AS class, * FROM elements)")

MULTICLASS_REPORT = f"""
    WITH elements AS MATERIALIZED (
        SELECT vec_id, label, generate_subscripts(embedding, 1) AS column_name,
               unnest(embedding)::DOUBLE AS value
        FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) = 64
              AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    predicted AS (
        SELECT 'bayes' AS model_name, label AS outcome, prediction
        FROM {gaussian_scores(_LABEL_MODEL, "elements", "vec_id, label")})
    SELECT * EXCLUDE (model_name) FROM {class_report("predicted")} WHERE row_name <> 'accuracy'"""
