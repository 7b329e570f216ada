"""DuckDB SQL equivalents of the queries in :mod:`cohortwise.queries.evaluation`."""

from cohortwise.queries.inputs_sql import (
    ALL_FINITE,
    BINARY_COUNTS,
    MARKED_SCREENINGS,
    NEW_RECORDS,
    TRAINABLE_PATIENTS,
    class_report,
    each,
    filled,
    marked,
    tree_scores,
)
from cohortwise.schema import FEATURES, LAB_VALUES

_SCORED_PATIENTS = tree_scores(TRAINABLE_PATIENTS, "model_name IS NOT NULL")

CONFUSION_COUNTS = f"""
    SELECT model_name, outcome, prediction, count(patient_id) AS n
    FROM (SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS outcome,
                          unnest([0, 1, 0, 1]) AS prediction
          FROM model_trees)
    LEFT JOIN {_SCORED_PATIENTS} USING (model_name, outcome, prediction) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"SELECT * FROM {class_report(_SCORED_PATIENTS)}"

SAVED_MODEL_ACCURACY = f"""
    SELECT *, rank() OVER (ORDER BY n_correct DESC)::INT AS place
    FROM (SELECT model_name, count(*) AS n, count(*) FILTER (outcome = prediction) AS n_correct,
                 n_correct / n AS accuracy, greatest(avg(outcome), 1 - avg(outcome)) AS baseline
          FROM {_SCORED_PATIENTS} GROUP BY model_name)"""

DECISION_THRESHOLD_CURVES = f"""
    WITH scores AS MATERIALIZED (
        SELECT model_name, outcome, floor(probability * 1000000 + 0.5)::INT AS score
        FROM {_SCORED_PATIENTS}),
    areas AS (
        SELECT model_name, avg((sign(a.score - b.score) + 1) / 2) AS auc
        FROM scores a JOIN scores b USING (model_name) WHERE a.outcome > b.outcome GROUP BY ALL),
    counts AS (
        SELECT model_name, cutoff, {BINARY_COUNTS}
        FROM (SELECT *, (score >= cutoff)::INT AS prediction
              FROM scores JOIN (SELECT DISTINCT model_name, score AS cutoff FROM scores)
                   USING (model_name))
        GROUP BY ALL)
    SELECT * EXCLUDE (accuracy, auc), coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           tp / (tp + fp) AS precision_score,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate, auc
    FROM counts LEFT JOIN areas USING (model_name)"""

SITE_ACCURACY = f"""
    SELECT site_id, {BINARY_COUNTS}, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score
    FROM {tree_scores(filled(MARKED_SCREENINGS, LAB_VALUES))}
    WHERE outcome IN (0, 1) GROUP BY site_id"""

ZERO_HANDLING_AT_SCORING = f"""
    WITH records AS (SELECT * FROM {NEW_RECORDS} WHERE {ALL_FINITE}),
    gapped AS {marked("records", FEATURES)}
    SELECT {each("(a.@ = 0)::INT", FEATURES, " + ")} AS n_zeros, a.prediction AS as_sent,
           b.prediction AS as_missing, c.prediction AS as_filled, count(*) AS n
    FROM {tree_scores("records")} a
    JOIN {tree_scores("gapped")} b USING (record_id)
    JOIN {tree_scores(filled("gapped", FEATURES, donor=MARKED_SCREENINGS))} c USING (record_id)
    GROUP BY ALL"""
