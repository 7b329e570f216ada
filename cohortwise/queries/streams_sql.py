"""DuckDB batch reference queries for the final states of :mod:`cohortwise.queries.streams`."""

from cohortwise.queries.classifiers_sql import outcome_nb_model
from cohortwise.queries.inputs_sql import (
    MARKED_SCREENINGS,
    REDUCED_LINES,
    TRAINABLE_PATIENTS,
    VALID_LINES,
    cells,
    each,
)
from cohortwise.queries.serving_sql import SCORED_REQUESTS
from cohortwise.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS

SCORE_REQUEST_STREAM = (
    f"SELECT request_id, site_id, response, error FROM {SCORED_REQUESTS}"
)

UPSERT_RESPONSES = f"""
    SELECT request_id, site_id, status, count(*) AS deliveries
    FROM {SCORED_REQUESTS} GROUP BY ALL"""

STREAM_DAILY_STATUS_COUNTS = f"""
    SELECT received_at::DATE AS received_on, coalesce(status, 'Rejected') AS status,
           count(DISTINCT request_id) AS n_requests
    FROM {SCORED_REQUESTS} GROUP BY ALL"""

STREAM_INGEST_CSV = f"""
    SELECT *, {each("@ IS NOT NULL", [*FEATURES, LABEL], " AND ")} AS complete
    FROM {REDUCED_LINES}"""

MERGE_REUPLOADED_FILES = f"""
    WITH newest AS (
        SELECT file_name, file_id FROM raw_files WHERE csv_text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_name
                                   ORDER BY written_at DESC, file_id DESC) = 1)
    SELECT file_name, line_no, file_id, {each("@", MEASUREMENT_COLUMNS)}
    FROM {VALID_LINES} JOIN newest USING (file_id)"""

STREAM_RUNNING_PROFILE = f"""
    SELECT column_name, count(*) - count(value) AS n_gaps, count(value) AS n, avg(value) AS mean,
           stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
    FROM {cells(MARKED_SCREENINGS, MEASUREMENT_COLUMNS)} GROUP BY column_name"""

STREAM_GAUSSIAN_NB = f"""
    SELECT class AS outcome, column_name AS feature, n, prior, mean, variance
    FROM {outcome_nb_model(TRAINABLE_PATIENTS)}"""
