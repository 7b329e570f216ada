"""DuckDB reference queries for :mod:`cohortwise.queries.shaping`."""

from cohortwise.queries.inputs_sql import (
    ALL_FINITE,
    MARKED_SCREENINGS,
    NEW_RECORDS,
    each,
)
from cohortwise.schema import FEATURES, MEASUREMENT_COLUMNS

PREVIEW_HEAD_TAIL = f"""
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY screening_id)::INT AS place,
           screening_id, {each("CASE WHEN NOT isnan(@) THEN @ END AS @", MEASUREMENT_COLUMNS)}
    FROM ((SELECT 'head' AS side, * FROM screenings ORDER BY screening_id LIMIT 5)
          UNION ALL (SELECT 'tail', * FROM screenings ORDER BY screening_id DESC LIMIT 5))"""

MARK_ZERO_GAPS = (
    f"SELECT screening_id, {each('@', MEASUREMENT_COLUMNS)} FROM {MARKED_SCREENINGS}"
)

NULL_MASK = f"SELECT screening_id, {each('@ IS NULL OR isnan(@) AS @', MEASUREMENT_COLUMNS)} FROM screenings"

COMPLETE_CASES = f"""
    SELECT screening_id, {each("@", FEATURES)}, outcome
    FROM {MARKED_SCREENINGS} WHERE {ALL_FINITE} AND outcome IS NOT NULL"""

ASSEMBLE_FEATURE_VECTORS = f"""
    SELECT patient_id, CASE WHEN {ALL_FINITE} THEN [{each("@::DOUBLE", FEATURES)}] END AS features,
           CASE WHEN outcome IN (0, 1) THEN outcome END AS label
    FROM cohort"""

EXPAND_FEATURE_VECTORS = f"SELECT * FROM {NEW_RECORDS}"
