"""DuckDB SQL equivalents of the queries in :mod:`cohortwise.queries.files`."""

from cohortwise.queries.imputation_sql import knn_imputed
from cohortwise.queries.inputs_sql import (
    RAW_LINES,
    REDUCED_LINES,
    data_lines,
    each,
    filled,
    number,
)
from cohortwise.schema import FEATURES, LAB_VALUES, LABEL, MEASUREMENT_COLUMNS

_TRAINING_COLUMNS = (*FEATURES, LABEL)
_TRAINING_VALUES = ", ".join(
    f"{number(f'cells[{position} + indexed::INT]', 'double')} AS {name}"
    for position, name in enumerate(_TRAINING_COLUMNS, 1)
)

INGEST_RAW_CSV = f"SELECT * FROM {RAW_LINES}"

INGEST_CLEANED_CSV = f"""
    WITH typed AS (
        SELECT *, CASE WHEN indexed THEN {number("cells[1]", "int")} END AS row_index,
               {_TRAINING_VALUES}
        FROM {data_lines("cleaned_files")}),
    judged AS (
        SELECT *, len(cells) = 5 + indexed::INT AND (row_index IS NOT NULL OR NOT indexed)
                  AND {each("@ IS NOT NULL", _TRAINING_COLUMNS, " AND ")}
                  AND outcome IN (0, 1) AS valid
        FROM typed)
    SELECT file_id, line_no, valid, CASE WHEN valid THEN row_index::BIGINT END AS row_index,
           {each("CASE WHEN valid THEN @ END AS @", FEATURES)},
           CASE WHEN valid THEN outcome::INT END AS outcome
    FROM judged"""

REJECTED_LINES_BY_FILE = f"""
    SELECT file_id, file_name, error, count(*) AS n_lines, min(line_no) AS first_line_no
    FROM {RAW_LINES} JOIN raw_files USING (file_id) WHERE error IS NOT NULL GROUP BY ALL"""

INFER_CSV_TYPES = f"""
    SELECT file_id, column_name,
           CASE WHEN bool_and({number("cell", "int")} IS NOT NULL) THEN 'int'
                WHEN bool_and(cell = '' OR {number("cell", "double")} IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS n_cells, count(*) FILTER (cell = '') AS n_empty,
           inferred_type = if(column_name IN ('bmi', 'pedigree'), 'double', 'int') AS as_declared
    FROM (SELECT file_id, unnest(cells) AS cell, unnest({list(MEASUREMENT_COLUMNS)}) AS column_name
          FROM {data_lines("raw_files")} WHERE len(cells) = 9)
    GROUP BY file_id, column_name"""

EXPORT_SCREENINGS_CSV = f"""
    SELECT screening_id AS row_id, {each("CASE WHEN isfinite(@) THEN @ END AS @", MEASUREMENT_COLUMNS)}
    FROM screenings"""

PREPARE_MEDIAN_CSV = f"""
    WITH lines AS MATERIALIZED {REDUCED_LINES} SELECT * FROM {filled("lines", LAB_VALUES)}"""

PREPARE_KNN_CSV = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS id FROM {REDUCED_LINES})
    SELECT file_id, line_no, {each("@::DOUBLE AS @", _TRAINING_COLUMNS)}
    FROM {knn_imputed("lines", "lines", _TRAINING_COLUMNS)}"""

PREPARE_INDEXED_CSV = f"""
    WITH lines AS MATERIALIZED {REDUCED_LINES}
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_index,
           {each("@", _TRAINING_COLUMNS)}
    FROM {filled(filled("lines", ["glucose"], "avg"), ["insulin", "bmi"])}"""
