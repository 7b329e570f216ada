"""DuckDB SQL equivalents of the queries in :mod:`cohortwise.queries.association`."""

from cohortwise.queries.inputs_sql import MARKED_SCREENINGS, cells
from cohortwise.schema import MEASUREMENT_COLUMNS

PAIR_CONTINGENCY = f"""
    WITH ranged AS (
        SELECT *, list_position({list(MEASUREMENT_COLUMNS)}, column_name) AS place,
               min(value) OVER (PARTITION BY column_name) AS lo,
               max(value) OVER (PARTITION BY column_name) AS hi
        FROM {cells(MARKED_SCREENINGS, MEASUREMENT_COLUMNS, "screening_id,")} WHERE value IS NOT NULL),
    binned AS (
        SELECT *, len([i FOR i IN range(1, 10) IF lo + i * ((hi - lo) / 10) <= value])::INT AS bin
        FROM ranged)
    SELECT a.column_name AS col_a, b.column_name AS col_b, a.bin AS bin_a, b.bin AS bin_b,
           count(*) AS n
    FROM binned a JOIN binned b ON a.screening_id = b.screening_id AND a.place < b.place
    GROUP BY ALL"""

PAIR_CHI_SQUARE = f"""
    WITH counts AS MATERIALIZED ({PAIR_CONTINGENCY}),
    grid AS (
        SELECT *, total_a * total_b / total AS expected
        FROM (SELECT col_a, col_b, sum(n) AS total FROM counts GROUP BY ALL)
        JOIN (SELECT col_a, col_b, bin_a, sum(n) AS total_a FROM counts GROUP BY ALL)
             USING (col_a, col_b)
        JOIN (SELECT col_a, col_b, bin_b, sum(n) AS total_b FROM counts GROUP BY ALL)
             USING (col_a, col_b))
    SELECT col_a, col_b, max(total)::BIGINT AS n,
           sum((coalesce(counts.n, 0) - expected) ** 2 / expected) AS chi2,
           ((count(DISTINCT bin_a) - 1) * (count(DISTINCT bin_b) - 1))::INT AS dof
    FROM grid LEFT JOIN counts USING (col_a, col_b, bin_a, bin_b) GROUP BY col_a, col_b"""
