"""DuckDB reference queries for :mod:`cohortwise.queries.profiling`."""

from cohortwise.queries.inputs_sql import MARKED_SCREENINGS, cells, each, filled
from cohortwise.queries.profiling import LINE_ITEM_AMOUNTS
from cohortwise.queries.shaping_sql import COMPLETE_CASES
from cohortwise.schema import (
    FEATURES,
    LAB_VALUES,
    LABEL,
    MEASUREMENT_COLUMNS,
    ZERO_AS_MISSING_COLUMNS,
)

_SUMMARY_AGGREGATES = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value"""

_IMPUTED_SCREENINGS = filled(MARKED_SCREENINGS, LAB_VALUES)


def _histograms(source: str) -> str:
    return f"""(
        WITH observed AS (SELECT * FROM {source} WHERE value IS NOT NULL),
        ranges AS (
            SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
                   min(value) - margin AS lo, max(value) + margin AS hi, unnest(range(10)) AS bin
            FROM observed GROUP BY column_name),
        bins AS (
            SELECT column_name, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
                   if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
            FROM ranges)
        SELECT bins.*, count(value) AS n
        FROM bins LEFT JOIN observed ON observed.column_name = bins.column_name
             AND value >= lower_edge AND (value < upper_edge OR bin = 9)
        GROUP BY ALL)"""


DESCRIBE_SCREENINGS = f"""
    SELECT stage, column_name, {_SUMMARY_AGGREGATES}
    FROM (SELECT 'raw' AS stage, * FROM {cells("screenings", MEASUREMENT_COLUMNS)}
          UNION ALL SELECT 'marked', * FROM {cells(MARKED_SCREENINGS, MEASUREMENT_COLUMNS)})
    GROUP BY ALL"""

DESCRIBE_CONTINUOUS_COLUMNS = f"""
    SELECT column_name, {_SUMMARY_AGGREGATES} FROM {cells("lineitem", LINE_ITEM_AMOUNTS)} GROUP BY ALL"""

SITE_PROFILES = f"""
    SELECT site_id, column_name, count(*) - count(value) AS n_gaps, {_SUMMARY_AGGREGATES}
    FROM {cells(MARKED_SCREENINGS, FEATURES, "site_id,")} GROUP BY ALL"""

FILL_STATISTICS = f"""
    SELECT column_name, count(value) AS n_observed, avg(value) AS mean_value,
           median(value) AS median_value,
           CASE WHEN min(value) < max(value) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS d
          FROM {cells(MARKED_SCREENINGS, ZERO_AS_MISSING_COLUMNS)})
    GROUP BY ALL"""

GAP_COUNTS = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS missing_before,
           count(*) FILTER (value = 0) AS zeros,
           missing_before + if(column_name IN {ZERO_AS_MISSING_COLUMNS}, zeros, 0) AS missing_after
    FROM {cells("screenings", MEASUREMENT_COLUMNS)} GROUP BY column_name"""

GAP_PATTERNS = f"""
    SELECT coalesce(nullif(concat_ws(',', {each("if(@ IS NULL, '@', NULL)", ZERO_AS_MISSING_COLUMNS)}), ''),
                    'none') AS pattern,
           count(*) AS n_rows, count(*) FILTER (outcome = 1) AS n_positive,
           count(*) FILTER (outcome = 0) AS n_negative, count(*) / sum(count(*)) OVER () AS share
    FROM {MARKED_SCREENINGS} GROUP BY 1"""

MISSING_BY_CLASS = f"""
    SELECT *, n_incomplete / n_rows AS incomplete_rate,
           n_incomplete / nullif(sum(n_incomplete) OVER (), 0) AS share_of_incomplete
    FROM (SELECT outcome, count(*) AS n_rows,
                 count(*) FILTER ({each("@ IS NULL", FEATURES, " OR ")}) AS n_incomplete
          FROM {MARKED_SCREENINGS} GROUP BY outcome)"""

CLASS_COUNTS = """
    SELECT *, n / sum(n) OVER () AS share, max(n) OVER () - n AS shortfall
    FROM (SELECT outcome, count(*) AS n FROM cohort GROUP BY outcome)"""

RAW_HISTOGRAMS = (
    f"SELECT * FROM {_histograms(cells('screenings', MEASUREMENT_COLUMNS))}"
)

HISTOGRAMS_BEFORE_AFTER_FILL = f"""
    SELECT 'complete' AS stage, *
    FROM {_histograms(cells(f"({COMPLETE_CASES})", [*FEATURES, LABEL]))}
    UNION ALL
    SELECT 'filled', * FROM {_histograms(cells(_IMPUTED_SCREENINGS, [*FEATURES, LABEL]))}"""

CLASS_MEANS_AFTER_FILL = f"""
    SELECT outcome, count(*) AS n, {each("avg(@) AS mean_@", FEATURES)}
    FROM {_IMPUTED_SCREENINGS} GROUP BY outcome"""
