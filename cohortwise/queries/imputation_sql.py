"""DuckDB SQL equivalents of the queries in :mod:`cohortwise.queries.imputation`.

Donors are found by brute-force nearest neighbour search.
"""

from collections.abc import Sequence

from cohortwise.queries.inputs_sql import (
    MARKED_SCREENINGS,
    NEW_RECORDS,
    cells,
    each,
    filled,
    marked,
)
from cohortwise.schema import FEATURES, LAB_VALUES, ZERO_AS_MISSING_COLUMNS

_SCREENINGS = f"(SELECT *, screening_id AS id FROM {MARKED_SCREENINGS})"
_RECORDS = f"(SELECT *, record_id AS id FROM {marked(NEW_RECORDS, FEATURES)} WHERE well_formed)"


def _nearest_donors(
    recipients: str,
    donors: str,
    target_col: str,
    columns: Sequence[str],
    join_condition: str = "",
) -> str:
    """Build SQL that finds the three nearest donors of ``target_col`` for each recipient ``id``.

    The donors are returned in the list column ``best``.
    """
    distance_cols = [name for name in columns if name != target_col]
    squared_distance = each(
        "coalesce((r.@::DOUBLE - d.@) * (r.@::DOUBLE - d.@), 0)", distance_cols, " + "
    )
    n_shared_cols = each(
        "(r.@ IS NOT NULL AND d.@ IS NOT NULL)::INT", distance_cols, " + "
    )
    return f"""(
        SELECT id, '{target_col}' AS column_name,
               list({{'id': donor_id, 'value': value, 'mean_square': mean_square}}
                    ORDER BY round(mean_square, 6), donor_id) AS best,
               avg(value) AS estimate
        FROM (SELECT r.id, d.id AS donor_id, d.{target_col}::DOUBLE AS value,
                     ({squared_distance}) / ({n_shared_cols}) AS mean_square
              FROM {recipients} r JOIN {donors} d
                   ON {join_condition or f"r.{target_col} IS NULL"} AND d.{target_col} IS NOT NULL
                      AND {n_shared_cols} > 0
              QUALIFY row_number() OVER (PARTITION BY r.id
                                         ORDER BY round(mean_square, 6), d.id) <= 3)
        GROUP BY id)"""


def knn_imputed(recipients: str, donors: str, columns: Sequence[str] = FEATURES) -> str:
    """Build SQL that KNN-imputes the recipients' features. Both relations need an ``id`` column."""
    joins = " ".join(
        f"LEFT JOIN {_nearest_donors(recipients, donors, name, columns)} for_{name} USING (id)"
        for name in FEATURES
    )
    impute_template = (
        f"coalesce(t.@, for_@.estimate, (SELECT avg(@) FROM {donors})) AS @"
    )
    return f"(SELECT t.* REPLACE ({each(impute_template, FEATURES)}) FROM {recipients} t {joins})"


MEDIAN_IMPUTE = f"""
    WITH counted AS (
        SELECT screening_id, {each("@", ZERO_AS_MISSING_COLUMNS)},
               {each("(@ IS NULL)::INT", ZERO_AS_MISSING_COLUMNS, " + ")} AS n_gaps
        FROM {MARKED_SCREENINGS})
    SELECT * FROM {filled("counted", ZERO_AS_MISSING_COLUMNS)}"""

_MISSING_VALUE_DONORS = " UNION ALL ".join(
    _nearest_donors(_SCREENINGS, _SCREENINGS, name, FEATURES) for name in FEATURES
)

NEAREST_DONORS = f"""
    SELECT id AS screening_id, column_name, place, donor.id AS donor_id,
           donor.value AS donor_value, sqrt(4 * donor.mean_square) AS distance
    FROM (SELECT *, unnest(best) AS donor, generate_subscripts(best, 1)::INT AS place
          FROM ({_MISSING_VALUE_DONORS}))"""

KNN_IMPUTE_WITHOUT_LABEL = f"""
    SELECT screening_id, {each("@", FEATURES)}, outcome
    FROM {knn_imputed(_SCREENINGS, _SCREENINGS)}"""

KNN_IMPUTE_NEW_RECORDS = f"""
    SELECT record_id, {each("@", FEATURES)} FROM {knn_imputed(_RECORDS, _SCREENINGS)}"""

_LEAVE_ONE_OUT_DONORS = " UNION ALL ".join(
    _nearest_donors(
        _SCREENINGS,
        _SCREENINGS,
        name,
        FEATURES,
        f"r.{name} IS NOT NULL AND r.id <> d.id",
    )
    for name in LAB_VALUES
)

IMPUTER_ERROR_COMPARISON = f"""
    WITH known AS (
        SELECT *, avg(value) OVER (PARTITION BY column_name) AS mean,
               median(value) OVER (PARTITION BY column_name) AS middle
        FROM {cells(_SCREENINGS, LAB_VALUES, "id,")} LEFT JOIN ({_LEAVE_ONE_OUT_DONORS})
             USING (id, column_name))
    SELECT column_name, method, count(value) AS n, avg(abs(guess - value)) AS mae,
           sqrt(avg((guess - value) ** 2)) AS rmse
    FROM (SELECT column_name, value, unnest(['mean', 'median', 'knn']) AS method,
                 unnest([mean, middle, coalesce(estimate, mean)]) AS guess
          FROM known)
    GROUP BY ALL"""
