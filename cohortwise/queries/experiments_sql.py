"""DuckDB SQL equivalent of the closed-form query in :mod:`cohortwise.queries.experiments`."""

from cohortwise.queries.classifiers_sql import outcome_nb_model
from cohortwise.queries.imputation_sql import knn_imputed
from cohortwise.queries.inputs_sql import (
    ALL_FINITE,
    BINARY_COUNTS,
    LABELLED_SCREENINGS,
    TRAINABLE_PATIENTS,
    cells,
    each,
    filled,
    gaussian_scores,
)
from cohortwise.schema import FEATURES

_MISSING_VALUE_STRATEGIES = {
    "zero": f"(SELECT * REPLACE ({each('coalesce(@, 0) AS @', FEATURES)}) FROM training)",
    "drop": "training",
    "mean": filled("training", FEATURES, "avg"),
    "median": filled("training", FEATURES),
    "knn": knn_imputed("training", "training"),
}


def _cohort_scores(treatment: str) -> str:
    patients_sql = cells(TRAINABLE_PATIENTS, FEATURES, "patient_id, outcome,")
    return f"""(
        WITH treated AS MATERIALIZED (SELECT * FROM {_MISSING_VALUE_STRATEGIES[treatment]} WHERE {ALL_FINITE})
        SELECT '{treatment}' AS treatment, (SELECT count(*) FROM treated) AS n_train,
               {BINARY_COUNTS}
        FROM {gaussian_scores(outcome_nb_model("treated"), patients_sql, "patient_id, outcome")})"""


GAP_TREATMENT_COMPARISON = f"""
    WITH training AS MATERIALIZED (SELECT *, screening_id AS id FROM {LABELLED_SCREENINGS})
    SELECT * FROM ({" UNION ALL ".join(map(_cohort_scores, _MISSING_VALUE_STRATEGIES))})"""
