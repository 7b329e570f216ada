"""Brute-force DuckDB reference queries for :mod:`cohortwise.queries.rebalancing`."""

from cohortwise.queries.inputs_sql import TRAINABLE_PATIENTS, each
from cohortwise.schema import FEATURES


def _neighbours(patients: str, k: int) -> str:
    squared_distance = each(
        "(a.@::DOUBLE - b.@) * (a.@::DOUBLE - b.@)", FEATURES, " + "
    )
    return f"""(
        SELECT a.patient_id, a.outcome, b.patient_id AS neighbour_id, sqrt({squared_distance}) AS distance,
               row_number() OVER (PARTITION BY a.patient_id
                                  ORDER BY round({squared_distance}, 6), b.patient_id) AS place
        FROM {patients} a JOIN {patients} b ON a.patient_id <> b.patient_id
        QUALIFY place <= {k})"""


MINORITY_NEIGHBOURS = f"""
    WITH minority AS (
        SELECT * FROM {TRAINABLE_PATIENTS}
        WHERE outcome = (SELECT (2 * sum(outcome) <= count(*))::INT FROM {TRAINABLE_PATIENTS}))
    SELECT patient_id, place::INT AS place, neighbour_id, distance
    FROM {_neighbours("minority", 5)}"""

TOMEK_LINKS = f"""
    WITH closest AS MATERIALIZED {_neighbours(TRAINABLE_PATIENTS, 1)}
    SELECT a.patient_id AS negative_id, b.patient_id AS positive_id, a.distance
    FROM closest a JOIN closest b ON a.neighbour_id = b.patient_id AND b.neighbour_id = a.patient_id
    WHERE a.outcome = 0 AND b.outcome = 1"""

REMOVE_TOMEK_LINKS = f"""
    SELECT * FROM {TRAINABLE_PATIENTS}
    WHERE patient_id NOT IN (SELECT unnest([negative_id, positive_id]) FROM ({TOMEK_LINKS}))"""
