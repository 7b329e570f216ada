"""Tests that small donor groups are broadcast and yield the same donors as a shuffle would."""

import numpy as np
import pytest

from cohortwise.operators import rare_donors
from cohortwise.operators.donors import with_donors
from cohortwise.operators.search import NeighbourSearch
from tests import brute_force
from tests.test_neighbours import AXES, make_points_df


@pytest.mark.parametrize(
    ("room", "shuffled_groups"), [(rare_donors.MAX_DONORS, 1), (6, 2)]
)
def test_broadcasting_rare_donors_avoids_shuffle(
    spark, monkeypatch, room, shuffled_groups
):
    values = (
        np.random.default_rng(5).integers(0, 30, (410, 3)).astype(float).astype(object)
    )
    values[:200, 2] = values[400:405, 0] = values[405:, 1] = None
    points = dict(enumerate(map(tuple, values)))
    probe_counts = []
    original_run = NeighbourSearch.run

    def spy_run(search, probes, candidates):
        probe_counts.append(probes.where("isnan(_c)").count())
        return original_run(search, probes, candidates)

    monkeypatch.setattr(NeighbourSearch, "run", spy_run)
    monkeypatch.setattr(rare_donors, "MAX_DONORS", room)
    df = make_points_df(spark, points)
    rows = with_donors(df, df, ["id"], AXES, AXES, 3).collect()
    assert probe_counts == [shuffled_groups * len(set(map(tuple, values[:200])))]
    assert len(rows) == len(points)
    for row in rows:
        point = points[row.id]
        missing_axes = [axis for axis, value in enumerate(point) if value is None]
        actual = {
            name: [x.donor.id for x in donors]
            for name, donors in (row.donors or {}).items()
        }
        assert actual == {
            AXES[axis]: brute_force.find_nearest_donors(point, axis, points, 3)
            for axis in missing_axes
        }
