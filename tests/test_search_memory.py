"""Tests for the peak memory use of the largest possible neighbour search task."""

import tracemalloc

import numpy as np

from cohortwise.operators import boxtree, cells, search


def test_peak_memory_is_bounded_at_max_probe_count_and_cell_size():
    rng = np.random.default_rng(0)
    probes = rng.random((2, search.PROBES_PER_TASK))
    candidates = rng.random((2, 2 * cells.MAX_CELL_ROWS))
    tracemalloc.start()
    try:
        probe_idx, _, _ = boxtree.find_nearest(
            probes, np.full(len(probes.T), np.inf), candidates, 6, False
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(probe_idx) == 6 * search.PROBES_PER_TASK
    assert peak_bytes < 64_000_000
