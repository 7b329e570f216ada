"""Map-side nearest-neighbour search over small donor groups, similar to a broadcast join.

Donors with a rare missingness pattern form small groups, but nearly every recipient must be
compared with each of them. Shuffling the recipients once per group would dominate the search cost.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.boxtree import Matches, find_nearest, quantise_distance
from cohortwise.operators.cells import to_point_array
from cohortwise.operators.search import build_match_lists, matches_type

# Maximum number of donors to broadcast in total. Remaining groups are shuffled like large ones.
MAX_DONORS = 500_000

_MAX_COMBINED_BATCHES = 6

# A donor group: bitmask of the columns it can impute, bitmask of the distance columns, missingness
# patterns of its recipients, and donor row indices sorted by key.
Group = tuple[int, int, Sequence[int], np.ndarray]


def _find_nearest_deduplicated(
    points: np.ndarray, donors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest donor indices and squared distances, searching duplicates once."""
    point_ids = np.zeros(points.shape[1], np.int64)
    for values in points:
        codes = pc.dictionary_encode(values).indices.to_numpy()
        point_ids = (
            pc.dictionary_encode(point_ids << 32 | codes)
            .indices.to_numpy()
            .astype(np.int64)
        )
    distinct = np.empty((len(points), point_ids.max() + 1))
    distinct[:, point_ids] = points
    _, *results = find_nearest(
        distinct, np.full(distinct.shape[1], np.inf), donors, k, averaged=True
    )
    return tuple(
        array.reshape(distinct.shape[1], -1).take(point_ids, axis=0)
        for array in results
    )


def _top_k_matches(
    points: np.ndarray, donors: np.ndarray, groups: Sequence[Group], k: int
) -> Matches:
    """Return the matches in a point's top ``k`` for any of its missing columns, ordered by point."""
    bits = 1 << np.arange(len(points))
    patterns = bits @ ~np.isnan(points)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for pattern in {pattern for group in groups for pattern in group[2]} & {
        *np.unique(patterns).tolist()
    }:
        row_idx = np.flatnonzero(patterns == pattern)
        group_matches = []
        for donor_mask, axes_mask, _, members in (
            group for group in groups if pattern in group[2]
        ):
            shared_axes = np.flatnonzero(bits & axes_mask & pattern)
            probe_points = points[np.ix_(shared_axes, row_idx)]
            donor_points = donors[np.ix_(shared_axes, members)]
            nearest_idx, sq_dist = _find_nearest_deduplicated(
                probe_points, donor_points, k
            )
            group_matches.append(
                (members[nearest_idx], sq_dist, np.full(nearest_idx.shape, donor_mask))
            )
        donor_idx, sq_dist, donor_masks = map(np.hstack, zip(*group_matches))
        order = np.lexsort((donor_idx, quantise_distance(sq_dist)))
        donor_masks = np.take_along_axis(donor_masks, order, axis=1)
        is_top_k = np.zeros(order.shape, bool)
        for missing_bit in bits[bits & pattern == 0]:
            can_impute = donor_masks & missing_bit > 0
            is_top_k |= can_impute & (can_impute.cumsum(axis=1) <= k)
        top_k_idx = np.nonzero(is_top_k)[0], order[is_top_k]
        matches.append(
            (row_idx[top_k_idx[0]], donor_idx[top_k_idx], sq_dist[top_k_idx])
        )
    probe_idx, donor_idx, sq_dist = map(np.concatenate, zip(*matches))
    order = np.argsort(probe_idx, kind="stable")
    return probe_idx[order], donor_idx[order], sq_dist[order]


def match_broadcast_donors(
    candidates: DataFrame,
    keys: Sequence[str],
    point_cols: Sequence[str],
    group_specs: dict[int, tuple[int, int, Sequence[int]]],
    k: int,
) -> Column:
    """Return a column of each row's nearest matches among up to ``MAX_DONORS`` broadcast candidates.

    ``group_specs`` maps each ``space`` to its imputable-column mask, axes mask and recipient patterns.
    """
    donor_table = candidates.orderBy(*keys, *point_cols).limit(MAX_DONORS).toArrow()
    key_order = (
        pc.sort_indices(donor_table, [(key, "ascending") for key in keys])
        .to_numpy()
        .astype(np.intp)
    )
    spaces = donor_table["space"].to_numpy()[key_order]
    groups = [
        (*spec, key_order[spaces == space]) for space, spec in group_specs.items()
    ]
    donor_table = donor_table.select([*keys, *point_cols]).combine_chunks()
    broadcast_donors = candidates.sparkSession.sparkContext.broadcast(
        (donor_table, groups)
    )

    @F.arrow_udf(matches_type(candidates.select(*keys, *point_cols).schema))
    def rare_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        donors, groups = broadcast_donors.value
        donor_points = to_point_array(donors, point_cols)
        for chunks in batched(batches, _MAX_COMBINED_BATCHES):
            recipients = pa.Table.from_struct_array(pa.chunked_array(chunks))
            matches = _top_k_matches(
                to_point_array(recipients, point_cols), donor_points, groups, k
            )
            yield build_match_lists(matches, donors, len(recipients))

    return rare_matches(F.struct(*point_cols))
