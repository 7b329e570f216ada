"""A balanced k-d tree over NumPy arrays, used at two levels of the nearest-neighbour search.

When built on a sample, its leaves define Spark's shuffle keys. When built inside a task, it avoids
an all-pairs comparison. Point arrays have shape (n_axes, n_points). A probe (query point) may be
NaN on some axes, in which case distances use only the remaining axes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

LEAF_SIZE = 24

_DISTANCE_QUANTISATION_SCALE = 1e6
_PAIR_BATCH_SIZE = 4_096
_MATCH_PRUNING_THRESHOLD = 2_000_000

# (probe indices, candidate indices, squared distances)
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
_NO_MATCHES = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))


def quantise_distance(sq_dist: np.ndarray) -> np.ndarray:
    """Convert squared distances to whole millionths so floating-point noise does not break ties."""
    return np.floor(sq_dist * _DISTANCE_QUANTISATION_SCALE + 0.5)


def distance_upper_bound(sq_dist: np.ndarray) -> np.ndarray:
    """Return an upper bound on all squared distances with the same quantised value."""
    return sq_dist * (1 + 1e-12) + 2 / _DISTANCE_QUANTISATION_SCALE


class BoxTree:
    """A k-d tree that splits on the widest axis while both halves keep ``leaf_points`` points.

    Node 1 is the root and node ``i`` has children ``2i`` and ``2i + 1``. ``low`` and ``high`` are
    the corners of each node's bounding box. ``members`` lists the point indices of each leaf;
    smaller leaves are padded with out-of-range indices.

    ``tiebreakers`` orders points that are equal on a split axis, so skew cannot unbalance the tree.
    A value and its tiebreaker form a complex number, which NumPy sorts lexicographically.
    """

    def __init__(self, points: np.ndarray, tiebreakers: np.ndarray, leaf_points: int):
        n_axes, size = points.shape
        self.depth = max(size // leaf_points, 1).bit_length() - 1
        self.leaves = 1 << self.depth
        self.axis = np.zeros(self.leaves, np.intp)
        self.cut = np.zeros(self.leaves, complex)
        self.low = np.full((n_axes, 2 * self.leaves), np.inf)
        self.high = -self.low
        self.members = np.arange(size + -size % self.leaves)[None, :]
        for level in range(self.depth):
            nodes = slice(1 << level, 2 << level)
            half = self.members.shape[1] // 2
            member_idx = self.members % size
            self.axis[nodes] = np.ptp(points.take(member_idx, axis=1), axis=2).argmax(
                axis=0
            )
            values = (
                points[self.axis[nodes, None], member_idx]
                + 1j * tiebreakers[member_idx]
            )
            order = values.argpartition(half)
            self.cut[nodes] = values[np.arange(len(order)), order[:, half]]
            self.members = np.take_along_axis(self.members, order, axis=1).reshape(
                -1, half
            )

    def leaf_of(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return each point's zero-based leaf index. NaN is treated as equal to the split value."""
        node = np.ones(len(tiebreakers), np.intp)
        position = np.arange(len(tiebreakers))
        for _ in range(self.depth):
            value = points[self.axis[node], position]
            cut = self.cut[node]
            is_tied = np.isnan(value) | (value == cut.real)
            node = 2 * node + np.where(
                is_tied, tiebreakers >= cut.imag, value > cut.real
            )
        return node - self.leaves

    def leaves_near(
        self, points: np.ndarray, tiebreakers: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with its own leaf and those across splits within that leaf's margin."""
        point = np.arange(len(tiebreakers))
        node = np.ones(len(tiebreakers), np.intp)
        slack = np.square(margins[self.leaf_of(points, tiebreakers)])
        for _ in range(self.depth):
            offset = np.nan_to_num(points[self.axis[node], point] - self.cut[node].real)
            node = 2 * node + (offset > 0)
            remaining = slack - np.square(offset)
            crosses = remaining >= 0
            point = np.append(point, point[crosses])
            node = np.append(node, node[crosses] ^ 1)
            slack = np.append(slack, remaining[crosses])
        return point, node - self.leaves

    def spacing(self, points: np.ndarray) -> np.ndarray:
        """Return the median nearest-neighbour distance among each leaf's original points."""
        if not self.depth:
            return np.zeros(1)
        coords = points.take(self.members % points.shape[1], axis=1)
        rolled = (np.roll(coords, shift, axis=2) for shift in range(1, coords.shape[2]))
        min_sq_dist = reduce(
            np.minimum, (np.square(coords - other).sum(axis=0) for other in rolled)
        )
        return np.sqrt(np.median(min_sq_dist, axis=1))

    def enclose(self, low: np.ndarray, high: np.ndarray) -> None:
        """Set the leaf bounding boxes and propagate them up to the internal nodes."""
        self.low[:, self.leaves :], self.high[:, self.leaves :] = low, high
        for level in reversed(range(self.depth)):
            nodes = np.arange(1 << level, 2 << level)
            self.low[:, nodes] = np.minimum(
                self.low[:, 2 * nodes], self.low[:, 2 * nodes + 1]
            )
            self.high[:, nodes] = np.maximum(
                self.high[:, 2 * nodes], self.high[:, 2 * nodes + 1]
            )

    def leaves_within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point, leaf) pairs whose bounding box is within the point's bound."""
        stack = [(np.arange(len(bounds)), np.ones(len(bounds), np.intp))]
        while stack:
            point, node = stack.pop()
            if len(point) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(point, 2), np.array_split(node, 2))
                continue
            coords = points.take(point, axis=1)
            offset = np.fmax(
                self.low.take(node, axis=1) - coords,
                coords - self.high.take(node, axis=1),
            )
            in_range = np.square(np.fmax(offset, 0)).sum(axis=0) <= bounds.take(point)
            point, node = point[in_range], node[in_range]
            if not len(node) or node[0] >= self.leaves:
                yield point, node - self.leaves
            else:
                stack.append(
                    (np.repeat(point, 2), (2 * node[:, None] + (0, 1)).ravel())
                )


def _top_k_per_probe(matches: list[Matches], k: int) -> Matches:
    """Keep each probe's top ``k`` matches, ordered by quantised distance, then candidate index."""
    probe, candidate, sq_dist = map(np.concatenate, zip(*matches))
    order = np.lexsort((candidate, quantise_distance(sq_dist), probe))
    sorted_probes = probe[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_probes, sorted_probes) < k
    ]
    return probe[top_k], candidate[top_k], sq_dist[top_k]


def _first_k_duplicate_indices(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` occurrences of each distinct point."""
    order = np.lexsort(points)
    is_excess = (points[:, order[k:]] == points[:, order[:-k]]).all(axis=0)
    return np.delete(np.arange(len(order)), order[k:][is_excess])


def _find_nearest_complete(
    probes: np.ndarray, bounds: np.ndarray, candidates: np.ndarray, k: int, divisor: int
) -> Iterator[Matches]:
    """Yield batches of nearest neighbours for probes with no missing values.

    Tightens each probe's distance bound using its own leaf, then scans all leaves within the bound.
    """
    size = candidates.shape[1]
    tree = BoxTree(candidates, np.arange(size), max(LEAF_SIZE, 2 * k))
    blocks = candidates.take(tree.members % size, axis=1)
    tree.enclose(blocks.min(axis=2), blocks.max(axis=2))
    # Set padding to NaN, which sorts last and fails every bound check.
    blocks[:, tree.members >= size] = np.nan

    def compute_sq_dist(probe: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        differences = (
            x.take(probe)[:, None] - y.take(leaf, 0) for x, y in zip(probes, blocks)
        )
        return (
            sum(np.square(difference, out=difference) for difference in differences)
            / divisor
        )

    for batch in np.array_split(
        np.arange(len(bounds)), len(bounds) // _PAIR_BATCH_SIZE + 1
    ):
        points = probes.take(batch, axis=1)
        limits = bounds[batch]
        if size >= k:
            own_leaf_sq_dist = compute_sq_dist(
                batch, tree.leaf_of(points, batch % size)
            )
            limits = np.fmin(
                limits, distance_upper_bound(np.sort(own_leaf_sq_dist)[:, k - 1])
            )
        matches = []
        for point, leaf in tree.leaves_within(points, limits * divisor):
            sq_dist = compute_sq_dist(batch[point], leaf)
            pair, slot = np.divmod(
                np.flatnonzero(sq_dist <= limits[point, None]), blocks.shape[2]
            )
            matches.append(
                (
                    batch[point[pair]],
                    tree.members[leaf[pair], slot],
                    sq_dist[pair, slot],
                )
            )
            if sum(len(part[0]) for part in matches) > _MATCH_PRUNING_THRESHOLD:
                matches = [_top_k_per_probe(matches, k)]
        yield _top_k_per_probe(matches, k)


def find_nearest(
    probes: np.ndarray,
    bounds: np.ndarray,
    candidates: np.ndarray,
    k: int,
    averaged: bool,
) -> Matches:
    """Return each probe's ``k`` nearest candidates within its bound, sorted by probe and distance.

    Squared differences are summed, or ``averaged``. Ties are broken by lowest candidate index.
    """
    if not probes.size or not candidates.size:
        return _NO_MATCHES
    nan_patterns = (1 << np.arange(len(probes))) @ np.isnan(probes)
    matches = []
    for pattern in np.unique(nan_patterns):
        probe_idx = np.flatnonzero(nan_patterns == pattern)
        axes = np.flatnonzero(~np.isnan(probes[:, probe_idx[0]]))
        candidate_idx = _first_k_duplicate_indices(candidates[axes], k)
        batches = _find_nearest_complete(
            probes[np.ix_(axes, probe_idx)],
            bounds[probe_idx],
            candidates[np.ix_(axes, candidate_idx)],
            k,
            len(axes) if averaged else 1,
        )
        matches += [
            (probe_idx[i], candidate_idx[j], sq_dist) for i, j, sq_dist in batches
        ]
    probe, candidate, sq_dist = map(np.concatenate, zip(*matches))
    order = np.argsort(probe, kind="stable")
    return probe[order], candidate[order], sq_dist[order]
