"""A hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are unit vectors in random order. Each layer holds a prefix of them, so node 0 is the entry
point. A layer is an adjacency array with one row of neighbours per node, padded with -1. Searches
are vectorised across queries, and nodes are inserted in batches that are small relative to the
graph.
"""

import numpy as np

from cohortwise.llm.arrays import position_in_run

INSERT_BATCH_SIZE = 256
UPPER_BEAM = 4
NO_ENTRY = np.iinfo(np.int64).max


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the shape of each layer, top layer first.

    Each layer has ``degree`` times as many nodes as the one above it. The bottom layer allows twice
    as many links per node.
    """
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.insert(0, (n_nodes, degree))
    return shapes


def _cosine_similarities(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.matmul(points.take(nodes, axis=0), queries[:, :, None])[:, :, 0]


def _beam_search(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the ``width`` nearest nodes found per query by best-first search, padded with -1.

    Each beam entry packs the distance, the node and an "expanded" bit into an int64, so a single
    sort orders the beam.
    """
    beams = np.full((len(queries), width), NO_ENTRY)
    # One block of visited flags per query. The flag before each block is a sentinel for node -1.
    stride = len(layer) + 1
    visited = np.zeros(len(queries) * stride, bool)
    visited[stride - 1 :: stride] = True
    active = np.arange(len(queries))
    nodes = entry_points
    while len(active):
        distances = np.abs(1 - _cosine_similarities(points, queries[active], nodes))
        flag_indices = active[:, None] * stride + nodes
        packed = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        merged = np.hstack(
            [beams[active], np.maximum(packed, visited.take(flag_indices) * NO_ENTRY)]
        )
        visited[flag_indices.ravel()] = True
        merged.sort()
        merged = merged[:, :width]
        nearest_unexpanded = np.arange(len(active)), (
            merged.astype(np.int8) & 1
        ).argmin(axis=1)
        selected = merged[nearest_unexpanded]
        merged[nearest_unexpanded] |= 1
        beams[active] = merged
        still_active = selected & 1 == 0
        active = active[still_active]
        nodes = layer[selected[still_active].astype(np.int32) >> 1]
    return beams.astype(np.int32) >> 1


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` neighbours for each node, nearest first.

    A candidate is pruned if it is closer to an already selected neighbour than to the node.
    """
    vectors = points.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    pairwise_similarity = vectors @ vectors.transpose(0, 2, 1)
    similarity = np.where(
        candidates >= 0,
        _cosine_similarities(points, points[nodes], candidates),
        -np.inf,
    )
    selected = np.full((len(nodes), count), -1, np.int32)
    for rank in range(count):
        best = similarity.argmax(axis=1)
        selected[:, rank] = np.where(
            np.isfinite(similarity[rows, best]), candidates[rows, best], -1
        )
        similarity[rows, best] = -np.inf
        similarity[pairwise_similarity[rows, best] > similarity] = -np.inf
    return selected


def _add_reverse_links(
    points: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link the neighbours of new nodes back to them, and prune adjacency lists that overflow."""
    rows, cols = np.nonzero(layer[new_nodes] >= 0)
    targets = layer[new_nodes[rows], cols]
    order = np.argsort(targets, kind="stable")
    neighbours, insert_rows = np.unique(targets[order], return_inverse=True)
    width = layer.shape[1]
    insert_cols = np.count_nonzero(layer[neighbours] >= 0, axis=1)[
        insert_rows
    ] + position_in_run(insert_rows)
    adjacency = np.full(
        (len(neighbours), max(insert_cols.max() + 1, width)), -1, np.int32
    )
    adjacency[:, :width] = layer[neighbours]
    adjacency[insert_rows, insert_cols] = new_nodes[rows[order]]
    for start in range(width, adjacency.shape[1], width // 4):
        overflow = np.flatnonzero(adjacency[:, start] >= 0)
        candidates = np.hstack(
            [
                adjacency[overflow, :width],
                adjacency[overflow, start : start + width // 4],
            ]
        )
        adjacency[overflow, :width] = _select_diverse_neighbours(
            points, neighbours[overflow], candidates, width
        )
    layer[neighbours] = adjacency[:, :width]


def build_layers(points: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Insert all ``points`` in order and return the layers, top layer first."""
    layers = [
        np.full(shape, -1, np.int32) for shape in layer_shapes(len(points), degree)
    ]
    n_inserted = 1
    while n_inserted < len(points):
        layer_end = next(len(layer) for layer in layers if len(layer) > n_inserted)
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 8 + 1, INSERT_BATCH_SIZE), layer_end),
        )
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in layers:
            in_layer = n_inserted < len(layer)
            nearest = _beam_search(
                points,
                layer,
                points[new_nodes],
                nearest,
                beam_width if in_layer else UPPER_BEAM,
            )
            if in_layer:
                layer[new_nodes, :degree] = _select_diverse_neighbours(
                    points, new_nodes, nearest, degree
                )
                _add_reverse_links(points, layer, new_nodes)
        n_inserted += len(new_nodes)
    return layers


def search_layers(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Search top-down for each query's ``beam_width`` approximate nearest nodes, padded with -1."""
    nearest = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:-1]:
        nearest = _beam_search(points, layer, queries, nearest, UPPER_BEAM)
    return _beam_search(points, layers[-1], queries, nearest, beam_width)
