"""Approximate nearest neighbour search by cosine similarity, with one small-world graph per shard.

See `vector_shards` for which rows are valid. Zero and empty vectors have no direction, so they are
excluded.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    position_in_run,
    concat_ranges,
    slice_by_size,
)
from cohortwise.llm.small_world import (
    INSERT_BATCH_SIZE,
    build_layers,
    layer_shapes,
    search_layers,
)
from cohortwise.llm.vector_shards import (
    Arrays,
    build_shards,
    search_shards,
    pad_or_truncate,
    select_valid_vectors,
)

GRAPH_SCHEMA = "degree array<int>, nodes array<int>, copy_numbers array<int>, neighbours array<int>"
RESCORE_BATCH_SIZE = 20_000


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_valid_vectors(df, id_column, vector_column).where(
        F.exists("vector", lambda x: x != 0)
    )


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled rows and their L2 norms.

    Scaling by a power of two is exact and keeps the squares within floating-point range.
    """
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix, norms = _rescale_rows(matrix)
    return (matrix / norms[:, None]).astype(np.float32)


def _row_group_ids(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-based group id for each row. Identical rows share an id."""
    return np.unique(matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True)[
        1
    ]


def _node_unit_vectors(vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return _normalise_rows(vectors[np.unique(nodes, return_index=True)[1]])


def index_shard(vectors: np.ndarray, degree: int, beam: int, seed: int) -> Arrays:
    """Build the graph index for one shard.

    Vectors with the same direction share a node, since duplicates would otherwise fill each
    other's neighbour lists.
    """
    direction_ids = _row_group_ids(_normalise_rows(vectors))
    nodes = np.random.default_rng(seed).permutation(direction_ids.max() + 1)[
        direction_ids
    ]
    group_ids = _row_group_ids(vectors)
    order = np.argsort(group_ids, kind="stable")
    copy_numbers = np.empty(len(vectors), np.int32)
    copy_numbers[order] = position_in_run(group_ids[order])
    layers = build_layers(_node_unit_vectors(vectors, nodes), degree, beam)
    return {
        "degree": np.array([degree], np.int32),
        "vectors": vectors,
        "nodes": nodes.astype(np.int32),
        "copy_numbers": copy_numbers,
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
    }


def search_shard(
    shard: Arrays, query_ids: np.ndarray, query_vectors: np.ndarray, k: int, beam: int
) -> tuple[np.ndarray, ...]:
    """Search the graph in float32, then rescore the candidate rows in float64."""
    ids, nodes = shard["ids"], shard["nodes"]
    vectors, norms = _rescale_rows(
        shard["vectors"].astype(np.float64).reshape(len(ids), -1)
    )
    points = _node_unit_vectors(vectors, nodes)
    shapes = layer_shapes(len(points), int(shard["degree"][0]))
    flat_layers = np.split(shard["neighbours"], np.cumsum(np.prod(shapes, axis=1))[:-1])
    layers = [
        links.reshape(shape) for links, shape in zip(flat_layers, shapes, strict=True)
    ]

    # Ties are broken by smallest id, so only the first k + 1 copies of a vector can be returned.
    members = np.flatnonzero(shard["copy_numbers"] <= k)
    members = members[np.argsort(nodes[members], kind="stable")]
    sizes = np.append(np.bincount(nodes[members]), 0)
    starts = lengths_to_offsets(sizes)

    unit_queries = pad_or_truncate(_normalise_rows(query_vectors), points.shape[1])
    batches = np.array_split(unit_queries, -(-len(unit_queries) // INSERT_BATCH_SIZE))
    candidates = np.vstack(
        [search_layers(points, layers, batch, beam) for batch in batches]
    )
    queries, query_norms = _rescale_rows(query_vectors)
    queries = pad_or_truncate(queries, points.shape[1])
    counts = sizes[candidates].sum(axis=1)
    results = []
    for chunk in slice_by_size(counts, RESCORE_BATCH_SIZE):
        query_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        rows = members[
            concat_ranges(
                starts[candidates[chunk].ravel()], sizes[candidates[chunk].ravel()]
            )
        ]
        not_self = ids[rows] != query_ids[query_idx]
        query_idx = query_idx[not_self]
        rows = rows[not_self]
        scores = (queries[query_idx] * vectors[rows]).sum(axis=1) / (
            query_norms[query_idx] * norms[rows]
        )
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[position_in_run(query_idx[order]) < k]
        results.append((query_ids[query_idx[top_k]], ids[rows[top_k]], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def build_graph_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    degree: int = 16,
    beam: int = 64,
    shard_rows: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Index the vectors in graphs of about ``shard_rows`` nodes, with ``degree`` edges per node."""
    if degree < 2:
        raise ValueError("the degree must be at least 2")
    rows = _filter_nonzero_vectors(vectors, id_column, vector_column)
    vector_type = dict(rows.dtypes)["vector"]

    def build(matrix: np.ndarray) -> Arrays:
        original = (
            matrix.astype(np.float32) if vector_type == "array<float>" else matrix
        )
        return index_shard(matrix, degree, beam, seed) | {"vectors": original}

    return build_shards(
        rows, shard_rows, build, f"vectors {vector_type}, {GRAPH_SCHEMA}"
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 128,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query. A wider ``beam`` improves recall.

    Returns ``query_id``, ``rank``, the neighbour's id and ``score``, the cosine similarity in
    double precision. Ties are broken by smallest id. The row with the query's own id is excluded.
    """

    def search(shard: Arrays, query_ids: np.ndarray, query_vectors: np.ndarray):
        return search_shard(shard, query_ids, query_vectors, k, max(beam, k + 1))

    valid_queries = _filter_nonzero_vectors(queries, id_column, vector_column)
    matches = search_shards(index, valid_queries, k, block_rows, search, "double")
    return matches.withColumnRenamed("id", id_column)
