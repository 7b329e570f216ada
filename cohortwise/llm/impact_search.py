"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each dimension has a posting list, split into segments of equal quantised magnitude and stored in
descending order. A query accumulates segments in bands of decreasing impact (query weight times
magnitude). It terminates early once score bounds prune all but a few candidates, then rescores
those exactly (after Anh and Moffat, 2006). See `vector_shards` for which rows are included.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from cohortwise.llm.arrays import lengths_to_offsets
from cohortwise.llm.vector_shards import (
    Arrays,
    build_shards,
    search_shards,
    pad_or_truncate,
    select_valid_vectors,
)

LEVELS = 128
# Factor by which the impact threshold decreases from one band to the next.
BAND_RATIO = 3
INDEX_SCHEMA = (
    "scale array<double>, step array<long>, vectors array<long>, "
    "segments array<long>, postings array<int>, impacts array<tinyint>"
)


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    scaled = np.floor(matrix * scale)
    if np.abs(scaled).max() >= 2.0**63:
        raise OverflowError("a scaled component does not fit 64 bits; lower the scale")
    return scaled.astype(np.int64)


def build_shard_index(vectors: np.ndarray) -> Arrays:
    """Index one shard. Segment ``d * LEVELS + i`` is dimension d, magnitude ``LEVELS - 1 - i``."""
    step = np.abs(vectors).max() // LEVELS + 1
    magnitudes = np.abs(vectors) // step
    rows, dimensions = np.nonzero(magnitudes)
    segment_ids = dimensions * LEVELS + (LEVELS - 1 - magnitudes[rows, dimensions])
    order = np.argsort(segment_ids, kind="stable")
    return {
        "step": np.array([step]),
        "vectors": vectors,
        "segments": lengths_to_offsets(
            np.bincount(segment_ids, minlength=vectors.shape[1] * LEVELS)
        ),
        "postings": rows[order].astype(np.int32),
        "impacts": (np.sign(vectors) * magnitudes)[rows, dimensions][order].astype(
            np.int8
        ),
    }


class ImpactShard:
    """Searchable impact-ordered index for a single shard."""

    def __init__(self, arrays: Arrays):
        self.segments = arrays["segments"]
        self.step = int(arrays["step"][0])
        self.vectors = arrays["vectors"].reshape(-1, len(self.segments) // LEVELS)
        self.postings = arrays["postings"].astype(np.intp)
        self.impacts = arrays["impacts"].astype(np.int64) * self.step
        self.largest = np.abs(self.vectors).max(axis=0)

    def _bands(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the partial scores and a bound on their absolute error after each band."""
        weights = np.abs(query)
        first_segments = np.arange(len(query)) * LEVELS
        scores = np.zeros(len(self.vectors), np.int64)
        starts = self.segments[first_segments]
        threshold = max(
            int((weights * (self.largest // self.step)).max()) // BAND_RATIO, 1
        )
        while threshold:
            threshold //= BAND_RATIO
            max_unread = np.minimum(threshold // np.maximum(weights, 1), LEVELS - 1)
            ends = self.segments[first_segments + (LEVELS - 1 - max_unread)]
            for dim in np.flatnonzero((ends > starts) & (weights > 0)).tolist():
                band = slice(starts[dim], ends[dim])
                np.add.at(scores, self.postings[band], query[dim] * self.impacts[band])
            starts = ends
            # Unread components are below the next level; read ones were truncated by under a step.
            yield scores, weights @ np.minimum(
                max_unread * self.step + (self.step - 1), self.largest
            )

    def _may_overflow(self, query: np.ndarray) -> bool:
        return np.abs(query) @ self.largest.astype(float) >= 2.0**62

    def exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using Python ints if a partial sum could overflow int64."""
        return self.vectors[rows] @ (
            query.astype(object) if self._may_overflow(query) else query
        )

    def possible_members(self, query: np.ndarray, k: int, few: int) -> np.ndarray:
        """Return the row indices of top-k candidates, stopping once at most ``few`` remain.

        Only rows proven to score below the k-th best are pruned. Ties are always kept, so the
        result may exceed ``few``. All rows are returned if the score bounds could overflow.
        """
        if self._may_overflow(query):
            return np.arange(len(self.vectors))
        k = min(k, len(self.vectors))
        for scores, error_bound in self._bands(query):
            top_rows = np.argpartition(scores, -k)[-k:]
            candidates = np.flatnonzero(
                scores >= (self.vectors[top_rows] @ query).min() - error_bound
            )
            if len(candidates) <= few:
                break
        return candidates


def build_impact_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: float = 1024,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Quantise vectors to ``floor(scale * x)`` and index them in shards of about ``shard_rows``."""

    def build_shard(matrix: np.ndarray) -> Arrays:
        return {
            "scale": np.array([float(scale)]),
            **build_shard_index(_quantise(matrix, scale)),
        }

    return build_shards(
        select_valid_vectors(vectors, id_column, vector),
        shard_rows,
        build_shard,
        INDEX_SCHEMA,
    )


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    rescored_per_result: int = 32,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find each query's exact top ``k`` matches by integer inner product, or all if fewer exist.

    Returns ``query_id``, ``rank``, the match's id and ``score``. Ties are broken by ascending id,
    and the row with the query's own id is excluded. Zero and empty vectors score 0. A top score
    that overflows a long raises an error. ``rescored_per_result`` trades posting list scanning for
    exact rescoring and does not affect the result.
    """

    def search_shard(arrays: Arrays, query_ids: np.ndarray, matrix: np.ndarray):
        shard = ImpactShard(arrays)
        ids = arrays["ids"]
        results = []
        query_block = _quantise(
            pad_or_truncate(matrix, shard.vectors.shape[1]), arrays["scale"][0]
        )
        for query_id, query in zip(query_ids, query_block, strict=True):
            rows = shard.possible_members(query, k + 1, k * rescored_per_result)
            rows = rows[ids[rows] != query_id]
            scores = shard.exact_scores(query, rows)
            top_indices = np.argsort(-scores, kind="stable")[:k]
            scores = scores[top_indices].astype(np.int64)
            results.append(
                (np.full(len(top_indices), query_id), ids[rows[top_indices]], scores)
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    valid_queries = select_valid_vectors(queries, id_column, vector)
    matches = search_shards(index, valid_queries, k, block_rows, search_shard, "long")
    return matches.withColumnRenamed("id", id_column)
