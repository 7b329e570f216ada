"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import impact_search, nearest, queries, queries_sql, vector_shards
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def embeddings(spark, rows):
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df.coalesce(2))


def brute_force_top_k(vectors: dict, query_ids, k: int, score_fn) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: score_fn(vectors[query_id], v)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def product(a, b) -> int:
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))


def cosine(a, b) -> float:
    return sum(x / math.hypot(*a) * (y / math.hypot(*b)) for x, y in zip(a, b))


def make_edge_case_vectors(size: int) -> dict:
    """Return random vectors by ID, a third of them identical, plus length and magnitude edge cases."""
    matrix = np.random.default_rng(0).normal(size=(size, 6))
    matrix[::3] = matrix[0]
    edge_cases = {
        -7: [0.5, -1.0],
        -14: [1.0] * 9,
        -21: [1e-200, 3e-200, 0.0],
        -28: [3e4, 1.0, -2.0],
    }
    return dict(enumerate(matrix.tolist())) | edge_cases


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([2, 99, 9999]),
)
def test_pruning_retains_all_top_k_vectors(seed, size, k, spread):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-spread, spread, (size, 7)) * (rng.random((size, 7)) < 0.7)
    query = rng.integers(-spread, spread, 7)
    shard = impact_search.ImpactShard(impact_search.build_shard_index(vectors))
    scores = vectors @ query
    top_k_indices = np.flatnonzero(scores >= np.sort(scores)[-min(k, size)])
    assert set(top_k_indices) <= set(shard.possible_members(query, k, few=3 * k))


def test_search_terminates_early_with_bounded_candidates(monkeypatch):
    vectors = (np.random.default_rng(1).standard_t(3, (4000, 32)) * 100).astype(
        np.int64
    )
    shard = impact_search.ImpactShard(impact_search.build_shard_index(vectors))
    bands = shard._bands(vectors[0])
    monkeypatch.setattr(shard, "_bands", lambda query: bands)
    assert len(shard.possible_members(vectors[0], 10, few=200)) <= 200
    assert next(bands, None) is not None


def test_top_inner_products_are_exact_across_shards_and_blocks(spark):
    vectors = make_edge_case_vectors(200) | {-35: [], -42: [0.0, 0.0]}
    df = embeddings(spark, [*vectors.items(), (7, vectors[7]), *INVALID_VECTORS])
    index = impact_search.build_impact_index(df, shard_rows=80)
    query_df = df.where("vec_id % 7 = 0 OR vec_id IS NULL")
    actual = impact_search.top_inner_products(
        index, query_df, 4, rescored_per_result=2, block_rows=20
    )
    assert_same_rows(
        actual,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], 4, product
        ),
    )


def test_scores_stay_exact_beyond_double_precision_and_overflowing_partial_sums(spark):
    vectors = {
        0: [4e6, 4e6, 1.0],
        1: [4e6, -4e6, 2.0],
        2: [1e6, 0.0, 0.001],
        3: [1e6, 0.0, 0.002],
    }
    df = embeddings(spark, vectors.items())
    actual = impact_search.top_inner_products(impact_search.build_impact_index(df), df)
    assert_same_rows(actual, brute_force_top_k(vectors, vectors, 10, product))


def test_top_inner_products_query_matches_sql(spark, tables):
    result_df = queries.top_inner_products(spark, tables)
    assert_matches_sql(result_df, tables, queries_sql.TOP_INNER_PRODUCTS)


def test_reloaded_small_graph_index_returns_exact_neighbours(spark, tmp_path):
    vectors = make_edge_case_vectors(200)
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (-35, []),
        (-42, [0.0, -0.0]),
        *INVALID_VECTORS,
    ]
    df = embeddings(spark, rows)
    nearest.build_graph_index(df, shard_rows=80).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    query_df = df.where("vec_id % 7 = 0")
    actual = nearest.nearest_neighbours(index, query_df, 5, block_rows=20)
    assert_same_rows(
        actual,
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 7 == 0], 5, cosine
        ),
    )


@pytest.mark.parametrize("clusters", [1, 40])
def test_large_graph_has_high_recall(clusters):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(clusters, 64)) * 4 * (clusters > 1)
    vectors = rng.normal(size=(3000, 64)) + centres[rng.integers(clusters, size=3000)]
    arrays = nearest.index_shard(vectors, degree=16, beam=64, seed=0) | {
        "ids": np.arange(3000)
    }
    _, actual_ids, _ = nearest.search_shard(
        arrays, np.arange(300), vectors[:300], k=5, beam=128
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_ids = np.argsort(-unit_vectors[:300] @ unit_vectors.T)[:, 1:6]
    assert (actual_ids.reshape(300, 5, 1) == expected_ids[:, None]).sum() / 1500 >= 0.97


def test_nearest_embeddings_query_has_high_recall_and_exact_scores(spark, tables):
    pdf = pd.read_parquet(f"{tables}/embeddings.parquet")
    vectors = {
        vec_id: vector.tolist() for vec_id, vector in zip(pdf.vec_id, pdf.embedding)
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5, cosine
    )
    actual = collect_rows(queries.nearest_embeddings(spark, tables))
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, size):
    vectors = {vec_id: [1.0, -vec_id * vec_id] for vec_id in range(size)}
    df = embeddings(spark, vectors.items())
    top_products_df = impact_search.top_inner_products(
        impact_search.build_impact_index(df), df
    )
    assert_same_rows(top_products_df, brute_force_top_k(vectors, vectors, 10, product))
    neighbours_df = nearest.nearest_neighbours(nearest.build_graph_index(df), df)
    assert_same_rows(neighbours_df, brute_force_top_k(vectors, vectors, 5, cosine))


def test_stack_height_respects_task_size_and_parallelism():
    assert (
        vector_shards.stack_height(10**9, vector_shards.STACK_COMPONENTS // 16, 1000)
        == 16
    )
    assert (
        vector_shards.stack_height(10**9, vector_shards.STACK_COMPONENTS * 2, 1000) == 1
    )
    assert vector_shards.stack_height(1500, 64, 1000) == 1


def test_results_merged_within_shard_stacks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_shards, "stack_height", lambda *args: 3)
    vectors = make_edge_case_vectors(200)
    df = embeddings(spark, vectors.items())
    query_ids = [vec_id for vec_id in vectors if vec_id % 7 == 0]
    query_df = df.where("vec_id % 7 = 0")
    impact_index = impact_search.build_impact_index(df, shard_rows=45)
    top_products_df = impact_search.top_inner_products(impact_index, query_df, 4)
    assert_same_rows(top_products_df, brute_force_top_k(vectors, query_ids, 4, product))
    neighbours_df = nearest.nearest_neighbours(
        nearest.build_graph_index(df, shard_rows=45), query_df
    )
    assert_same_rows(neighbours_df, brute_force_top_k(vectors, query_ids, 5, cosine))
