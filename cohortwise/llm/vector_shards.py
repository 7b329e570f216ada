"""Shared vector search utilities: an index of bounded-size shards, searched by blocks of queries.

An index is a table with one row of flat arrays per shard, so it can be written as Parquet and
searched later. Each task holds one bounded group of shards (a stack) and one query block,
regardless of the data size.

Rows are excluded if their id or vector is null, or a component is null or not finite. Rows are
deduplicated by id, with a hash of the vector as the tie-breaker. Shorter vectors are zero-padded.
Other columns are ignored. An empty index or query table produces empty output.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import position_in_run, find_runs
from cohortwise.llm.frames import column
from cohortwise.runtime import materialise, parallelism

MAX_PARTITIONS = 100_000
# Maximum number of vector components across the shards searched by one task.
STACK_COMPONENTS = 1 << 23

Arrays = dict[str, np.ndarray]


def select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Select ``id`` and ``vector`` from valid rows. Floats are upcast only inside tasks."""
    is_float32 = df.select(column(vector)).dtypes[0][1] == "array<float>"
    rows = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    return rows.where(
        F.isnotnull("id") & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad ``matrix`` to ``width`` columns."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their vectors."""
    rows = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
    rows = rows.take(find_runs(rows["id"].to_numpy())[0])
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    )
    return rows["id"].to_numpy(), matrix


def _partition_by_id(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Hash rows by id into buckets of about ``size`` rows, so duplicate vectors spread evenly."""
    n_buckets = max(math.ceil(rows.count() / size), 1)
    bucket = F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
    return rows.withColumns({name: bucket, "digest": F.xxhash64("vector")}), n_buckets


def build_shards(
    rows: DataFrame,
    shard_rows: int,
    build_fn: Callable[[np.ndarray], Arrays],
    schema: str,
) -> DataFrame:
    """Build one row per shard, with its number, its ``ids`` and the arrays from ``build_fn``."""

    def build_index_row(table: pa.Table) -> pa.Table:
        ids, matrix = _to_matrix(table)
        list_columns = {
            name: pa.ListArray.from_arrays([0, values.size], values.ravel())
            for name, values in {"ids": ids, **build_fn(matrix)}.items()
        }
        return pa.table({"shard": table["shard"][:1], **list_columns})

    sharded, n_shards = _partition_by_id(rows, shard_rows, "shard")
    by_shard = sharded.repartition(min(2 * n_shards, MAX_PARTITIONS), "shard").groupBy(
        "shard"
    )
    return materialise(
        by_shard.applyInArrow(build_index_row, f"shard int, ids array<long>, {schema}")
    )


def stack_height(n_searches: int, shard_components: int, n_cores: int) -> int:
    """Return the number of shards that share one copy of a query block.

    This is as many as fit in a task without leaving cores idle.
    """
    return max(
        min(STACK_COMPONENTS // max(shard_components, 1), n_searches // (2 * n_cores)),
        1,
    )


def _top_k_matches(matches: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("id", "ascending"),
    ]
    matches = matches.sort_by(sort_keys)
    return matches.filter(position_in_run(matches["query_id"].to_numpy()) < k)


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: Callable[[Arrays, np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
    score_type: str,
) -> DataFrame:
    """Search all shards and return ``query_id``, ``rank`` (1 to ``k``), ``id`` and ``score``.

    ``search_fn(shard, query ids, query vectors)`` returns query ids, ids and scores. Matches are
    ranked by descending score, then ascending id. Each task searches a stack of shards and merges
    their matches, so queries and matches are shuffled once per stack. How shards are grouped into
    stacks never changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(stack: pa.Table, block: pa.Table) -> pa.Table:
        top_k = schema.empty_table()
        if not len(block):
            return top_k
        query_arrays = _to_matrix(block)
        array_columns = set(stack.column_names) - {"shard", "stack", "block"}
        for shard in stack.to_batches(max_chunksize=1) if len(stack) else ():
            arrays = {name: shard[name].flatten().to_numpy() for name in array_columns}
            shard_matches = pa.table(
                list(search_fn(arrays, *query_arrays)), schema=schema
            )
            top_k = _top_k_matches(pa.concat_tables([top_k, shard_matches]), k)
        return top_k

    def replicate_and_group(df: DataFrame, name: str, n_copies: int):
        replicated = df.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        n_partitions = min(2 * n_stacks * n_blocks, MAX_PARTITIONS)
        return replicated.repartition(n_partitions, "stack", "block").groupBy(
            "stack", "block"
        )

    arrow_type = {"long": "int64", "double": "float64"}[score_type]
    schema = pa.schema(
        {"query_id": "int64", "id": "int64", "score": arrow_type}.items()
    )
    n_shards, max_components = index.agg(F.count("*"), F.max(F.size("vectors"))).first()
    query_blocks, n_blocks = _partition_by_id(queries, block_rows, "block")
    shards_per_stack = stack_height(
        n_shards * n_blocks, max_components or 0, parallelism(index)
    )
    n_stacks = max(math.ceil(n_shards / shards_per_stack), 1)
    stacked = index.withColumn("stack", F.col("shard") % n_stacks)
    cogrouped = replicate_and_group(stacked, "block", n_blocks).cogroup(
        replicate_and_group(query_blocks, "stack", n_stacks)
    )
    matches = cogrouped.applyInArrow(
        search_block, f"query_id long, id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
