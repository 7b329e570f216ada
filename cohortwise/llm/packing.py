"""Shard documents with vector bin packing, balancing bytes, tokens and rows together.

Groups of identical texts are assigned greedily, each to the shard whose residual capacity has the
highest dot product with its demand (Panigrahy et al., 2011). The algorithm is sequential, so it
runs in independent partitions called *lanes*. The few heavy groups are packed first, in one lane.
The rest are hash-partitioned into lanes of bounded size, each of which packs its groups into an
equal share of the remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.frames import (
    column,
    constant,
    hash_bucket,
    row_key,
    lookup_rows_by_key,
    running_total,
    salted_join,
    word_count,
)
from cohortwise.runtime import collect_bounded, materialise

MEASURES = ("size", "tokens", "rows")
# A group is heavy if it exceeds 1 / HEAVY_PARTS of a lane's share of a shard in any measure.
HEAVY_PARTS = 8
# It must also exceed 1 / MAX_HEAVY_PARTS of a whole shard, which bounds the number of heavy groups.
MAX_HEAVY_PARTS = 1024
PIECES_PER_SHARD = 8
# Total byte overflow allowed across all bins, as a fraction of one bin. Helps balance row counts.
OVERFLOW = 0.005


def _packing_order(demands: np.ndarray) -> np.ndarray:
    """Order the largest demands first and the smallest last, keeping the rest in input order.

    A full sort would present demands of only one shape at a time. With mixed demands, a bin low on
    row capacity can take long texts and a bin low on byte capacity can take short ones.
    """
    sizes = demands.sum(axis=1)
    lower, upper = np.quantile(sizes, [0.3, 0.9])
    return np.argsort(
        -np.where((lower < sizes) & (sizes < upper), lower, sizes), kind="stable"
    )


def place(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Assign each demand to a bin. Both inputs are fractions of a full bin, with bytes in column 0.

    Among bins with enough byte capacity, choose the one with the highest dot product. If the demand
    fits in none, fall back to the bin with the most remaining bytes.
    """
    residual = capacities.copy()
    bins = np.empty(len(demands), np.int32)
    free_bytes = residual[:, 0]
    slack = OVERFLOW * capacities[:, 0].mean() / len(capacities)
    for item in _packing_order(demands):
        demand = demands[item]
        fits = free_bytes >= demand[0] - slack
        best = np.where(fits, residual @ demand, -np.inf).argmax()
        bins[item] = best = best if fits[best] else free_bytes.argmax()
        residual[best] -= demand
    return bins


def _measure_sums() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES]


def _split_oversized(rows: DataFrame, shard_bytes: float, shards: int) -> DataFrame:
    """Salt the key of each group larger than a shard to split it into groups that fit."""
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size"))
    oversized = collect_bounded(
        sizes.where(F.col("size") > shard_bytes), shards, "large groups"
    )
    counts = {
        str(key): math.ceil(PIECES_PER_SHARD * size / shard_bytes)
        for key, size in oversized
    }
    splits = F.try_element_at(
        constant(counts, "map<string,long>"), F.col("group").cast("string")
    )
    return rows.withColumn("group", F.xxhash64("group", F.pmod("draw", splits)))


def _pack_lanes(
    groups: DataFrame, lanes: int, shard_capacity: np.ndarray, residual: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to every group.

    ``residual`` is each shard's remaining capacity, as a fraction of ``shard_capacity``.
    """

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in MEASURES])
            / shard_capacity
        )
        capacities = (
            residual * demands.sum(axis=0) / np.maximum(residual.sum(axis=0), 1e-12)
        )
        # Break ties in a different order per lane so remainders do not skew the same shards.
        order = np.random.default_rng(lane["lane"][0].as_py()).permutation(
            len(residual)
        )
        shard_ids = order[place(demands, capacities[order])].astype(np.int32)
        return lane.drop_columns("lane").append_column("shard", pa.array(shard_ids))

    by_lane = groups.withColumn("lane", F.pmod("group", F.lit(lanes))).groupBy("lane")
    return by_lane.applyInArrow(
        pack_lane, "group long, size long, tokens long, rows long, shard int"
    )


def _assign(
    docs: DataFrame, shards: int, id_column: str, text_column: str, lane_rows: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialise(
        docs.select(
            column(id_column).alias("id"),
            row_key(id_column, text_column).alias("row_key"),
            F.xxhash64(column(text_column)).alias("group"),
            (
                F.coalesce(F.octet_length(column(text_column)), F.lit(0)).cast("long")
                + 1
            ).alias("size"),
            word_count(column(text_column)).alias("tokens"),
            F.crc32(column(text_column).cast("binary")).alias("text_crc32"),
        )
    ).withColumns({"rows": F.lit(1), "draw": F.xxhash64("row_key")})
    totals = np.array(rows.agg(*_measure_sums()).first())
    shard_capacity = np.maximum(totals, 1) / shards
    lanes = max(math.ceil(totals[-1] / lane_rows), 1)
    rows = _split_oversized(rows, float(shard_capacity[0]), shards)
    groups = materialise(rows.groupBy("group").agg(*_measure_sums()))

    demands = [
        F.col(name) / float(limit)
        for name, limit in zip(MEASURES, shard_capacity, strict=True)
    ]
    is_heavy = F.greatest(*demands) > 1 / min(HEAVY_PARTS * lanes, MAX_HEAVY_PARTS)
    residual = np.ones((shards, len(MEASURES)))
    heavy = materialise(
        _pack_lanes(groups.where(is_heavy), 1, shard_capacity, residual.copy())
    )
    for shard, *load in collect_bounded(
        heavy.groupBy("shard").agg(*_measure_sums()), shards, "shards"
    ):
        residual[shard] = np.maximum(1 - np.array(load) / shard_capacity, 0)
    light = _pack_lanes(groups.where(~is_heavy), lanes, shard_capacity, residual)

    assignments = heavy.unionByName(light).select("group", "shard")
    rows = materialise(
        salted_join(rows, assignments, ["group"], F.col("draw")).drop("group")
    )
    return running_total(
        rows, ["shard"], ["draw"], hash_bucket(F.col("draw")), F.lit(1), "slot"
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    lane_rows: int = 50_000,
) -> DataFrame:
    """Return a manifest with id, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.

    Size is the text's UTF-8 byte length plus one, and tokens are words. Shards are balanced by size
    first, then by token and row counts as far as possible. Identical texts share a shard unless
    their total size exceeds one shard, in which case they are split by id. Slots are consecutive
    from 0 within each shard, in shuffled order. The result is independent of input partitioning.

    Null texts form one group, each with size 1 and a null checksum. Rows with null or duplicate ids
    each get a slot. Size ties are broken by a hash of the text. Other columns are ignored, and
    empty input produces an empty result.
    """
    return _assign(docs, shards, id_column, text_column, lane_rows).select(
        F.col("id").alias(id_column), "size", "tokens", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    lane_rows: int = 50_000,
) -> None:
    """Write the documents as Parquet to a new ``output_dir``, sharded as in `assign_shards`.

    Each ``shard=N`` partition contains files of consecutive slots. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    assignments = _assign(docs, shards, id_column, text_column, lane_rows).select(
        "row_key", "shard", "slot"
    )
    sharded_docs = lookup_rows_by_key(
        docs, row_key(id_column, text_column), assignments
    )
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
