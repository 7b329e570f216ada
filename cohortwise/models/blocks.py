"""Training rows cached on the executors as NumPy blocks, for iterative model fitting.

Duplicate rows are first aggregated into one weighted row, so the cost of a pass scales with the
number of distinct rows and duplicates cause no skew. A pass maps each block to a fixed-size
statistic and tree-reduces the results. Large statistics stay on the executors, in a :class:`Tally`.

This is the only module that uses the RDD API. A fit runs hundreds of passes over the same cached
blocks, and planning a query for each would cost more than the pass itself. The rows are cached
once, in compact dtypes. Margins change between passes, so they use a small co-partitioned RDD.
"""

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.runtime import materialise, parallelism

MIN_TASK_ROWS = 65_536
MAX_TASK_ROWS = 4_000_000

_MIN_TASKS = 2
_BATCHES_PER_BLOCK = 8
_UPDATES_PER_CHECKPOINT = 10
_MERGES_PER_TASK = 32
_GC_FREEZE_THRESHOLD = 20_000


class Block(NamedTuple):
    """Distinct training rows, one per column of ``values``, with labels, weights and margins."""

    values: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    margins: np.ndarray | float = 0.0


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_BLOCK):
        *values, labels, weights = (
            column.to_numpy() for column in pa.Table.from_batches(group)
        )
        arrays = (np.stack(values), labels, weights)
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], names=Block._fields[:3]
        )


class PrepickledFunction:
    """A function wrapper that pickles once and reuses the bytes for every pass."""

    def __init__(self, function: Callable):
        self._function = function

    @cached_property
    def _pickled(self) -> bytes:
        return cloudpickle.dumps(self._function)

    def __call__(self, *arguments):
        return self._function(*arguments)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _cache_unbatched(rdd: RDD) -> RDD:
    """Persist with a batch size of 1, so RDDs can be zipped without reserialising in Python."""
    unbatched = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return unbatched.persist(StorageLevel.MEMORY_AND_DISK)


def _freeze_gc(blocks: Iterator[Block]) -> Iterator[Block]:
    """Exclude long-lived objects from garbage collection and return ``blocks`` unchanged.

    Workers run GC after every task, and scanning imported modules takes longer than a short pass.
    """
    if len(gc.get_objects(generation=2)) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
    return blocks


def _concat_blocks(blocks: Iterable[Block]) -> list[Block]:
    fields = [np.hstack(parts) for parts in zip(*(block[:3] for block in blocks))]
    return [Block(*fields)] if fields else []


def _to_sparse(sums: np.ndarray) -> tuple:
    """Encode an array for transfer as (shape, non-zero bitmask, non-zero values)."""
    nonzero = sums != 0
    return sums.shape, np.packbits(nonzero), sums[nonzero]


def _sum_to_dense(parts: Sequence[tuple]) -> np.ndarray:
    """Sum sparse arrays of the same shape, in order, into a dense array."""
    total = np.zeros(parts[0][0])
    for _, bitmask, values in parts:
        total.reshape(-1)[np.flatnonzero(np.unpackbits(bitmask).view(bool))] += values
    return total


@PrepickledFunction
def _add_sparse(*parts: tuple) -> tuple:
    return _to_sparse(_sum_to_dense(parts))


def _sum_blocks(statistic: Callable, blocks: Iterable[Block]) -> Iterator[np.ndarray]:
    """Yield the sum of ``statistic`` over a partition's blocks, or nothing if it is empty."""
    block_stats = map(statistic, blocks)
    for first in block_stats:
        yield reduce(operator.add, block_stats, first)


@PrepickledFunction
def _sparse_task_sum(statistic: Callable, blocks: Iterable[Block]) -> Iterator[tuple]:
    return map(_to_sparse, _sum_blocks(statistic, blocks))


def _split_by_key(
    sums: np.ndarray, lengths: Mapping[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(lengths, np.split(sums, np.cumsum(list(lengths.values()))[:-1]))


@PrepickledFunction
def _task_totals(
    statistic: Callable, lengths: Mapping[int, int], turn: int, blocks: Iterable[Block]
) -> Iterator[tuple[int, int, np.ndarray]]:
    for total in _sum_blocks(statistic, blocks):
        yield from ((key, turn, sums) for key, sums in _split_by_key(total, lengths))


@PrepickledFunction
def _partition_totals(
    n_keys: int, merges: int, task: int, totals: Iterable[tuple]
) -> Iterator[tuple]:
    """Pair a task's partial sum for each (key, pass) with its target shuffle partition."""
    for key, pass_id, sums in totals:
        yield task // merges * n_keys + key, (key, pass_id, task, _to_sparse(sums))


def _merge_totals(shares: Iterable[tuple]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Merge partial sums by key and pass, in task order so that rounding is deterministic."""
    sorted_records = sorted(
        (record for _, record in shares), key=operator.itemgetter(0, 1, 2)
    )
    for (key, pass_id), group in groupby(sorted_records, operator.itemgetter(0, 1)):
        yield key, pass_id, _sum_to_dense([record[-1] for record in group])


@PrepickledFunction
def _finalise_totals(
    conclusions: Mapping[int, Callable], key: int, shares: Iterable[tuple]
) -> list:
    totals = [sums for _, _, sums in _merge_totals(shares)]
    return [(key, conclusions[key](totals))] if key in conclusions else []


class TrainingBlocks:
    """Cached training blocks for one fit. Use as a context manager to unpersist them on exit.

    ``columns`` must be finite and ``label`` must be 0 or 1. ``value_type`` is ``double`` or
    ``short``. ``min_task_rows`` is the row count that justifies the overhead of another task.
    ``rows`` and ``positives`` are counts of the input before deduplication.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        value_type: str = "double",
        min_task_rows: int = MIN_TASK_ROWS,
    ):
        validated_label = F.when(
            F.col(label).isin(0, 1), F.col(label).cast("byte")
        ).otherwise(F.raise_error(F.lit(f"{label} must be 0 or 1")))
        distinct_df = materialise(
            df.select(
                *(F.col(name).cast(value_type) for name in columns),
                validated_label.alias(label),
            )
            .groupBy(*columns, label)
            .agg(F.count("*").cast("double").alias("_weight"))
        )
        n_distinct, n_rows, n_positives = distinct_df.agg(
            F.count("*"), F.sum("_weight"), F.sum(F.col("_weight") * F.col(label))
        ).first()
        self.rows = n_rows or 0.0
        self.positives = n_positives or 0.0
        target_tasks = min(math.ceil(n_distinct / min_task_rows), parallelism(df))
        self.tasks = max(
            _MIN_TASKS, target_tasks, math.ceil(n_distinct / MAX_TASK_ROWS)
        )
        self.rows_per_task = math.ceil(n_distinct / self.tasks)
        n_columns = len(columns)

        def unpack_block(row) -> Block:
            values = np.frombuffer(row[0], value_type).reshape(n_columns, -1)
            weights = np.frombuffer(row[2])
            counts = weights.astype(np.min_scalar_type(int(weights.max())))
            return Block(values, np.frombuffer(row[1], np.int8), counts)

        # Hash partitioning and sorting keep the blocks and their sums deterministic on recompute.
        self._blocks = _cache_unbatched(
            distinct_df.repartition(self.tasks, *columns)
            .sortWithinPartitions(*columns, label)
            .mapInArrow(_pack_blocks, "values binary, labels binary, weights binary")
            .rdd.map(unpack_block)
        )
        # Truncate the lineage so that the query plan is not serialised with every pass.
        self._blocks.checkpoint()
        self._current = self._blocks.mapPartitions(_freeze_gc)
        self._margins: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> "TrainingBlocks":
        return self

    def __exit__(self, *exc_info) -> None:
        for rdd in (self._blocks, *self._margins):
            rdd.unpersist()

    def total(self, statistic: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all blocks. Requires at least one block."""
        depth = math.ceil(math.log(self.tasks, _MERGES_PER_TASK))
        parts = self._current.mapPartitions(partial(_sparse_task_sum, statistic))
        result = _sum_to_dense(
            [parts.treeReduce(_add_sparse, depth)] if depth > 1 else parts.collect()
        )
        self._drop_old_margins()
        return result

    def _drop_old_margins(self) -> None:
        while len(self._margins) > 1:
            self._margins.pop(0).unpersist()

    def total_by_key(
        self,
        statistics: Callable[[Block], Iterator[tuple[int, np.ndarray]]],
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalise: Callable[[np.ndarray], object],
    ) -> dict:
        """Reduce statistics by key on the executors and collect only the ``finalise`` results.

        Each partition's blocks are concatenated first, so it emits a single statistic per key.
        """
        sums = (
            self._current.mapPartitions(_concat_blocks)
            .flatMap(statistics)
            .reduceByKey(combine, self.tasks)
        )
        return sums.mapValues(finalise).collectAsMap()

    def update_margins(self, margin_fn: Callable[[Block], np.ndarray]) -> None:
        """Update each block's margins lazily, in the next pass. Only the margins are re-cached."""
        margins = _cache_unbatched(self._current.map(margin_fn))
        self._margins.append(margins)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            margins.checkpoint()
        pairs = self._blocks.zip(margins).mapPartitions(_freeze_gc)
        self._current = pairs.map(lambda pair: pair[0]._replace(margins=pair[1]))


class Tally:
    """Per-key sums over a few passes, for keys in ``range(n_keys)``. Use as a context manager.

    Sums are shuffled by key and stay in the shuffle files, where later passes reuse them. Only the
    finalised results reach the driver. The exception is a table small enough for the minimum number
    of tasks, whose two sparse partial sums are faster to collect than to shuffle.
    """

    def __init__(self, blocks: TrainingBlocks, n_keys: int):
        self._blocks, self._n_keys = blocks, n_keys
        self._shuffled: list[RDD] = []
        self._gathered: list[list[np.ndarray]] = [[] for _ in range(n_keys)]

    def __enter__(self) -> "Tally":
        return self

    def __exit__(self, *exc_info) -> None:
        for rdd in self._shuffled:
            rdd.cleanShuffleDependencies()

    def add(
        self,
        statistic: Callable[[Block], np.ndarray],
        lengths: Mapping[int, int],
        conclusions: Mapping[int, Callable[[list[np.ndarray]], object]],
    ) -> dict:
        """Run a pass and return each key's finalised result.

        ``statistic`` returns one section per key, concatenated, with row counts from ``lengths``.
        ``conclusions`` maps each key to a finaliser that receives its sums from all passes so far.
        """
        if self._blocks.tasks <= _MIN_TASKS:
            for key, sums in _split_by_key(self._blocks.total(statistic), lengths):
                self._gathered[key].append(sums)
            return {
                key: finalise(self._gathered[key])
                for key, finalise in conclusions.items()
            }

        totals_fn = partial(_task_totals, statistic, lengths, len(self._shuffled))
        self._shuffled.append(
            self._by_key(self._blocks._current.mapPartitions(totals_fn))
        )
        # A union of co-partitioned RDDs preserves their partitioning.
        parts = reduce(RDD.union, self._shuffled)
        results = parts.mapPartitionsWithIndex(
            partial(_finalise_totals, conclusions)
        ).collectAsMap()
        self._blocks._drop_old_margins()
        return results

    def _by_key(self, totals: RDD) -> RDD:
        """Shuffle sums into one partition per key, tree-aggregating if there are many tasks."""
        n_groups = self._blocks.tasks
        group_size = _MERGES_PER_TASK
        while True:
            n_groups = math.ceil(n_groups / _MERGES_PER_TASK)
            key_fn = partial(_partition_totals, self._n_keys, group_size)
            shuffled = totals.mapPartitionsWithIndex(key_fn).partitionBy(
                n_groups * self._n_keys, int
            )
            if n_groups == 1:
                return shuffled
            # After the first round, each group has one partition per key.
            totals = shuffled.mapPartitions(_merge_totals)
            group_size = _MERGES_PER_TASK * self._n_keys
