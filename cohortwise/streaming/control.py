"""Helpers to read and start streams, and to backfill them from stored tables."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortwise.runtime import new_shared_path, parallelism
from cohortwise.sources.files import exists, move, get_size_bytes
from cohortwise.sources.tables import SCHEMAS

# Process a backlog in micro-batches of about one scan split per core.
_BATCH_BYTES_PER_CORE = 128 * 2**20

# Each backfill chunk has one file per core, unless the files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 10_000

# Use RocksDB to keep state with one entry per input key on disk, off the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Low-cardinality state would leave nearly all shuffle partitions empty on a large cluster.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def read_parquet_stream(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``source`` using the declared schema of ``table_name``."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("recursiveFileLookup", True).parquet(source)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress: str,
    continuous: bool,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query. It clones the session on startup, so ``settings`` apply only to this query."""
    if not continuous:
        writer = writer.trigger(availableNow=True)
    with _override_conf(spark, settings or {}):
        return writer.option("checkpointLocation", progress).start()


def _assign_chunks(
    df: DataFrame, num_chunks: int, chunks_per_split: int, order: str | None
) -> DataFrame:
    """Add the chunk ID column ``_piece``, based on ranges of ``order``.

    Without ``order``, each scan split is hashed across ``chunks_per_split`` chunks.
    """
    if order is None:
        split_hash = F.hash("_metadata.file_path", "_metadata.file_block_start").cast(
            "long"
        )
        salt = F.pmod(
            F.xxhash64("_metadata.file_path", "_metadata.row_index"),
            F.lit(chunks_per_split),
        )
        return df.withColumn("_piece", F.pmod(split_hash + salt, F.lit(num_chunks)))
    bounds = df.approxQuantile(
        order, [i / num_chunks for i in range(1, num_chunks)], 0.05 / num_chunks
    )
    exceeded_bounds = F.filter(
        F.lit(bounds).cast("array<double>"), lambda bound: F.col(order) > bound
    )
    return df.withColumn("_piece", F.size(exceeded_bounds)).hint("rebalance", "_piece")


def backfill(
    df: DataFrame,
    path: str,
    job: Callable[..., StreamingQuery],
    min_batches: int = 3,
    order: str | None = None,
) -> None:
    """Replay all rows of ``df``, stored at ``path``, through a streaming job in chunks.

    A single scan splits the table into at least ``min_batches`` chunks, each about half the maximum
    micro-batch size. Chunks are moved into a new source directory one at a time, and the job is
    restarted for each. Rows are range-partitioned by the numeric, non-null column ``order`` if
    given, and otherwise distributed independently of their values. Any input file layout works.
    """
    spark = df.sparkSession
    num_cores = parallelism(df)
    num_chunks = max(
        min_batches,
        math.ceil(
            2 * get_size_bytes(spark, path) / (_BATCH_BYTES_PER_CORE * num_cores)
        ),
    )
    num_rows = df.count()
    staging_dir = new_shared_path(spark, "backfill")
    writer = _assign_chunks(df, num_chunks, min_batches, order).write.partitionBy(
        "_piece"
    )
    writer.option(
        "maxRecordsPerFile",
        max(num_rows // (num_chunks * num_cores), _MIN_ROWS_PER_FILE),
    )
    writer.parquet(f"{staging_dir}/waiting")
    if not num_rows:
        df.write.parquet(f"{staging_dir}/waiting/_piece=0")
    for chunk_id in range(num_chunks):
        if exists(spark, chunk_path := f"{staging_dir}/waiting/_piece={chunk_id}"):
            move(spark, chunk_path, f"{staging_dir}/inbox/{chunk_id}")
            job(source=f"{staging_dir}/inbox").awaitTermination()
