"""A merge-on-read Parquet table with exactly-once merges whose cost scales with the batch size.

Each micro-batch is written once, as a *part*, and parts are merged at read time. A small commit
file lists the active parts, so readers only see complete batches. Parts are immutable and are
never moved.

To keep the part count logarithmic, the newest parts are compacted when their combined size reaches
that of the preceding part. A row is therefore rewritten at most once per doubling of the data.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.runtime import create_literal_df
from cohortwise.sources.files import (
    exists,
    iter_file_names,
    write_text_atomically,
    read_text,
    get_size_bytes,
    touch,
)

MIN_PARTS_TO_COMPACT = 8


def find_compaction_start(sizes: Sequence[int]) -> int | None:
    """Return the index of the oldest part no larger than all later parts combined, or ``None``.

    Only indexes that leave at least ``MIN_PARTS_TO_COMPACT`` parts to compact are considered.
    """
    candidates = range(len(sizes) - MIN_PARTS_TO_COMPACT + 1)
    return next(
        (start for start in candidates if sizes[start] <= sum(sizes[start + 1 :])), None
    )


class MergedTable:
    """The table at ``path`` as of its latest commit. Concurrent writers are not supported.

    Stored rows have the columns in ``schema`` plus the ``version`` of the commit that added them.
    ``resolve`` merges these rows, preserves their schema, and must be safe to reapply to its output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.resolve = resolve
        self.schema = f"{schema}, version bigint"
        if exists(spark, path) and not exists(spark, f"{path}/commits"):
            raise FileExistsError(f"{path} is not a merged table")
        self.version = max(
            map(int, iter_file_names(spark, f"{path}/commits")), default=0
        )
        self.state = {"batches": {}, "parts": []}
        if self.version:
            self.state = json.loads(read_text(spark, f"{path}/commits/{self.version}"))

    def read(self) -> DataFrame:
        """Return the merged rows of all active parts."""
        return self._resolved(self.state["parts"]).drop("version")

    def merge(self, changes: DataFrame, batch_id: int, progress: str) -> None:
        """Merge a micro-batch of the query checkpointed at ``progress``, unless already committed."""
        query_id = json.loads(read_text(self.spark, f"{progress}/metadata"))["id"]
        if self.state["batches"].get(query_id, -1) >= batch_id:
            return
        touch(self.spark, f"{self.path}/commits/_started")
        version = self.version + 1
        new_part = self._write(
            changes.withColumn("version", F.lit(version).cast("bigint"))
        )
        parts = [*self.state["parts"], new_part]
        if (
            start := find_compaction_start([part["bytes"] for part in parts])
        ) is not None:
            parts[start:] = [self._write(self._resolved(parts[start:]))]
        state = {
            "batches": self.state["batches"] | {query_id: batch_id},
            "parts": parts,
        }
        write_text_atomically(
            self.spark, f"{self.path}/commits/{version}", json.dumps(state)
        )
        self.version, self.state = version, state

    def _write(self, rows: DataFrame) -> dict:
        name = f"parts/{self.version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{name}")
        return {
            "name": name,
            "bytes": get_size_bytes(self.spark, f"{self.path}/{name}"),
        }

    def _resolved(self, parts: Sequence[dict]) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        part_paths = (f"{self.path}/{part['name']}" for part in parts)
        rows = self.spark.read.schema(self.schema).parquet(*part_paths)
        return self.resolve(rows).select(rows.columns)
