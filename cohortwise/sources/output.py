"""Manage a job's output directory."""

import uuid
from datetime import UTC, datetime

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from cohortwise.schema import CSV_HEADERS
from cohortwise.sources.csv_tables import read_csv, write_csv
from cohortwise.sources.files import exists, move, touch
from cohortwise.sources.model_store import load_model, save_model


class Output:
    """The output directory for a single run, with one named subdirectory per result.

    Each writer returns its result read back from storage, so downstream steps use the persisted
    data and never recompute it.

    A rerun replaces results from previous runs and refuses to replace anything else. Previous
    results are archived under ``_replaced``, so a run only overwrites its own output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        """Return the output path for the result ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table."""
        path = self.claim(name)
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame, indexed: bool = False) -> DataFrame:
        """Write CSV using ``CSV_HEADERS``. If ``indexed``, the first column is the index."""
        path = self.claim(name)
        write_csv(
            df, path, CSV_HEADERS, df.columns[0] if indexed else None, mode="overwrite"
        )
        return read_csv(self.spark, path, df.schema)

    def model(self, name: str, model: Transformer) -> Transformer:
        """Save a fitted model."""
        path = self.claim(name)
        save_model(model, path, overwrite=True)
        return load_model(self.spark, path)

    def claim(self, name: str) -> str:
        """Reserve and return a result's path, archiving any output from a previous run."""
        path = self.path(name)
        marker_path = self.path(f"_results/{name}")
        if name not in self._own and exists(self.spark, path):
            if not exists(self.spark, marker_path):
                raise FileExistsError(f"{path} is not the result of an earlier run")
            move(self.spark, path, self.path(f"_replaced/{self._run}/{name}"))
        touch(self.spark, marker_path)
        self._own.add(name)
        return path
