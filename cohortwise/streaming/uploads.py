"""Streaming ingestion of measurement files uploaded by sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.functions.gaps import null_count
from cohortwise.operators.parsing import parse_typed_lines
from cohortwise.plans.ingest import select_valid_lines, to_stored_lines
from cohortwise.plans.prepare import CLEANED_COLUMNS, reduce_to_features
from cohortwise.schema import MEASUREMENT_TYPES
from cohortwise.sources.csv_lines import split_upload_lines
from cohortwise.sources.tables import MEASUREMENT_SCHEMA
from cohortwise.streaming.control import read_parquet_stream, start
from cohortwise.streaming.merged_table import MergedTable

_LINES_SCHEMA = (
    "file_id bigint, line_no int, glucose int, insulin int, bmi double, age int, outcome int, "
    "complete boolean, error string, file_name string, text string, verdict string"
)
_VERSIONS_SCHEMA = (
    f"file_name string, line_no int, file_id bigint, {MEASUREMENT_SCHEMA}, "
    "written_at timestamp_ntz, error string"
)


def ingest_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Append features from new uploads, flagging missing values and quarantining invalid lines.

    Valid and quarantined lines are partitions of one sink, so each batch commits both atomically.
    """
    lines = split_upload_lines(read_parquet_stream(spark, source, "raw_files"))
    features = reduce_to_features(parse_typed_lines(lines, MEASUREMENT_TYPES))
    flagged = features.withColumn("complete", null_count(CLEANED_COLUMNS) == 0)
    output_lines = to_stored_lines(flagged, [*CLEANED_COLUMNS, "complete"])
    writer = output_lines.writeStream.format("parquet").partitionBy("verdict")
    return start(spark, writer.option("path", f"{output}/lines"), progress, continuous)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid lines written by :func:`ingest_uploads`."""
    return select_valid_lines(
        spark.read.schema(_LINES_SCHEMA).parquet(f"{output}/lines")
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the rows of each file's latest version.

    Every version has one marker row with a null ``line_no``.
    """
    latest = F.max(F.struct("written_at", "file_id", "version")).alias("latest")
    latest_versions = rows.where(F.isnull("line_no")).groupBy("file_name").agg(latest)
    return rows.join(
        latest_versions.select("latest.*"), ["file_id", "version"], "left_semi"
    )


def _version_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark, f"{output}/measurements", _VERSIONS_SCHEMA, _get_latest_versions
    )


def merge_uploads(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Maintain the valid lines of each file's latest version, regardless of arrival order."""
    table = _version_table(spark, output)

    def merge_batch(uploads: DataFrame, batch_id: int) -> None:
        uploads = uploads.where(F.isnotnull("csv_text"))
        lines = parse_typed_lines(split_upload_lines(uploads), MEASUREMENT_TYPES).drop(
            "indexed", "text"
        )
        rows = lines.unionByName(uploads.drop("csv_text"), allowMissingColumns=True)
        table.merge(rows.distinct(), batch_id, progress)

    writer = read_parquet_stream(spark, source, "raw_files").writeStream.foreachBatch(
        merge_batch
    )
    return start(spark, writer, progress, continuous)


def read_current_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the current valid lines from the table maintained by :func:`merge_uploads`."""
    rows = _version_table(spark, output).read()
    return rows.where(F.isnotnull("line_no") & F.isnull("error")).drop(
        "written_at", "error"
    )
