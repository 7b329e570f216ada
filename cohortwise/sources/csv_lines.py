"""Read uploaded CSV files into a DataFrame of numbered lines.

Spark's CSV reader does not expose line numbers, which uploaders need to locate invalid lines.
Both readers here return one row per non-empty line after the header, with ``file_id``,
``file_name``, ``line_no`` (the header is 1), ``text``, and ``indexed``, which is true if the file's
first header cell is empty.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.operators.ranking import with_row_index
from cohortwise.runtime import materialise
from cohortwise.sources.files import iter_file_names
from cohortwise.sources.tables import read_as

LINE_KEY = ("file_id", "line_no")

# Size in bytes. Parsing a text larger than a scan split in one task would create a straggler.
OVERSIZED_TEXT = 128 * 2**20
_LINES_PER_CHUNK = 4_096

# Per-file and per-split tables are broadcast up to this size. Larger ones use a shuffle join.
_MAX_BROADCAST_ROWS = 2_000_000

# A row-wise transformation that adds typed columns and ``error`` to lines.
Parser = Callable[[DataFrame], DataFrame]


def _starts_with_empty_cell(text: Column) -> Column:
    return text.rlike(r'\A[ "]*+(?:,|\r?\n|\z)')


def _explode_lines(uploads: DataFrame) -> DataFrame:
    text = F.col("csv_text")
    passthrough_cols = [name for name in uploads.columns if name != "csv_text"]
    return (
        uploads.withColumn("indexed", _starts_with_empty_cell(text))
        .select(
            *passthrough_cols,
            "indexed",
            F.posexplode(F.split(text, r"\r?\n")).alias("line_no", "text"),
        )
        .where((F.col("line_no") > 0) & (F.col("text") != ""))
        .withColumn("line_no", F.col("line_no") + 1)
    )


def split_upload_lines(uploads: DataFrame) -> DataFrame:
    """Split ``csv_text`` into lines, for a batch or stream with one whole file per row.

    Only lines from oversized texts are repartitioned, in chunks. Other lines are not shuffled.
    """
    is_oversized = F.octet_length("csv_text") > OVERSIZED_TEXT
    chunk = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    repartitioned = _explode_lines(uploads.where(is_oversized)).repartition(
        "file_id", chunk
    )
    return _explode_lines(uploads.where(~is_oversized)).union(repartitioned)


def _scan_text_files(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.text(source, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )


def _get_file_metadata(raw_lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``n_lines``, ``indexed`` and ``dangling`` for each file.

    ``dangling`` holds the last line if it ends in a bare CR. Spark strips the byte order mark (BOM)
    and does not report a missing final LF, so both are inferred from the file size minus the total
    line bytes: a BOM adds three bytes, and a missing LF subtracts one.
    """
    line_order = F.struct("split", "position")
    files = raw_lines.groupBy("file", "file_name", "file_size").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.sum(F.octet_length("text") + 1).alias("explained"),
        F.min_by("text", line_order).alias("header"),
        F.max_by("text", line_order).alias("last"),
    )
    size_diff = F.col("file_size") - F.col("explained")
    indexed = _starts_with_empty_cell(
        F.concat("header", F.lit("\n"))
    ) & ~size_diff.isin(2, 3)
    bare_cr_line = F.when(
        size_diff.isin(-1, 2) & F.col("last").endswith("\r"), F.col("last")
    )
    metadata_cols = [
        "file",
        "file_name",
        "n_lines",
        indexed.alias("indexed"),
        bare_cr_line.alias("dangling"),
    ]
    return with_row_index(files.select(*metadata_cols), ["file_name"], "file_id")


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= _MAX_BROADCAST_ROWS else table


def read_file_lines(spark: SparkSession, source: str, parse: Parser) -> DataFrame:
    """Read and parse CSV lines from a directory or glob. ``file_id`` follows file name order.

    Large files are read in multiple splits. Lines are parsed and numbered within each split, then
    converted to file line numbers using a small table of split sizes. Only lines with an ``error``
    keep their ``text``, which avoids storing or shuffling the raw text.
    """

    def parse_lines(lines: DataFrame) -> DataFrame:
        return parse(lines).withColumn(
            "text", F.when(F.isnotnull("error"), F.col("text"))
        )

    raw_lines = _scan_text_files(spark, source)
    files = _get_file_metadata(raw_lines)
    lines = (
        raw_lines.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
        .drop("file_name", "file_size")
        .join(_broadcast_if_small(files.select("file", "file_id", "indexed")), "file")
        .withColumn("is_empty", F.col("text") == "")
    )
    parsed_lines = materialise(parse_lines(lines.drop("file")))

    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    split_offsets = materialise(
        parsed_lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select("file_id", "split", (cumulative_count - F.col("last")).alias("offset"))
        .join(files.select("file_id", "file_name", "n_lines", "dangling"), "file_id")
    )
    numbered_lines = (
        parsed_lines.join(_broadcast_if_small(split_offsets), ["file_id", "split"])
        .withColumn("line_no", (F.col("position") + F.col("offset")).cast("int"))
        .where("NOT is_empty AND (dangling IS NULL OR line_no < n_lines)")
    )
    bare_cr_lines = files.where("dangling IS NOT NULL").selectExpr(
        "file_id", "file_name", "indexed", "n_lines AS line_no", "dangling AS text"
    )
    parsed_cr_lines = parse_lines(bare_cr_lines)
    return (
        numbered_lines.select(parsed_cr_lines.columns)
        .union(parsed_cr_lines)
        .where("line_no > 1")
    )


def read_lines(
    spark: SparkSession, source: str, table: str, parse: Parser
) -> DataFrame:
    """Read and parse lines from ``source``, either a Parquet table of uploads or CSV files.

    ``table`` names the declared schema to use for Parquet input.
    """
    if next(iter_file_names(spark, source), "").endswith(".parquet"):
        return parse(split_upload_lines(read_as(spark, source, table)))
    return read_file_lines(spark, source, parse)
