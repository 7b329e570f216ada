"""Read and write well-formed CSV tables, with or without an unnamed index column.

Use :mod:`cohortwise.sources.csv_lines` for files that may contain malformed lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Read CSV files that have a header, inferring the types unless ``schema`` is given.

    The schema is applied by position. ``index`` names the first column and makes it a bigint row
    ID. A line that does not match the schema fails the job instead of producing nulls.
    """
    df = spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, mode="FAILFAST"
    )
    if index is None:
        return df
    return df.toDF(index, *df.columns[1:]).withColumn(
        index, F.col(index).cast("bigint")
    )


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    index: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a directory of CSV files, each with a header. Nulls are written as empty cells.

    ``headers`` renames columns. The ``index`` column is written first, with an empty header cell.
    """
    header_map = {**(headers or {}), index: ""}
    ordered_cols = sorted(df.columns, key=lambda name: name != index)
    renamed = df.select(ordered_cols).toDF(
        *(header_map.get(name, name) for name in ordered_cols)
    )
    renamed.write.csv(path, mode=mode, header=True, emptyValue="")
