"""CSV line parsing and validation. Malformed lines get an ``error`` and never fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import (
    parse_decimal,
    parse_strict_number,
    parse_integer,
)

WRONG_CELL_COUNT = "cell_count"

# Inferred column types, from the narrowest to the widest.
_INFERRED_TYPES = ("int", "double", "string")


def _trim_cell(cell: Column) -> Column:
    return F.btrim(cell, F.lit(' "'))


def _cell(position: Column | int) -> Column:
    return _trim_cell(F.get("cells", position))


def _with_validation_error(
    lines: DataFrame, n_expected: Column | int, column_checks: Mapping[str, Column]
) -> DataFrame:
    """Set ``error`` to each line's first failed check, and nullify the values of invalid lines."""
    checks = {WRONG_CELL_COUNT: F.size("cells") != n_expected, **column_checks}
    errors = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        lines.withColumn("error", F.get(errors, 0))
        .withColumns(
            {name: F.when(F.isnull("error"), F.col(name)) for name in column_checks}
        )
        .drop("cells")
    )


def parse_typed_lines(lines: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``text`` by position into one column per entry of ``types``, and add ``error``.

    Empty cells become null. ``error`` is ``cell_count`` or the name of the first invalid column.
    """
    raw_cols = {name: f"{name}_cell" for name in types}
    parsed_df = (
        lines.withColumn("cells", F.split("text", ","))
        .withColumns(
            {raw_cols[name]: _cell(position) for position, name in enumerate(types)}
        )
        .withColumns(
            {
                name: parse_strict_number(F.col(raw_cols[name]), types[name])
                for name in types
            }
        )
    )
    column_checks = {
        name: F.isnull(name) & (F.col(raw_cols[name]) != "") for name in types
    }
    return _with_validation_error(parsed_df, len(types), column_checks).drop(
        *raw_cols.values()
    )


def parse_training_lines(
    lines: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Parse lines of cleaned files into ``row_index``, the features, a 0/1 label and ``error``.

    In an ``indexed`` file, the first cell is the row index and the other positions shift by one.
    Empty cells are invalid. The label may be written as ``1`` or ``1.0``.
    """
    names = [*features, label]
    offset = F.col("indexed").cast("int")
    parsed_df = (
        lines.withColumn("cells", F.split("text", ","))
        .withColumn(
            "row_index",
            F.when(F.col("indexed"), parse_integer(_cell(0))).cast("bigint"),
        )
        .withColumns(
            {name: _cell(offset + position) for position, name in enumerate(names)}
        )
        .withColumns({name: parse_decimal(F.col(name)) for name in names})
        .withColumn(label, F.when(F.col(label) == 0, 0).when(F.col(label) == 1, 1))
    )
    column_checks = {"row_index": F.col("indexed") & F.isnull("row_index")}
    column_checks |= {name: F.isnull(name) for name in names}
    return _with_validation_error(parsed_df, offset + len(names), column_checks)


def infer_types(lines: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Infer the narrowest type for each file and column, and compare it with the declared type.

    Lines with the wrong cell count are ignored. An empty cell widens ``int`` to ``double``,
    matching tools that have no nullable integer type.
    """
    cell, position = F.col("cell"), F.col("position")
    type_rank = (
        F.when(parse_integer(cell).isNotNull(), 0)
        .when((cell == "") | parse_decimal(cell).isNotNull(), 1)
        .otherwise(2)
    )
    inferred_type = F.lit(list(_INFERRED_TYPES))[F.col("width")]
    return (
        lines.select("file_id", F.split("text", ",").alias("cells"))
        .where(F.size("cells") == len(declared_types))
        .select("file_id", F.posexplode("cells").alias("position", "cell"))
        .withColumn("cell", _trim_cell(cell))
        .groupBy("file_id", "position")
        .agg(
            F.max(type_rank).alias("width"),
            F.count("*").alias("n_cells"),
            F.count_if(cell == "").alias("n_empty"),
        )
        .select(
            "file_id",
            F.lit(list(declared_types))[position].alias("column_name"),
            inferred_type.alias("inferred_type"),
            "n_cells",
            "n_empty",
            (inferred_type == F.lit(list(declared_types.values()))[position]).alias(
                "as_declared"
            ),
        )
    )
