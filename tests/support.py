"""Helpers for building small tables and comparing results."""

import importlib
import io
import math
import pkgutil
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise import queries


def queries_with_sql() -> dict:
    """Return ``{name: (function, statement)}`` for each query with a DuckDB reference statement."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            statements = vars(importlib.import_module(module.name))
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, function in functions.items():
                defined_in_module = (
                    getattr(function, "__module__", None) == functions["__name__"]
                )
                if defined_in_module and name.upper() in statements:
                    queries_by_name[name] = function, statements[name.upper()]
    return queries_by_name


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_rows(table) -> list[tuple]:
    """Collect the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _order(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring row order."""
    actual, expected = (
        sorted(collect_rows(table), key=_order) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, tables_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(tables_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` settings. Underscores in keyword names map to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    previous = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
