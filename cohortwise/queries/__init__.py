"""Predefined queries over the screening service's tables.

Every query takes a Spark session and the folder containing the tables, and returns a DataFrame.
Intermediate results are written to the optional ``output`` path, which defaults to a new folder
under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL,
which the tests use as a cross-check.
"""
