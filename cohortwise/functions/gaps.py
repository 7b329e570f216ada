"""Detect and normalise missing values. Downstream code treats only null as missing."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts last). Supports predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def missing_to_null(value: Column, sentinel: float = 0) -> Column:
    """Replace non-finite values and the "not measured" sentinel with null."""
    return F.when(is_finite(value) & (value != sentinel), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(value), value)


def null_to_nan(value: Column) -> Column:
    """Cast to double and replace null with NaN, as required by numeric arrays."""
    return F.coalesce(value.cast("double"), F.lit(math.nan))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if every column is finite, otherwise false or null."""
    predicates = (
        f"`{name}` > double('-inf') AND `{name}` < double('inf')" for name in columns
    )
    return F.expr(" AND ".join(predicates))


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return reduce(operator.add, (F.isnull(name).cast("int") for name in columns))
