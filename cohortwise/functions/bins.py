"""Equal-width binning with explicit edges.

``width_bucket`` puts the maximum in an overflow bin and can assign boundary values inconsistently
with the reported edges, so values are compared directly against the edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return ``num_bins + 1`` evenly spaced bin edges from ``low`` to ``high``."""
    width = (high - low) / num_bins
    return [low + i * width for i in range(num_bins)] + [high]


def bin_index(name: str, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of inner edges at or below the value. Preserves nulls."""
    indicators = (f"int(`{name}` >= double('{edge!r}'))" for edge in edges[1:-1])
    return F.when(F.isnotnull(name), F.expr(" + ".join(["0", *indicators])))
