"""The phi-K coefficient of a contingency table (Baak, Koopman, Snoek and Klous, 2020).

Phi-K is the correlation of the bivariate normal distribution that, when binned on a grid of the
same shape, shows the same degree of dependence as the table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The grid must fit in task memory. Columns with higher cardinality are effectively identifiers.
MAX_GRID_CELLS = 50_000

_GRID_LIMIT = 5.0
_PANELS = 64
_QUADRATURE_POINTS = 8
_BISECTIONS = 36
_NEGLIGIBLE_EXPONENT = -200


def _normal_masses(edges: np.ndarray) -> np.ndarray:
    return np.diff([0.5 * math.erfc(-edge / math.sqrt(2)) for edge in edges])


def phik_value(chi2: float, n: int, rows: int, columns: int) -> float | None:
    """Compute phi-K for ``n`` observations in ``rows`` by ``columns`` non-empty bins."""
    if min(rows, columns) < 2:
        return None
    noise_floor = (rows - 1) * (columns - 1)
    max_chi2 = n * (min(rows, columns) - 1)
    if min(chi2, max_chi2) <= noise_floor:
        return 0.0
    if rows * columns > MAX_GRID_CELLS:
        raise ValueError(f"too many categories for phi-K: {rows} by {columns}")

    x_edges = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, rows + 1)
    y_edges = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, columns + 1)
    expected_probs = np.outer(_normal_masses(x_edges), _normal_masses(y_edges))
    x = x_edges[:, None, None]
    y = y_edges[None, :, None]
    points, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)

    def integrate_panels(starts: np.ndarray, length: float) -> np.ndarray:
        """Return the change in cell probabilities over each interval of arcsin(correlation)."""
        angle = starts[:, None, None, None] + (points + 1) * length / 2
        exponent = -((x - y) ** 2) / (2 * np.cos(angle) ** 2) - x * y / (
            1 + np.sin(angle)
        )
        corners = np.exp(np.maximum(exponent, _NEGLIGIBLE_EXPONENT)) @ weights
        return np.diff(np.diff(corners, axis=1), axis=2) * length / (4 * math.pi)

    def chi2_divergence(prob_deltas: np.ndarray) -> np.ndarray:
        return (prob_deltas**2 / expected_probs).sum(axis=(1, 2))

    # Find the first quadrature panel that reaches the target divergence, then bisect within it.
    starts, width = np.linspace(0, math.pi / 2, _PANELS, endpoint=False, retstep=True)
    panel_deltas = integrate_panels(starts, width)
    divergences = chi2_divergence(panel_deltas.cumsum(axis=0))
    target = divergences[-1] * min((chi2 - noise_floor) / (max_chi2 - noise_floor), 1.0)

    panel = int(np.argmax(divergences >= target))
    base_delta = panel_deltas[:panel].sum(axis=0)
    low = 0.0
    high = width
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        if (
            chi2_divergence(base_delta + integrate_panels(starts[[panel]], mid))[0]
            >= target
        ):
            high = mid
        else:
            low = mid
    return math.sin(starts[panel] + high)


def phik(chi2: str, n: str, rows: str, columns: str) -> Column:
    """Apply :func:`phik_value` to a table of statistics with one row per column pair."""

    @F.arrow_udf("double")
    def solve(*statistics: pa.Array) -> pa.Array:
        pair_stats = zip(*(column.to_pylist() for column in statistics))
        return pa.array([phik_value(*stats) for stats in pair_stats], pa.float64())

    return solve(chi2, n, rows, columns)
