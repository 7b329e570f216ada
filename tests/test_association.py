"""Tests for chi-square, phi-K and feature ranking."""

import numpy as np
import pytest

from cohortwise.functions.phik import phik_value
from cohortwise.operators import association
from tests import brute_force
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("rows", "columns"), [(2, 2), (10, 2), (3, 7), (9, 10), (10, 10)]
)
@pytest.mark.parametrize("rho", [0.05, 0.5, 0.95])
def test_phik_recovers_correlation_from_chi_square(rows, columns, rho):
    n = 5000
    noise_pedestal = (rows - 1) * (columns - 1)
    dependence_ratio = np.divide(
        *(brute_force.compute_normal_dependence(r, rows, columns) for r in (rho, 1))
    )
    chi2 = (
        noise_pedestal
        + (n * (min(rows, columns) - 1) - noise_pedestal) * dependence_ratio
    )
    assert phik_value(chi2, n, rows, columns) == pytest.approx(rho, abs=1e-5)


def test_phik_boundary_cases():
    assert phik_value(0.0, 100, 1, 5) is None
    assert phik_value(3.9, 100, 3, 3) == 0
    assert phik_value(200.0, 100, 3, 3) == pytest.approx(1)
    with pytest.raises(ValueError, match="too many categories"):
        phik_value(5e6, 10**6, 10**5, 10)


@pytest.fixture(scope="module")
def mixed(spark):
    rng = np.random.default_rng(6)
    x, noise, other = rng.normal(size=(3, 20_000))
    columns = {
        "x": x,
        "linear": 0.6 * x + 0.8 * noise,
        "other": np.where(noise > 1, np.nan, other),
        "flat": np.ones(len(x)),
        "empty": np.full(len(x), np.nan),
        "size": np.where(abs(x) > 1, "far", np.where(other > 0, "near", "Near")),
        "y": (abs(x) + 0.3 * noise > 1).astype(int),
    }
    rows = list(zip(*(values.tolist() for values in columns.values())))
    return spark.createDataFrame(rows, list(columns)), columns


def test_chi_square_drops_missing_values_pairwise_for_mixed_types(mixed):
    df, columns = mixed
    non_missing = ~np.isnan(columns["other"])
    values = columns["other"][non_missing]
    bins = np.digitize(values, np.histogram_bin_edges(values)[1:-1])
    chi2, n_rows, n_cols = brute_force.compute_chi_square(
        bins, columns["size"][non_missing]
    )
    expected = [
        (
            "other",
            "size",
            len(values),
            n_rows,
            n_cols,
            float(chi2),
            (n_rows - 1) * (n_cols - 1),
        ),
        ("y", "flat", len(non_missing), 2, 1, 0.0, 0),
        ("y", "empty", 0, 0, 0, 0.0, 0),
    ]
    assert_same_rows(
        association.chi_square(df, [row[:2] for row in expected]), expected
    )


def test_phik_matrix_is_symmetric_and_recovers_known_correlation(mixed):
    columns = ["x", "linear", "other", "flat"]
    matrix = {
        (a, b): value
        for a, b, value in association.phik_matrix(mixed[0], columns).collect()
    }
    assert len(matrix) == 16 and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    assert (
        matrix["x", "x"] == 1
        and matrix["flat", "flat"] is None
        and matrix["x", "flat"] is None
    )
    assert matrix["x", "linear"] == pytest.approx(0.6, abs=0.03)
    assert matrix["x", "other"] < 0.06


def test_feature_ranking_detects_nonlinear_association(mixed):
    df = mixed[0].select("flat", "other", "linear", "x", "y")
    ranking_df = association.rank_features(
        df, df.columns[:-1], "y", keep=3, threshold=0.3
    )
    assert [row.feature for row in ranking_df.collect()] == [
        "x",
        "linear",
        "other",
        "flat",
    ]
    assert association.select_features(df, ranking_df).columns == ["linear", "x", "y"]
