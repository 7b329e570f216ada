"""Tests for column operations, summary statistics, quantiles, histograms and simple imputation."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.operators import columns, profile, quantiles
from cohortwise.operators.impute import StatImputer, compute_fill_values
from tests.support import assert_same_rows, settings


def make_single_column_df(spark, values, type_name="double"):
    return spark.createDataFrame([(value,) for value in values], f"x {type_name}")


def test_select_range_ignores_key_columns_when_indexing(spark):
    df = spark.createDataFrame([], "a int, id int, b int, c int, d int")
    assert columns.select_range(df, 1, -1, keys=["id"]).columns == ["id", "b", "c"]


def test_drop_columns_raises_on_unknown_column(spark):
    with pytest.raises(ValueError, match="no such columns: y"):
        columns.drop_columns(make_single_column_df(spark, []), ["x", "y"])


def test_nullify_missing_preserves_valid_values_and_is_idempotent(spark):
    df = make_single_column_df(
        spark, [0.0, -0.0, math.nan, math.inf, -math.inf, None, -1.0, 5e-324]
    )
    result_df = columns.nullify_missing(df, ["x"])
    assert [row.x for row in result_df.collect()] == [None] * 6 + [-1.0, 5e-324]
    assert columns.nullify_missing(result_df, ["x"]).collect() == result_df.collect()


def test_nullify_missing_handles_extreme_integers_and_custom_sentinels(spark):
    result_df = columns.nullify_missing(
        make_single_column_df(spark, [-(2**31), -1, 0], "int"), ["x"], sentinel=-1
    )
    assert [row.x for row in result_df.collect()] == [-(2**31), None, 0]


def test_expand_vector_does_not_truncate_or_pad_wrong_length_arrays(spark):
    df = make_single_column_df(
        spark, [[1.0, math.nan], [1.0], [1.0, 2.0, 3.0], [], None], "array<double>"
    )
    expanded = columns.expand_vector(df, "x", ["a", "b"]).collect()
    assert list(map(tuple, expanded)) == [(True, 1.0, None)] + [(False, None, None)] * 4


def test_describe_skips_missing_values_and_interpolates_quartiles(spark):
    df = make_single_column_df(spark, [1.0, 2.0, 3.0, 5.0, None, math.nan, math.inf])
    summary_df = profile.describe(df, ["x"]).select("n_gaps", *profile.SUMMARY_COLUMNS)
    std = float(np.std([1, 2, 3, 5], ddof=1))
    assert_same_rows(summary_df, [(3, 4, 2.75, std, 1.0, 1.75, 2.5, 3.5, 5.0)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, 0, *[None] * 8)),
        ([None, None], (2, 0, *[None] * 8)),
        ([0.1], (0, 1, 0.1, None, *[0.1] * 5, None)),
        ([0.1] * 3, (0, 3, 0.1, 0.0, *[0.1] * 5, None)),
    ],
)
def test_describe_handles_empty_null_and_constant_columns(spark, values, expected):
    assert_same_rows(
        profile.describe(make_single_column_df(spark, values), ["x"]),
        [("x", *expected)],
    )


def test_describe_is_exact_when_groups_span_multiple_partitions(spark):
    rng = np.random.default_rng(5)
    values = rng.lognormal(size=6000) + 1e6
    values[::3] = 1e6 + 1
    sites = rng.choice(np.array([None, 1, 2, 3]), 6000, p=[0.3, 0.6, 0.09, 0.01])
    df = spark.createDataFrame(list(zip(sites, values.tolist())), "site int, x double")
    expected = []
    for site in (None, 1, 2, 3):
        x = values[sites == site]
        skewness = ((x - x.mean()) ** 3).mean() / x.var() ** 1.5
        stats = (
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
            skewness,
        )
        expected.append((site, "x", 0, len(x), *map(float, stats)))
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        summary_df = profile.describe(df, ["x"], ["site"])
        assert_same_rows(summary_df, expected, 1e-7)
        quartiles_df = summary_df.select("site", "q25", "q50", "q75")
        assert_same_rows(
            quartiles_df, [(row[0], *row[7:10]) for row in expected], 1e-15
        )


def test_quantiles_are_exact_for_pathological_distributions(spark):
    rng = np.random.default_rng(8)
    values = {
        "adjacent": 1e6 + rng.integers(0, 500, 3000) * np.spacing(1e6),
        "vast": rng.choice([-1, 1], 3000) * 10 ** rng.uniform(-320, 300, 3000),
        "piled": np.where(rng.random(3000) < 0.33, -0.0, rng.normal(size=3000)),
    }
    df = spark.createDataFrame(pa.table(values))
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = quantiles.exact_quantiles(df, df.columns, probabilities)
    for name, column in values.items():
        assert actual[name] == pytest.approx(
            np.quantile(column, probabilities), rel=3e-16, abs=0
        )
    cuts = quantiles.quantile_cuts(df, ["adjacent"], 10)["adjacent"]
    assert np.bincount(np.digitize(values["adjacent"], cuts)) == pytest.approx(
        [300] * 10, abs=20
    )


def test_quantile_cuts_give_equal_frequency_bins_without_duplicate_edges(spark):
    df = spark.range(1000).selectExpr(
        "id AS even", "least(id, 100) AS piled", "1 AS flat"
    )
    cuts = quantiles.quantile_cuts(df, df.columns, 4)
    assert cuts == {"even": [250, 500, 750], "piled": [100], "flat": []}


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id * 7919 % 200000 AS x", "double(NULL) AS y"
    )
    for row in quantiles.approx_percentiles(df, ["x", "y"]).collect():
        if row.column_name == "x":
            assert (
                row.n == 200_000 and abs(row.estimate / row.n - row.pct / 100) <= 0.001
            )
        else:
            assert (row.n, row.estimate) == (0, None)


@pytest.mark.parametrize(
    "values", [[i / 10 for i in range(11)], [1.0, 1.0], [-3.0, 0.0, 7.0, 7.0]]
)
def test_histograms_match_numpy_at_bin_edges(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values))
    expected = [("x", i, edges[i], edges[i + 1], counts[i]) for i in range(10)]
    df = make_single_column_df(spark, [*values, None, math.nan, math.inf])
    assert_same_rows(profile.histograms(df, ["x"]), expected)


def test_histogram_is_empty_for_all_null_column(spark):
    assert profile.histograms(make_single_column_df(spark, [None]), ["x"]).isEmpty()


def test_missing_value_counts_are_zero_for_empty_input(spark):
    assert_same_rows(
        profile.gap_counts(make_single_column_df(spark, []), ["x"], ["x"]),
        [("x", 0, 0, 0, 0)],
    )


def test_imputer_uses_training_statistics_without_rounding(spark):
    schema = "a int, b int, c int, d double"
    train_df = spark.createDataFrame(
        [(v, v, v, math.nan) for v in (1, 2, 3, 5, None)], schema
    )
    strategies = {"a": "median", "b": "mean", "c": "approx_median", "d": "median"}
    model = StatImputer(strategies=strategies).fit(train_df)
    test_df = spark.createDataFrame([(None, None, None, None), (9, 9, 9, 9.0)], schema)
    assert_same_rows(
        model.transform(test_df), [(2.5, 2.75, 2.0, None), (9.0, 9.0, 9.0, 9.0)]
    )


def test_compute_fill_values_raises_on_unknown_strategy(spark):
    with pytest.raises(ValueError, match="mode"):
        compute_fill_values(make_single_column_df(spark, []), {"x": "mode"})
