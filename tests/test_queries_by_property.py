"""Tests for queries with no SQL equivalent, using brute force, invariants or holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions.phik import phik_value
from cohortwise.operators.split import with_holdout
from cohortwise.queries import (
    association,
    classifiers,
    experiments,
    imputation,
    inputs,
    profiling,
    rebalancing,
    shaping,
)
from cohortwise.schema import FEATURES, LAB_VALUES, MEASUREMENT_COLUMNS, PREDICTORS
from tests import brute_force
from tests.support import get_physical_plan

X = list(FEATURES)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def screenings(spark, tables):
    return to_pandas(inputs.load_marked_screenings(spark, tables)).set_index(
        "screening_id"
    )


@pytest.fixture(scope="module")
def labelled(screenings):
    return screenings[screenings.outcome.isin([0, 1])]


@pytest.fixture(scope="module")
def patients(spark, tables):
    return to_pandas(inputs.load_trainable_patients(spark, tables)).set_index(
        "patient_id"
    )


@pytest.fixture(scope="module")
def minority_neighbours(patients):
    minority = patients[patients.outcome == 1]
    return brute_force.find_nearest_neighbours(
        dict(zip(minority.index, minority[X].to_numpy())), 5
    )


def expected_phik(pdf: pd.DataFrame, a: str, b: str) -> float:
    def to_bins(values: pd.Series) -> np.ndarray:
        if values.dtype == object:
            return values.to_numpy()
        return np.digitize(values, np.histogram_bin_edges(values.dropna())[1:-1])

    non_null = (pdf[a].notna() & pdf[b].notna()).to_numpy()
    chi2, *shape = brute_force.compute_chi_square(
        to_bins(pdf[a])[non_null], to_bins(pdf[b])[non_null]
    )
    return phik_value(chi2, non_null.sum(), *shape)


def test_phik_matrix(spark, tables, screenings):
    matrix = association.phik_matrix(spark, tables).collect()
    assert len({row[:2] for row in matrix}) == len(matrix) == 81
    for a, b, value in matrix:
        assert value == pytest.approx(expected_phik(screenings, a, b), abs=1e-8)


def test_phik_square_table(spark, tables, screenings):
    matrix = to_pandas(association.phik_square_table(spark, tables)).set_index(
        "column_name"
    )
    expected = [
        [expected_phik(screenings, a, b) for b in MEASUREMENT_COLUMNS]
        for a in MEASUREMENT_COLUMNS
    ]
    assert matrix.loc[list(MEASUREMENT_COLUMNS)].to_numpy() == pytest.approx(
        np.array(expected), abs=1e-8
    )


def test_phik_feature_selection(spark, tables, labelled, tmp_path):
    expected = {name: expected_phik(labelled, name, "outcome") for name in PREDICTORS}
    result_df = association.phik_feature_selection(spark, tables, str(tmp_path))
    ranking = result_df.orderBy("place").collect()
    output = pd.read_parquet(tmp_path / "screenings").set_index("screening_id")
    assert set(output.columns) == {"outcome", *(row.feature for row in ranking[:4])}
    expected_output = labelled[output.columns].sort_index()
    assert np.array_equal(output.sort_index(), expected_output, equal_nan=True)
    assert [row.feature for row in ranking] == sorted(
        expected, key=expected.get, reverse=True
    )
    assert {row.feature: row.phik for row in ranking} == pytest.approx(expected)
    assert [row.selected for row in ranking] == [True] * 4 + [False] * 4


def test_phik_mixed_columns(spark, tables):
    lineitem = pd.read_parquet(f"{tables}/lineitem.parquet")
    pairs = association.phik_mixed_columns(spark, tables).collect()
    assert len(pairs) == 15
    for row in pairs:
        assert row.phik == pytest.approx(
            expected_phik(lineitem, row.col_a, row.col_b), abs=1e-8
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables, screenings):
    rows = profiling.approx_quartiles(spark, tables).collect()
    assert {row[:2] for row in rows} == {
        (name, pct) for name in MEASUREMENT_COLUMNS for pct in (25, 50, 75)
    }
    for name, pct, n, estimate in rows:
        values = screenings[name].dropna()
        assert n == len(values) and (values == estimate).any()
        below = (values < estimate).mean()
        at_or_below = (values <= estimate).mean()
        assert below - 0.001 <= pct / 100 <= at_or_below + 0.001


def test_approx_median_impute_fills_only_missing_values(spark, tables, screenings):
    imputed = to_pandas(imputation.approx_median_impute(spark, tables)).set_index(
        "screening_id"
    )
    for name in LAB_VALUES:
        values = screenings[name].dropna()
        (fill_value,) = imputed[name].drop(values.index).unique()
        assert (imputed[name][values.index] == values).all()
        assert (values < fill_value).mean() <= 0.501 and (
            values <= fill_value
        ).mean() >= 0.499


def test_both_holdouts_are_uniform_20_percent_samples(spark, tables, screenings):
    flags = (
        to_pandas(shaping.holdout_split(spark, tables))
        .set_index("screening_id")
        .sort_index()
    )
    assert flags.sum().tolist() == [math.ceil(len(screenings) / 5)] * 2
    for decile in np.array_split(flags.to_numpy(), 10):
        assert decile.mean(axis=0) == pytest.approx(0.2, abs=2 / math.sqrt(len(decile)))


def test_split_then_impute_uses_training_medians(spark, tables, labelled):
    result = to_pandas(imputation.split_then_impute(spark, tables)).set_index(
        "screening_id"
    )
    result = result.loc[labelled.index]
    assert result.is_test.sum() == math.ceil(len(labelled) / 5)
    assert result[X].equals(labelled[X].fillna(labelled[X][~result.is_test].median()))
    assert (result.n_gaps == labelled[X].isna().sum(axis=1)).all()


def test_approximate_donors_have_high_recall(spark, tables, screenings):
    result = imputation.approx_nearest_donors(spark, tables).collect()
    assert {row.screening_id for row in result} == set(
        screenings.index[screenings.insulin.isna()]
    )
    features = screenings[X]
    donors = features.dropna(subset="insulin")
    hits = []
    for row in result:
        recipient = features.loc[row.screening_id].to_numpy()
        differences = np.ma.masked_invalid(donors.to_numpy() - recipient)
        distances = (differences * differences).mean(axis=1).filled(np.inf)
        donor_indices = donors.index.get_indexer(row.donor_ids)
        assert (
            row.n_donors
            == len(set(donor_indices))
            == min(3, np.isfinite(distances).sum())
        )
        assert (np.diff(distances[donor_indices]) > -1e-6).all()
        donor_values = (
            donors.insulin.iloc[donor_indices] if row.n_donors else donors.insulin
        )
        assert row.insulin == pytest.approx(donor_values.mean())
        hits += list(distances[donor_indices] <= np.partition(distances, 2)[2] + 1e-6)
    assert np.mean(hits) >= 0.95


def test_approximate_neighbours_have_high_recall(spark, tables, minority_neighbours):
    rows = rebalancing.approx_minority_neighbours(spark, tables).collect()
    assert len({(row.patient_id, row.neighbour_id) for row in rows}) == 5 * len(
        minority_neighbours
    )
    hits = [
        row.distance <= minority_neighbours[row.patient_id][-1][1] + 1e-6
        for row in rows
    ]
    assert np.mean(hits) >= 0.95


def test_smote_interpolates_between_neighbours(
    spark, tables, patients, minority_neighbours
):
    pdf = to_pandas(rebalancing.smote_oversample(spark, tables))
    assert sorted(pdf.draw_no) == list(
        range(1, len(patients) - 2 * len(minority_neighbours) + 1)
    )
    assert all(
        b in dict(minority_neighbours[a])
        for a, b in zip(pdf.parent_id, pdf.neighbour_id)
    )
    start, end = (
        patients.loc[ids, X].to_numpy() for ids in (pdf.parent_id, pdf.neighbour_id)
    )
    expected = start + pdf[["fraction"]].to_numpy() * (end - start)
    expected[:, -1] = np.trunc(expected[:, -1])
    assert np.array_equal(pdf[X], expected)


def test_rebalancing_drops_exactly_the_tomek_links(spark, tables, patients, tmp_path):
    pdf = to_pandas(rebalancing.smote_tomek_rebalance(spark, tables, str(tmp_path)))
    pdf = pdf.set_index(["is_synthetic", "row_id"])
    output = (
        pd.read_parquet(tmp_path / "training").set_index(pdf.index.names).sort_index()
    )
    expected_output = pdf[pdf.kept].drop(columns="kept").sort_index()
    assert output.equals(expected_output.astype({"age": "int32"}))
    counts = pd.read_parquet(tmp_path / "class_counts").groupby("stage").n.sum()
    assert counts.to_dict() == {"before": len(patients), "after": len(output)}
    assert np.array_equal(pdf.loc[False].loc[patients.index, X], patients[X])
    points = dict(zip(pdf.index, pdf[X].to_numpy()))
    assert set(pdf.index[~pdf.kept]) == brute_force.find_tomek_link_keys(
        points, pdf.outcome.to_dict()
    )
    assert pdf.outcome.mean() == pdf.outcome[pdf.kept].mean() == 0.5


def assert_report_matches_predictions(test_pdf: pd.DataFrame, output_dir) -> None:
    report = pd.read_parquet(output_dir / "report").set_index("row_name")
    is_correct = test_pdf.prediction == test_pdf.outcome
    assert report.f1_score["accuracy"] == pytest.approx(is_correct.mean())
    for label in (0, 1):
        row = report.loc[str(label)]
        assert row.support == (test_pdf.outcome == label).sum()
        assert row.recall_score == pytest.approx(
            is_correct[test_pdf.outcome == label].mean()
        )
        assert row.precision_score == pytest.approx(
            is_correct[test_pdf.prediction == label].mean()
        )


@pytest.mark.parametrize(
    ("query", "least_accuracy", "least_recall"),
    [
        (classifiers.gini_forest, 0.77, 0.5),
        (classifiers.entropy_forest_rebalanced, 0.75, 0.63),
        (classifiers.boosted_trees_default, 0.77, 0.5),
        (classifiers.boosted_trees_regularised, 0.76, 0.68),
        (classifiers.cubic_svm, 0.76, 0.67),
    ],
)
def test_classifiers_meet_holdout_accuracy_and_recall_thresholds(
    spark, tables, patients, tmp_path, query, least_accuracy, least_recall
):
    pdf = to_pandas(query(spark, tables, str(tmp_path)))
    test_pdf = pdf[pdf.is_test]
    assert_report_matches_predictions(test_pdf, tmp_path)
    assert sorted(pdf.patient_id) == sorted(patients.index)
    assert len(test_pdf) == math.ceil(len(patients) / 5)
    assert (test_pdf.prediction == test_pdf.outcome).mean() >= least_accuracy
    assert test_pdf.prediction[test_pdf.outcome == 1].mean() >= least_recall
    if query is classifiers.boosted_trees_default:
        assert -np.log(abs(1 - test_pdf.outcome - test_pdf.probability)).mean() <= 0.52
        assert abs((pdf.probability - pdf.outcome)[~pdf.is_test].mean()) <= 0.01


def test_sigmoid_svm_beats_majority_class_baseline(spark, tables, patients, tmp_path):
    test_pdf = to_pandas(classifiers.sigmoid_svm(spark, tables, str(tmp_path)))
    assert_report_matches_predictions(test_pdf, tmp_path)
    assert len(test_pdf) == math.ceil(len(patients) / 5)
    assert (test_pdf.prediction == test_pdf.outcome).mean() > (
        test_pdf.outcome == 0
    ).mean() + 0.05


def test_boosted_tree_nodes_match_reference_implementation(spark, tables, labelled):
    nodes = classifiers.boosted_tree_nodes(spark, tables).collect()
    assert {node.tree_no for node in nodes} == set(range(1, 101))
    x = labelled[X].to_numpy()
    y = labelled.outcome.to_numpy()
    brute_force.replay_boosting(nodes, X, x, y, 6, 0.85, 5.0, exhaustive=False)


def test_logistic_coefficients(spark, tables, patients):
    weights = brute_force.fit_logistic_weights(
        patients[X].to_numpy(), patients.outcome.to_numpy()
    )
    actual = dict(classifiers.logistic_coefficients(spark, tables).collect())
    assert actual == pytest.approx(dict(zip([*X, "intercept"], weights)), rel=1e-9)


def test_feature_set_comparison(spark, tables, labelled):
    rows = experiments.feature_set_comparison(spark, tables).collect()
    assert [row.feature_set for row in rows] == ["all", "kept", "dropped"]
    for name, *scores in rows:
        x = labelled[list(experiments.FEATURE_SETS[name])]
        y = labelled.outcome.to_numpy()
        x = x.fillna(x.median()).to_numpy()
        *weights, intercept = brute_force.fit_logistic_weights(x, y)
        margins = (x @ weights + intercept) * (2 * y - 1)
        expected = len(y), np.logaddexp(0, -margins).mean(), (margins > 0).mean()
        assert scores == pytest.approx(expected, rel=1e-9)


def test_label_leak_comparison(spark, small_tables):
    screenings = inputs.load_marked_screenings(spark, small_tables).where(
        "outcome IN (0, 1)"
    )
    pdf = to_pandas(with_holdout(screenings, ["screening_id"], 300)).set_index(
        "screening_id"
    )
    y = pdf.outcome.to_numpy()
    is_test = pdf.is_test.to_numpy()
    result = to_pandas(
        experiments.label_leak_comparison(spark, small_tables)
    ).set_index("distance")
    for name, columns in {
        "features": X,
        "features_and_outcome": [*X, "outcome"],
    }.items():
        x = brute_force.knn_impute(pdf[columns], len(X))
        *weights, intercept = brute_force.fit_logistic_weights(x[~is_test], y[~is_test])
        confusion_counts = np.bincount(
            2 * y[is_test] + (x[is_test] @ weights + intercept > 0)
        )
        assert (
            result.loc[name, ["tn", "fp", "fn", "tp"]].tolist()
            == confusion_counts.tolist()
        )


def test_oversampling_increases_true_positives(spark, tables, patients):
    pdf = to_pandas(experiments.rebalancing_comparison(spark, tables)).set_index(
        "variant"
    )
    assert (pdf.n_test == math.ceil(len(patients) / 5)).all()
    assert (pdf.fit_0 + pdf.fit_1 + pdf.n_test)["none"] == len(patients)
    imbalance = pdf.fit_0 - pdf.fit_1
    assert (
        imbalance["smote"] == imbalance["smote_tomek"] == 0
        and imbalance["tomek"] == imbalance["none"]
    )
    n_majority = pdf.fit_0
    assert (
        n_majority["smote_tomek"]
        < n_majority["smote"]
        == n_majority["none"]
        > n_majority["tomek"]
    )
    assert ((pdf.tp + pdf.tn) / pdf.n_test >= 0.76).all()
    assert min(pdf.tp["smote"], pdf.tp["smote_tomek"]) > pdf.tp["none"]


def test_trainable_patients_filter_is_pushed_down(spark, tables):
    plan = get_physical_plan(inputs.load_trainable_patients(spark, tables))
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        "In(outcome, [0,1])" in pushed_filters
        and "LessThan(glucose,Infinity)" in pushed_filters
    )
