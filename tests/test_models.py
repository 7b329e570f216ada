"""Tests for classifier correctness against reference implementations, and model persistence."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler

from cohortwise.models import blocks, forest, linear, trees
from cohortwise.models.bayes import ComplementNaiveBayes, GaussianNaiveBayes
from cohortwise.models.blocks import Block, TrainingBlocks
from cohortwise.models.boosting import BoostedTrees, fit_multiple
from cohortwise.models.bootstrap import bootstrap_counts
from cohortwise.models.forest import IMPURITIES, RandomForest
from cohortwise.models.leaves import leaf_sums, build_leaf_tables
from cohortwise.models.linear import LogisticRegression
from cohortwise.models.svm import PolynomialSvm, SigmoidSvm
from cohortwise.models.trees import Node, TreeEnsembleModel
from cohortwise.operators import metrics
from cohortwise.operators.columns import MissingValueMarker
from cohortwise.operators.impute import StatImputer
from cohortwise.operators.scoring import score_with_models
from cohortwise.plans.train import fit_all
from cohortwise.sources.model_store import load_model, save_model
from tests import brute_force
from tests.support import assert_same_rows

COLUMN_PARAMS = {"features": ["a", "b", "c"], "label": "y"}
SCHEMA = "id int, a double, b double, c double, y int"


def make_training_df(spark, x, y):
    return spark.createDataFrame(
        list(zip(range(len(y)), *x.T.tolist(), y.tolist())), SCHEMA
    )


def scores(model, df, column):
    return np.array(
        [row[0] for row in model.transform(df).orderBy("id").select(column).collect()]
    )


@pytest.fixture(scope="module")
def data():
    """Return unscaled discrete features and labels; 10% of rows share a point with mixed labels."""
    rng = np.random.default_rng(7)
    x = rng.integers(1, 25, (400, 3)) * [10, 1.5, 1]
    x[::10] = x[0]
    y = (x @ [0.1, 0.5, 0] + rng.normal(0, 4, len(x)) > 25).astype(int)
    return x, y


@pytest.fixture(scope="module")
def table(spark, data):
    return make_training_df(spark, *data).cache()


def test_boosted_trees_choose_best_split_at_every_node(spark, data):
    x, y = data[0].copy(), data[1]
    x[(np.arange(len(y)) % 3 == 0) & (y == 0), 0] = np.nan
    x[(np.arange(len(y)) % 4 == 1) & (y == 1), 1] = np.nan
    df = make_training_df(spark, x, y)
    model = BoostedTrees(
        **COLUMN_PARAMS, n_trees=12, max_depth=3, l1=0.85, min_gain=2.0
    ).fit(df)
    nodes = model.node_table(spark).collect()
    margins = brute_force.replay_boosting(
        nodes, COLUMN_PARAMS["features"], x, y, 3, 0.85, 2.0
    )
    assert scores(model, df, "probability") == pytest.approx(1 / (1 + np.exp(-margins)))
    assert {node.missing_left for node in nodes} == {None, False, True}


def test_boosting_with_high_min_gain_predicts_label_mean(table, data):
    model = BoostedTrees(**COLUMN_PARAMS, min_gain=1e6, l1=0.85).fit(table)
    assert [len(tree) for tree in model["trees"]] == [1] * 100
    assert scores(model, table, "probability") == pytest.approx(data[1].mean())


def test_fit_multiple_matches_individual_fits(table):
    estimators = [
        BoostedTrees(**COLUMN_PARAMS, n_trees=2, max_depth=3),
        BoostedTrees(**COLUMN_PARAMS, n_trees=4, max_depth=2, min_gain=5.0, l1=0.85),
    ]
    batch_trees = [model["trees"] for model in fit_multiple(estimators, table)]
    assert batch_trees == [estimator.fit(table)["trees"] for estimator in estimators]


def test_boosting_is_unchanged_by_repeated_cache_eviction(spark, table, monkeypatch):
    estimator = BoostedTrees(**COLUMN_PARAMS, n_trees=56, max_depth=1)
    baseline_model = estimator.fit(table)
    original_total = TrainingBlocks.total
    calls = []

    def total_with_eviction(training_blocks, statistic):
        calls.append(statistic)
        if len(calls) % 18 == 0:
            training_blocks._blocks.unpersist(blocking=True)
        return original_total(training_blocks, statistic)

    monkeypatch.setattr(TrainingBlocks, "total", total_with_eviction)
    assert estimator.fit(table.repartition(5))["trees"] == baseline_model["trees"]


@pytest.mark.parametrize("impurity", IMPURITIES)
def test_forest_trees_are_consistent_bootstrap_trees(table, data, impurity):
    model = RandomForest(**COLUMN_PARAMS, n_trees=40, impurity=impurity).fit(table)

    def count_classes(tree, node):
        if node.feature is None:
            return np.array([1 - node.leaf_value, node.leaf_value]) * node.n_rows
        left, right = (
            count_classes(tree, tree[i]) for i in (node.if_below, node.if_not_below)
        )
        before, *after = (
            brute_force.impurity(impurity, n) for n in (left + right, left, right)
        )
        assert before > 0 and node.gain == pytest.approx(before - sum(after), abs=1e-9)
        assert node.n_rows == pytest.approx(sum(left + right))
        return left + right

    root_counts = np.array([count_classes(tree, tree[0]) for tree in model["trees"]])
    assert root_counts.mean(axis=0) == pytest.approx(np.bincount(data[1]), rel=0.05)
    assert root_counts.std(axis=0).min() > 5
    assert {tree[0].feature for tree in model["trees"]} == {"a", "b", "c"}
    assert (scores(model, table, "prediction") == data[1]).mean() > 0.9


def test_forest_stops_splitting_when_leaves_are_pure(spark):
    df = spark.range(2000).selectExpr("id % 20 AS a", "int(id % 20 >= 13) AS y")
    for tree in RandomForest(features=["a"], label="y", n_trees=5).fit(df)["trees"]:
        assert [(node.threshold, node.leaf_value) for node in tree] == [
            (13, None),
            (None, 0),
            (None, 1),
        ]


def test_forest_depends_on_seed_but_not_on_partitioning(table):
    def fit_trees(df, seed):
        return RandomForest(**COLUMN_PARAMS, n_trees=5, max_depth=3, seed=seed).fit(df)[
            "trees"
        ]

    assert (
        fit_trees(table, 1) == fit_trees(table.repartition(7), 1) != fit_trees(table, 2)
    )


def test_forest_is_independent_of_block_count_and_pass_size(table, monkeypatch):
    def fit_trees(n_cores):
        monkeypatch.setattr(blocks, "parallelism", lambda df: n_cores)
        return RandomForest(**COLUMN_PARAMS, n_trees=5, max_depth=4).fit(table)["trees"]

    monkeypatch.setattr(forest, "MIN_TASK_ROWS", 10)
    baseline_trees = fit_trees(2)
    assert fit_trees(7) == baseline_trees
    monkeypatch.setattr(forest, "CELLS_PER_PASS", 800)
    assert fit_trees(2) == baseline_trees


def test_forest_resamples_features_when_candidates_are_constant(spark):
    df = spark.range(2000).selectExpr(
        "id % 20 a", "1 b", "2 c", "3 d", "int(id % 20 >= 13) y"
    )
    model = RandomForest(features=[*"abcd"], label="y", n_trees=40).fit(df)
    assert {(len(tree), tree[0].feature) for tree in model["trees"]} == {(3, "a")}


def test_deep_forest_grows_until_leaves_are_pure(spark):
    df = spark.range(200).selectExpr(
        "id AS a", "id % 7 AS b", "int(xxhash64(id) > 0) AS y"
    )
    ensemble = RandomForest(
        features=["a", "b"], label="y", n_trees=3, max_depth=30
    ).fit(df)["trees"]
    assert {node.leaf_value for tree in ensemble for node in tree} == {None, 0, 1}


@pytest.mark.parametrize("weight", [1, 3, 10**9])
def test_bootstrap_counts_are_independent_poisson_draws(weight):
    values = np.arange(20_000, dtype=np.int16)[None]
    block = Block(values, np.zeros(20_000, np.int8), np.full(20_000, weight))
    first, second = (
        np.array([*bootstrap_counts(block, 0, [0, 1])]) - weight
    ) / weight**0.5
    moments = [first.mean(), first.var(), (first * second).mean()]
    assert moments == pytest.approx([0, 1, 0], abs=0.04)


def test_transform_raises_when_model_is_too_large_to_broadcast(table, monkeypatch):
    model = RandomForest(**COLUMN_PARAMS, n_trees=3, max_depth=2).fit(table)
    monkeypatch.setattr(trees, "MAX_TREE_NODES", 10)
    with pytest.raises(ValueError, match="more than 10 nodes"):
        model.transform(table)


def test_fit_raises_on_non_convergence(table, monkeypatch):
    monkeypatch.setattr(linear, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        LogisticRegression(**COLUMN_PARAMS).fit(table)


def test_logistic_regression_converges_to_optimum(table, data):
    model = LogisticRegression(**COLUMN_PARAMS).fit(table)
    weights = [*model["coefficients"], model["intercept"]]
    assert weights == pytest.approx(brute_force.fit_logistic_weights(*data), rel=1e-8)


def test_mean_probability_equals_positive_rate_with_unpenalised_intercept(table, data):
    model = LogisticRegression(**COLUMN_PARAMS, penalise_intercept=False).fit(table)
    assert scores(model, table, "probability").mean() == pytest.approx(data[1].mean())


def test_logistic_regression_converges_with_extreme_outlier(spark, data):
    x = np.vstack([data[0], [1e9, 1, 1]])
    y = np.append(data[1], 1)
    model = LogisticRegression(**COLUMN_PARAMS).fit(make_training_df(spark, x, y))
    weights = [*model["coefficients"], model["intercept"]]
    assert weights == pytest.approx(brute_force.fit_logistic_weights(*data), rel=1e-6)


def test_logistic_regression_has_zero_coefficients_for_empty_input(spark, table):
    coefficients = (
        LogisticRegression(**COLUMN_PARAMS).fit(table.limit(0)).coefficient_table(spark)
    )
    assert [row.coefficient for row in coefficients.collect()] == [0, 0, 0, 0]


def test_cubic_svm_matches_kernel_matrix_solution(table, data):
    x, y = data
    expected = brute_force.compute_svm_margins((x @ x.T / (3 * x.var())) ** 3, y)
    margins = scores(PolynomialSvm(**COLUMN_PARAMS).fit(table), table, "margin")
    assert margins == pytest.approx(expected, rel=0.02, abs=0.02)


def test_sigmoid_svm_with_all_rows_as_landmarks_matches_krein_space_solution(
    table, data
):
    x, y = data
    points, inverse = np.unique(x, axis=0, return_inverse=True)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.tanh(points @ points.T / (3 * x.var()))
    )
    kernel = (eigenvectors * abs(eigenvalues) @ eigenvectors.T)[
        np.ix_(inverse, inverse)
    ]
    margins = scores(
        SigmoidSvm(**COLUMN_PARAMS, n_landmarks=len(x)).fit(table), table, "margin"
    )
    assert margins == pytest.approx(
        brute_force.compute_svm_margins(kernel, y), abs=0.02
    )


def test_gaussian_bayes_returns_valid_probabilities_for_outliers(spark, table):
    values = np.array([[1e300, 0, 0], [-1e9, 1e9, 0], [math.nan, 1, 1]])
    df = make_training_df(spark, values, np.zeros(3, int))
    first, second, missing = scores(
        GaussianNaiveBayes(**COLUMN_PARAMS).fit(table), df, "probability"
    )
    assert 0 <= first <= 1 and 0 <= second <= 1 and missing is None


@pytest.mark.parametrize(
    ("labels", "expected"), [([0, 1, 1, 1], (0.75, 1)), ([0, 1], (0.5, 0))]
)
def test_gaussian_bayes_falls_back_to_prior_and_predicts_zero_on_ties(
    spark, labels, expected
):
    df = make_training_df(spark, np.ones((len(labels), 3)), np.array(labels))
    scored_df = GaussianNaiveBayes(**COLUMN_PARAMS).fit(df).transform(df)
    assert_same_rows(
        scored_df.select("probability", "prediction").distinct(), [expected]
    )


def test_complement_bayes_rejects_or_skips_rows_with_negative_features(
    spark, table, data
):
    x, y = data
    invalid_df = make_training_df(spark, np.vstack([x, [1, -1, 1]]), np.append(y, 1))
    with pytest.raises(ValueError, match="1 rows have a negative"):
        ComplementNaiveBayes(**COLUMN_PARAMS).fit(invalid_df)
    model = ComplementNaiveBayes(**COLUMN_PARAMS, skip_unfit=True).fit(invalid_df)
    counts = 1 + x[y == 0].sum(axis=0)
    assert scores(model, table, "score_1") == pytest.approx(
        x @ -np.log(counts / counts.sum())
    )


@pytest.mark.parametrize(
    "estimator", [LogisticRegression, PolynomialSvm, GaussianNaiveBayes]
)
def test_fit_raises_when_missing_values_are_unsupported(spark, estimator):
    df = spark.createDataFrame([(0, 1.0, None, 1.0, 0), (1, 2.0, 2.0, 2.0, 1)], SCHEMA)
    with pytest.raises(ValueError, match="must be finite"):
        estimator(**COLUMN_PARAMS).fit(df)


def test_fit_raises_on_non_binary_label(spark):
    with pytest.raises(Exception, match="y must be 0 or 1"):
        LogisticRegression(**COLUMN_PARAMS).fit(
            spark.createDataFrame([(0, 1.0, 1.0, 1.0, 9)], SCHEMA)
        )


@pytest.mark.parametrize(
    "classifier",
    [
        BoostedTrees(**COLUMN_PARAMS, n_trees=3),
        RandomForest(**COLUMN_PARAMS, n_trees=3, max_depth=3),
        LogisticRegression(**COLUMN_PARAMS),
        PolynomialSvm(**COLUMN_PARAMS),
        SigmoidSvm(**COLUMN_PARAMS, n_landmarks=16),
        GaussianNaiveBayes(**COLUMN_PARAMS),
        ComplementNaiveBayes(**COLUMN_PARAMS),
    ],
    ids=lambda classifier: type(classifier).__name__,
)
def test_reloaded_pipeline_scores_match_with_reordered_columns(
    spark, table, tmp_path, classifier
):
    cleaning = [
        MissingValueMarker(columns=["c"], sentinel=1),
        StatImputer(strategies={"c": "mean"}),
    ]
    pipeline_model = Pipeline(stages=[*cleaning, classifier]).fit(table)
    save_model(pipeline_model, str(tmp_path / "model"))
    expected_df = pipeline_model.transform(table)
    reordered_df = table.select(table.columns[::-1])
    actual_df = load_model(spark, str(tmp_path / "model")).transform(reordered_df)
    assert_same_rows(
        actual_df.select(expected_df.columns), expected_df, tolerance=1e-12
    )


def test_mllib_pipeline_can_be_compared_with_cohortwise_models(table):
    assembler = VectorAssembler(
        inputCols=COLUMN_PARAMS["features"], outputCol="features"
    )
    mllib = Pipeline(stages=[assembler, NaiveBayes(labelCol="y", modelType="gaussian")])
    models = fit_all(
        {"mllib": mllib, "own": GaussianNaiveBayes(**COLUMN_PARAMS)}, table
    )
    counts = metrics.confusion_matrix_by_model(
        score_with_models(table, models), "y", list(models)
    )
    report = metrics.classification_report(counts, ["model_name"]).collect()
    expected, actual = (
        [row[1:] for row in report if row.model_name == name] for name in models
    )
    assert_same_rows(actual, expected)
    assert {"0", "1"} < {row.row_name for row in report}


def test_tree_routes_threshold_and_missing_values(spark):
    tree = [
        Node("a", 2.0, 3, 2, 1),
        *(Node(leaf_value=value) for value in (0.5, 0.9, 0.1)),
    ]
    model = TreeEnsembleModel(
        features=["a"], trees=[tree, [Node(leaf_value=0.5)]], averaged=True
    )
    df = spark.createDataFrame(
        enumerate([1.9, 2.0, None, math.nan, -math.inf]), "id int, a double"
    )
    assert scores(model, df, "probability") == pytest.approx([0.3, 0.7, 0.5, 0.5, 0.3])
    assert scores(model, df, "prediction").tolist() == [0, 1, 0, 0, 0]


def test_leaf_tables_match_traversal_for_any_tree_shape():
    rng = np.random.default_rng(9)
    features = ["a", "b", "c"]

    def make_random_tree(n_splits):
        tree = [Node(leaf_value=1.0)]
        for _ in range(n_splits):
            leaf_index = rng.choice(
                [i for i, node in enumerate(tree) if node.feature is None]
            )
            children = len(tree) + rng.permutation(2)
            split = rng.choice(features), rng.integers(-20, 20) / 2
            tree[leaf_index] = Node(*split, *children, rng.choice(children))
            tree += [Node(leaf_value=value) for value in rng.normal(size=2)]
        return tree

    ensemble = [make_random_tree(size) for size in [0, 1, 63, 64, 65, 300] * 8]
    rows = rng.choice([*np.arange(-11, 11, 0.5), np.nan, np.inf, -np.inf], (1100, 3))
    expected = [
        brute_force.leaf_sum(ensemble, dict(zip(features, row))) for row in rows
    ]
    assert leaf_sums(build_leaf_tables(ensemble, features), rows.T) == pytest.approx(
        expected
    )


def test_build_leaf_tables_rejects_cycles():
    with pytest.raises(ValueError, match="exactly one way"):
        build_leaf_tables([[Node("a", 1.0, 0, 1, 1), Node(leaf_value=1.0)]], ["a"])


def test_classification_report_handles_classes_without_predictions_or_support(spark):
    scored_df = spark.createDataFrame(
        [(0, 0), (0, 0), (1, 0), (1, 2)], "y int, prediction int"
    )
    expected = [
        ("0", 2 / 3, 1.0, 0.8, 2),
        ("1", 0.0, 0.0, 0.0, 2),
        ("2", 0.0, 0.0, 0.0, 0),
        ("accuracy", None, None, 0.5, 4),
        ("macro avg", 2 / 9, 1 / 3, 0.8 / 3, 4),
        ("weighted avg", 1 / 3, 0.5, 0.4, 4),
    ]
    assert_same_rows(
        metrics.classification_report(metrics.confusion_matrix(scored_df, "y")),
        expected,
    )
    assert metrics.classification_report(
        metrics.confusion_matrix(scored_df.limit(0), "y")
    ).isEmpty()
