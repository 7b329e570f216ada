"""Tests that data transfer, memory use and recomputation stay bounded in training and search."""

import pickle

import pytest
from pyspark import RDD

from cohortwise.models import blocks, boosting
from cohortwise.models.blocks import TrainingBlocks
from cohortwise.models.boosting import BoostedTrees, fit_multiple
from cohortwise.models.linear import LogisticRegression
from cohortwise.plans.train import fit_all
from tests import brute_force
from tests.test_recovery import lose_executor_data

COLUMN_PARAMS = {"features": ["a", "b", "c"], "label": "y"}


@pytest.fixture(scope="module")
def table(spark):
    """Return training data with few enough distinct feature values that each gets its own bin."""
    features = (
        f"double(pmod(xxhash64(id, '{x}'), 40)) {x}" for x in COLUMN_PARAMS["features"]
    )
    df = spark.range(3000).selectExpr("id", *features)
    return df.selectExpr("*", "int(a + b + pmod(xxhash64(id), 40) > 60) y").cache()


@pytest.fixture
def five_tasks(monkeypatch):
    monkeypatch.setattr(blocks, "parallelism", lambda df: 5)
    monkeypatch.setattr(
        boosting, "TrainingBlocks", lambda *args: TrainingBlocks(*args, 10)
    )


@pytest.fixture
def gathered_bytes(monkeypatch):
    """Record the serialized size of each RDD result collected to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def assert_best_splits(model, df, estimator):
    pdf = df.toPandas()
    x = pdf[COLUMN_PARAMS["features"]].to_numpy()
    y = pdf.y.to_numpy()
    nodes = model.node_table(df.sparkSession).collect()
    hyperparams = (estimator[name] for name in ("max_depth", "l1", "min_gain"))
    brute_force.replay_boosting(nodes, COLUMN_PARAMS["features"], x, y, *hyperparams)


def test_fit_multiple_collects_only_splits(table, five_tasks, gathered_bytes):
    estimators = [
        BoostedTrees(**COLUMN_PARAMS, n_trees=1, max_depth=2),
        BoostedTrees(**COLUMN_PARAMS, n_trees=2, max_depth=3, min_gain=5.0, l1=0.85),
    ]
    models = fit_multiple(estimators, table)
    assert 0 < max(gathered_bytes) < 2_000
    for model, estimator in zip(models, estimators):
        assert_best_splits(model, table, estimator)


def test_grouped_histogram_merge_recovers_from_executor_loss_after_every_pass(
    spark, table, five_tasks, monkeypatch
):
    monkeypatch.setattr(blocks, "_MERGES_PER_TASK", 2)
    estimator = BoostedTrees(**COLUMN_PARAMS, n_trees=2, max_depth=3)
    add = blocks.Tally.add
    baseline_model = estimator.fit(table)
    assert_best_splits(baseline_model, table, estimator)

    def add_with_executor_loss(*args):
        result = add(*args)
        lose_executor_data(spark)
        return result

    monkeypatch.setattr(blocks.Tally, "add", add_with_executor_loss)
    recovered_models = fit_multiple([estimator, estimator], table)
    assert [model["trees"] for model in recovered_models] == [
        baseline_model["trees"]
    ] * 2


def test_default_boosting_collects_no_histograms_at_any_depth(
    table, five_tasks, gathered_bytes
):
    BoostedTrees(**COLUMN_PARAMS, n_trees=1).fit(table)
    assert len(gathered_bytes) == 6 and sum(gathered_bytes) < 12_000


def test_fit_all_with_served_model_keeps_driver_results_small(
    table, five_tasks, gathered_bytes
):
    boosted = BoostedTrees(**COLUMN_PARAMS, n_trees=1, min_gain=5.0, l1=0.85)
    fit_all(
        {"boosted": boosted, "logistic": LogisticRegression(**COLUMN_PARAMS)}, table
    )
    assert 0 < max(gathered_bytes) < 5_000
