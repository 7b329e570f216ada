"""Tests that results are unchanged when an executor's shuffle output and cached blocks are lost."""

import pytest

from cohortwise.models.blocks import TrainingBlocks
from cohortwise.models.forest import RandomForest
from cohortwise.plans.train import COLUMN_PARAMS
from cohortwise.queries import rebalancing
from cohortwise.queries.inputs import load_trainable_patients
from tests.support import assert_same_rows


def lose_executor_data(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def forest_nodes(spark, tables):
    forest = RandomForest(**COLUMN_PARAMS, n_trees=10, max_depth=4)
    return forest.fit(load_trainable_patients(spark, tables)).node_table(spark)


@pytest.mark.parametrize("query", [rebalancing.smote_oversample, forest_nodes])
def test_job_recovers_from_executor_loss_after_every_step(
    spark, small_tables, monkeypatch, query
):
    def inject_executor_loss(method):
        def wrapper(*args):
            result = method(*args)
            lose_executor_data(spark)
            return result

        return wrapper

    baseline_df = query(spark, small_tables)
    expected = baseline_df.toArrow()
    for cls, method_name in [
        (type(baseline_df), "checkpoint"),
        (TrainingBlocks, "total_by_key"),
    ]:
        monkeypatch.setattr(
            cls, method_name, inject_executor_loss(getattr(cls, method_name))
        )
    assert_same_rows(query(spark, small_tables), expected, tolerance=0)
