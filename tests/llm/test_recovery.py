"""Test that results are unchanged when simulated executor loss drops shuffle output."""

import pytest

from cohortwise.llm import queries
from tests.support import assert_same_rows
from tests.test_recovery import lose_executor_data


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.personal_data_surrogates,
        queries.source_mix,
    ],
)
def test_query_recovers_from_executor_loss_after_every_checkpoint(
    spark, small_tables, monkeypatch, query
):
    baseline_df = query(spark, small_tables)
    expected = baseline_df.toArrow()
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lose_executor_data(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, small_tables), expected, tolerance=0)
