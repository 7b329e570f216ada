"""Tests comparing queries with their DuckDB SQL equivalents on edge-case and duplicate rows."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan, queries_with_sql

QUERIES = queries_with_sql()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_and_has_scalable_plan(spark, odd_tables, name):
    query, sql = QUERIES[name]
    result_df = query(spark, odd_tables)
    assert_matches_sql(result_df, odd_tables, sql)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
