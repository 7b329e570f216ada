"""Test that shards are balanced, groups are co-located and slot numbers are contiguous."""

import random
import zlib

import numpy as np
import pandas as pd

from cohortwise.llm import packing, queries
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_balanced(manifest: pd.DataFrame, shards: int, **tolerances: float) -> None:
    by_shard = manifest.assign(rows=1).groupby("shard")
    assert sorted(by_shard.groups) == list(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard.slot)
    for metric, tolerance in tolerances.items():
        loads = by_shard[metric].sum()
        assert (loads / loads.mean() - 1).abs().max() <= tolerance, metric


def test_placement_selects_feasible_bin_with_highest_dot_product():
    capacities = np.array([[1.0, 0.1, 0.1], [0.5, 0.1, 0.9], [0.1, 9.0, 9.0]])
    for demand, expected_bin in [
        ([0.4, 0.1, 0.0], 0),
        ([0.2, 0.1, 0.4], 1),
        ([2.0, 1.0, 1.0], 0),
    ]:
        assert packing.place(np.array([demand]), capacities).tolist() == [expected_bin]


def test_query_balances_all_metrics_and_colocates_duplicates(spark, tables):
    manifest = queries.balanced_shards(spark, tables).toArrow().to_pandas()
    joined_pdf = manifest.merge(
        pd.read_parquet(f"{tables}/documents.parquet"), how="outer"
    )
    assert_balanced(joined_pdf, 16, size=0.005, tokens=0.02, rows=0.15)
    assert (joined_pdf.groupby("text").shard.nunique() == 1).all()
    assert joined_pdf["size"].tolist() == [
        len(text.encode()) + 1 for text in joined_pdf.text
    ]
    assert joined_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in joined_pdf.text
    ]
    assert set(joined_pdf.law) == {"bytes"} and joined_pdf.grown_shard.isna().all()


def test_balances_with_multiple_lanes_and_oversized_group(spark):
    rng = random.Random(0)
    texts = [
        prose(doc_id, rng.randint(1, 90)) if doc_id % 3 else prose(0, 40)
        for doc_id in range(2400)
    ]
    docs_df = documents(spark, enumerate(texts))
    manifest = packing.assign_shards(docs_df, 8, lane_rows=500).toArrow()
    assert_balanced(manifest.to_pandas(), 8, size=0.01, tokens=0.02, rows=0.1)
    assert_same_rows(
        packing.assign_shards(docs_df.repartition(5), 8, lane_rows=500), manifest
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None),
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "once"),
    ]
    rows += [(4, prose(4, 40_000))]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS slot"
    )
    packing.write_shards(docs_df, f"{tmp_path}/shards", 3)
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert_same_rows([row[:2] for row in written], rows)
    assert preserves_conflicting_columns(written)
    assert len({(row.shard, row.slot) for row in written}) == len(rows)
    assert len({(row.text, row.shard) for row in written}) == len(
        {text for _, text in rows}
    )


def test_null_text_has_size_one_and_empty_input_returns_no_rows(spark):
    manifest = packing.assign_shards(documents(spark, [(1, None)]), 1)
    assert_same_rows(manifest, [(1, 1, 0, None, 0, 0)])
    assert packing.assign_shards(documents(spark, []), 4).isEmpty()
