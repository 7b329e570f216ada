"""Test source mixing against a water-filling reference and check the schedule's invariants."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortwise.llm import mixing, queries
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        level = (budget - sum(capped.values())) / sum(weights.values())
        if not (
            over_cap := [
                name for name in weights if level * weights[name] > 2 * sizes[name]
            ]
        ):
            return capped | {name: level * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]


def assert_on_target(usage: list, rows: list) -> None:
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert len(usage) == len(rows)
    for row in usage:
        source = source_by_id[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(
            targets[source]
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["Z", "a", "a", "￮", "😀", "😀", "", None]
    rows = [
        (doc_id, prose(doc_id, rng.randint(1, 99)), rng.choice(sources))
        for doc_id in range(400)
    ]
    rows += [(400, None, "a"), (401, " \n", "blank"), (402, prose(0, 20_000), "hot")]
    return [*rows, (403, "a b c", "tiny")]


@pytest.mark.parametrize("slots", [0, 1, 2, 6, 1000, 2**20, 10**11])
def test_golden_stride_is_coprime_with_low_discrepancy(slots):
    stride = mixing.golden_stride(slots)
    assert math.gcd(stride, slots) == 1
    count = min(slots, 50_000)
    in_first_third = np.arange(count) * stride % max(slots, 1) < slots / 3
    assert (
        np.abs(np.cumsum(in_first_third) - np.arange(1, count + 1) / 3).max(initial=0)
        < 5
    )


def test_source_mix_query_meets_targets(spark, small_tables):
    docs_pdf = pd.read_parquet(f"{small_tables}/documents.parquet")
    usage_df = queries.source_mix(spark, small_tables)
    assert_native_plan(usage_df)
    assert_on_target(
        usage_df.collect(), list(zip(docs_pdf.doc_id, docs_pdf.text, docs_pdf.source))
    )


def test_edge_case_rows_and_capped_sources_meet_targets_deterministically(spark, rows):
    rows = [*rows, rows[0], (None, prose(1), "a"), (None, prose(2), "a")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    usage = queries.plan_source_mix(docs_df).usage().collect()
    assert_on_target(usage, rows)
    assert_same_rows(queries.plan_source_mix(docs_df.repartition(3)).usage(), usage)


def test_slots_are_full_and_every_prefix_matches_source_weights(spark, rows):
    weights = mixing.named_weights({"hot": 3, "a": 1})
    mix = mixing.mix_sources(
        documents(spark, rows), weights, volume=0.4, block_words=32
    )
    segments = mix.segments().toArrow().to_pandas().sort_values(["slot", "offset"])
    segments["source"] = segments.doc_id.map(
        {doc_id: source for doc_id, _, source in rows}
    )
    slots = segments.groupby("slot").agg(
        words=("words", "sum"), source=("source", "first")
    )
    assert list(slots.index) == list(range(len(slots))) and set(segments.source) == {
        "hot",
        "a",
    }
    assert (slots.words != 32).sum() <= 2 and (
        segments.groupby("slot").source.nunique() == 1
    ).all()
    assert (
        segments.groupby("slot").words.cumsum() - segments.words == segments.offset
    ).all()
    assert ((slots.source == "hot").cumsum() - 0.75 * (slots.index + 1)).abs().max() < 4
    for _, doc_segments in segments.groupby(["doc_id", "pass_no"]):
        assert (
            doc_segments.words.cumsum() - doc_segments.words == doc_segments.first_word
        ).all()


def test_upsampling_repeats_whole_documents(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = queries.plan_source_mix(docs_df)
    mixed = mix.documents().collect()
    usage = mix.usage().where("size > 0").collect()
    expected_counts = {row.doc_id: int(row.taken / row.size + 0.5) for row in usage}
    assert Counter(row.doc_id for row in mixed) == Counter(expected_counts)
    assert preserves_conflicting_columns(mixed) and all(
        row.text == rows[row.doc_id][1] for row in mixed
    )


@pytest.mark.parametrize("given", [[], [(1, "", "a")]])
def test_corpus_without_words_has_zero_usage(spark, given):
    usage_df = queries.plan_source_mix(documents(spark, given)).usage()
    assert_same_rows(usage_df, [(1, 0, 0, 0.0, 0)] * len(given))
