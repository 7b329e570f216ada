"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortwise.llm import popcount_grid, queries, simhash
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def classes(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_radius(fingerprints: dict, radius: int) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_near_duplicate_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    long_text = prose(1, 1500)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one  TWO",
        "One two",
        "É é x\x1cy z",
        "a b c d",
    ]
    texts += [
        long_text,
        long_text.upper(),
        long_text + " more",
        "first " + long_text,
        "x y z " * 25_000 + prose(2),
    ]
    texts += [prose(seed) for seed in range(3, 20)]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    groups = classes(fingerprints, find_pairs_within_radius(fingerprints, 3))
    assert any(len({fingerprints[doc_id] for doc_id in group}) > 1 for group in groups)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert_same_rows(queries.near_duplicate_documents(spark, str(tmp_path)), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    hashes_df = spark.range(1).select(
        simhash.fingerprint(F.lit("A\tb  É")), F.xxhash64(F.lit("a b É"))
    )
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize(
    ("radius", "segment_bits"), [(3, 2), (3, 4), (1, 8), (0, 2), (6, 2)]
)
def test_splitting_grid_cells_preserves_connected_components(
    spark, monkeypatch, radius, segment_bits
):
    monkeypatch.setattr(popcount_grid, "SEARCHED_CELL", 12)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    values = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for centre in centres * 5 + centres[2:3] * 300
    }
    fingerprints = {value - 2**64 * (value >> 63): value for value in values}
    df = create_literal_df(
        spark, [(signed,) for signed in fingerprints], "fingerprint long"
    )
    space = popcount_grid.PopcountSpace(radius, segment_bits)
    with settings(spark, execution_arrow_maxRecordsPerBatch="70"):
        edges = collect_rows(
            popcount_grid.find_links_within_radius(df, space, cell_rows=75)
        )
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


EDGE_CASE_ROWS = [
    (5, prose(1)),
    (5, prose(1)),
    (None, prose(1)),
    (9, prose(1)),
    (5, prose(2)),
]
EDGE_CASE_ROWS += [(None, prose(3)), (None, prose(4)), (7, None), (8, "")]


def test_null_and_duplicate_ids_are_grouped_by_text(spark):
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [(5, 5)] * 3 + [
        (None, 5),
        (9, 5),
        (None, None),
        (None, None),
        (7, 7),
        (8, 7),
    ]
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        rows
    )
    assert_same_rows(
        [row[:2] for row in rows], [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[4:8]]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
