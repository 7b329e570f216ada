"""Test sampled segmentations against their exact distribution, and encode/decode round trips."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import piece_lattice, pieces, queries
from cohortwise.llm.piece_lattice import sample_segmentations
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a▁b",
    "<s> <0x41>",
    "\x00\t\r\n",
    "é é 漢字 🦩𐍈",
]
EDGE_CASE_TEXTS += ["a" * 3000, " " * 500, prose(1, 60_000)]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def enumerate_segmentations(model, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    prefix_ids = {
        length: model.piece_to_id(text[:length]) for length in range(1, len(text) + 1)
    }
    return [
        (piece_id, *suffix_ids)
        for length, piece_id in prefix_ids.items()
        if not model.is_unknown(piece_id)
        for suffix_ids in enumerate_segmentations(model, text[length:])
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [(" there", 0.0), (" ré is", 0.1), (" inter", 0.4)]
)
def test_samples_match_exact_distribution(vocabulary, model, text, alpha):
    n_samples = 40_000
    seeds = np.random.default_rng(0).integers(2**64, size=n_samples, dtype=np.uint64)
    ids, offsets = sample_segmentations(
        vocabulary, pa.array([text] * n_samples), seeds, alpha
    )
    observed = Counter(
        tuple(piece_ids.tolist()) for piece_ids in np.split(ids, offsets[1:-1])
    )
    segmentations = enumerate_segmentations(model, text.replace(" ", "▁"))
    weights = np.exp(
        [
            alpha * vocabulary.log_probabilities[list(piece_ids)].sum()
            for piece_ids in segmentations
        ]
    )
    expected = n_samples * weights / weights.sum()
    assert set(observed) <= set(segmentations) and len(observed) > 5
    assert (
        np.abs([observed[piece_ids] for piece_ids in segmentations] - expected)
        <= 5 * expected**0.5 + 2
    ).all()


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(min_size=1), min_size=1, max_size=4))
def test_sentencepiece_decoder_restores_arbitrary_text(vocabulary, model, texts):
    seeds = np.arange(len(texts), dtype=np.uint64)
    ids, offsets = sample_segmentations(
        vocabulary, pa.array([" " + t for t in texts]), seeds, 0.2
    )
    assert [
        model.decode(piece_ids.tolist()) for piece_ids in np.split(ids, offsets[1:-1])
    ] == texts


def test_sampling_is_independent_of_window_size(vocabulary, monkeypatch):
    texts = pa.array([prose(1), "", prose(2)])
    seeds = np.arange(3, dtype=np.uint64)
    expected = sample_segmentations(vocabulary, texts, seeds, 0.2)
    monkeypatch.setattr(piece_lattice, "WINDOW_BYTES", 200)
    assert all(
        map(
            np.array_equal,
            sample_segmentations(vocabulary, texts, seeds, 0.2),
            expected,
        )
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no key")])
    )
    encoded_df = pieces.encode_pieces(
        docs_df.selectExpr("*", "0 AS piece_ids"), vocabulary
    )
    rows = pieces.decode_pieces(encoded_df, vocabulary, output="decoded").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1 and preserves_conflicting_columns(rows)
    assert all(row.decoded == row.text and row.lossless for row in rows)
    assert {row.text: row.piece_ids for row in rows if not row.text} == {
        None: None,
        "": [],
    }


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    def collect_encodings(docs_df, seed):
        rows = pieces.encode_pieces(docs_df, vocabulary, seed=seed).collect()
        return {(row.doc_id, tuple(row.piece_ids)) for row in rows}

    docs_df = documents(spark, [(i % 10, prose(0)) for i in range(20)])
    baseline = collect_encodings(docs_df, 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 10
    assert (
        collect_encodings(docs_df.repartition(5), 0) == baseline
        and not collect_encodings(docs_df, 1) & baseline
    )


def test_invalid_ids_decode_to_replacement_character(spark, vocabulary, model):
    a_id = model.piece_to_id("▁a")
    invalid_byte_id = model.piece_to_id("<0xFF>")
    sequences = [
        [model.bos_id(), a_id, model.eos_id()],
        [a_id, None],
        [a_id, -1],
        [a_id, 10**6],
        [a_id, invalid_byte_id],
    ]
    encoded_df = create_literal_df(
        spark, [(ids,) for ids in sequences], "piece_ids array<int>"
    ).coalesce(1)
    decoded = pieces.decode_pieces(encoded_df, vocabulary).collect()
    assert [row.text for row in decoded] == ["a"] + ["a\ufffd"] * 4


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_empty_and_null_inputs_round_trip(spark, vocabulary, rows):
    encoded_df = pieces.encode_pieces(documents(spark, rows), vocabulary)
    assert [
        row[:2] for row in pieces.decode_pieces(encoded_df, vocabulary).collect()
    ] == rows


def test_query_encodes_all_documents_with_token_count_close_to_sentencepiece(
    spark, small_tables, model
):
    docs_df = queries.read_table(spark, small_tables, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = queries.sampled_pieces(spark, small_tables).collect()
    assert {row.doc_id: model.decode(row.piece_ids) for row in rows} == texts
    reference_count = sum(map(len, model.encode(list(texts.values()))))
    assert sum(row.n_pieces for row in rows) == pytest.approx(reference_count, rel=0.05)
