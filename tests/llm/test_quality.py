"""Test the factorisation machine against its definition and the classifier on held-out data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cohortwise.llm import quality, queries
from cohortwise.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    features = rng.permutation(20)[:9]
    values = rng.normal(size=9)
    expected = []
    for row_slice in (slice(0, 1), slice(1, 9)):
        entries = list(zip(features[row_slice], values[row_slice]))
        linear_term = sum(model.weights[i] * x for i, x in entries)
        pairs = combinations([model.factors[:, i] * x for i, x in entries], 2)
        expected.append(0.3 + linear_term + sum(a @ b for a, b in pairs))
    rows = SparseRows(np.array([0, 1, 9]), features, values)
    assert model.margins(rows) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    a, b = np.random.default_rng(1).integers(2, size=(2, 200))
    rows = SparseRows(
        np.arange(0, 401, 2), np.column_stack([a, b + 2]).ravel(), np.ones(400)
    )
    model = fit_factorisation_machine(
        rows, a ^ b, width=4, rank=2, steps=300, l1=0.01, seed=0
    )
    assert ((model.margins(rows) > 0) == (a ^ b)).all()


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, tables, tmp_path
):
    scored_pdf = (
        queries.document_quality(spark, tables)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels")
    )
    joined_pdf = labels_pdf.join(scored_pdf, on="doc_id")
    test_pdf = joined_pdf[joined_pdf.held_out]
    assert len(scored_pdf) == len(docs_pdf) and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.7)).all()
    assert test_pdf.predicted[test_pdf.quality == 1].mean() >= 0.97
    assert test_pdf.predicted[test_pdf.quality == 0].mean() <= 0.1

    labels_pdf.loc[joined_pdf.held_out, "quality"] = 1 - labels_pdf.quality
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_pdf.assign(lang="?", source="?")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_pdf = queries.document_quality(spark, str(tmp_path)).toArrow().to_pandas()
    assert (
        rescored_pdf.set_index("doc_id").score[scored_pdf.index].tolist()
        == scored_pdf.score.tolist()
    )


def test_edge_case_documents_and_labels_produce_valid_scores(spark):
    # Deliberately corrupted synthetic text.
    corrupted = [prose(seed).replace(" ", "$$$ ") for seed in range(100, 131)]
    rows = [(doc_id, prose(doc_id)) for doc_id in range(30)] + list(
        enumerate(corrupted[:30], 30)
    )
    rows += [
        (60, None),
        (61, ""),
        (None, prose(0)),
        (0, prose(0)),
        (62, prose(0) + corrupted[30] * 900),
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (30, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    model = quality.fit_quality_model(
        docs_df, create_literal_df(spark, labels, LABELS_SCHEMA), steps=100
    )
    scored = quality.score_quality(docs_df, model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and preserves_conflicting_columns(scored)
    assert [by_id[doc_id].predicted for doc_id in range(60)] == [1] * 30 + [0] * 30
    assert 0 <= by_id[60].score == by_id[61].score <= 1
    assert by_id[None].score == by_id[0].score and by_id[62].predicted == 0
    filtered = quality.filter_by_quality(docs_df, model).collect()
    assert [row.score for row in filtered] == ["old"] * sum(
        row.predicted for row in scored
    )


def test_model_learns_from_metadata_features(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, prose(doc_id // 2), [None, "wiki"][doc_id % 2])
            for doc_id in range(80)
        ],
    )
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    model = quality.fit_quality_model(
        docs_df, labels_df, metadata=["source"], max_training_rows=50
    )
    scored = quality.score_quality(docs_df, model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored)


def test_model_without_labels_accepts_all_documents(spark):
    empty_df = documents(spark, [])
    model = quality.fit_quality_model(
        empty_df, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(empty_df, model).isEmpty()
    assert (
        quality.score_quality(documents(spark, [(1, "any text")]), model).first().score
        == 1
    )
