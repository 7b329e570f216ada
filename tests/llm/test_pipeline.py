"""Test that each pipeline stage's output propagates to the next stage."""

import re
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from cohortwise.llm import pieces
from cohortwise.llm.frames import stored
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

# Synthetic credential for testing.
LEAKED_SECRET = ' token = "9f2c41d07be35a68c1f0d94e72ab6583c0e1d47a"'


def run_stages(spark, docs_df, labels, data_dir) -> list[list]:
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, str(data_dir)), name)
        results.append(docs_df.collect())
    return results


def test_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    high_quality = [
        (doc_id, prose(doc_id), ["a", "b", None][doc_id % 3]) for doc_id in range(60)
    ]
    high_quality += [(60, prose(60) + LEAKED_SECRET, "a"), (61, prose(61, 5000), "b")]
    high_quality += [(62, None, "a"), (63, "", "a")]
    # Deliberately corrupted documents.
    low_quality = [
        (doc_id, prose(doc_id).upper().replace(" ", "!! "), "a")
        for doc_id in range(100, 130)
    ]
    edge_cases = [high_quality[0], (70, prose(1).lower(), "b"), (None, prose(71), "a")]
    labels = (
        [(row[0], 1) for row in high_quality]
        + [(row[0], 0) for row in low_quality]
        + [(None, None)]
    )
    docs_df = documents(spark, high_quality + low_quality + edge_cases).selectExpr(
        "*", "1 AS findings"
    )
    docs_df = with_conflicting_columns(docs_df)
    filtered, deduplicated, redacted, mixed, encoded = run_stages(
        spark, docs_df, labels, tmp_path
    )

    def count_ids(rows) -> Counter:
        return Counter(row.doc_id for row in rows if row.doc_id not in (62, 63))

    assert count_ids(filtered) == Counter([*range(62), 0, 70, None])
    assert count_ids(deduplicated) == count_ids(redacted) == Counter([*range(62), None])
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text == prose(60) + ' token = "[SECRET]"'
    assert changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted) and preserves_conflicting_columns(mixed)
    assert count_ids(mixed)[60] == 2 and max(count_ids(mixed).values()) == 2
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.lossless for row in encoded
    )


def test_empty_input_returns_no_rows_at_every_stage(spark, tmp_path):
    assert run_stages(spark, documents(spark, []), [], tmp_path) == [[]] * 5


def test_end_to_end_run_returns_clean_deduplicated_documents(spark, tables):
    decoded_df = pieces.decode_pieces(
        corpus_pipeline.run(spark, tables), pieces.load_vocabulary()
    )
    result_pdf = decoded_df.select("doc_id", "text").toArrow().to_pandas()
    labels_pdf = pd.read_parquet(f"{tables}/labels.parquet")
    assert result_pdf.doc_id.nunique() == result_pdf.text.nunique()
    assert result_pdf.merge(labels_pdf).quality.mean() == pytest.approx(1, abs=0.01)
    assert not any(re.search("[0-9a-f]{40}", text) for text in result_pdf.text)
    assert result_pdf.text.str.contains("[SECRET]", regex=False).any()
