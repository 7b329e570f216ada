"""Test the secret scanner. All credentials here are synthetic; generated ones use a seeded RNG."""

import random
import string

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import secret_scan
from cohortwise.llm.secret_examples import generate_starter_findings
from cohortwise.llm.secret_features import features
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits, seed=0
) -> str:
    return "".join(random.Random(f"{length} {seed}").choices(alphabet, k=length))


HEX_TOKEN = random_string(40, "0123456789abcdef")
PRIVATE_KEY_PEM = (
    f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n-----END EC PRIVATE KEY-----"
)
SECRETS = {
    'some words token = "{}" and more': HEX_TOKEN,
    '😀 TOKEN = "{}"!!': HEX_TOKEN.upper(),
    "use {} to push": "ghp_" + random_string(36),
    "aws {}": "AKIA" + random_string(16, string.ascii_uppercase + "234567"),
    "mysql://root:{}@db.example.org/x": "k9#Lq2!vZ7",
    "Authorization: Bearer {}": random_string(44),
    "DB_PASSWORD={}\nnext line": "x7@Gq!2mPz&4",
    "key file:\n{}\ndone": PRIVATE_KEY_PEM,
    prose(1, 30_000) + " api_key: '{}'": random_string(32),
}
FALSE_POSITIVES = [
    f"commit {HEX_TOKEN}",
    f'checksum = "{HEX_TOKEN}"',
    'api_key = "your_api_key_here"',
    "password: ${DB_PASSWORD}",
    "token = self.get_token()",
    "class DefaultSessionManagerFactory2 {",
    'secret = "' + "x" * 24 + '"',
]


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.fit_secret_forest(generate_starter_findings(spark))


def scores(forest, findings_df):
    score = forest.score(features(*map(F.col, ["value", "before", "after", "path"])))
    return findings_df.select(score.alias("score"), "is_secret").toArrow().to_pandas()


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out = scores(forest, generate_starter_findings(spark, 7_000).offset(6_000))
    assert 0.2 < held_out.is_secret.mean() < 0.8
    assert ((held_out.score >= 0.5) == held_out.is_secret).mean() >= 0.96


def test_redacts_secrets_and_reports_offsets(spark, forest):
    texts = [template.format(value) for template, value in SECRETS.items()]
    scanned_df = secret_scan.scan_secrets(
        documents(spark, enumerate(texts)), forest, path="source"
    )
    assert_native_plan(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
    for row, (template, value) in zip(
        sorted(scanned_df.collect()), SECRETS.items(), strict=True
    ):
        assert row.text == template.format("[SECRET]")
        (finding,) = row.findings
        assert texts[row.doc_id][finding.start :][: finding.length] == value


def test_forest_rejects_false_positive_candidates(spark, forest):
    scanned_rows = secret_scan.scan_secrets(
        documents(spark, enumerate(FALSE_POSITIVES)), forest
    ).collect()
    predictions = {
        row.text: [finding.is_secret for finding in row.findings]
        for row in scanned_rows
    }
    assert predictions == dict.fromkeys(FALSE_POSITIVES, [False])


def test_handles_edge_case_rows(spark, forest):
    repeated_text = f'commit {HEX_TOKEN}\ntoken = "{HEX_TOKEN}"\n' * 400
    rows = [
        (None, None),
        (1, ""),
        (2, prose(2)),
        (2, prose(2)),
        (3, "a" * 200_000),
        (4, repeated_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "0 AS findings")
    )
    scanned_df = secret_scan.scan_secrets(docs_df, forest, path="source")
    *clean_rows, redacted_row = scanned_df.orderBy("doc_id").collect()
    assert scanned_df.columns == docs_df.columns and preserves_conflicting_columns(
        [*clean_rows, redacted_row]
    )
    assert [(*row[:2], row.findings) for row in clean_rows] == [
        (*row, []) for row in rows[:-1]
    ]
    assert redacted_row.text == repeated_text.replace(f'"{HEX_TOKEN}"', '"[SECRET]"')
    assert [
        repeated_text[finding.start :][: finding.length]
        for finding in redacted_row.findings
    ] == [HEX_TOKEN] * 800
    assert secret_scan.scan_secrets(documents(spark, []), forest).isEmpty()


def test_forest_learns_path_features_from_labelled_findings(spark):
    path_labels = [("tests/data.py", False), ("deploy/app.yaml", True), (None, None)]
    rows = [
        (random_string(30, seed=n), "key=", None, *path_labels[n % 3])
        for n in range(360)
    ]
    forest = secret_scan.fit_secret_forest(
        create_literal_df(spark, rows[:300], FINDINGS_SCHEMA), trees=8
    )
    held_out = scores(
        forest, create_literal_df(spark, rows[300:], FINDINGS_SCHEMA)
    ).dropna()
    assert ((held_out.score >= 0.5) == held_out.is_secret).all()


def test_forest_without_training_data_flags_every_candidate(spark):
    forest = secret_scan.fit_secret_forest(
        create_literal_df(spark, [], FINDINGS_SCHEMA)
    )
    docs_df = documents(spark, [(1, FALSE_POSITIVES[0])])
    assert secret_scan.scan_secrets(docs_df, forest).first().text == "commit [SECRET]"
