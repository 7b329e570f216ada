"""End-to-end tests for batch job outputs and their compatibility with downstream jobs."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortwise import cli
from cohortwise.models.boosting import BoostedTrees
from cohortwise.plans import (
    donor_model,
    end_to_end,
    ingest,
    pool,
    prepare,
    serve,
    train,
    tune,
)
from cohortwise.queries.serving import coerce_request_fields
from cohortwise.schema import FEATURES
from cohortwise.sources.model_store import load_model
from cohortwise.sources.tables import table_path
from tests import brute_force
from tests.support import assert_same_rows

# Synthetic measurements, with one deliberately corrupted line.
RAW_FILE = """\
Pregnancies,Glucose,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome
0,100,70,0,0,30.0,0.5,40,0
2,0,70,20,90,0,0.5,0,1
2,high,70,20,90,0,0.5,30,1
1,110,0,20,101,35.5,0.5,50,
1,150,0,20,,20.0,0.5,60,1
"""


def list_result_names(output_dir) -> set[str]:
    return {path.name for path in Path(output_dir).iterdir()} - {"_results"}


def read_csv_lines(csv_dir) -> set[str]:
    return {
        line
        for part in Path(csv_dir).glob("*.csv")
        for line in part.read_text().splitlines()
    }


def check_comparison(result_df, output_dir, min_accuracies: dict) -> None:
    """Assert predictions cover exactly the 20% test split, meet minimum accuracy and match the report."""
    rows = result_df.toArrow().to_pandas()
    test_rows = rows[rows.is_test]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert not rows.duplicated(["file_id", "line_no"]).any()
    report = pd.read_parquet(output_dir / "report").set_index(
        ["model_name", "row_name"]
    )
    for name, min_accuracy in min_accuracies.items():
        assert rows[name].notna().equals(rows.is_test)
        accuracy = (test_rows[name] == test_rows.outcome).mean()
        assert accuracy >= min_accuracy and report.f1_score[
            name, "accuracy"
        ] == pytest.approx(accuracy)
        assert report.recall_score[name, "1"] == pytest.approx(
            test_rows[name][test_rows.outcome == 1].mean()
        )


def test_prepare_hand_off_output_can_be_ingested_for_training(spark, tmp_path):
    (tmp_path / "site.csv").write_text(RAW_FILE)
    for _ in range(2):
        cli.main(
            [
                "prepare-hand-off",
                "--source",
                f"{tmp_path}/*.csv",
                "--output",
                f"{tmp_path}/a",
            ]
        )
    assert read_csv_lines(tmp_path / "a/cleaned") == {
        ",Glucose,Insulin,BMI,Age,Outcome",
        "0,100.0,95.5,30.0,40,0",
        "1,120.0,90.0,30.0,,1",
        "2,110.0,101.0,35.5,50,",
        "3,150.0,95.5,20.0,60,1",
    }
    (quarantined,) = pd.read_parquet(
        tmp_path / "a/lines/verdict=quarantined"
    ).itertuples()
    assert (quarantined.line_no, quarantined.error) == (
        4,
        "glucose",
    ) and quarantined.file_name.endswith("site.csv")

    cleaned_path = f"{tmp_path}/a/cleaned"
    cli.main(
        ["ingest-training-files", "--source", cleaned_path, "--output", f"{tmp_path}/b"]
    )
    assert sorted(pd.read_parquet(tmp_path / "b/lines/verdict=valid").row_index) == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            prepare.prepare_with_medians,
            {"statistics", "gap_counts", "phik_matrix", "histograms"},
        ),
        (prepare.prepare_with_neighbours, {"raw_histograms", "filled_histograms"}),
    ],
)
def test_preparation_writes_reports_and_imputed_rows(
    spark, small_tables, tmp_path, job, reports
):
    imputed_df = job(spark, table_path(small_tables, "raw_files"), str(tmp_path))
    assert list_result_names(tmp_path) == {"lines", "cleaned", *reports}
    written_df = spark.read.csv(
        str(tmp_path / "cleaned"), header=True, inferSchema=True
    )
    assert written_df.columns == ["Glucose", "Insulin", "BMI", "Age", "Outcome"]
    assert_same_rows(written_df, imputed_df.drop("file_id", "line_no"), tolerance=0)
    lines_df = ingest.ingest_training_files(
        spark, str(tmp_path / "cleaned"), str(tmp_path / "next")
    )
    assert (
        ingest.select_valid_lines(lines_df).count()
        == train.filter_trainable(imputed_df).count()
        > 0
    )


def test_unbalanced_comparison_saves_and_applies_both_tree_models(
    spark, tables, tmp_path
):
    source_path, records_path = (
        table_path(tables, name) for name in ("cleaned_files", "patient_vectors")
    )
    result_df = train.compare_unbalanced(
        spark, source_path, records_path, str(tmp_path)
    )
    check_comparison(
        result_df, tmp_path, {"forest": 0.75, "boosted": 0.75, "svm": 0.7, "bayes": 0.5}
    )
    assert {"boosted_model", "forest_model", "class_counts"} <= list_result_names(
        tmp_path
    )
    predictions = pd.read_parquet(tmp_path / "record_predictions")
    assert (predictions.boosted == predictions.forest).mean() > 0.8


def test_saved_model_can_be_served(spark, tables, small_tables, tmp_path):
    result_df = train.train_served_model(
        spark, table_path(tables, "cleaned_files"), str(tmp_path)
    )
    check_comparison(
        result_df, tmp_path, dict.fromkeys(train.build_rebalanced_classifiers(), 0.75)
    )
    class_counts = (
        pd.read_parquet(tmp_path / "class_counts").set_index(["outcome", "stage"]).n
    )
    imbalance = class_counts[0] - class_counts[1]
    assert imbalance["before"] > imbalance["after"] == 0

    model_path = str(tmp_path / "model")
    entries_path = table_path(small_tables, "form_entries")
    assert load_model(spark, model_path).stages[0]["features"] == list(FEATURES)
    responses = serve.answer_text_entries(
        spark, model_path, entries_path, str(tmp_path)
    )
    assert {row.status for row in responses.collect()} == {
        "Diabetic",
        "Undiabetic",
        None,
    }


def test_compares_models_after_knn_imputation(spark, tables, tmp_path):
    source_path = table_path(tables, "raw_files")
    result_df = train.compare_after_neighbour_fill(spark, source_path, str(tmp_path))
    check_comparison(
        result_df, tmp_path, dict.fromkeys(train.build_rebalanced_classifiers(), 0.75)
    )


def test_end_to_end_pipeline_scores_requests_and_resumes_from_later_stages(
    spark, tables, tmp_path
):
    source_path, requests_path = (
        table_path(tables, name) for name in ("raw_files", "score_requests")
    )
    responses = end_to_end.clean_train_and_answer(
        spark, source_path, requests_path, str(tmp_path)
    ).toArrow()
    rows = responses.to_pandas().merge(
        coerce_request_fields(spark, tables).toArrow().to_pandas()
    )
    assert rows.request_id.is_unique and rows.valid.equals(rows.failed.isna())
    is_diabetic = (
        rows[rows.valid].dropna(subset="glucose").sort_values("glucose").status
        == "Diabetic"
    )
    assert (
        is_diabetic.head(len(is_diabetic) // 4).mean() < 0.2
        and is_diabetic.tail(len(is_diabetic) // 4).mean() > 0.6
    )
    assert (
        pd.read_parquet(tmp_path / "report").set_index("row_name").f1_score["accuracy"]
        >= 0.75
    )

    for stage in ("answer", "train"):
        resumed_df = end_to_end.clean_train_and_answer(
            spark, "absent", requests_path, str(tmp_path), stage
        )
        assert_same_rows(resumed_df, responses)
    assert len(list(tmp_path.glob("_replaced/*/model"))) == 1


def test_pools_raw_and_cleaned_csv_folders_in_order(spark, tmp_path):
    files = {
        "raw/1.csv": RAW_FILE,
        "cleaned/10.csv": ",Glucose,Insulin,BMI,Age,Outcome\r\n0,99.5,0,20,41.0,1.0\r\n",
        "cleaned/9.csv": "Glucose,Insulin,BMI,Age,Outcome\n\n80,5,21,30,0\n80,5\r,21,30,0",
        "cleaned/8.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    pooled_df = pool.pool_csv_folders(
        spark, *(f"{tmp_path}/{x}" for x in ("raw", "cleaned", "out"))
    )
    expected = [
        ("cleaned", 9, 3, 0, 80.0, 5.0, 21.0, 30.0, 0),
        ("cleaned", 10, 2, 1, 99.5, 0.0, 20.0, 41.0, 1),
        ("raw", 1, 2, 2, 100.0, 95.5, 30.0, 40.0, 0),
        ("raw", 1, 6, 3, 150.0, 95.5, 20.0, 60.0, 1),
    ]
    assert_same_rows(pooled_df, expected)
    assert ",Glucose,Insulin,BMI,Age,Outcome" in read_csv_lines(
        tmp_path / "out/cleaned"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lines/verdict=quarantined")
    expected = [
        ("cleaned", 9, 4, "80,5\r,21,30,0"),
        ("raw", 1, 4, RAW_FILE.splitlines()[3]),
    ]
    assert_same_rows(quarantined_df.select(*pool.LINEAGE_COLUMNS, "text"), expected)


def test_reloaded_model_imputes_requests_from_donors(spark, small_tables, tmp_path):
    features = list(FEATURES)
    source_path, requests_path = (
        table_path(small_tables, name) for name in ("screenings", "score_requests")
    )
    donor_model.fit_with_donors(spark, source_path, str(tmp_path))
    responses = donor_model.answer_with_donors(
        spark, f"{tmp_path}/model", requests_path, str(tmp_path)
    )
    responses = responses.toArrow().to_pandas().set_index("request_id")
    requests = (
        coerce_request_fields(spark, small_tables)
        .toArrow()
        .to_pandas()
        .set_index("request_id")
    )
    rejected_ids = pd.read_parquet(tmp_path / "requests/verdict=rejected").request_id
    assert sorted(responses.index) == sorted(requests.index)
    assert set(rejected_ids) == set(requests.failed.dropna().index)
    assert responses.loc[rejected_ids].isna().all(axis=None)

    screenings = (
        pd.read_parquet(source_path)
        .query("outcome in (0, 1)")
        .set_index("screening_id")
    )
    donors = screenings[features].replace(0, np.nan)
    imputed = brute_force.knn_impute(donors, len(features))
    *weights, intercept = brute_force.fit_logistic_weights(
        imputed, screenings.outcome.to_numpy()
    )
    donor_rows = dict(
        zip(
            donors.index,
            donors.replace(np.nan, None).itertuples(index=False, name=None),
        )
    )
    for request_id, request in (
        requests.drop(rejected_ids)[features]
        .replace({0: None, np.nan: None})[::10]
        .iterrows()
    ):
        values = list(request)
        response = responses.loc[request_id]
        for feature_idx in np.flatnonzero(request.isna()):
            donor_ids = (
                brute_force.find_nearest_donors(
                    tuple(request), feature_idx, donor_rows, 3
                )
                or donors.index
            )
            values[feature_idx] = donors.loc[donor_ids, features[feature_idx]].mean()
        assert (
            list(response[features]) == pytest.approx(values)
            and response.n_gaps == request.isna().sum()
        )
        margin = np.dot(values, weights) + intercept
        assert response.probability == pytest.approx(1 / (1 + math.exp(-margin)))
        assert response.status == ("Diabetic" if margin > 0 else "Undiabetic")


def test_tuning_saves_best_cross_validated_hyperparameters(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setitem(BoostedTrees.DEFAULTS, "n_trees", 4)
    result_df = tune.tune_served_model(
        spark, table_path(small_tables, "cohort"), str(tmp_path)
    )
    rows = result_df.toArrow().to_pandas()
    rows["right"] = (rows.probability > 0.5) == rows.outcome
    patients = rows.groupby("patient_id").fold.agg(["size", "nunique", "first"])
    assert set(patients["size"]) == {4} and set(patients["nunique"]) == {1}
    assert np.ptp(patients["first"].value_counts()) <= 1 and rows.right.mean() > 0.7
    best_setting = rows.groupby("setting").right.sum()[::-1].idxmax()
    assert rows.chosen.equals(rows.setting == best_setting)
    assert pd.read_parquet(tmp_path / "model/setting").setting.tolist() == [
        best_setting
    ]
    assert load_model(spark, f"{tmp_path}/model").stages[0]["features"] == list(
        FEATURES
    )
    report = pd.read_parquet(tmp_path / "report").set_index(
        ["row_name", "setting", "fold"]
    )
    accuracy = rows.groupby(["setting", "fold"]).right.mean()
    assert report.f1_score["accuracy"].to_dict() == pytest.approx(accuracy.to_dict())
    for fold in (1, 2, 3):
        class_counts = (
            pd.read_parquet(tmp_path / f"fold_{fold}/class_counts").set_index("stage").n
        )
        assert class_counts["before"].sum() == (patients["first"] != fold).sum()
        assert class_counts["after"].nunique() == 1


def test_cli_writes_rejected_rows_alongside_results(spark, odd_tables, tmp_path):
    for name in ("complement_nb_scores", "score_json_requests"):
        cli.main(
            ["query", "--name", name, "--tables", odd_tables, "--output", str(tmp_path)]
        )
    patients = pd.read_parquet(table_path(odd_tables, "cohort")).query(
        "outcome in (0, 1)"
    )
    values = patients.set_index("patient_id")[list(FEATURES)]
    invalid_ids = values.index[
        np.isfinite(values).all(axis=1) & (values < 0).any(axis=1)
    ]
    assert (
        set(pd.read_parquet(tmp_path / "rejected_patients").patient_id)
        == set(invalid_ids)
        != set()
    )
    failed_df = spark.read.parquet(f"{tmp_path}/score_json_requests").where(
        "error IS NOT NULL"
    )
    requests_df = spark.read.parquet(table_path(odd_tables, "score_requests"))
    rejected_df = spark.read.parquet(f"{tmp_path}/responses/verdict=rejected")
    expected_df = requests_df.join(failed_df, "request_id", "left_semi")
    assert_same_rows(
        *(df.select("request_id", "body") for df in (rejected_df, expected_df))
    )


def test_cli_runs_query_by_name(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "gap_counts",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "gap_counts")) == 9


def test_every_job_and_query_is_documented():
    repo_root = Path(__file__).parents[1]
    docs_text = (repo_root / "README.md").read_text() + (
        repo_root / "docs/queries.md"
    ).read_text()
    names = [*cli.QUERIES, *(job.__name__.replace("_", "-") for job in cli.JOBS)]
    assert [name for name in names if f"| `{name}` |" not in docs_text] == []
