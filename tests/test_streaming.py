"""Tests for stream restarts, crashes before a batch is committed, and duplicate input.

All requests and files are synthetic.
"""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwise.models.trees import Node, TreeEnsembleModel
from cohortwise.sources.model_store import save_model
from cohortwise.sources.tables import SCHEMAS, read_as
from cohortwise.streaming import control, merged_table, requests, statistics, uploads
from tests.support import assert_same_rows


class StreamHarness:
    """Runs a streaming job with its own source, output and checkpoint directories."""

    def __init__(self, spark, base_dir: Path, table: str, job):
        self.spark, self.table = spark, table
        self.source, self.output, self.progress = (
            str(base_dir / name) for name in "sop"
        )
        locations = {
            "source": self.source,
            "output": self.output,
            "progress": self.progress,
        }
        self.job = partial(job, spark, **locations)

    def deliver(self, *rows, **options):
        batch_df = self.spark.createDataFrame(list(rows), SCHEMAS[self.table])
        batch_df.coalesce(1).write.parquet(self.source, mode="append")
        self.job(**options).awaitTermination()

    def crash_and_restart(self):
        """Delete the latest checkpoint commit and restart the job to replay the last batch."""
        commits_dir = Path(self.progress, "commits")
        latest_commit = max(commits_dir.glob("[0-9]*"))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)
        self.job().awaitTermination()


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    tree = [
        Node("glucose", 140.0, 1, 2, 1),
        Node(leaf_value=-1.0),
        Node(leaf_value=1.0),
    ]
    path = str(tmp_path_factory.mktemp("served") / "model")
    save_model(TreeEnsembleModel(features=["glucose"], trees=[tree]), path)
    return path


def make_request(request_id, glucose, day):
    body = f'{{"glucose": {glucose}, "insulin": 0, "bmi": 30, "age": 40}}'
    return request_id, None, datetime(2025, 2, day, 23, 59), body


HIGH = make_request(1, 190, 1)
LOW = make_request(2_000_001, 90, 28)
BROKEN = make_request(-3, "null", 1)


def run_request_log(spark, base_dir, model, job) -> str:
    stream = StreamHarness(spark, base_dir, "score_requests", partial(job, model=model))
    stream.deliver(HIGH, HIGH, LOW)
    stream.crash_and_restart()
    stream.deliver(BROKEN, HIGH)
    stream.crash_and_restart()
    return stream.output


def test_each_delivery_gets_exactly_one_response(spark, tmp_path, model):
    output = run_request_log(spark, tmp_path, model, requests.answer_arrivals)
    expected = [(1, None, '{"status":"Diabetic"}', None)] * 3 + [
        (2_000_001, None, '{"status":"Undiabetic"}', None),
        (-3, None, None, "glucose"),
    ]
    assert_same_rows(requests.read_responses(spark, output), expected)


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path, model):
    output = run_request_log(spark, tmp_path, model, requests.upsert_answers)
    expected = [
        (1, None, "Diabetic", 3),
        (2_000_001, None, "Undiabetic", 1),
        (-3, None, None, 1),
    ]
    assert_same_rows(requests.read_request_statuses(spark, output), expected)


def test_late_and_redelivered_requests_count_once(spark, tmp_path, model):
    output = run_request_log(spark, tmp_path, model, requests.count_daily_statuses)
    feb_1 = date(2025, 2, 1)
    feb_28 = date(2025, 2, 28)
    expected = [
        (feb_1, "Diabetic", 1),
        (feb_1, "Rejected", 1),
        (feb_28, "Undiabetic", 1),
    ]
    assert_same_rows(requests.read_daily_counts(spark, output), expected)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_upsert_rewrites_no_files_and_recovers_from_partial_write(
    spark, tmp_path, model
):
    job = partial(requests.upsert_answers, model=model)
    stream = StreamHarness(spark, tmp_path, "score_requests", job)
    table_dir = Path(stream.output, "answers")

    def read_delivery_counts():
        return requests.read_request_statuses(spark, stream.output).select(
            "request_id", "deliveries"
        )

    stream.deliver(HIGH, LOW)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in table_dir.rglob("*.parquet")
    }
    stream.deliver(HIGH)
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    (delta_file,) = set(table_dir.rglob("*.parquet")) - set(mtimes_before)
    assert len(pq.read_table(delta_file)) == 1

    delta_file.write_bytes(b"torn")
    (table_dir / "commits/2").unlink()
    assert_same_rows(read_delivery_counts(), [(1, 1), (2_000_001, 1)])
    stream.crash_and_restart()
    assert_same_rows(read_delivery_counts(), [(1, 2), (2_000_001, 1)])


def test_compaction_preserves_rows_and_reader_snapshots(
    spark, tmp_path, model, monkeypatch
):
    monkeypatch.setattr(merged_table, "MIN_PARTS_TO_COMPACT", 3)
    job = partial(requests.upsert_answers, model=model)
    stream = StreamHarness(spark, tmp_path, "score_requests", job)
    stream.deliver(HIGH, LOW)
    stream.deliver(HIGH)
    before_df = requests.read_request_statuses(spark, stream.output)
    stream.deliver(HIGH, LOW)
    after_df = requests.read_request_statuses(spark, stream.output)
    assert len({Path(file).parent for file in after_df.inputFiles()}) == 1
    assert_same_rows(
        before_df.select("request_id", "deliveries"), [(1, 2), (2_000_001, 1)]
    )
    assert_same_rows(
        after_df, [(1, None, "Diabetic", 3), (2_000_001, None, "Undiabetic", 2)]
    )


def test_part_count_and_write_amplification_grow_logarithmically():
    part_sizes, total_rewritten = [], 0
    for _ in range(20_000):
        part_sizes.append(1)
        if (start := merged_table.find_compaction_start(part_sizes)) is not None:
            part_sizes[start:] = [sum(part_sizes[start:])]
            total_rewritten += part_sizes[-1]
        assert len(part_sizes) <= 20
    assert total_rewritten <= 8 * 20_000


def make_upload(file_id, file_name, day, *glucose_values):
    text = "\n".join(
        ["header", *(f"1,{value},70,20,0,30.5,0.4,50,1" for value in glucose_values)]
    )
    return file_id, file_name, datetime(2025, 2, day), text


def test_lines_are_ingested_and_quarantined_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "raw_files", uploads.ingest_uploads)
    stream.deliver(make_upload(1, "a.csv", 1, 100, "high"))
    stream.crash_and_restart()
    stream.deliver(make_upload(2, "a.csv", 1, 0))
    valid_df = uploads.read_ingested(spark, stream.output).select(
        "file_id", "glucose", "complete"
    )
    assert_same_rows(valid_df, [(1, 100, False), (2, None, False)])
    invalid_df = spark.read.parquet(f"{stream.output}/lines").where(
        "verdict = 'quarantined'"
    )
    assert_same_rows(
        invalid_df.select("file_name", "line_no", "error"), [("a.csv", 3, "glucose")]
    )


def test_merge_keeps_only_latest_file_version(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "raw_files", uploads.merge_uploads)
    unchanged = make_upload(4, "kept", 5, 41)
    originals = (
        make_upload(1, "shrinks", 5, 11, 12),
        make_upload(2, "empties", 5, 21),
        make_upload(3, "ties", 5, 31),
    )
    updates = (
        make_upload(5, "shrinks", 6, 51),
        make_upload(6, "empties", 9),
        make_upload(7, "ties", 5, "?", 72),
    )
    stream.deliver(*originals, unchanged)
    stream.deliver(*updates)
    stream.crash_and_restart()
    stream.deliver(
        make_upload(8, "empties", 7, 81),
        (9, "kept", datetime(2025, 3, 1), None),
        unchanged,
        unchanged,
    )
    lines_df = uploads.read_current_lines(spark, stream.output)
    expected = [("shrinks", 2, 5, 51), ("ties", 3, 7, 72), ("kept", 2, 4, 41)]
    assert_same_rows(
        lines_df.select("file_name", "line_no", "file_id", "glucose"), expected
    )


def test_profile_starts_empty_and_counts_replayed_batch_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "screenings", statistics.maintain_profile)
    stream.deliver()
    empty_profile_df = statistics.read_profile(spark, stream.output)
    assert_same_rows(empty_profile_df.select("n", "mean"), [(0, None)] * 9)
    for glucose in (100, 0, 120):
        stream.deliver((glucose, None, None, 0, glucose, *[None] * 7))
    stream.crash_and_restart()
    profile_df = statistics.read_profile(spark, stream.output).where(
        "column_name = 'glucose'"
    )
    assert_same_rows(profile_df, [("glucose", 1, 2, 110.0, 200**0.5, 100.0, 120.0)])


@pytest.mark.parametrize("files", [1, 400])
@pytest.mark.parametrize("order", [None, "screening_id"])
def test_backfill_runs_multiple_batches_for_any_layout(
    spark, small_tables, tmp_path, files, order
):
    screenings = pq.read_table(f"{small_tables}/screenings.parquet")
    source = tmp_path / "table"
    source.mkdir()
    for file_index in range(files):
        pq.write_table(screenings[file_index::files], source / f"{file_index}.parquet")
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append(
            batch_df.agg(F.sort_array(F.collect_list("screening_id"))).first()[0]
        )

    def job(source):
        writer = control.read_parquet_stream(
            spark, source, "screenings"
        ).writeStream.foreachBatch(record_batch)
        return control.start(
            spark, writer, str(tmp_path / "progress"), continuous=False
        )

    control.backfill(
        read_as(spark, str(source), "screenings"), str(source), job, order=order
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) == len(batches) == 3
    ids = [key for batch in batches for key in batch]
    assert (ids if order else sorted(ids)) == sorted(
        screenings["screening_id"].to_pylist()
    )
