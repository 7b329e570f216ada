"""Tests for reading, validating and writing CSV. All inputs are synthetic and many are malformed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwise.operators.parsing import (
    infer_types,
    parse_training_lines,
    parse_typed_lines,
)
from cohortwise.sources import csv_lines
from cohortwise.sources.csv_lines import read_file_lines, split_upload_lines
from cohortwise.sources.csv_tables import read_csv, write_csv
from cohortwise.sources.output import Output
from tests.support import assert_same_rows, settings

TYPES = {"n": "int", "x": "double"}


def make_lines_df(spark, *texts):
    return split_upload_lines(
        spark.createDataFrame(enumerate(texts), "file_id bigint, csv_text string")
    )


def test_line_numbers_count_header_and_empty_lines(spark):
    lines_df = make_lines_df(
        spark, None, "", "h", "h\r\n", "h\r\na\r\n\r\n\nb\n \nb", "\nc\r"
    )
    expected = [(4, 2, "a"), (4, 5, "b"), (4, 6, " "), (4, 7, "b"), (5, 2, "c\r")]
    assert_same_rows(lines_df.select("file_id", "line_no", "text"), expected)


def test_reports_first_error_for_each_invalid_line(spark):
    cases = {
        "1,2.5": (1, 2.5, None),
        '" +007 ", "-.5e1"': (7, -5.0, None),
        ',""': (None, None, None),
        "-2147483648,3.": (-(2**31), 3.0, None),
        "2147483648,1": (None, None, "n"),
        "1.0,high": (None, None, "n"),
        "\t1,1": (None, None, "n"),
        "١,1": (None, None, "n"),
        "1,1e999": (None, None, "x"),
        "1,NaN": (None, None, "x"),
        "1,88d": (None, None, "x"),
        "1,2 ": (None, None, "x"),
        "1,2,5": (None, None, "cell_count"),
        "1": (None, None, "cell_count"),
    }
    parsed_df = parse_typed_lines(
        make_lines_df(spark, "\n".join(["﻿N,X", *cases])), TYPES
    )
    assert {row.text: (row.n, row.x, row.error) for row in parsed_df.collect()} == cases


def test_detects_index_column_from_header(spark):
    lines_df = make_lines_df(
        spark, ' "",X,Y\n0,5,1.0\n5,1\n0.5,5,1\n1,5,2\n2,,0', "X,Y\n5,-0\n0,5,1"
    )
    parsed_df = parse_training_lines(lines_df, ["x"], "y").orderBy("file_id", "line_no")
    assert [
        (row.row_index, row.x, row.y, row.error) for row in parsed_df.collect()
    ] == [
        (0, 5.0, 1, None),
        (None, None, None, "cell_count"),
        (None, None, None, "row_index"),
        (None, None, None, "y"),
        (None, None, None, "x"),
        (None, 5.0, 0, None),
        (None, None, None, "cell_count"),
    ]


def test_infers_double_for_nullable_integers_and_string_for_non_numeric_values(spark):
    inferred_types = infer_types(
        make_lines_df(spark, "h\n1,2\n3,\nshort", "h\n1.5,2\n2,high", "h\nshort"), TYPES
    )
    expected = [
        (0, "n", "int", 2, 0, True),
        (0, "x", "double", 2, 1, True),
        (1, "n", "double", 2, 0, False),
        (1, "x", "string", 2, 0, False),
    ]
    assert_same_rows(inferred_types, expected)


def test_lines_read_across_input_splits_match_uploads(spark, tmp_path):
    texts = [
        ",X,Y\r\n" + "\r\n".join(f"{i},{i / 4},1" * (i % 50 != 7) for i in range(600)),
        "X,Y\n" + ",1\n" * 900,
        "X,Y\n",
        "h\n1,2\r3\n4\n",
        "\ufeff,h\r\n1\r\r\n2\r",
        "\r\n1\r\n1\r",
        "\ufeffh\r\n1\r\n",
    ]
    for name, text in zip("abcdefg", texts):
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    columns = ["file_id", "line_no", "indexed", "text"]
    with settings(spark, files_maxPartitionBytes="700"):
        file_lines_df = read_file_lines(
            spark, str(tmp_path), lambda df: df.withColumn("error", F.lit("x"))
        )
    assert_same_rows(
        file_lines_df.select(columns), make_lines_df(spark, *texts).select(columns)
    )


def test_repartitions_only_oversized_uploads(spark, monkeypatch):
    monkeypatch.setattr(csv_lines, "OVERSIZED_TEXT", 50_000)
    lines_df = make_lines_df(spark, "h" + "\n1" * 20_000, "h" + "\n1" * 40_000)
    with settings(spark, adaptive_enabled="false"):
        lines_by_file = lines_df.withColumn("task", F.spark_partition_id()).groupBy(
            "file_id"
        )
        counts_df = lines_by_file.agg(F.count("*"), F.count_distinct("task") > 1)
        assert_same_rows(counts_df, [(0, 20_000, False), (1, 40_000, True)])


def test_csv_round_trip_with_index_is_lossless(spark, tmp_path):
    rows = [(0.1 + 0.2, 7, 1), (5e-324, None, 2), (None, 0, 3), (1.7e308, -4, 2**40)]
    df = spark.createDataFrame(rows, "x double, n int, id bigint")
    path = str(tmp_path / "csv")
    write_csv(df, path, {"x": "X"}, index="id")
    assert {part.read_text().splitlines()[0] for part in Path(path).glob("*.csv")} == {
        ",X,n"
    }
    reloaded_df = read_csv(spark, path, index="id")
    assert reloaded_df.dtypes == [("id", "bigint"), ("X", "double"), ("n", "int")]
    assert_same_rows(reloaded_df.select("X", "n", "id"), rows, tolerance=0)


def test_output_overwrites_only_its_own_results(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    Output(spark, str(tmp_path)).table("ids", spark.range(9))
    assert Output(spark, str(tmp_path)).table("ids", spark.range(2)).count() == 2
    (backup_path,) = tmp_path.glob("_replaced/*/ids")
    assert len(pq.read_table(backup_path)) == 9
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).table("notes", spark.range(2))
    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"
