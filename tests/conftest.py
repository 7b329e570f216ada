"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cohortwise.runtime import build_session
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _table_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _table_folder("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _table_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(small_tables, output_dir)
    return str(output_dir)
