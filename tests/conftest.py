"""Shared fixtures for the Spark session and test data directories."""

import os
import shlex
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopflow import schemas
from stopflow.cli import main
from stopflow.session import build_session
from tests.builders import make_arrow_table, make_dataset, make_gtfs_stop, make_workbook
from tests.odd_tables import write_with_edge_case_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare queries on this folder of TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, sample_root, tmp_path_factory) -> str:
    """Return the ``--tables`` directory, or a copy of the smallest sample plus edge-case rows."""
    if sample_name := request.config.getoption("--tables", None):
        return str(sample_root / sample_name)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(sample_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture
def home(tmp_path) -> Path:
    """Create a manifest, GTFS stops and a landing directory of synthetic agency uploads."""
    files = {
        "bus/Counts, by stop (1).csv": b"Date,Stop ID,Ons\n2025-09-02,1,10\nTotal,,10\n",
        "bus/empty.csv": b"",
        "bus/v1.2.xlsx": make_workbook(
            {1: ["Date", "Stop ID", "Ons"], 2: [date(2025, 9, 3), "1", 20]}
        ),
        "bus/sites/clinics.xlsx": make_workbook(
            {1: ["name", "x", "y"], 2: ["Clinic", -118.5, 34.5]}
        ),
    }
    for name, content in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    pq.write_table(
        make_arrow_table(schemas.AGENCY_DATASETS, [make_dataset()]),
        tmp_path / "manifest",
    )
    pq.write_table(
        make_arrow_table(schemas.GTFS_STOPS, [make_gtfs_stop("1", "Main St")]),
        tmp_path / "gtfs",
    )
    return tmp_path


@pytest.fixture
def run(spark, home):
    """Return a CLI runner that expands ``@`` to the ``home`` fixture's directory."""
    return lambda command: main(
        [arg.replace("@", f"{home}/") for arg in shlex.split(command)]
    )
