import os
from pathlib import Path

import pytest

from millrace import storage
from millrace.operators.ordering import MIN_SLICE_ROWS_SETTING
from millrace.session import build_session
from millrace.sinks import keyed_table
from tests.support.awkward import write_edge_case_dataset
from tests.support.tables import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a large, fractional-hour UTC offset to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """The unmodified sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample inputs")
    return Inputs(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory):
    """The sample dataset with edge cases: hot keys, tied timestamps, nulls, duplicates and malformed documents."""
    return Inputs(write_edge_case_dataset(sample, tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def small_slices(spark):
    """Force ordered operators to slice keys even when they have very few rows."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def always_probe(monkeypatch):
    """Force keyed tables to use index lookups regardless of table size."""
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(keyed_table, "BYTES_PER_PROBE", 1)


@pytest.fixture
def skipping_corrupt_files(spark):
    """Configure the session to ignore corrupt files, as some clusters do."""
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    yield
    spark.conf.unset("spark.sql.files.ignoreCorruptFiles")


@pytest.fixture
def new_run(monkeypatch):
    """Return a callable that simulates a restart by clearing the record of files this process has written."""
    return lambda: monkeypatch.setattr(storage, "_published_in_this_run", set())
