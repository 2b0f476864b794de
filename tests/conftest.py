"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from roadbook.operators.sizing import SMALL_KEY_SETTING
from roadbook.session import local_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and tiny Arrow batches, since results must not depend on either."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    session = local_session(8, settings, memory="8g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_key_rows(spark):
    """Yield a function that overrides the skew threshold, in rows per key, for the duration of one test."""
    yield lambda n_rows: spark.conf.set(SMALL_KEY_SETTING, str(n_rows))
    spark.conf.unset(SMALL_KEY_SETTING)


@pytest.fixture(params=["whole keys", "cut keys"])
def both_ways(request, small_key_rows):
    """Run a test with the default skew threshold, and again with a low one that triggers the skew-handling plans."""
    if request.param == "cut keys":
        small_key_rows(8)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, small_key_rows):
    """Run a test on the sample tables, and again on the edge-case tables with skewed keys split."""
    if request.param == "awkward":
        small_key_rows(120)
    return request.getfixturevalue(f"{request.param}_dir")
