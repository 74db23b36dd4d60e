"""Shared fixtures for the Spark session and landing tables."""

import os
from pathlib import Path

import pytest

from meterhouse.operators.staging import scratch_scope
from meterhouse.session import start_session
from meterhouse.sources.database import URL_VARIABLE
from tests.awkward import generate_edge_case_tables
from tests.settings import LARGE_DATA_CONF, changed_settings
from tests.tables import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def no_real_database():
    """Unset the database URL environment variable so tests don't connect to a real database."""
    with pytest.MonkeyPatch.context() as patch:
        patch.delenv(URL_VARIABLE, raising=False)
        yield


@pytest.fixture(autouse=True)
def freed_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def as_if_large(spark):
    """Override the Spark config so small tables exercise the large-table code paths."""
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward"])
def data_dir(request) -> str:
    """Provide realistic data with the default config, then edge cases with `LARGE_DATA_CONF`."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
