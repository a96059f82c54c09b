"""Shared Spark session and test data fixtures."""

import os

import pytest

from placewise.session import build_session
from tests.odd_log import write_edge_case_source


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session with a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "placewise tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return a function that maps a scale factor to its generated data folder, e.g. ``tables("0.01")``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """Write a small source dataset of edge-case rows and return its folder."""
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))
