"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from paysieve.runtime import create_session
from tests import sample_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.execution.arrow.localRelationThreshold": "0",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_root):
    """The sf0.01 dataset: 10,000 payments and their associated traffic."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """A small hand-built dataset of edge cases: ties, hot keys, duplicates and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **sample_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset with saved releases and scenarios, but no payments, requests, writes, feedback or scores."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **sample_tables.make_static_tables()
    )
