"""Shared pytest fixtures for the Spark session and sample tables."""

import os

import pytest

from firmpanel.operators.joins import BROADCAST_SETTING
from firmpanel.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.settings import sql_settings
from tests.small_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Limit JIT optimization, since most generated code runs only once on a few rows.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a predefined query on tables given as lists of rows."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


@pytest.fixture
def tight_broadcasts(spark):
    """Lower the broadcast thresholds so that small tables exercise the non-broadcast code paths."""
    thresholds = {
        BROADCAST_SETTING: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, thresholds):
        yield
