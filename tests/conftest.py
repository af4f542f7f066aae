"""Shared fixtures for the local Spark session and test datasets."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from feedloom.session import build_session
from feedloom.sources.quarantine import Quarantine
from tests import hostile_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return hostile_data.write_tables(
        tmp_path_factory.mktemp("hostile"), hostile_data.generate_tables()
    )


@pytest.fixture(scope="session", params=["typical", "odd", "hostile", "empty"])
def data_dir(request, spark, tmp_path_factory) -> str:
    """Return the directory of each dataset variant."""
    if name := {"typical": "sf0.01", "odd": "odd"}.get(request.param):
        dataset_dir = request.getfixturevalue("data_root") / name
        if name == "odd" and not dataset_dir.exists():
            pytest.skip("There is no dataset with nulls and repeated keys.")
        return str(dataset_dir)
    if request.param == "hostile":
        return request.getfixturevalue("hostile_dir")
    return hostile_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))
