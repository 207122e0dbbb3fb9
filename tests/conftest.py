from __future__ import annotations

import os
from pathlib import Path

import pytest

from cellworks.plans.settings import overriding
from cellworks.plans.sizing import BROADCAST_LIMIT_SETTING
from cellworks.plans.skew import ROWS_PER_TASK_SETTING
from cellworks.session import build_session
from tests import odd_campus

LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_TASK_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "tests",
        os.environ.get("TEST_MASTER", "local[*]"),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_data_plans(spark):
    """Force large-data query plans on small inputs: no broadcasts, many hot keys, many tasks."""
    with overriding(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_campus.write(tmp_path_factory.mktemp("odd"))
