"""Shared fixtures for the Spark session and sample warehouse directories."""

import os
from pathlib import Path

import pytest

from faultcast.runtime import build_session
from faultcast.sources.storage import Folder
from tests.support import LOW_LIMITS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def cramped(spark):
    with settings(spark, LOW_LIMITS_CONF):
        yield spark


@pytest.fixture(params=["spark", "cramped"])
def any_scale(request):
    """Return the Spark session, parametrized over the default limits and ``LOW_LIMITS_CONF``."""
    return request.getfixturevalue(request.param)
