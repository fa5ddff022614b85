"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyward.session import local_session
from tests import made_up
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with a DST time zone and uncoalesced shuffles to mimic large datasets."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
        memory="4g",
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables with edge-case values and skewed keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def usual_dir() -> str:
    """Return a directory of tables with realistic data distributions."""
    return get_dataset_path("sf0.01")


@pytest.fixture(params=["odd_dir", "usual_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and realistic datasets."""
    return request.getfixturevalue(request.param)
