from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from erario.session import build_session
from erario.sources.layer import Layer
from erario.sources.workspace import DEFAULT_LIMITS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "erario-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(configure: Callable[[dict], None]) -> None:
    """Treat every table as too large to broadcast or process in a single task."""
    configure(
        dict.fromkeys([*DEFAULT_LIMITS, "spark.sql.autoBroadcastJoinThreshold"], "-1")
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with and without the small-table optimizations."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of the sample tables with edge-case rows added."""
    return write_sources(tmp_path_factory.mktemp("untidy"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder of empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), {}, sample_rows=False)


@pytest.fixture
def layer(spark: SparkSession, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))
