"""Shared pytest fixtures for the Spark session and test stores."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableaudit.operators import skew
from tableaudit.session import build_session
from tableaudit.sources.frames import create_literal_df
from tests.support.stores import EdgeCaseStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(
    spark: SparkSession,
) -> Callable[[StructType | str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample store."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample store sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(
    scope="session",
    params=["sample", *range(int(os.environ.get("AWKWARD_STORES", "1")))],
)
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Parametrize over the sample store and the number of generated edge-case stores set by ``AWKWARD_STORES``."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return EdgeCaseStore(request.param).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small tables by lowering the skew threshold and disabling broadcast joins."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
