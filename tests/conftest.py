"""Fixtures for the shared Spark session, an isolated lake per test, and the test datasets."""

import os
from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.odd_feeds import write_edge_case_feeds
from tests.sizes import LARGE_TABLE_CONF
from tonearm.lake import Lake
from tonearm.session import build_session
from tonearm.settings import HOT_KEY_ROWS

# Each example triggers several Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Job startup overhead dominates the runtime on small test datasets.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    path_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    # Allow one retry per failed task to mimic cluster behaviour.
    session = build_session("local[*, 2]", path_conf | _SMALL_DATA_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_dataset_dir(scale_factor: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(data_dir, scale_factor)


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_feeds() -> str:
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_feeds() -> str:
    return _get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_feeds")
    write_edge_case_feeds(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), database=f"lake_{uuid4().hex}")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def set_conf(overrides: Mapping) -> None:
        for key, value in overrides.items():
            overridden_keys.add(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def unaided(configure) -> None:
    """Disable AQE and automatic broadcast joins so that only the library handles key skew."""
    configure(
        {
            HOT_KEY_ROWS.key: 2000,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request, configure) -> None:
    """Run a test against both the small-table and large-table code paths."""
    configure(LARGE_TABLE_CONF if request.param == "large" else {})
