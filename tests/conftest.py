"""Shared Spark session and dataset fixtures."""

import pytest
from pyspark.sql import SparkSession

from aislewise.session import RECOMMENDED_SETTINGS
from aislewise.sources.store import Store
from tests.odd_shop import write_edge_case_dataset
from tests.support import get_data_dir, with_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = RECOMMENDED_SETTINGS | {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A low-limit session: the edge-case dataset can't be broadcast and has hot keys, heavy users and several shards."""
    limits = {
        "broadcastBytes": 4_000,
        "rowsPerKey": 60,
        "rowsPerTile": 160,
        "productsPerShard": 32,
    }
    return with_limits(spark, **limits, rowsPerBucket=64)


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_shop():
    return get_data_dir("sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
