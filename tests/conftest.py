"""Shared fixtures, including the Spark session and sample data."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries.inputs import Inputs
from ledgerloom.scale.checkpoints import checkpoint
from ledgerloom.session import build_session
from ledgerloom.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # A large UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Tests run many plans once each, which is fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(spark: SparkSession) -> Inputs:
    return Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_ledger(larger_sample: Inputs) -> DataFrame:
    return checkpoint(larger_sample.ledger.drop("raw_payload"))


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_values: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
