"""Shared fixtures for the Spark session, sample tables and per-test configuration."""

import os

import duckdb
import pytest

from landloom.operators.lookup import BROADCAST_SETTING
from landloom.session import build_session
from landloom.sources.datasets import SCHEMAS
from tests.support.jts import Jts
from tests.support.tables import Tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Xms4g -Xmn1g -XX:MetaspaceSize=512m -XX:+UseParallelGC",
    # Nested expressions can exhaust the analyzer's default 100 iterations; a lower test limit ensures headroom.
    "spark.sql.analyzer.maxIterations": "70",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory under TEST_DATA_DIR, selected by TEST_SCALE."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def tables(data_dir):
    return Tables(data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of a test."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths by disabling broadcast joins and shuffle partition coalescing."""
    configure(BROADCAST_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
