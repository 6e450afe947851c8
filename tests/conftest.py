import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from linkvox.session import build_session
from linkvox.sources.tables import SCHEMAS
from tests.support.built_tables import arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="where all queries are checked: on folders in TEST_DATA_DIR, or on the built tables awkward and empty",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # On tiny inputs, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.ui.explainMode": "simple",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("linkvox-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from rows, given an input table name or a DDL schema."""

    def create_df(schema: str, rows) -> DataFrame:
        return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))

    return create_df


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for very large and skewed data."""
    monkeypatch.setattr("linkvox.operators.skew.BROADCAST_BYTES", 0)
    monkeypatch.setattr("linkvox.operators.skew.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("linkvox.operators.links.fanout.LINKS_PER_LIST", 7)
