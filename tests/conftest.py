import os
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from bidroster.storage.history import SnapshotHistory
from tests.awkward_market import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone far from UTC, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a small, realistic dataset covering nine weeks of marketplace activity."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a generated marketplace dataset of edge cases."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture(params=["awkward", "sample"])
def market_dir(request):
    """Parametrise a test over the edge-case and sample datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def history(tmp_path):
    """A snapshot history whose table has not been created yet."""
    return SnapshotHistory(f"test_{uuid4().hex}", location=str(tmp_path / "history"))


@pytest.fixture
def configure(spark):
    """Set session configs for one test and unset them on teardown."""
    changed_keys = set()

    def set_configs(settings):
        for key, value in settings.items():
            changed_keys.add(key)
            spark.conf.set(key, value)

    yield set_configs
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins, so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
