import os
from pathlib import Path

import pytest

from tablegate.session import build_session
from tablegate.sources.storage import Location
from tablegate.sources.workspace import resolve_output_database
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry a failed task once, since a cluster also retries tasks.
    return build_session("local[*, 2]", spark_conf)


@pytest.fixture
def cluster_like(spark):
    """Return a session with thresholds low enough that Spark treats the test tables as large and skewed."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["10m", "-1"], ids=["as small", "as large"])
def any_size(spark, request):
    """Return a session parametrized to run with automatic broadcast joins enabled and disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def regular_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(params=["regular_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def database(spark) -> str:
    return resolve_output_database(spark, "test")
