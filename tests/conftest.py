import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tripmill.session import STARTUP_SETTINGS
from tripmill.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test in one that observes daylight saving time.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "trip lake"))


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"
