import os
from pathlib import Path

import pytest

from milepost.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import SMALL_TASK_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("milepost-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the path to the outputs of a small model run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory):
    """Write small tables with nulls, duplicates, hot keys and boundary values, and return their root path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), parts=3, **generate_edge_case_tables()
    )


@pytest.fixture
def tiny_tasks(spark):
    with session_settings(spark, SMALL_TASK_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def root(request):
    """Parametrize a test over both datasets, enabling ``tiny_tasks`` for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_root")
