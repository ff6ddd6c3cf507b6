import os
from pathlib import Path

import pytest

from nightledger.runtime import build_session
from tests.compare import plans_for_huge_inputs
from tests.markets import build_edge_case_market, build_example_market, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with plans_for_huge_inputs(spark):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("awkward"), **build_edge_case_market())


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("worked"), **build_example_market())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_market(tmp_path_factory.mktemp("empty"))
