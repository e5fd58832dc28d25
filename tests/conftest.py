import os
import uuid
from pathlib import Path

import pytest

from depotlake import SalesLake, build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder of tables, below TEST_DATA_DIR, for complete runs",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("tables"))


@pytest.fixture
def lake(spark, tmp_path) -> SalesLake:
    return SalesLake(spark, str(tmp_path / "lake"), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs span several tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
