import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from skyledger.session import build_session
from tests.awkward import write_edge_case_tables

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving time, to expose time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={base_dir / 'derby.log'}"
    session = build_session(
        "skyledger tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            # As on a cluster, tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset plus rows for all known edge cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
