import os
from pathlib import Path

import pytest

from doorstep.session import create_session
from tests.awkward_data import EdgeCaseGenerator
from tests.support import CLUSTER_LIKE_SETTINGS, new_session_with_settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that keeps even small datasets in multiple partitions."""
    return new_session_with_settings(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


class DataDirs(dict):
    """Resolves the sample data directory lazily, so other test cases can run without it."""

    def __missing__(self, name: str) -> str:
        return sample_data_dir({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(awkward_data, empty_data) -> dict[str, str]:
    return DataDirs(awkward=awkward_data, empty=empty_data)


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")
