import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyard.session import build_session
from tests.support import awkward
from tests.support.tables import LARGE_DATA_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Some tests use Cyrillic file names, which the JVM opens only under a UTF-8 locale.
    os.environ["LC_ALL"] = "C.UTF-8"
    local_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tallyard-tests", "local[*]", local_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the sample with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    if not os.path.isdir(folder := get_test_data_dir("odd")):
        pytest.skip(f"{folder} is not there")
    return folder


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(spark))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and the edge-case tables with large-data query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
