import os
from pathlib import Path

import pytest

from microtome.session import build_session
from tests.support.brute_force import InMemoryDataset
from tests.support.labs import make_edge_case_tables, write_dataset
from tests.support.settings import LARGE_SCALE_SETTINGS, configured


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(request):
    return InMemoryDataset(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return InMemoryDataset(
        write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return InMemoryDataset(write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def lab(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield
