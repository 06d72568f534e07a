import multiprocessing
import os

import pytest

from tests import handmade
from tripcast.session import get_session


def session_settings(tmp_path_factory):
    return {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("local[*]", session_settings(tmp_path_factory))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("awkward"), **handmade.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return handmade.write_tables(tmp_path_factory.mktemp("empty"))
