"""Shared fixtures: a local Spark session and the test dataset folders."""

import os

import pytest

from answerscape.session import build_session
from tests import brute_force, made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def larger_tables(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    empty_post_tables = {"postings": [], "posting_lines": [], "posting_changes": []}
    tables = made_up.awkward_tables() | empty_post_tables
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def truth(tables):
    return brute_force.Truth(tables)
