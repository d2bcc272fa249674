import os
from pathlib import Path

import pytest

from deskwatch.session import create_local_session
from deskwatch.sources.workspace import Folder
from tests import builders

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(attempts=2)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Return a session that spreads even small inputs across partitions, as on a cluster, with a large UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data folder with stored models but no tickets, uploads, requests, ticket vectors or scores."""
    tables = {
        name: [] for name in builders.ARROW_SCHEMAS
    } | builders.make_model_tables()
    return builders.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def workspace(spark, tmp_path):
    return Folder(spark, str(tmp_path / "workspace"))
