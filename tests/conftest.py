import os

import pytest

from hiretally.session import build_session
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.jdbc import Database
from tests import tables


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone far from UTC and with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "hiretally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, which are fastest with only the JVM's C1 compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Avoid recompiling on each stream restart and creating extra small files on each write.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory of small edge-case tables with nulls, duplicates, ties, extreme values and boundary events."""
    return tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), **tables.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark):
    return Database.from_session(spark)
