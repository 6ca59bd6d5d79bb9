import os
from pathlib import Path

import pytest

from chainloom.session import build_session
from tests.made_up import write_extract, write_edge_case_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("chainloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that plans small tables like large ones, in a time zone far from UTC.

    Partition coalescing is disabled, so sorted data spans multiple partitions. Automatic broadcast
    joins are also disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    if not (data_root / "odd").exists():
        pytest.skip("the tables with nulls and repeats are not installed")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))
