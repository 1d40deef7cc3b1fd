import os
from pathlib import Path

import pytest

from tallyhouse.operators.skew import MIN_HOT_ROWS_CONF
from tallyhouse.session import JAVA_OPTIONS, build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.support.tables import write_inputs
from tests.support.tangled import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session with no minimum row count for hot keys and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, "0")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def outgrown(spark):
    """A session with no minimum row count for hot keys and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
