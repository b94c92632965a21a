import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward_rows, tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    # Use a time zone far from UTC with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}

# Query planning and compilation dominate the runtime on small test tables; these settings reduce that overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="table sets to check the queries on: folders in TEST_DATA_DIR, or 'awkward' and 'empty', which are built",
    )
    parser.addoption(
        "--stock-settings",
        action="store_true",
        help="leave out the settings that suit only tiny tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    tuning_conf = {} if pytestconfig.getoption("stock_settings") else FAST_STARTUP_CONF
    conf = (
        SPARK_CONF
        | tuning_conf
        | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    session = (
        SparkSession.builder.master("local[4,2]")
        .appName("tiltyard tests")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_rows.all_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return str(request.getfixturevalue("supplied_tables") / request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
