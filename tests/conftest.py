"""Fixtures for the Spark session, the data folders, and the results of the queries under test."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tabletwin.session import start_session
from tests import made_up
from tests.support import SAMPLE, DataFolder

MAX_CONCURRENT_QUERIES = 6


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this data folder instead of the usual ones; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("folders")
        default_names = marker.args if marker else [SAMPLE, *made_up.DATASET_BUILDERS]
        names = metafunc.config.getoption("tables", None) or default_names
        metafunc.parametrize("folder", names, indirect=True, ids=os.path.basename)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("tabletwin-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_folder(tmp_path_factory):
    @cache
    def get_data_folder(name: str) -> DataFolder:
        if name == SAMPLE:
            return DataFolder(
                os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), is_typical=True
            )
        if name not in made_up.DATASET_BUILDERS:
            return DataFolder(name, is_typical=False)
        path = tmp_path_factory.mktemp(name)
        made_up.write_tables(made_up.DATASET_BUILDERS[name](), path)
        return DataFolder(str(path), is_typical=False)

    return get_data_folder


@pytest.fixture
def folder(request, open_folder):
    """Return the data folder that the test is parametrised with."""
    return open_folder(request.param)


@pytest.fixture(scope="session")
def sample(open_folder):
    return open_folder(SAMPLE)


@pytest.fixture(scope="session")
def awkward(open_folder):
    return open_folder("awkward")


@pytest.fixture(scope="module")
def running_queries(request, spark, open_folder):
    """Run the module's selected queries concurrently, since each alone leaves most cores idle."""
    cases = dict.fromkeys(
        (item.callspec.params["query"], open_folder(item.callspec.params["folder"]))
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(_run_query, spark, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, folder):
    """Return the result of the test's query on the data folder as an Arrow table."""
    return running_queries[query, folder].result()


def _run_query(spark, query, folder):
    return query(spark, folder.path).toArrow()
