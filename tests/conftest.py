"""Shared Spark session and data directory fixtures."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from packflow.domain import period
from packflow.operators.ordered import SKEW_THRESHOLD_SETTING
from packflow.session import build_session, setting
from packflow.sinks.merge import BUCKETS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import Plant, write_tables


@pytest.fixture(scope="session", autouse=True)
def end_of_the_tables():
    """Pin the reporting time to the end date of the test data, matching the jobs' SQL."""
    period.set_reporting_time(datetime(2024, 3, 4))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the optimising JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session that forces skew handling and bucketing, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "3")
    session.conf.set(BUCKETS_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def device_buckets(spark):
    """Force bucketing by device, which normally applies only to large tables."""
    with setting(spark, BUCKETS_SETTING, 16):
        yield


@pytest.fixture(params=["spark", "slicing_spark"], ids=["whole", "sliced"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def plant(spark, tmp_path):
    """Return a factory that builds a test warehouse from the rows given for each input table."""
    return partial(Plant, spark, tmp_path)


@pytest.fixture(scope="session")
def side_by_side(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run all selected tests that take only the ``plant`` fixture and return futures by node ID.

    They share no state and each leaves most cores idle on tiny tables, so they run concurrently.
    """
    make_temp_dir = partial(tmp_path_factory.mktemp, "plant")
    with ThreadPoolExecutor(5) as pool:
        return {
            item.nodeid: pool.submit(item.obj, partial(Plant, spark, make_temp_dir()))
            for item in filter(_is_self_contained, request.session.items)
        }


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if not _is_self_contained(pyfuncitem):
        return None
    pyfuncitem.funcargs["request"].getfixturevalue("side_by_side")[
        pyfuncitem.nodeid
    ].result()
    return True


def _is_self_contained(item) -> bool:
    return list(inspect.signature(item.obj).parameters) == ["plant"]
