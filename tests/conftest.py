"""Spark session and data directory fixtures, and the ``concurrent`` marker."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shopstream.session import get_session
from tests.support import odd_tables
from tests.support.frames import create_stress_session

_pool = ThreadPoolExecutor(max_workers=min(os.cpu_count() or 1, 6))
_futures: dict[str, Future] = {}


@pytest.fixture(autouse=True)
def _start_concurrent_tests(request, tmp_path_factory):
    """Submit all of a module's ``concurrent`` tests to the thread pool when the first one starts.

    A single small query would leave cores idle. These tests must not use function-scoped fixtures
    other than ``tmp_path``.
    """
    if (
        not request.node.get_closest_marker("concurrent")
        or request.node.nodeid in _futures
    ):
        return
    for test in request.session.items:
        if test.module is request.module and test.get_closest_marker("concurrent"):
            kwargs = dict(test.callspec.params) if hasattr(test, "callspec") else {}
            for name in (
                inspect.signature(test.function).parameters.keys() - kwargs.keys()
            ):
                if name == "tmp_path":
                    kwargs[name] = tmp_path_factory.mktemp("test")
                else:
                    kwargs[name] = request.getfixturevalue(name)
            _futures[test.nodeid] = _pool.submit(test.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for an already submitted test instead of calling it again."""
    if pyfuncitem.nodeid not in _futures:
        return None
    _futures[pyfuncitem.nodeid].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = get_session("tests", settings)
    yield session
    _pool.shutdown(cancel_futures=True)
    session.stop()


@pytest.fixture(scope="session")
def harsh(spark):
    """Return a session that forces the query plans for large, skewed tables even on tiny inputs."""
    return create_stress_session(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, table in odd_tables.build_tables().items():
        for batch in odd_tables.deliveries(table, 2):
            odd_tables.append_table_file(data_dir, name, batch)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, table in odd_tables.build_tables().items():
        odd_tables.append_table_file(data_dir, name, table.slice(0, 0))
    return data_dir


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
