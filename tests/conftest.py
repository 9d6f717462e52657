"""Shared pytest hooks and fixtures: the Spark session, test datasets and helpers."""

import inspect
import os
import tempfile
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from hypocaust import Warehouse, build_session
from hypocaust.sources import files
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

_TEST_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_generate_tests(metafunc):
    """Parametrize tests that use `fleet` over the sample and edge-case datasets."""
    if "fleet" in metafunc.fixturenames:
        metafunc.parametrize("fleet", ["sample", "awkward"], indirect=True)


def pytest_pyfunc_call(pyfuncitem):
    """Run all `side_by_side` tests in a thread pool when pytest reaches the first one.

    On small data, Spark's runtime is dominated by single-threaded query planning. These tests share
    the session, so they must not modify it, and they can only use fixtures defined in this file.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    get_fixture = pyfuncitem.funcargs["request"].getfixturevalue

    def resolve_argument(test, name: str):
        params = test.callspec.params if hasattr(test, "callspec") else {}
        return (
            params[name]
            if name in params and name != "fleet"
            else get_fixture(params.get(name, name))
        )

    if _TEST_FUTURE_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for test in pyfuncitem.session.items:
                if (
                    test.get_closest_marker("side_by_side")
                    and _TEST_FUTURE_KEY not in test.stash
                ):
                    param_names = inspect.signature(test.obj).parameters
                    arguments = [resolve_argument(test, name) for name in param_names]
                    test.stash[_TEST_FUTURE_KEY] = pool.submit(test.obj, *arguments)
    pyfuncitem.stash[_TEST_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory) -> Callable[[], Path]:
    base_dir = tmp_path_factory.getbasetemp()
    return lambda: Path(tempfile.mkdtemp(dir=base_dir))


@pytest.fixture(scope="session")
def spark(new_folder):
    session = build_session(
        "hypocaust-tests",
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # The data is tiny, so the JVM's optimising compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(new_folder()))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def make_warehouse(spark, new_folder) -> Callable[..., Warehouse]:
    """Return a factory that builds an isolated warehouse from raw rows keyed by table name."""
    return lambda **tables: Warehouse(spark, write_tables(new_folder(), **tables))


@pytest.fixture(scope="session")
def sample(spark) -> Warehouse:
    """A realistic fleet of about thirty hubs."""
    return Warehouse(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(make_warehouse) -> Warehouse:
    """A small fleet in which nearly every row is an edge case."""
    return make_warehouse(**generate_edge_case_tables(seed=1))


@pytest.fixture
def fleet(request) -> Warehouse:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def with_stops():
    """Yield a runner that injects one failure before each commit of a job.

    The runner restarts the job until it succeeds and returns the number of injected failures.
    """
    original_publish = files.publish
    interrupted_writes = {}

    def publish_with_failure(spark, staging_path: str, path: str) -> None:
        folder, table, _ = path.rsplit("/", 2)
        # Unnamed steps get a new random name on every run. It contains no dash, so the ID is stable.
        write_id = table, staging_path.split(".")[-1].rpartition("-")[0]
        if folder in interrupted_writes and write_id not in interrupted_writes[folder]:
            interrupted_writes[folder].add(write_id)
            raise InterruptedError("stopped on purpose")
        original_publish(spark, staging_path, path)

    def run_with_restarts(
        warehouse: Warehouse, job: Callable[[Warehouse], object]
    ) -> int:
        interrupted_writes[warehouse.folder] = set()
        while True:
            try:
                job(warehouse)
                return len(interrupted_writes.pop(warehouse.folder))
            except (InterruptedError, StreamingQueryException) as error:
                if "stopped on purpose" not in str(error):
                    raise

    with patch.object(files, "publish", publish_with_failure):
        yield run_with_restarts
