"""Shared test fixtures."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_archive import write_edge_case_archive
from tests.helpers import LandingZone, settings
from tillstream.session import build_session
from tillstream.warehouse import Warehouse

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all cases of a test marked `side_by_side` concurrently, since jobs this small leave most cores idle."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(4) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME] = pool.submit(
                        test_func, **fixtures | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that small inputs use the same join strategies as large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing zone")


@pytest.fixture
def warehouse(spark, landing, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"), str(landing.root))


@pytest.fixture(scope="session")
def sample_archive():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)
