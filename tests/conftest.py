import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfcast.runtime import build_session
from shelfcast.sources.warehouse import Warehouse
from tests.support.awkward import awkward_tables
from tests.support.tables import TableFixture, write_tables

SYNTHETIC_DATASETS = {"awkward": awkward_tables, "empty": dict}


def pytest_generate_tests(metafunc):
    """Parametrize query tests over the datasets in TEST_TABLES: 'awkward', 'empty' or folders in TEST_DATA_DIR."""
    if "tables" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_TABLES", "sf0.01,awkward").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # These three only cut overhead on tiny inputs: no optimising JIT, call site capture or verbose plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to check that it does not shift the feeds' local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    """Provide raw input tables. The selected tests' queries run concurrently, as each leaves most cores idle."""
    if request.param in SYNTHETIC_DATASETS:
        folder = write_tables(
            tmp_path_factory.mktemp(request.param), SYNTHETIC_DATASETS[request.param]()
        )
    elif "TEST_DATA_DIR" in os.environ:
        folder = Path(os.environ["TEST_DATA_DIR"], request.param)
    else:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {request.param}, or TEST_TABLES to 'awkward'"
        )
    with ThreadPoolExecutor(max_workers=4) as pool:
        table_fixture = TableFixture(spark, folder, pool)
        for item in request.session.items:
            params = item.callspec.params if hasattr(item, "callspec") else {}
            if params.get("tables") == request.param and "query" in params:
                table_fixture.start(params["query"])
        yield table_fixture
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
