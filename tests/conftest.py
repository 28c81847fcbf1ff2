"""Shared fixtures: a local SparkSession, the sample tables and the edge-case tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from quarterbook.cli import get_predefined_queries
from quarterbook.operators.relational import BROADCAST_LIMIT
from quarterbook.session import CHECKPOINT_DIR, build_session, get_shared_folder
from quarterbook.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark, module_plans):
    """Run the module's selected test queries concurrently, as one alone leaves most cores idle."""
    queries = get_predefined_queries()

    def run_query(query_name: str, directory: str) -> pa.Table:
        return queries[query_name](spark, directory).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    cases = [_get_query_case(test) for test in tests if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, data_dir) -> pa.Table:
    """Return the result of the query named by the test's ``query`` marker, run on ``data_dir``."""
    return running_queries[_get_query_case(request.node)].result()


def _get_query_case(test: pytest.Item) -> tuple[str, str]:
    return test.get_closest_marker("query").args[0], test.callspec.params["data_dir"]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing so small inputs use large-input code paths."""
    configure(
        {
            BROADCAST_LIMIT: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plans(spark, configure):
    """Record the physical plan of every DataFrame the test writes, collects or checkpoints."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    yield from _record_plans(spark)


@pytest.fixture(scope="module")
def module_plans(spark):
    yield from _record_plans(spark)


def _record_plans(spark):
    recorded_plans = []

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            recorded_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): ("checkpoint", "collect", "toArrow"),
        DataFrameWriter: ("parquet", "csv", "json"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield recorded_plans


@pytest.fixture
def left_behind(spark):
    """Return a function that finds the single ``<prefix>-*`` path the test added to the shared folder."""
    shared_dir = Path(get_shared_folder(spark), "quarterbook")
    existing_paths = set(shared_dir.glob("*"))

    def find_new_path(prefix: str, subpath: str = "") -> Path:
        (new_path,) = set(shared_dir.glob(f"{prefix}-*")) - existing_paths
        return new_path / subpath

    return find_new_path
