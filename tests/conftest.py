import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studylake import create_session
from studylake.operators.ordered import SLICE_ROWS_SETTING
from studylake.queries.inputs import create_empty_bronze
from studylake.session import session_settings
from tests.support import tables
from tests.support.queries import check_queries_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        # Use all cores and retry each failed task once.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-table code paths on small data by disabling auto-broadcast joins and splitting groups into slices."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_SETTING: "7"}
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def hot_data(tmp_path_factory) -> str:
    return tables.write(
        tmp_path_factory.mktemp("hot"),
        **tables.make_edge_case_tables(seed=2, hot_share=1 / 3)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def outcomes_by_test() -> dict:
    return {}


@pytest.fixture
def check_query(spark, request, outcomes_by_test) -> Callable[[str, str], None]:
    """Return a checker for tests parametrized by query `name`.

    The first test case runs all selected queries concurrently; each case then reports its own cached outcome.
    """

    def check(name: str, data_dir: str) -> None:
        test = request.function
        if test not in outcomes_by_test:
            names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.function is test
            ]
            outcomes_by_test[test] = check_queries_concurrently(spark, names, data_dir)
        outcomes_by_test[test][name].result()

    return check
