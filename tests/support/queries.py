"""Correctness checks for the catalog queries."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from studylake.queries.catalog import all_queries
from tests.brute_force import CHECKS
from tests.support import plain
from tests.support.compare import assert_matches_sql


def assert_correct(spark: SparkSession, name: str, data: str) -> None:
    """Assert that the query matches its reference SQL, or passes its brute-force check if it has no SQL."""
    query = all_queries()[name]
    result = query.run(spark, data)
    if query.sql:
        assert_matches_sql(result, query.sql, data)
    else:
        CHECKS[name](result, plain.load(data))


def check_queries_concurrently(
    spark: SparkSession, names: Iterable[str], data: str
) -> dict[str, Future]:
    """Return a completed `assert_correct` future per query. Checks run concurrently because planning time dominates."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(assert_correct, spark, name, data) for name in names}
