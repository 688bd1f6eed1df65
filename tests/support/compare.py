"""Helpers for comparing results regardless of row order."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from fractions import Fraction

import duckdb
from pyspark.sql import DataFrame

from studylake.sources.tables import TABLE_SCHEMAS
from tests.support import plain


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return value.timestamp() if isinstance(value, datetime) else value


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared to ten significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in side)
        for side in (rows, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def json_key(value) -> str:
    """Return a canonical string that two values share if and only if they are equal as JSON."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{json_key(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_key, value)) + "]"
    return (
        str(Fraction(value.exact))
        if isinstance(value, plain.ExactFloat)
        else json.dumps(value)
    )


def normalize_json_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of `df`, replacing each JSON string in `columns` with its `json_key`."""
    rows = [row.asDict() for row in df.collect()]
    keys = [
        {
            name: json_key(plain.parse_json(row[name]))
            for name in columns
            if row[name] is not None
        }
        for row in rows
    ]
    return [tuple((row | normalized).values()) for row, normalized in zip(rows, keys)]


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
