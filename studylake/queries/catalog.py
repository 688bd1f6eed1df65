"""Discovery and lookup of the predefined queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studylake.queries import (
    durations,
    fetched,
    gold,
    history,
    loads,
    models,
    portfolio,
    quality,
    silver,
    streams,
)

_QUERY_MODULES = (
    fetched,
    loads,
    silver,
    gold,
    durations,
    portfolio,
    history,
    quality,
    models,
    streams,
)


class Query(NamedTuple):
    """A query's function, its description and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a `Query` for each public function in the query modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
