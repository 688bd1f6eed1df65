"""Fetch responses from the registry's search API.

Each condition is one search, paginated sequentially because each page contains the token for the next.
Searches are distributed across a few tasks, which yield each page as it arrives.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FETCHED_SCHEMA = pa.schema(
    {
        "query_cond": pa.string(),
        "page_number": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "is_cut_short": pa.bool_(),
    }
)


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Return the status and content of a GET response, even for HTTP errors. Only connection failures raise."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class RegistryConfig:
    """API endpoint and request settings. Set `max_pages` to None to fetch every page of a search."""

    url: str
    page_size: int = 5
    max_pages: int | None = 1
    timeout_seconds: float = 30
    max_connections: int = 4
    retry_pauses: tuple[float, ...] = (1, 5, 25)
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def search(self, condition: str) -> Iterator[dict]:
        """Yield the responses for one search, including failed ones, until there is no new next-page token.

        If `max_pages` truncates the search, `is_cut_short` is set on the last response.
        """
        # These parameter names are defined by the API.
        params = {"query.cond": condition, "pageSize": self.page_size, "format": "json"}
        for page_number in count(1):
            fetched_at = datetime.now(UTC)
            status, body = self._request(f"{self.url}?{urlencode(params)}")
            next_token = (
                _parse_next_page_token(body)
                if status < HTTPStatus.BAD_REQUEST
                else None
            )
            has_more = bool(next_token) and next_token != params.get("pageToken")
            is_truncated = has_more and page_number == self.max_pages
            yield dict(
                zip(
                    _FETCHED_SCHEMA.names,
                    (condition, page_number, fetched_at, status, body, is_truncated),
                )
            )
            if is_truncated or not has_more:
                return
            params["pageToken"] = next_token

    def _request(self, url: str) -> tuple[int, str | None]:
        """Fetch `url`, retrying with backoff on HTTP 429 and 5xx. The body is None if it is not valid UTF-8."""
        status, content = self.get(url, self.timeout_seconds)
        for delay in self.retry_pauses:
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
            time.sleep(delay)
            status, content = self.get(url, self.timeout_seconds)
        try:
            return status, content.decode("utf-8")
        except UnicodeDecodeError:
            return status, None


def fetch_pages(searches: DataFrame, registry: RegistryConfig) -> DataFrame:
    """Fetch the responses for each distinct `query_cond` in `searches`, with their `page_number` within the search.

    Every action on the result calls the API again, so write it out before reusing it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for condition in batch["query_cond"].to_pylist():
                for response in registry.search(condition):
                    yield pa.RecordBatch.from_pylist([response], _FETCHED_SCHEMA)

    conditions = (
        searches.select("query_cond")
        .dropna()
        .distinct()
        .repartition(registry.max_connections)
    )
    return conditions.mapInArrow(fetch_partition, from_arrow_schema(_FETCHED_SCHEMA))


def _parse_next_page_token(body: str | None) -> str | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return page.get("nextPageToken") if isinstance(page, dict) else None
