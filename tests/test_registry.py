"""Tests for fetching pages from a stub registry. No network connections are opened."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from studylake.jobs.extract import fetch_to_landing
from studylake.sources.landing import read_pages
from studylake.sources.registry import RegistryConfig, http_get
from tests.support.compare import assert_rows

URL = "https://registry.invalid/studies"


def make_stub_registry(
    *responses: tuple[int, bytes], **settings
) -> tuple[RegistryConfig, list[str]]:
    """Return a stub registry that serves `responses` in order, and a list that records the requested URLs."""
    requested_urls = []

    def stub_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
        requested_urls.append(url)
        return responses[len(requested_urls) - 1]

    return (
        RegistryConfig(URL, retry_pauses=(0, 0), get=stub_get, **settings),
        requested_urls,
    )


def test_search_requests_one_page_of_five_studies_by_default():
    registry, requested_urls = make_stub_registry((200, b'{"nextPageToken": "more"}'))
    assert [page["is_cut_short"] for page in registry.search("B & T lymphoma")] == [
        True
    ]
    assert requested_urls == [
        f"{URL}?query.cond=B+%26+T+lymphoma&pageSize=5&format=json"
    ]


def test_search_retries_only_transient_http_errors():
    registry, _ = make_stub_registry(
        (429, b""),
        (503, b""),
        (200, b"{}"),
        *[(500, b"down")] * 3,
        (404, b"no"),
        (200, b"\xff"),
    )
    responses = [
        (page["http_status"], page["body"])
        for term in "abcd"
        for page in registry.search(term)
    ]
    assert responses == [(200, "{}"), (500, "down"), (404, "no"), (200, None)]


def test_pagination_stops_on_error_or_repeated_token():
    body_with_token = b'{"nextPageToken": "same"}'
    registry, _ = make_stub_registry(
        (200, body_with_token),
        (200, body_with_token),
        (400, body_with_token),
        max_pages=None,
    )
    assert [page["page_number"] for term in "ab" for page in registry.search(term)] == [
        1,
        2,
        1,
    ]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_not_found(url, timeout):
        raise HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"gone"))

    monkeypatch.setattr("studylake.sources.registry.urlopen", raise_not_found)
    assert http_get(URL, 1) == (404, b"gone")


def test_fetch_to_landing_writes_all_pages_in_order(spark, tmp_path):
    def stub_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
        params = dict(parse_qsl(urlsplit(url).query))
        if params["query.cond"] == "unknown":
            return 404, b"no such condition"
        page = (
            {"studies": []}
            if "pageToken" in params
            else {"studies": [{}], "nextPageToken": "second"}
        )
        return 200, json.dumps(page).encode()

    def fetch(*conditions: str | None) -> dict[str, int]:
        searches_df = spark.createDataFrame(
            [(condition,) for condition in conditions], "query_cond string"
        )
        return fetch_to_landing(
            searches_df,
            RegistryConfig(URL, max_pages=None, get=stub_get),
            f"{tmp_path}/landing",
        )

    assert fetch("unknown", "淋巴瘤", "unknown", None) == {
        "empty": 1,
        "http_error": 1,
        "ok": 1,
    }
    assert fetch("glioma") == {"empty": 1, "ok": 1}
    landed_df = read_pages(spark, f"{tmp_path}/landing").selectExpr(
        "page_id", "query_cond", "contains(body, 'second')"
    )
    expected = [
        (1, "unknown", False),
        (2, "淋巴瘤", True),
        (3, "淋巴瘤", False),
        (4, "glioma", True),
        (5, "glioma", False),
    ]
    assert_rows(landed_df, expected)
