"""Tests for HTTP fetching. Responses are mocked in memory, so no network access is needed."""

import gzip
import http.client
import io
import threading
import time
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from feedloom import schemas
from feedloom.plans.polling import poll_feeds
from feedloom.sources import web
from feedloom.sources.tables import ParquetTable
from feedloom.sources.web import fetch_one, fetch_text
from tests.helpers import collect_records

URL = "https://news.example/rss"


def mock_http_response(monkeypatch, headers: str, body: bytes):
    raw = io.BytesIO(f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body)
    response = http.client.HTTPResponse(SimpleNamespace(makefile=lambda _mode: raw))
    response.begin()
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: response)


def test_poll_feeds_writes_bodies_and_failures_once_per_poll(spark, tmp_path):
    bodies = {"full": "\ufeff<rss>é\r\n</rss>\n", "empty": ""}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    urls = {name: (tmp_path / name).as_uri() for name in [*bodies, "missing"]}
    urls |= {"twin": urls["full"], "nonsense": "http://[", "unsupported": "data:,x"}
    feeds_df = spark.createDataFrame(list(urls.items()), "feed string, url string")
    documents = ParquetTable(spark, str(tmp_path / "documents"), schemas.DOCUMENTS)

    polled_df = poll_feeds(feeds_df, documents)
    (tmp_path / "full").write_text("changed after the poll")
    rows = collect_records(polled_df)
    expected = dict.fromkeys(urls) | bodies | {"twin": bodies["full"]}
    assert {row["feed"]: row["body"] for row in rows} == expected
    assert all(bool(row["failure"]) == (row["body"] is None) for row in rows)

    assert poll_feeds(feeds_df, documents).count() == len(urls)
    assert documents.read().select("fetch_id").distinct().count() == 2 * len(urls)


def test_decodes_gzip_response_with_legacy_charset(monkeypatch):
    headers = "Content-Type: text/xml; charset=koi8-r\r\nContent-Encoding: gzip"
    mock_http_response(monkeypatch, headers, gzip.compress("Москва".encode("koi8-r")))
    assert fetch_text(URL, 5) == {"body": "Москва"}


def test_truncated_response_returns_failure(monkeypatch):
    mock_http_response(monkeypatch, "Content-Length: 100", b"<rss>")
    result = fetch_text(URL, 5)
    assert "body" not in result and "IncompleteRead" in result["failure"]


def test_http_error_status_returns_failure(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "Unavailable", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert "503" in fetch_text(URL, 5)["failure"]


def test_unresponsive_url_times_out(monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: release_event.wait(30)
    )
    start_time = time.monotonic()
    result = fetch_text(URL, 0.2)
    release_event.set()
    assert "body" not in result and "0.2 seconds" in result["failure"]
    assert time.monotonic() - start_time < 5


def test_ignores_non_charset_codecs(monkeypatch):
    body = b'<?xml version="1.0" encoding="unicode_escape"?><rss>\\ud800 \xe9</rss>'
    mock_http_response(monkeypatch, "Content-Type: text/xml; charset=utf-7", body)
    assert fetch_text(URL, 5) == {"body": body.decode("windows-1252")}


@pytest.mark.parametrize(
    "body", [b"x" * 1001, gzip.compress(b"x" * 500_000)], ids=["raw", "gzip"]
)
def test_oversized_response_fails_instead_of_being_truncated(monkeypatch, body):
    monkeypatch.setattr(web, "MAX_BODY_BYTES", 1000)
    mock_http_response(monkeypatch, "Content-Type: text/xml", body)
    assert fetch_text(URL, 5) == {
        "failure": "ValueError: the answer is larger than 1000 bytes"
    }


@pytest.mark.parametrize(
    ("etag", "expected"),
    [('W/"1"', {"If-none-match": 'W/"1"'}), (None, {"If-modified-since": "Monday"})],
)
def test_sends_conditional_headers_and_treats_304_as_success(
    monkeypatch, etag, expected
):
    def mock_urlopen(request, timeout):
        sent_headers = {
            name: v for name, v in request.headers.items() if name.startswith("If-")
        }
        status = 304 if sent_headers == expected else 400
        raise urllib.error.HTTPError(request.full_url, status, "", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert fetch_one(URL, 5, etag, "Monday") == {"http_status": 304}


def test_returns_etag_and_last_modified_from_response(monkeypatch):
    mock_http_response(monkeypatch, 'ETag: "2"\r\nLast-Modified: Tuesday', b"<rss/>")
    result = fetch_one(URL, 5, '"1"')
    assert (result["etag"], result["last_modified"]) == ('"2"', "Tuesday")
