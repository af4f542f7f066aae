"""Download documents on the executors, recording failures instead of raising them."""

from __future__ import annotations

import gzip
import io
import sys
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from http import HTTPStatus
from http.client import IncompleteRead
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.functions.binding import register_module_by_value
from feedloom.functions.markup import decode_document
from feedloom.operators.skew import get_shuffle_partitions

register_module_by_value(__name__)

# A body over this limit, before or after decompression, fails the fetch. It is never truncated.
MAX_BODY_BYTES = 64 << 20
FETCH_RESULT_SCHEMA = (
    "http_status int, content_type string, etag string, last_modified string, raw_body binary, "
    "failure string"
)
_SCHEMES = ("http", "https", "file")
_REQUEST_HEADERS = {"User-Agent": "feedloom", "Accept-Encoding": "gzip"}
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20


def download(urls: DataFrame, timeout_seconds: float = 30) -> DataFrame:
    """Fetch each distinct ``url`` once. Return ``url`` and either ``body`` or ``failure``.

    Downloads are nondeterministic, so materialize the result before using it more than once.
    """
    requests = urls.select(struct("url").alias("request"))
    responses = _fetch_all(
        requests, fetch_text, "body string, failure string", timeout_seconds
    )
    return responses.select("request.url", "answer.*")


def download_changed(requests: DataFrame, timeout_seconds: float = 30) -> DataFrame:
    """Send a conditional GET for each distinct ``request`` and add the response as ``answer``.

    A request is a struct of ``url``, ``etag`` and ``last_modified``. If the cache validators
    match, the server responds with 304 Not Modified and no body.
    """
    return _fetch_all(requests, fetch_one, FETCH_RESULT_SCHEMA, timeout_seconds)


def fetch_text(url: str, timeout_seconds: float) -> dict:
    """Fetch a URL and return either the decoded ``body`` or the ``failure``."""
    response = fetch_one(url, timeout_seconds)
    if "raw_body" not in response:
        return {"failure": response.get("failure", "the answer has no body")}
    return {"body": decode_document(response["raw_body"], response["content_type"])}


def fetch_one(
    url: str,
    timeout_seconds: float,
    etag: str | None = None,
    last_modified: str | None = None,
) -> dict:
    """Fetch a URL and return the applicable ``FETCH_RESULT_SCHEMA`` fields.

    The timeout covers the entire request, including DNS resolution.
    """
    # Servers must ignore If-Modified-Since when If-None-Match is present, so send only one.
    header_name, validator = (
        ("If-None-Match", etag) if etag else ("If-Modified-Since", last_modified)
    )
    headers = _REQUEST_HEADERS | ({header_name: validator} if validator else {})
    future: Future[dict] = Future()

    def run_fetch() -> None:
        try:
            future.set_result(_fetch_url(url, headers, timeout_seconds))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run_fetch, daemon=True).start()
    try:
        return future.result(timeout_seconds)
    except TimeoutError:
        return {"failure": f"no complete answer within {timeout_seconds} seconds"}
    except Exception as error:
        status = error.code if isinstance(error, HTTPError) else None
        if status == HTTPStatus.NOT_MODIFIED and validator:
            return {"http_status": status}
        failure = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
        return {"http_status": status, "failure": failure}


def _fetch_all(
    requests: DataFrame,
    fetch_fn: Callable,
    answer: str,
    timeout_seconds: float,
    n_threads: int = 16,
) -> DataFrame:
    # A URL list is small in bytes but slow to process, so set the partition count explicitly.
    repartitioned = (
        requests.select("request")
        .distinct()
        .repartition(get_shuffle_partitions(requests))
    )
    schema = StructType([*repartitioned.schema]).add(
        "answer", StructType.fromDDL(answer)
    )
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict) -> dict:
        return {
            "request": request,
            "answer": fetch_fn(**request, timeout_seconds=timeout_seconds),
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch concurrently, buffering one body per thread and one size-bounded output batch."""
        pending = (
            request for batch in batches for request in batch["request"].tolist()
        )
        in_flight, rows, n_bytes = set(), [], 0
        with ThreadPoolExecutor(n_threads) as pool:
            while True:
                n_idle = n_threads - len(in_flight)
                in_flight |= {
                    pool.submit(send_request, req) for req in islice(pending, n_idle)
                }
                if not in_flight or n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
                if not in_flight:
                    return
                done, in_flight = wait(in_flight, return_when=FIRST_COMPLETED)
                for row in map(Future.result, done):
                    rows.append(row)
                    n_bytes += sum(map(sys.getsizeof, row["answer"].values()))

    return repartitioned.mapInArrow(fetch_partition, schema)


def _fetch_url(url: str, headers: dict[str, str], timeout_seconds: float) -> dict:
    if urlsplit(url).scheme not in _SCHEMES:
        raise ValueError(f"the address must start with one of {', '.join(_SCHEMES)}")
    deadline = time.monotonic() + timeout_seconds
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        if response.status not in (None, HTTPStatus.OK):
            raise HTTPError(
                url, response.status, response.reason, response.headers, None
            )
        data = bytearray()
        while chunk := response.read1(_READ_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError
            data += chunk
            _check_size(data)
        if n_missing := getattr(response, "length", None):
            raise IncompleteRead(data, n_missing)
    if data.startswith(_GZIP_MAGIC):
        data = gzip.GzipFile(fileobj=io.BytesIO(data)).read(MAX_BODY_BYTES + 1)
        _check_size(data)
    return {
        "http_status": int(HTTPStatus.OK),
        "content_type": response.headers["Content-Type"],
        "etag": response.headers["ETag"],
        "last_modified": response.headers["Last-Modified"],
        "raw_body": bytes(data),
    }


def _check_size(data: bytes) -> None:
    if len(data) > MAX_BODY_BYTES:
        raise ValueError(f"the answer is larger than {MAX_BODY_BYTES} bytes")
