"""All pages and archives, including the malformed ones, are synthetic test data."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from feedloom.llm.queries import archived_pages
from feedloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.helpers import collect_records, table, collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def brute_force(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _url, html in rows]
    for page_id, payload in payloads:
        first_id = min(
            other_id
            for other_id, other in payloads
            if other == payload and other_id is not None
        )
        revisit_fields = (
            ("revisit", first_id)
            if page_id != first_id and len(payload) >= min_bytes
            else None
        )
        yield page_id, len(payload), digest(payload), *(
            revisit_fields or ("response", None)
        )


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_round_trip(spark, tmp_path, large_lookups, min_bytes):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["<p>hot</p>"] * 40,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    urls = [None, "", "https://pages.example/é x\r\nWARC-Type: revisit"]
    rows = [(50 - i, urls[i % 3], text) for i, text in enumerate(texts)]
    rows += [rows[-1], rows[20], (None, None, "<p>hot</p>")]
    write_archives(
        make_corpus(spark, rows, PAGES_SCHEMA), str(tmp_path / "warc"), min_bytes
    )

    records_df = read_archives(spark, str(tmp_path / "warc"))
    assert collect_row_counts(
        resolve_revisits(records_df).select(INDEX_COLUMNS)
    ) == Counter(brute_force(rows, min_bytes))
    payload_by_id = {
        str(page_id): (text or "").encode() for page_id, _url, text in rows
    }
    for record in collect_records(records_df):
        headers = dict(record["headers"])
        payload = payload_by_id[headers.get("warc-page-id", "None")]
        assert headers["warc-payload-digest"] == f"sha1:{digest(payload)}"
        assert record["payload"] == (
            payload if headers["warc-type"] == "response" else b""
        )


def test_each_record_is_one_gzip_member_regardless_of_size(spark, tmp_path):
    rows = [
        (1, "https://pages.example/", "x" * 2**24),
        (2, None, "small"),
        (3, None, "small"),
    ]
    write_archives(make_corpus(spark, rows, PAGES_SCHEMA), str(tmp_path / "warc"))
    remaining = b"".join(
        path.read_bytes() for path in tmp_path.glob("warc/[!.]*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 3


def make_external_record(record_type, payload_digest, block=b""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest:\r\n sha1:{payload_digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_revisits_without_refers_to_are_resolved_by_digest(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", digest(b"abc"), b"abc")
    )
    revisits = make_external_record("revisit", digest(b"abc")) + make_external_record(
        "revisit", "GONE"
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_external_record("warcinfo", "") + revisits)
    )
    index_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = Counter([("response", 3), ("revisit", 3), ("revisit", None)])
    assert (
        collect_row_counts(index_df.select("record_type", "payload_bytes")) == expected
    )


def test_truncated_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", "", b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input(spark, tmp_path):
    write_archives(make_corpus(spark, [], PAGES_SCHEMA), str(tmp_path / "warc"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).count() == 0


def test_query_matches_brute_force(spark, data_root):
    rows = [tuple(row.values()) for row in table(data_root / "sf0.001", "pages")]
    assert collect_row_counts(archived_pages(spark, data_root / "sf0.001")) == Counter(
        brute_force(rows)
    )
