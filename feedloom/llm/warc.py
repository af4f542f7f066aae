"""Write web pages as deduplicated WARC 1.1 archives, and resolve revisit records on read.

When pages share a payload, the first is stored as a ``response`` and the rest as header-only
``revisit`` records. Payloads are never shuffled by digest, so heavily duplicated pages do not
cause partition skew.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from feedloom import files
from feedloom.functions.binding import register_module_by_value
from feedloom.llm.corpus import exclude_keys
from feedloom.operators.skew import salted_join
from feedloom.workspace import materialize, scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame, output_dir: str, min_bytes: int = 0, date: datetime | None = None
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in a new directory.

    Among identical payloads of at least ``min_bytes``, the lowest ``page_id`` is the response. Null
    html becomes an empty payload, and a missing url defaults to ``about:blank``. A null ``page_id``
    sorts last, and ties are broken by record id. Duplicate rows are written once per occurrence.

    Each record is a separate gzip member with new headers, dated ``date`` (default: now). Files
    are written through Spark's commit protocol, so task retries do not duplicate output.
    """
    spark = pages.sparkSession
    timestamp = (
        f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = _with_record_metadata(pages)
    with scratch(spark) as store:
        headers = store(records.filter(col("size") >= min_bytes).drop("payload"))
        sort_key = struct(
            col("page_id").isNull().alias("unnamed"), "page_id", "record_id", "url"
        )
        originals = headers.groupBy("digest", "checksum").agg(
            F.min(sort_key).alias("original"), count("*").alias("n")
        )
        duplicates = salted_join(
            headers, originals.filter("n > 1").drop("n"), ["digest", "checksum"]
        )
        revisits = store(duplicates.filter("record_id != original.record_id"))
        responses = exclude_keys(
            records, col("record_id"), revisits.select("record_id")
        )

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    rows = batch.slice(start, 256).to_pylist()
                    yield pa.record_batch(
                        {
                            "value": [
                                _encode_gzip_member(_record(row, timestamp))
                                for row in rows
                            ]
                        }
                    )

        all_records = responses.unionByName(revisits, allowMissingColumns=True)
        members = all_records.mapInArrow(serialize, "value binary")
        members.select(col("value").cast("string")).write.text(
            output_dir, "none", lineSep="\0"
        )
    for name in files.list_visible_names(spark, output_dir):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read plain or gzipped WARC records as ``archive``, ``headers`` and ``payload`` columns.

    Header names are lowercased. The payload of an HTTP message is its body. A corrupt archive
    fails the job. Each task loads one compressed file at a time, which must be under 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir)
        .select("path", "content")
        .mapInArrow(
            _parse_archives,
            "archive string, headers map<string, string>, payload binary",
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index mapping each response and revisit in ``records`` to its payload location.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original's ``page_id``, for
    revisits) and the ``payload_bytes``, ``payload_digest``, ``payload_archive`` and
    ``payload_record`` of the response. Revisits are joined on ``WARC-Refers-To``, or on digest if
    that header is missing. Unmatched revisits are kept, with nulls in the response columns.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    declared_digest = upper(substring_index(headers["warc-payload-digest"], ":", -1))
    payload_metadata = struct(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        col("archive").alias("payload_archive"),
        headers["warc-record-id"].alias("payload_record"),
    )
    index = materialize(
        records.filter(headers["warc-type"].isin("response", "revisit")).select(
            payload_metadata["page_id"].alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            when(
                ~is_response, coalesce(headers["warc-refers-to"], declared_digest)
            ).alias("target"),
            when(is_response, payload_metadata).alias("stored"),
        )
    )
    responses = index.filter("record_type = 'response'")
    join_key = explode(array("stored.payload_record", "stored.payload_digest")).alias(
        "target"
    )
    originals = responses.select(join_key, "stored").groupBy("target")
    revisits = index.filter("record_type = 'revisit'").drop("stored")
    resolved = salted_join(
        revisits, originals.agg(F.min("stored").alias("stored")), ["target"], "left"
    )
    refers_to = when(col("record_type") == "revisit", col("stored.page_id"))
    payload_cols = [
        f"stored.payload_{field}" for field in ("bytes", "digest", "archive", "record")
    ]
    return responses.unionByName(resolved).select(
        "page_id", "url", "record_type", refers_to.alias("refers_to"), *payload_cols
    )


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in Base32 (RFC 4648). Ten hex digits map to eight characters."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    normalized = pages.select(
        col("page_id").cast("long"),
        coalesce(nullif(col("url"), lit("")), lit("about:blank")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    # SHA-1 collisions can be crafted, so duplicate payloads must also match on a second hash.
    checksum = xxhash64("payload")
    # Use a name-based UUID so that record ids are deterministic across task retries.
    name_hash = md5(to_json(struct("page_id", "url", checksum.alias("checksum"))))
    uuid = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return normalized.withColumns(
        {
            "size": F.length("payload"),
            "digest": payload_digest(col("payload")),
            "checksum": checksum,
            "record_id": concat(lit("<urn:uuid:"), uuid, lit(">")),
        }
    )


def _record(row: dict, timestamp: str) -> bytes:
    original = row["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["size"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (row["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(row["url"], _URL_PUNCTUATION),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _encode_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer restores as the line separator.

    That byte is the most significant byte of the record size in the gzip trailer. If it is
    nonzero, an empty gzip member is appended first.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = pa.input_stream(
                content.as_buffer(), "gzip" if path.endswith(".gz") else None
            )
            for headers, payload in _read_records(
                io.BufferedReader(stream, 1 << 16), path
            ):
                rows.append({"archive": path, "headers": headers, "payload": payload})
                n_bytes += len(payload) + 100 * len(headers)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _read_records(
    stream: io.BufferedReader, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, stream):
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                headers[name] += f" {line.lstrip()}"
            else:
                field, _colon, value = line.partition(":")
                name = field.lower()
                headers[name] = value.lstrip()
        length = headers.get("content-length", "")
        if not (version.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(f"{path} holds something that is no WARC record.")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends within a record.")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(b"\r\n\r\n")[2] if is_http else block


register_module_by_value(__name__)
