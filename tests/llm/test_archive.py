"""Byte-exact round-trip tests for WARC records in the content-addressed archive and in files."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyard.llm import archive, queries, warc
from tallyard.llm.archive import ContentArchive
from tallyard.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_executed_plan,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_dataframe, collect_tuples

DATE = "2024-05-06T07:08:09Z"


def record(fields: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\n{fields}\r\ncontent-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic records: one binary payload with different headers, missing payloads and invalid UTF-8.
HTTP_RESPONSE_HEADERS = "WARC-Type: response\r\nContent-Type: application/http"
BINARY_RESPONSE = b"HTTP/1.0 200\xff\r\n\r\n" + bytes(range(256))
EXTERNAL_RECORDS = [
    *(record(f"{HTTP_RESPONSE_HEADERS}\r\nN: {n}", BINARY_RESPONSE) for n in range(9)),
    record(HTTP_RESPONSE_HEADERS, b"HTTP/1.1 304"),
    record(HTTP_RESPONSE_HEADERS, b""),
    *[record("WARC-Type: warcinfo", b"\r\n\r\nWARC/1.0\r\n\r\n\xc3")] * 2,
]


def expected_rows(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            k
            for k, p in payloads
            if p == payload and k is not None and len(p) >= min_bytes
        ]
        original_id = max(matching_ids, default=page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def collect_record_metadata(records):
    return [row[:5] for row in collect_tuples(records)]


def test_sample_matches_reference(spark, sample_dir):
    pages = sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_rows(
        collect_record_metadata(queries.warc_archive(spark, sample_dir)),
        expected_rows(pages),
    )


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_edge_case_pages_round_trip(spark, as_if_huge, tmp_path, min_bytes):
    pages = [(page_id, None, text) for page_id, text in EDGE_CASE_ROWS]
    injection_url = "http://example.org/a b\r\nWARC-Type: revisit"
    pages += [
        (n, injection_url, ["<p>", "é\r\n\r\nWARC/1.1\r\n\r\n"][n % 2])
        for n in range(14)
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, pages, SCHEMAS["pages"])
    )
    root = str(tmp_path / "it's here")
    ContentArchive(spark, root).store(*warc.capture_pages(pages_df, DATE, min_bytes))

    content_archive = ContentArchive(spark, root)
    assert content_archive.payloads().count() == len(
        {html or "" for _, _, html in pages}
    )
    records = content_archive.records()
    assert "Bucketed: true" in get_executed_plan(records)
    assert_same_rows(
        collect_record_metadata(warc.describe_records(records)),
        expected_rows(pages, min_bytes),
    )
    warc.write_warc_files(records, str(tmp_path / "files"), records_per_file=3)
    assert_same_rows(
        warc.read_warc_files(spark, str(tmp_path / "files")), collect_tuples(records)
    )


def test_external_records_round_trip(spark, as_if_huge, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(EXTERNAL_RECORDS[:5]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS[5:]))
    )
    content_archive = ContentArchive(spark, str(tmp_path / "archive"))
    content_archive.store_records(warc.read_warc_files(spark, str(tmp_path / "in")))
    assert content_archive.payloads().count() == 3
    assert_same_rows(
        content_archive.records(), [(content,) for content in EXTERNAL_RECORDS]
    )
    with pytest.raises(FileExistsError):
        content_archive.store_records(content_archive.records())


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(EXTERNAL_RECORDS[0] + EXTERNAL_RECORDS[1][:-9])
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupted_payload(spark, tmp_path):
    content_archive = ContentArchive(spark, str(tmp_path))
    content_archive.store_records(
        create_dataframe(spark, [(EXTERNAL_RECORDS[0],)], "record BINARY")
    )
    (part_file,) = tmp_path.glob("payloads-*/*.parquet")
    corrupted = pq.read_table(part_file).set_column(1, "payload", pa.array([b"other"]))
    pq.write_table(corrupted, part_file.with_name(f"extra-{part_file.name}"))
    with pytest.raises(PySparkException, match="lost or altered"):
        content_archive.records().collect()


def test_rejects_content_address_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "content_address", lambda payload: F.lit("weak"))
    with pytest.raises(Exception, match="Different payloads have the address weak"):
        records = create_dataframe(
            spark, [(content,) for content in EXTERNAL_RECORDS], "record BINARY"
        )
        ContentArchive(spark, str(tmp_path)).store_records(records)


def test_empty_input(spark, tmp_path):
    content_archive = ContentArchive(spark, str(tmp_path))
    content_archive.store(
        *warc.capture_pages(create_dataframe(spark, [], SCHEMAS["pages"]), DATE)
    )
    assert warc.describe_records(content_archive.records()).collect() == []
