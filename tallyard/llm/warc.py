"""Build WARC records from pages, parse them, and read and write ``.warc`` files.

A *record* is stored as raw bytes: a *header* (the WARC fields and, for HTTP, the response
headers), the *payload*, and two trailing CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.batches import text_or_empty
from tallyard.operators.columns import named
from tallyard.operators.salting import salted_join_for
from tallyard.workspace import materialize

BLANK_LINE = "\r\n\r\n"

_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20


def content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 storage key. SHA-1 is not collision-resistant enough."""
    return F.sha2(payload, 256)


def sha1_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to WARC's Base32 form. Every ten hex digits become eight characters."""
    chunks = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks)), _BASE32_HEX, _BASE32
    )


def capture_pages(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 0,
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> tuple[DataFrame, DataFrame]:
    """Build one WARC record per page, as two DataFrames: (header, address) and (payload).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key
    becomes the response, and the others become revisits that refer to it with a null ``address``.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL becomes
    ``about:blank``, and whitespace in a URL is percent-encoded. Null keys sort first, and
    duplicate rows produce duplicate records. Other columns are ignored.
    """
    target_uri = F.coalesce(named(url_col), F.lit("about:blank"))
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.col("payload")
    captures = pages.select(
        named(key).alias("id"),
        target_uri.alias("target"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    metadata = materialize(
        captures.select(
            "id",
            "target",
            content_address(payload).alias("address"),
            F.sha1(payload).alias("sha1"),
            F.octet_length(payload).alias("size"),
        )
    )
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.expr("max(struct(id, target)) AS original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    join = salted_join_for(metadata, ["address"], deal_by=["id"])
    headers = (
        join(metadata, originals, ["address"])
        .withColumn("original", F.expr("if(id <=> original.id, NULL, original)"))
        .select(
            _build_header(captured_at).alias("header"),
            F.expr("nvl2(original, NULL, address)"),
        )
    )
    return headers.toDF("header", "address"), captures.select(payload)


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``header`` and ``payload``, preserving the exact bytes."""
    # The delimiter search operates on bytes, so it also works on invalid UTF-8.
    content = F.col("record").cast("string")
    delimiter_len = len(BLANK_LINE)
    is_http = _extract_field(
        _extract_warc_fields(F.col("record")), "Content-Type"
    ).startswith("application/http")
    header = F.when(is_http, F.substring_index(content, BLANK_LINE, 2)).otherwise(
        F.substring_index(content, BLANK_LINE, 1)
    )
    end = F.octet_length("record") - delimiter_len
    return records.select(
        "record",
        end.alias("end"),
        F.least(F.octet_length(header) + delimiter_len, end).alias("cut"),
    ).selectExpr(
        "substring(record, 1, cut) AS header",
        "substring(record, cut + 1, end - cut) AS payload",
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Parse metadata from the raw WARC records of captured pages.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload. Revisit records have
    no payload, so their values are read from the header.
    """
    parsed_df = split_records(records).select(
        _extract_warc_fields(F.col("header")).alias("fields"),
        F.substring_index(F.decode("header", "ISO-8859-1"), BLANK_LINE, -2).alias(
            "http"
        ),
        F.octet_length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
    )
    fields = F.col("fields")
    is_revisit = _extract_field(fields, "WARC-Type") == "revisit"
    declared_size = _extract_field(F.col("http"), "Content-Length").try_cast("bigint")
    declared_digest = F.substring_index(
        _extract_field(fields, "WARC-Payload-Digest"), ":", -1
    )
    digest = F.when(is_revisit, declared_digest).otherwise(sha1_base32(F.col("sha1")))
    return parsed_df.select(
        _extract_field(fields, "Page-ID").try_cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.col("size"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        _extract_field(fields, "WARC-Type").alias("record_type"),
        _extract_field(fields, "Refers-To-Page-ID")
        .try_cast("bigint")
        .alias("refers_to"),
        _extract_field(fields, "WARC-Record-ID").alias("record_id"),
        _extract_field(fields, "WARC-Target-URI").alias("target_uri"),
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 20_000
) -> None:
    """Write the records to a new directory of gzipped WARC files."""
    without_trailer = f"substring(record, 1, octet_length(record) - {len(BLANK_LINE)})"
    writer = records.selectExpr(f"string({without_trailer})").write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "gzip", lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``record`` per row.

    Each file must be under 2 GB. A corrupt file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for record in _records(file_path.as_py(), content.as_py()):
                    buffer.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_files, "record BINARY")


def _records(file_path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    delimiter = BLANK_LINE.encode()
    while header := stream.readline():
        while (
            header[:5] == b"WARC/"
            and not header.endswith(delimiter)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        size = int(length_match[1]) + len(delimiter) if length_match else 0
        body = stream.read(size)
        if len(body) < size or not body.endswith(delimiter):
            raise ValueError(
                f"{file_path} holds a WARC record that is malformed or cut off"
            )
        yield header + body


def _build_header(captured_at: str) -> Column:
    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        # Fields with null values are omitted.
        lines = (
            F.concat(F.lit(f"{name}: "), x.cast("string")) for name, x in fields.items()
        )
        return F.concat(
            F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(BLANK_LINE)
        )

    def build_record_id(id_col: str, target_col: str) -> Column:
        digest = F.md5(
            F.concat_ws(" ", F.lit(captured_at), id_col, target_col, "address")
        )
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.col("original").isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("id", "target"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("target"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, profile),
        "WARC-Refers-To": F.when(
            is_revisit, build_record_id("original.id", "original.target")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.target"),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Page-ID": F.col("id"),
        "Refers-To-Page-ID": F.col("original.id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(format_header("WARC/1.1", fields), http_header).cast("binary")


def _extract_warc_fields(content: Column) -> Column:
    return F.substring_index(content.cast("string"), BLANK_LINE, 1)


def _extract_field(header: Column, name: str) -> Column:
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)"), 1), 0
    )
