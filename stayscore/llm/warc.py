"""Build, parse, read and write WARC 1.1 records as binary columns."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal
from stayscore.llm.tables import N_ROWS, join_group_stats, salted_join
from stayscore.runtime.frames import aggregate, with_non_inlined_columns
from stayscore.storage.documents import escape_glob
from stayscore.storage.scratch import materialize
from stayscore.storage.task_files import resolve_arrow_path

# Defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = literal("\r\n")
_BLANK_LINE = literal("\r\n\r\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 8 << 20
_BATCH_BYTES = 8 << 20


def build_warc_records(
    pages: DataFrame, captured_at: str, revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC ``record`` per (``page_id``, ``url``, ``html``) row, dated ``captured_at``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the largest id becomes the response, and the others become revisit
    records with no payload. Rows that tie on that id are all responses, and null ids rank lowest.
    A null URL is written as ``about:blank``, and line breaks in URLs are percent-encoded. Pages
    are never truncated, other columns are ignored, and empty input produces no records.
    """
    uri = "replace(replace(coalesce(url, 'about:blank'), char(13), '%0D'), char(10), '%0A')"
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"{uri} AS uri",
        "binary(coalesce(html, '')) AS payload",
    )
    rows = with_non_inlined_columns(rows, digest="unhex(sha2(payload, 256))")
    response = (
        f"max(struct(page_id, uri)) FILTER (WHERE length(payload) >= {revisit_bytes})"
    )
    duplicates = aggregate(rows, ["digest"], f"{response} AS response", N_ROWS).filter(
        "n_rows > 1"
    )
    rows = join_group_stats(
        rows, materialize(duplicates), ["digest"], "left"
    ).selectExpr(
        "*",
        "response.page_id IS NOT NULL AND NOT page_id <=> response.page_id AS revisits",
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": literal("text/html; charset=utf-8"),
            "Content-Length": "length(payload)",
        },
    )
    rows = rows.selectExpr(
        "*", f"concat({http_header}, IF(revisits, X'', payload)) AS block"
    )
    revisit_fields = {
        "WARC-Profile": literal(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response.page_id", "response.uri"),
        "WARC-Refers-To-Target-URI": "response.uri",
        "WARC-Refers-To-Date": literal(captured_at),
    }
    fields = {
        "WARC-Type": "IF(revisits, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("page_id", "uri"),
        "WARC-Date": literal(captured_at),
        "WARC-Target-URI": "uri",
        "WARC-Page-ID": "page_id",
        "WARC-Payload-Digest": "concat('sha256:', lower(hex(digest)))",
        **{
            name: f"IF(revisits, {value}, NULL)"
            for name, value in revisit_fields.items()
        },
        "Content-Type": literal("application/http; msgtype=response"),
        "Content-Length": "length(block)",
    }
    header = _format_header("WARC/1.1", fields)
    return rows.selectExpr(f"concat({header}, block, binary({_BLANK_LINE})) AS record")


def _format_header(first_line: str, fields: dict[str, str]) -> str:
    """Return a SQL expression for a header and its trailing blank line, omitting null fields."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return f"binary(concat(concat_ws({_LINE_END}, '{first_line}', {lines}), {_BLANK_LINE}))"


def _record_id(page_id: str, uri: str) -> str:
    """Return a SQL expression for a name-based UUID.

    The id is deterministic, so a revisit can reference its response and reruns give the same ids.
    """
    name_hash = f"md5(concat_ws(' ', {page_id}, hex(digest), {uri}))"
    pattern = literal("(.{8})(.{4}).(.{3}).(.{3})(.{12})")
    return f"regexp_replace({name_hash}, {pattern}, {literal('<urn:uuid:$1-$2-3$3-8$4-$5>')})"


def header_field(header: str, name: str) -> str:
    """Return a SQL expression for a header field's value, or null. ``name`` is case-insensitive."""
    pattern = literal(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")
    return f"nullif(rtrim(regexp_extract({header}, {pattern})), '')"


def warc_header(record: str) -> str:
    """Return a SQL expression that extracts a record's WARC header as text."""
    return f"substring_index(string({record}), {_BLANK_LINE}, 1)"


def split_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` losslessly into ``head``, ``payload`` and ``tail``.

    ``head`` is the WARC header plus, for HTTP messages, the HTTP header. Malformed or truncated
    records are split on a best-effort basis, and a null record gives three nulls.
    """
    rows = with_non_inlined_columns(
        records.select("record"), header=warc_header("record")
    )
    content_length = (
        f"coalesce(try_cast({header_field('header', 'Content-Length')} AS INT), 0)"
    )
    is_http = f"startswith(lower({header_field('header', 'Content-Type')}), 'application/http')"
    block_start = "octet_length(header) + 4L"
    http_header_end = (
        f"octet_length(substring_index(string(record), {_BLANK_LINE}, 2)) + 4"
    )
    rows = rows.selectExpr(
        "record",
        f"int(least({block_start} + greatest({content_length}, 0), length(record))) AS stop",
        f"int(least(IF({is_http}, {http_header_end}, {block_start}), stop)) AS start",
    )
    return rows.selectExpr(
        "substring(record, 1, start) AS head",
        "substring(record, start + 1, stop - start) AS payload",
        "substring(record, stop + 1) AS tail",
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's page id, type, payload size and payload SHA-1.

    A revisit takes its payload size and digest from the response it references, and ``refers_to``
    is that response's page id. These are null if the response is missing from ``records``.
    """
    parts = split_records(records).selectExpr(
        "payload", f"{warc_header('head')} AS header"
    )
    metadata = materialize(
        parts.selectExpr(
            f"try_cast({header_field('header', 'WARC-Page-ID')} AS BIGINT) AS page_id",
            f"{header_field('header', 'WARC-Type')} AS record_type",
            f"{header_field('header', 'WARC-Record-ID')} AS record_id",
            f"{header_field('header', 'WARC-Refers-To')} AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = metadata.filter("NOT record_type <=> 'revisit'")
    responses = non_revisits.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(*payload_cols)
    counts = aggregate(revisits, ["response_id"], N_ROWS)
    resolved = salted_join(
        revisits, responses.distinct(), ["response_id"], counts, "left"
    )
    combined = resolved.unionByName(non_revisits, allowMissingColumns=True)
    return combined.select(
        "page_id", *payload_cols, "record_type", "refers_to", "record_id"
    )


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write well-formed records to a new folder, as one WARC file per partition."""
    # Spark's text writer passes bytes through unchanged and restores each trailing line feed.
    lines = records.filter("record IS NOT NULL").selectExpr(
        "string(substring(record, 1, length(record) - 1))"
    )
    lines.write.text(folder, compression=compression, lineSep="\n")


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files, one ``record`` per row. Fail on corrupt files.

    Files are streamed, so task memory depends on the largest record rather than the file size.
    """
    files = spark.read.format("binaryFile").load(escape_glob(folder)).select("path")
    return files.mapInArrow(_parse_warc_files, "record binary")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_decompressed(path) as stream:
            for record in _parse_warc_stream(path, stream):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _open_decompressed(path: str) -> BinaryIO:
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_input_file(fs_path) as file:
        compression = "gzip" if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
    return io.BufferedReader(fs.open_input_stream(fs_path, compression), 1 << 20)


def _parse_warc_stream(path: str, stream: BinaryIO) -> Iterator[bytes]:
    while header := _read_header(stream):
        length_match = _CONTENT_LENGTH.search(header)
        if not (
            header.startswith(b"WARC/")
            and header.endswith(b"\r\n\r\n")
            and length_match
        ):
            raise ValueError(f"{path} holds something other than a WARC record")
        body = stream.read(int(length_match[1]) + 4)
        if len(body) < int(length_match[1]) + 4:
            raise ValueError(f"{path} ends within a record")
        yield header + body


def _read_header(stream: BinaryIO) -> bytes:
    """Read through the next blank line. The size limit bounds memory use on non-WARC files."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        header += line
        if header.endswith(b"\r\n\r\n"):
            break
    return bytes(header)
