"""Parse a file table into CSV records, where each file has its own header and encoding.

Spark's CSV source aligns files by position, cannot fall back to another encoding and does not
number records. Instead, a small Arrow step decompresses and decodes each file and splits it into
blocks of numbered records. Fields are split, aligned and cast in Spark SQL.
"""

from __future__ import annotations

import codecs
import gzip
import itertools
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stayscore.functions.sql import array_of, literal
from stayscore.functions.values import count_occurrences
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import with_non_inlined_columns, union_all
from stayscore.runtime.sizing import (
    UNKNOWN_BYTES,
    estimate_input_bytes,
    get_size_limit,
    get_task_count,
)
from stayscore.runtime.tasks import register_pickle_by_value
from stayscore.sources.huge_files import split_huge_files

register_pickle_by_value(__name__)

HAS_EXTRA_FIELDS = "size(fields) > size(header)"

# A field ends at the next unquoted comma and a record at the next unquoted LF or CRLF. Only a
# leading quote opens a quoted field, so a stray quote cannot consume subsequent lines.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_CSV_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
# In truncated input, a quoted field may reach the end of the text without a closing quote.
_PARTIAL_RECORD_PATTERN = _CSV_RECORD_PATTERN.replace(
    _QUOTED_PATTERN, r'"(?:[^"]++|"")*+(?:"|\Z)'
)
_PLAIN_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n))++"

_BLOCK_RECORDS = 500
_BATCH_CHARACTERS = 8 << 20
_CHUNK_BYTES = 4 << 20
_GZIP_RATIO = 8
_MAX_BODY_BYTES = 2 << 30
_BLOCK_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "text_encoding": pa.string(),
        "header_line": pa.string(),
        "first_record_no": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)


def read_blocks(files: DataFrame, quoted: bool = True) -> DataFrame:
    """Split each file into blocks of non-empty ``records``, with the file's ``header``.

    An empty file yields one block. If ``quoted`` is false, quotes are ignored and every line is
    a record.
    """
    pattern = _CSV_RECORD_PATTERN if quoted else _PLAIN_LINE_PATTERN
    max_bytes = get_size_limit(files.sparkSession, "hugeFileBytes")
    huge_file_blocks = []
    if (
        "path" in files.columns
        and estimate_input_bytes(files) * _GZIP_RATIO > max_bytes
    ):
        is_huge = f"({_exceeds_size_expr(max_bytes)} AND uri IS NOT NULL)"
        huge_files = LookupTable.of(
            files.where(is_huge).select("object_key", "path", "uri")
        )
        if not huge_files.is_empty:
            huge_file_blocks.append(
                split_huge_files(huge_files, pattern, quoted, _BLOCK_RECORDS)
            )
            files = files.where(f"NOT {is_huge}")
    return with_header(
        union_all([_split_whole_files(files, quoted), *huge_file_blocks])
    )


def with_header(df: DataFrame) -> DataFrame:
    """Add ``header``, the array of column names parsed from ``header_line``."""
    return df.selectExpr(
        "*", f"coalesce({_split_fields_expr('header_line')}, {array_of([])}) AS header"
    )


def _exceeds_size_expr(max_bytes: int) -> str:
    """Build a predicate for files whose estimated uncompressed size exceeds ``max_bytes``.

    A folder scan skips non-matching files without opening them.
    """
    is_large_gzip = (
        f"endswith(object_key, '.gz') AND size_bytes > {max_bytes // _GZIP_RATIO}"
    )
    return f"(size_bytes > {max_bytes} OR ({is_large_gzip}))"


def _split_whole_files(files: DataFrame, quoted: bool) -> DataFrame:
    """Split each file into blocks within the task that reads it, in a single scan.

    The blocks are then repartitioned so that large files are parsed in parallel. The shuffle is
    skipped when the input size per core is at least the maximum possible file size.
    """
    spark = files.sparkSession
    input_bytes = estimate_input_bytes(files)
    blocks = files.select("object_key", "body").mapInArrow(
        partial(_split_bodies_into_blocks, quoted=quoted),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    max_file_bytes = (
        get_size_limit(spark, "hugeFileBytes")
        if "path" in files.columns
        else _MAX_BODY_BYTES
    )
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores * max_file_bytes <= input_bytes < UNKNOWN_BYTES:
        return blocks
    num_tasks = min(
        input_bytes // max(get_size_limit(spark, "largeFileBytes"), 1),
        get_task_count(spark),
    )
    return blocks.repartition(
        max(num_tasks, num_cores), "object_key", "first_record_no"
    )


def read_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into ``record`` and ``record_no``; an empty block yields one row of nulls."""
    lines = blocks.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (_offset, record)"
    )
    return lines.selectExpr(
        "* EXCEPT (first_record_no, _offset)", "first_record_no + _offset AS record_no"
    )


def read_records(blocks: DataFrame) -> DataFrame:
    """Return the rows of ``read_lines`` with each record split into ``fields``."""
    return with_non_inlined_columns(
        read_lines(blocks), fields=_split_fields_expr("record")
    )


def find_records_with_extra_fields(blocks: DataFrame) -> DataFrame:
    """Return records with more fields than their header, in the quarantine schema.

    Records are prefiltered by comma count, so only candidates are split.
    """
    candidates = read_lines(blocks).where(
        f"{count_occurrences('record', ',')} >= size(header)"
    )
    return to_quarantine_records(
        with_non_inlined_columns(candidates, fields=_split_fields_expr("record")).where(
            HAS_EXTRA_FIELDS
        )
    )


def to_quarantine_records(malformed_records: DataFrame) -> DataFrame:
    """Convert records with extra fields to the quarantine schema, adding the rejection reason."""
    reason_expr = "'more fields than the header' AS reason"
    return malformed_records.selectExpr(
        "object_key", "record_no", reason_expr, "record"
    )


def _split_fields_expr(line_expr: str) -> str:
    """Build an expression that splits a record into fields.

    Most records contain no quotes and take the plain ``split`` fast path.
    """
    quote = literal('"')
    unquote_expr = (
        f"IF(startswith(field, {quote}) AND endswith(field, {quote}),"
        f" replace(substr(field, 2, length(field) - 2), repeat({quote}, 2), {quote}), field)"
    )
    raw_fields = (
        f"regexp_extract_all(concat({line_expr}, ','), {literal(_FIELD_PATTERN)}, 1)"
    )
    unquoted_fields = f"transform({raw_fields}, field -> {unquote_expr})"
    return f"IF(contains({line_expr}, {quote}), {unquoted_fields}, split({line_expr}, ','))"


def _open_body(key: str, body: pa.Buffer) -> BinaryIO:
    reader = pa.BufferReader(body)
    return gzip.GzipFile(fileobj=reader) if key.lower().endswith(".gz") else reader


def _detect_encoding(stream: BinaryIO) -> str:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        while chunk := stream.read(_CHUNK_BYTES):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8"


def iter_records(
    stream: BinaryIO, encoding: str, quoted: bool, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[str]:
    """Yield a file's non-empty records, reading one chunk at a time."""
    decoder = codecs.getincrementaldecoder(
        "utf-8-sig" if encoding == "utf-8" else encoding
    )()
    record_pattern, partial_pattern = (
        (_CSV_RECORD_PATTERN, _PARTIAL_RECORD_PATTERN)
        if quoted
        else (_PLAIN_LINE_PATTERN, _PLAIN_LINE_PATTERN)
    )
    buffer = decoder.decode(stream.read(chunk_bytes))
    while chunk := stream.read(max(chunk_bytes, len(buffer) // 2)):
        parts = re.split(f"({partial_pattern})", buffer)
        yield from parts[1:-2:2]
        # The last record may continue in the next chunk.
        buffer = "".join(parts[-2:]) + decoder.decode(chunk)
    yield from re.findall(record_pattern, buffer)


def _split_bodies_into_blocks(
    batches: Iterator[pa.RecordBatch], quoted: bool
) -> Iterator[pa.RecordBatch]:
    blocks, buffered_chars = [], 0
    for batch in batches:
        for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
            encoding = _detect_encoding(_open_body(key, body.as_buffer()))
            lines = iter_records(_open_body(key, body.as_buffer()), encoding, quoted)
            header = next(lines, None)
            record_blocks = itertools.batched(lines, _BLOCK_RECORDS)
            for block_index, records in enumerate(
                itertools.chain([next(record_blocks, ())], record_blocks)
            ):
                blocks.append(
                    (key, encoding, header, 1 + block_index * _BLOCK_RECORDS, records)
                )
                buffered_chars += sum(map(len, records))
                if buffered_chars > _BATCH_CHARACTERS:
                    yield pa.record_batch(list(zip(*blocks)), schema=_BLOCK_SCHEMA)
                    blocks, buffered_chars = [], 0
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=_BLOCK_SCHEMA)
