"""WARC archive tests. All pages and records are synthetic, including the deliberately malformed ones."""

import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayscore.llm.archive import restore_records, store_records
from stayscore.llm.warc import (
    describe_records,
    build_warc_records,
    read_warc_files,
    write_warc_files,
)
from stayscore.runtime.frames import create_local_dataframe
from stayscore.storage.commits import publish, get_published_folder
from tests.llm.corpora import sort_rows

_LARGE, _SMALL = "\xe9" * 500, "\xe9" * 499 + "e"
_PAGES = [
    (1, "http://a.test/", _LARGE),
    (9, "http://b.test/\r\nWARC-Type: revisit", _LARGE),
    (9, "http://c.test/", _LARGE),
    (None, None, _LARGE),
    (2, "http://d.test/", _SMALL),
    (3, "http://d.test/", _SMALL),
    (3, "http://d.test/", _SMALL),
    (4, "", None),
    (5, "http://e.test/\xe9", ""),
    (6, "http://f.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50_000),
]


@pytest.fixture(scope="module")
def records(spark) -> list[bytes]:
    pages_df = create_local_dataframe(
        spark, _PAGES, "page_id bigint, url string, html string"
    )
    conflicting_df = pages_df.selectExpr(
        "*", "0 AS payload", "0 AS digest", "0 AS record"
    )
    return [
        bytes(row.record)
        for row in build_warc_records(conflicting_df, "2025-01-01T00:00:00Z").collect()
    ]


def _table(spark, records: list):
    return create_local_dataframe(
        spark, [(record,) for record in records], "record binary"
    )


def test_records_conform_to_warc_format(records):
    for record in records:
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Type"] == "response" or len(body) < 100


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, records):
    expected = []
    for page_id, _, html in _PAGES:
        payload = (html or "").encode()
        is_revisit = html == _LARGE and page_id != 9
        type_and_ref = ("revisit", 9) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    metadata_df = describe_records(_table(spark, records)).drop("record_id")
    assert sort_rows(metadata_df.collect()) == sort_rows(expected)


def test_archive_round_trips_arbitrary_records_and_deduplicates_payloads(
    spark, records, tmp_path
):
    binary = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:  3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    stored = [*records, binary, binary, binary[:-6], b"\xff no record", b"", None]
    store_records(_table(spark, stored), str(tmp_path))
    restored = restore_records(spark, str(tmp_path)).toArrow()["record"].to_pylist()
    assert sorted(restored, key=repr) == sorted(stored, key=repr)
    payloads = pq.read_table(f"{get_published_folder(spark, str(tmp_path))}/payloads")[
        "payload"
    ].to_pylist()
    expected = {html.encode() for *_, html in _PAGES if html} | {
        b"\xff\x00\xfe",
        b"\xff",
    }
    assert sorted(payloads) == sorted(expected)


def test_restore_raises_on_corrupt_payload(spark, tmp_path):
    digests = [hashlib.sha256(b"original").digest()]
    tables = {
        "headers": pa.table({"head": [b"h"], "address": digests, "tail": [b"t"]}),
        "payloads": pa.table({"address": digests, "payload": [b"tampered"]}),
    }
    with publish(spark, str(tmp_path)) as output_dir:
        for name, table in tables.items():
            pq.write_to_dataset(table, Path(output_dir, name))
    with pytest.raises(Exception, match="is corrupt"):
        restore_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    write_warc_files(_table(spark, records), f"{tmp_path}/warc", compression)
    actual = read_warc_files(spark, f"{tmp_path}/warc").toArrow()["record"].to_pylist()
    assert sorted(actual) == sorted(records)


def test_multi_member_gzip_files_are_streamed(spark, records, tmp_path):
    (tmp_path / "crawl 100%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records * 6))
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc_files(spark, str(tmp_path))
    assert (
        "content:binary"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )
    assert records_df.toArrow()["record"].to_pylist() == records * 6


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda record: record[:-9], "ends within a record"),
        (lambda record: record + b"x" * (9 << 20), "other than a WARC record"),
        (lambda record: gzip.compress(record * 2)[:-12], "Truncated"),
    ],
)
def test_read_raises_on_malformed_warc_file(spark, records, tmp_path, damage, message):
    (tmp_path / "broken.warc").write_bytes(damage(records[0]))
    with pytest.raises(Exception, match=message):
        read_warc_files(spark, str(tmp_path)).collect()
