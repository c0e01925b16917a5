import csv
import io
import random

from stayscore.sources.csv_records import iter_records, read_blocks, read_records
from tests.awkward_data import create_file_table

_PIECES = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\\",
    "\t",
    "\0",
    "\x85",
    "\xe9",
    "\U0001f600",
]


def _parse_files(spark, bodies: dict[str, bytes]) -> dict[str, list[list[str]]]:
    records_by_file = {}
    rows = (
        read_records(read_blocks(create_file_table(spark, bodies)))
        .orderBy("record_no")
        .collect()
    )
    for row in rows:
        records_by_file.setdefault(row.object_key, [row.header]).append(row.fields)
    return records_by_file


def _to_csv_bytes(rows: list[list[str]], **dialect) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(11)

    def generate_record() -> list[str]:
        sizes = rng.choices(range(5), k=rng.randint(1, 4))
        return ["".join(rng.choices(_PIECES, k=size)) for size in sizes]

    tables = {
        f"{n}.csv": [generate_record() for _ in range(rng.randint(2, 6))]
        for n in range(1_500)
    }
    bodies = {
        key: _to_csv_bytes(
            rows,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        for key, rows in tables.items()
    }
    assert _parse_files(spark, bodies) == tables


def test_megabyte_field_is_not_truncated(spark):
    rows = [["note", "n"], ['say "hi",\n' * 100_000, "1"], ["short", "2"]]
    assert _parse_files(spark, {"a.csv": _to_csv_bytes(rows)}) == {"a.csv": rows}


def test_parsing_is_independent_of_chunk_boundaries():
    rng = random.Random(12)
    for _ in range(3_000):
        content = "".join(rng.choices([*_PIECES, "\r", '"', "\n"], k=30)).encode(
            "utf-8-sig"
        )
        quoted = rng.random() < 0.8
        expected = list(iter_records(io.BytesIO(content), "utf-8", quoted))
        assert (
            list(iter_records(io.BytesIO(content), "utf-8", quoted, rng.randint(1, 9)))
            == expected
        )
