import gzip
import random
import re

import pytest

from stayscore.queries import files
from stayscore.sources.csv_records import read_blocks, read_lines
from stayscore.sources.files import open_files, read_folder
from stayscore.sources.raw_exports import (
    IDENTIFIER_HEADERS,
    DEFAULT_HEADER_ALIASES,
    load_exports,
    read_exports,
)
from tests import brute_force
from tests.awkward_data import RAW_FILES, create_file_table
from tests.comparing import assert_same_rows, records


def test_records_match_reference_csv_reader(
    spark, awkward_warehouse, at_scale, tmp_path
):
    header_map = {aliases[0]: name for name, aliases in DEFAULT_HEADER_ALIASES.items()}
    expected = [
        {"object_key": key, "record_no": record_no}
        | {name: row.get(header) for header, name in header_map.items()}
        | {
            "extras": sorted(
                f"{header}={row[header]}" for header in row if header not in header_map
            )
        }
        for (key, record_no), row in brute_force.read_export_records(awkward_warehouse)[
            1
        ].items()
    ]
    assert_same_rows(
        files.read_raw_files(spark, awkward_warehouse, f"{tmp_path}/q"), expected
    )
    quarantined = {
        (row.record_no, row.record)
        for row in spark.read.parquet(f"{tmp_path}/q").collect()
    }
    assert (4, "4,a,No,1,true,extra") in quarantined


def test_audit_matches_reference_csv_reader(spark, awkward_warehouse):
    parsed = {
        file["object_key"]: brute_force.parse_file(file)
        for file in brute_force.table(awkward_warehouse, "raw_files")
        if file["object_key"].lower().endswith((".csv", ".csv.gz"))
    }
    columns = {name for _, header, _ in parsed.values() for name in header} - {
        *IDENTIFIER_HEADERS
    }
    expected = [
        {
            "object_key": key,
            "text_encoding": encoding,
            "n_columns": len(header),
            "n_records": len(rows),
            "short_records": sum(len(row) < len(header) for row in rows),
            "long_records": sum(len(row) > len(header) for row in rows),
            "has_target": "Churn" in header,
            "absent_columns": sorted(columns - set(header)),
        }
        for key, (encoding, header, rows) in parsed.items()
    ]
    assert_same_rows(files.audit_raw_files(spark, awkward_warehouse), expected)


def _narrowest_type(values: list[str]) -> str:
    integers = [int(value) for value in values if re.fullmatch("[+-]?[0-9]+", value)]
    if values and sum(-(2**63) <= integer < 2**63 for integer in integers) == len(
        values
    ):
        return "bigint"
    if all(brute_force.number(value) is not None for value in values):
        return "double"
    return (
        "boolean"
        if {value.lower() for value in values} <= {"true", "false"}
        else "string"
    )


def test_infers_column_types_across_all_files(spark, awkward_warehouse):
    columns, rows = brute_force.read_export_records(awkward_warehouse)
    expected = []
    for name in columns:
        values = [row[name].strip() for row in rows.values() if name in row]
        column_type = _narrowest_type(values)
        expected.append(
            {
                "column_name": name,
                "column_type": column_type,
                "kind": (
                    "numeric" if column_type in ("bigint", "double") else "categorical"
                ),
                "non_null": len(values),
                "non_numeric": sum(
                    brute_force.number(value) is None for value in values
                ),
            }
        )
    assert {row["column_type"] for row in expected} == {
        "bigint",
        "double",
        "boolean",
        "string",
    }
    assert_same_rows(files.infer_column_types(spark, awkward_warehouse), expected)


def test_folder_source_matches_file_table(spark, tmp_path):
    folder = tmp_path / "up loads %20"
    for key, content in RAW_FILES.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    folder_df = read_exports(read_folder(spark, str(folder)), f"{tmp_path}/first")
    assert_same_rows(
        folder_df,
        read_exports(create_file_table(spark, RAW_FILES), f"{tmp_path}/second"),
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2003")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_split_reads_match_whole_file_reads(spark, limits, tiny_splits, tmp_path):
    rng = random.Random(4)
    plans = ["plain", '"a, ""b"""', '"one\r\n\r\ntwo\n,three"', "x,surplus"]
    lines = [
        f"{n},{rng.choice(plans)}" + rng.choice(["\n", "\r\n", "\n\n"])
        for n in range(1_200)
    ]
    lines[700] = '700,"' + "spans several splits\n" * 300 + '"\n'
    text = "\ntenure,PlanName\r\n" + "".join(lines) + "1200,caf\xe9"
    contents = {
        "a [1].csv": text.encode("utf-8-sig"),
        "b.csv": text.encode("latin-1"),
        "c.csv.gz": gzip.compress(text.encode()),
        "small.csv": b"tenure\n1\n",
    }
    (tmp_path / "in").mkdir()
    for key, content in contents.items():
        (tmp_path / "in" / key).write_bytes(content)
    with limits(hugeFileBytes=10_000):
        split_df = read_exports(
            read_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/first"
        )
    assert_same_rows(
        split_df, read_exports(create_file_table(spark, contents), f"{tmp_path}/second")
    )


def test_split_reads_preserve_keys_with_unbalanced_quotes(
    spark, limits, tiny_splits, tmp_path
):
    rng = random.Random(5)
    tokens = ['5" box', '"', '""', ",", "x", "\n", "\n", "\r\n", "\r"]
    texts = ["a,b\n" + "".join(rng.choices(tokens, k=6_000)) for _ in range(3)]
    texts += [
        "a,b\n" + '5" box,1\n' * 700,
        "only,a,header",
        '"never closed\n' + "1\n" * 600,
    ]
    contents = {f"{index}.csv": text.encode() for index, text in enumerate(texts)}
    for key, content in contents.items():
        (tmp_path / key).write_bytes(content)
    with limits(hugeFileBytes=5):
        split_df = read_lines(read_blocks(read_folder(spark, str(tmp_path))))
    assert_same_rows(
        split_df, read_lines(read_blocks(create_file_table(spark, contents)))
    )


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    keys = ["a.csv", "_b.csv", "deep/er/.c.csv", "_old/d.csv"]
    for key in [*keys, "_temporary/0/unfinished.csv"]:
        (tmp_path / "in [1]" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in [1]" / key).write_text(f"PlanName\n{key}\n")
    rows = read_exports(
        open_files(spark, f"{tmp_path}/in [1]"), f"{tmp_path}/q"
    ).collect()
    assert sorted((row.object_key, row.plan_name) for row in rows) == sorted(
        zip(keys, keys)
    )


def test_unescaped_quote_does_not_merge_records(spark, tmp_path):
    raw_files = create_file_table(
        spark, {"a.csv": b'PlanName,Churn\n5" box,Yes\n7" box,No\n'}
    )
    rows = records(read_exports(raw_files, f"{tmp_path}/q"))
    assert {row["plan_name"]: row["churn"] for row in rows} == {
        '5" box': "Yes",
        '7" box': "No",
    }


def test_raises_on_missing_files_or_target_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_exports(
            create_file_table(spark, {"a.txt": b"Churn\nYes"}), f"{tmp_path}/q"
        )
    with pytest.raises(ValueError, match="Churn"):
        load_exports(
            create_file_table(spark, {"a.csv": b"churn\nYes"}), "Churn", f"{tmp_path}/q"
        )
