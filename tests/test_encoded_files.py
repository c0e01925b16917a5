import json
from pathlib import Path

import pytest

from stayscore.layout import SPLITS
from stayscore.queries import files
from stayscore.sources.column_contract import ColumnContract
from stayscore.sources.encoded_files import read_splits
from stayscore.sources.predictions import verify_output
from stayscore.storage.commits import get_published_folder
from tests import brute_force
from tests.awkward_data import create_file_table
from tests.brute_force import FEATURES
from tests.comparing import assert_same_rows, records


def test_splits_match_reference_csv_reader(
    spark, awkward_warehouse, at_scale, tmp_path
):
    expected = [
        {
            "object_key": key,
            "record_no": record_no,
            "split_name": split,
            "features": values[:-1],
            "label": int(values[-1]),
        }
        for split in SPLITS
        for (key, record_no), values in brute_force.read_split_records(
            awkward_warehouse, split
        ).items()
    ]
    assert_same_rows(
        files.read_feature_splits(spark, awkward_warehouse, f"{tmp_path}/q"), expected
    )
    reasons = {
        (row.object_key.rpartition("/")[2], row.record_no): row.reason
        for row in spark.read.parquet(f"{tmp_path}/q").collect()
    }
    assert reasons["lacking.csv", None].startswith("the file lacks f0, f2, f4")
    assert reasons["odd.csv", 5] == "a feature is no finite number"
    assert reasons["odd.csv", 15] == "the label is neither 0 nor 1"
    assert reasons["odd.csv", 17] == "the field count differs from the header"


def _expected_findings(file: dict) -> dict:
    _, header, rows = brute_force.parse_file(file)
    feature_indices = [header.index(name) for name in FEATURES if name in header]
    n_bad_records = sum(
        len(row) != len(header)
        or not all(brute_force.is_finite_decimal(row[n]) for n in feature_indices)
        for row in rows
    )
    return {
        "object_key": file["object_key"],
        "missing_features": [name for name in FEATURES if name not in header],
        "extra_columns": [name for name in header if name not in (*FEATURES, "label")],
        "reordered": feature_indices != sorted(feature_indices),
        "n_records": len(rows),
        "bad_records": n_bad_records,
        "passes": len(feature_indices) == len(FEATURES) and not n_bad_records,
    }


@pytest.mark.parametrize("fixture", ["awkward_warehouse", "larger_warehouse"])
def test_contract_check_matches_reference_csv_reader(spark, request, fixture):
    warehouse = request.getfixturevalue(fixture)
    file_rows = brute_force.table(warehouse, "processed_files")
    expected = [
        _expected_findings(file)
        for file in file_rows
        if file["object_key"].endswith(".csv")
    ]
    assert_same_rows(files.check_feature_contract(spark, warehouse), expected)


def test_contract_parses_from_json_object_or_array():
    assert ColumnContract.parse('{"columns": ["b", "a", "label"]}').features == [
        "b",
        "a",
    ]
    assert ColumnContract.parse('["b", "a"]').features == ["b", "a"]
    for text in ('{"names": []}', "[1]", '"f0"', "{"):
        with pytest.raises(ValueError):
            ColumnContract.parse(text)


@pytest.mark.parametrize("body", [b"b,label,a\n2,1.0,3\n", b"b,a,gone\n2,3,1\n"])
def test_label_is_inferred_by_name_or_last_column_without_contract(spark, body):
    splits = read_splits(
        create_file_table(spark, {"train/x.csv": body}), None, ["train"], prefix=""
    )
    assert [(row.features, row.label) for row in splits.rows.collect()] == [
        ([2.0, 3.0], 1)
    ]


def test_raises_on_missing_split_or_strict_mode_rejection(spark):
    files_df = create_file_table(
        spark, {"train/x.csv": b"a,label\n1,2\n", "val/old/x.csv": b"a,label\n"}
    )
    with pytest.raises(FileNotFoundError, match="val, test"):
        read_splits(files_df, ColumnContract(["a"]), prefix="")
    with pytest.raises(ValueError, match="train/x.csv, record 1"):
        read_splits(files_df, ColumnContract(["a"]), ["train"], prefix="", strict=True)


def test_export_rerun_overwrites_output_and_preserves_exact_values(
    spark, warehouse, tmp_path
):
    files.write_feature_splits(spark, warehouse, str(tmp_path))
    rows = records(files.write_feature_splits(spark, warehouse, str(tmp_path)))
    x, y, _ = brute_force.read_usable_rows(warehouse, "val")
    actual = [
        (row["features"], row["label"]) for row in rows if row["split_name"] == "val"
    ]
    assert sorted(actual) == sorted(zip(x.tolist(), y))
    folder = Path(get_published_folder(spark, str(tmp_path)))
    columns = json.loads((folder / "artifacts/columns.json").read_text())["columns"]
    headers = {part.read_text().partition("\n")[0] for part in folder.glob("*/*.csv")}
    assert headers == {",".join(columns)} and columns == [*FEATURES, "label"]


def test_verify_output_warns_on_invalid_files_and_raises_on_no_files(spark, caplog):
    files_df = create_file_table(
        spark, {"run/a.out": b"", "run/b.out": b"score,flag\n0.5,1\n"}
    )
    verify_output(files_df, "run/")
    assert "status empty" in caplog.text and "status bad_header" in caplog.text
    with pytest.raises(FileNotFoundError):
        verify_output(files_df, "other/")
