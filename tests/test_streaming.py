"""Test that streaming output is independent of micro-batch boundaries and batch replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayscore.queries import streams, streams_sql
from stayscore.sources.files import watch_folder
from stayscore.sources.tables import SCHEMAS
from stayscore.storage.tables import StoredTable
from stayscore.streaming.delivery import StreamJob
from stayscore.streaming.exports import ingest_exports
from tests import brute_force
from tests.awkward_data import write_parts
from tests.comparing import assert_same_rows, run_sql


def _copy_without_table(source: str, table: str, dest: Path) -> Path:
    return Path(
        shutil.copytree(source, dest, ignore=shutil.ignore_patterns(f"{table}.parquet"))
    )


def _run_in_two_deliveries(spark, query, source: str, table: str, tmp_path: Path):
    """Run the query on half the rows, then add the rest and restart it.

    Checkpoint commits are deleted between runs to force a replay of the first batch.
    """
    warehouse = _copy_without_table(source, table, tmp_path / "tables")
    job = StreamJob(f"{tmp_path}/job")
    source_table = pq.read_table(f"{source}/{table}.parquet")
    rows = source_table.to_pylist()
    write_parts(warehouse / f"{table}.parquet", [rows[::2]], source_table.schema)
    query(spark, str(warehouse), job)
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    write_parts(warehouse / f"{table}.parquet", [rows[1::2]], source_table.schema)
    return query(spark, str(warehouse), job)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_score_requests, "score_requests"),
        (streams.stream_daily_risk, "score_requests"),
        (streams.stream_first_alerts, "score_requests"),
        (streams.stream_input_quality, "score_requests"),
        (streams.stream_outcome_confusion, "churn_outcomes"),
    ],
)
def test_handles_restarts_and_late_duplicates(
    spark, awkward_warehouse, tmp_path, query, table
):
    result_df = _run_in_two_deliveries(spark, query, awkward_warehouse, table, tmp_path)
    reference_sql = getattr(streams_sql, query.__name__.upper())
    assert_same_rows(result_df, run_sql(awkward_warehouse, reference_sql))


def test_outcome_join_matches_reference_when_skewed_keys_are_split(
    spark, awkward_warehouse, at_scale, limits
):
    with limits(localRows=0, broadcastBytes=0):
        result_df = streams.stream_outcome_confusion(spark, awkward_warehouse)
    assert_same_rows(
        result_df, run_sql(awkward_warehouse, streams_sql.STREAM_OUTCOME_CONFUSION)
    )


def _has_value(row: dict) -> bool:
    other_columns = row.keys() - {"customerID", "TotalCharges"}
    return (
        bool(other_columns) or brute_force.number(row.get("TotalCharges")) is not None
    )


def test_preserves_text_in_numeric_columns_of_large_files(spark, limits, tmp_path):
    (tmp_path / "in").mkdir()
    header = "tenure,SeniorCitizen,MonthlyCharges,TotalCharges"
    (tmp_path / "in/a.csv").write_text(
        f"{header}\n12 months,,,\n 3 ,Yes,$70,8\n,,,n.a.\n"
    )
    with limits(hugeFileBytes=10):
        log_df = ingest_exports(
            watch_folder(spark, f"{tmp_path}/in"), StreamJob(f"{tmp_path}/job")
        )
    assert log_df.select("object_key", "stored", "dropped_empty").collect() == [
        ("a.csv", 2, 1)
    ]
    customers_df = (
        StoredTable(spark, f"{tmp_path}/job/customers").read().orderBy("record_no")
    )
    assert dict(customers_df.dtypes)["tenure"] == "bigint"
    assert customers_df.select("tenure", "extras").collect() == [
        (None, {"tenure": "12 months"}),
        (3, {"SeniorCitizen": "Yes", "MonthlyCharges": "$70"}),
    ]


def test_ingests_each_export_exactly_once(spark, awkward_warehouse, tmp_path):
    query = streams.stream_ingest_raw_files
    log_df = _run_in_two_deliveries(
        spark, query, awkward_warehouse, "raw_files", tmp_path
    )
    _, accepted = brute_force.read_export_records(awkward_warehouse)
    expected = []
    for file in brute_force.table(awkward_warehouse, "raw_files"):
        if file["object_key"].endswith((".csv", ".csv.gz")):
            n_records = len(brute_force.parse_file(file)[2])
            file_rows = [
                row for (key, _), row in accepted.items() if key == file["object_key"]
            ]
            labels = [
                brute_force.label(row.get("Churn"))
                for row in file_rows
                if _has_value(row)
            ]
            expected.append(
                {
                    "object_key": file["object_key"],
                    "n_records": n_records,
                    "quarantined": n_records - len(file_rows),
                    "dropped_empty": len(file_rows) - len(labels),
                    "stored": len(labels),
                    "labelled": len(labels) - labels.count(None),
                    "positives": labels.count(1),
                }
            )
    assert_same_rows(log_df, expected)
    customers_df, quarantine_df = (
        StoredTable(spark, f"{tmp_path}/job/{name}").read()
        for name in ("customers", "quarantine")
    )
    assert customers_df.count() == sum(row["stored"] for row in expected)
    assert quarantine_df.count() == sum(row["quarantined"] for row in expected)
    assert customers_df.filter("extras['a.b'] = '2'").count() == 1


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_ingest_raw_files, "raw_files"),
        (streams.stream_outcome_confusion, "churn_outcomes"),
    ],
)
def test_stream_starts_with_empty_source(spark, warehouse, tmp_path, query, table):
    tables_dir = tmp_path / "tables"
    (tables_dir / f"{table}.parquet").mkdir(parents=True)
    for name in SCHEMAS.keys() - {table}:
        shutil.copyfile(f"{warehouse}/{name}.parquet", tables_dir / f"{name}.parquet")
    assert query(spark, str(tables_dir)).collect() == []


def test_stream_fails_fast_on_missing_source_column(spark, awkward_warehouse, tmp_path):
    warehouse = _copy_without_table(
        awkward_warehouse, "score_requests", tmp_path / "tables"
    )
    requests = pq.read_table(
        f"{awkward_warehouse}/score_requests.parquet"
    ).drop_columns("tenure")
    pq.write_table(requests, warehouse / "score_requests.parquet")
    with pytest.raises(ValueError, match="tenure"):
        streams.stream_score_requests(spark, str(warehouse))
