"""Tests for the incremental batch jobs: customer risk and the drift monitor."""

import re
from datetime import date, datetime

import pytest

from stayscore.plans.customer_risk import CustomerRisk
from stayscore.plans.monitoring import DriftMonitor
from stayscore.queries.inputs import load_scored_requests
from stayscore.queries.monitoring import drift_monitor_job
from stayscore.queries.scoring_sql import UPSERT_CUSTOMER_RISK
from stayscore.runtime.frames import create_local_dataframe, sum_by_key, with_columns
from stayscore.storage.commits import CommitLog
from stayscore.storage.ledger import LedgerTable, PeriodSpec
from stayscore.storage.scratch import materialize
from stayscore.storage.tables import StoredTable
from tests.comparing import assert_same_rows, records, run_sql
from tests.measuring import collect_operator_metrics

_SCORES = ("'consumer' AS model_group", "0.75D AS proba", "1 AS pred")


def _raise_interrupted(*_):
    raise InterruptedError


def test_risk_merge_handles_reordered_replayed_and_interrupted_batches(
    spark, warehouse, tmp_path
):
    scored_df = materialize(load_scored_requests(spark, warehouse))
    early_may_df = scored_df.filter("received_at BETWEEN '2025-05-01' AND '2025-05-15'")
    CustomerRisk(spark, str(tmp_path)).merge(early_may_df)
    rows_before = records(CustomerRisk(spark, str(tmp_path)).read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", _raise_interrupted)
        CustomerRisk(spark, str(tmp_path)).merge(scored_df)

    table = CustomerRisk(spark, str(tmp_path))
    assert_same_rows(table.read(), rows_before)
    table.merge(scored_df)
    table.merge(early_may_df)
    assert_same_rows(table.read(), run_sql(warehouse, UPSERT_CUSTOMER_RISK))


def test_risk_merge_handles_out_of_order_and_tied_arrival_times(
    spark, warehouse, tmp_path
):
    requests_df = load_scored_requests(spark, warehouse)
    arrival_expr = (
        "IF(request_id % 3 = 0, TIMESTAMP_NTZ'2025-05-02', TIMESTAMP_NTZ'2025-05-20')"
    )
    scored_df = materialize(with_columns(requests_df, {"received_at": arrival_expr}))
    for remainder in (2, 0, 1, 2):
        CustomerRisk(spark, str(tmp_path)).merge(
            scored_df.filter(f"request_id % 3 = {remainder}")
        )
    risk_df = CustomerRisk(spark, str(tmp_path)).read()
    assert_same_rows(risk_df, run_sql(warehouse, UPSERT_CUSTOMER_RISK))


def _make_scored_requests(spark, *requests):
    """Build scored requests from (request_id, customer_id, requested_at, received_at) tuples."""
    schema = (
        "request_id bigint, customer_id string, requested_at timestamp_ntz,"
        " received_at timestamp_ntz"
    )
    return create_local_dataframe(spark, requests, schema).selectExpr("*", *_SCORES)


def test_risk_batch_scans_only_its_own_month(spark, tmp_path, monkeypatch):
    original_commit = StoredTable._commit
    batch_scans = []
    rows_per_month = 100_000

    def commit_with_metrics(table, df, *args):
        batch_scans.append(
            collect_operator_metrics(df, "Scan parquet", "numOutputRows")
        )
        original_commit(table, df, *args)

    monkeypatch.setattr(StoredTable, "_commit", commit_with_metrics)
    scored_df = spark.range(4 * rows_per_month).selectExpr(
        "id AS request_id",
        "string(id % 7) AS customer_id",
        "make_timestamp_ntz(2025, int(3 + id % 4), 1, 0, 0, 0) AS requested_at",
        "requested_at AS received_at",
        *_SCORES,
    )
    CustomerRisk(spark, str(tmp_path)).merge(scored_df)
    assert [len(scans) for scans in batch_scans] == [2, 2, 2, 2]
    assert all(
        rows_per_month <= n_rows < 2 * rows_per_month
        for scans in batch_scans
        for n_rows in scans
    )


def test_risk_table_read_does_not_scan_tracked_requests(spark, tmp_path):
    months = [datetime(2025, 3, 1), datetime(2025, 4, 1)]
    table = CustomerRisk(spark, str(tmp_path))
    table.merge(
        _make_scored_requests(
            spark, *((n, "a", ts, ts) for n, ts in enumerate(months * 5))
        )
    )
    assert collect_operator_metrics(table.read(), "Scan parquet", "numOutputRows") == [
        len(months)
    ]


def test_risk_merge_handles_empty_input_null_keys_duplicates_and_month_boundaries(
    spark, tmp_path
):
    table = CustomerRisk(spark, str(tmp_path))
    table.merge(_make_scored_requests(spark))
    assert table.read().isEmpty()

    end_of_march = datetime(2025, 3, 31, 23, 59, 59, 999_999)
    april = datetime(2025, 4, 1)
    requests = [
        (1, "a", end_of_march, end_of_march),
        (1, "a", end_of_march, end_of_march),
        (2, "a", datetime(2025, 3, 2), april),
        (3, None, april, april),
        (4, "", None, datetime.min),
        (None, "b", april, datetime.max),
    ]
    for _ in range(2):
        table.merge(_make_scored_requests(spark, *requests))
        actual = (
            table.read().select("customer_id", "request_id", "n_requests").collect()
        )
        assert sorted(actual) == [("", 4, 1), ("a", 1, 2), ("b", None, 1)]
        assert CommitLog(spark, str(tmp_path)).version == 5


def test_risk_compaction_preserves_totals_and_tracked_requests(spark, tmp_path):
    months = [datetime(2024 + n // 12, n % 12 + 1, 1) for n in range(17)]
    scored_df = _make_scored_requests(
        spark, *((n, "a", ts, ts) for n, ts in enumerate(months))
    )
    table = CustomerRisk(spark, str(tmp_path))
    table.merge(scored_df)
    assert len(CommitLog(spark, str(tmp_path)).folders) < len(months)
    table.merge(
        scored_df.union(_make_scored_requests(spark, (17, "a", months[0], months[0])))
    )
    assert table.read().select("request_id", "n_requests").collect() == [(16, 18)]


def test_ledger_reads_only_changed_periods_and_pushes_down_range_filters(
    spark, warehouse, tmp_path, capsys
):
    log_df = load_scored_requests(spark, warehouse).select(
        "request_id", "received_at", "proba"
    )
    period_spec = PeriodSpec("request_id", "received_at", "month")
    ledger = LedgerTable(
        spark, str(tmp_path), period_spec, lambda df: sum_by_key(df, [])
    )
    may_request_id = log_df.filter("month(received_at) = 5").first().request_id

    def ingest(requests_df) -> list[date]:
        return ledger.absorb(
            requests_df, lambda new_df: new_df.selectExpr("count(*) AS n")
        )

    assert len(ingest(log_df.filter(f"request_id != {may_request_id}"))) > 3
    assert ingest(log_df) == [date(2025, 5, 1)] and ingest(log_df) == []
    assert ledger.read().first().n == log_df.distinct().count()
    ledger.unseen(log_df, [date(2025, 5, 1)]).explain("formatted")
    pushed_filters = "".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    for column in ("received_at", "_event_time"):
        assert f"GreaterThanOrEqual({column},2025-05-01T00:00)" in pushed_filters
        assert f"LessThan({column},2025-06-01T00:00)" in pushed_filters


def _make_weekly_requests(
    spark,
    first_id: int,
    requested_at: str,
    received_at: str,
    price_expr: str,
    plan_expr: str,
):
    return spark.range(first_id, first_id + 1_000).selectExpr(
        "id AS request_id",
        f"TIMESTAMP_NTZ'{requested_at}' AS requested_at",
        f"TIMESTAMP_NTZ'{received_at}' AS received_at",
        f"double({price_expr}) AS price",
        f"string({plan_expr}) AS plan",
    )


def test_monitor_detects_drift_and_rechecks_weeks_with_late_requests(spark, tmp_path):
    baseline_df = _make_weekly_requests(
        spark, 0, "2025-03-04", "2025-03-04", "id % 10", "id % 2"
    )
    drifted_df = _make_weekly_requests(
        spark, 1_000, "2025-03-11", "2025-03-11", "id % 10 + 2", "id % 2"
    )
    late_df = _make_weekly_requests(
        spark, 2_000, "2025-03-05", "2025-03-20", "NULL", "'new'"
    )
    monitor = DriftMonitor(spark, str(tmp_path))
    monitor.set_baseline(baseline_df, ["price"], ["plan"])

    def get_violations(requests_df) -> set[tuple]:
        return {
            (row.week_start, row.check_name)
            for row in monitor.check(requests_df).collect()
        }

    price_violations = {(date(2025, 3, 10), "mean_shift")}
    assert get_violations(baseline_df.union(drifted_df)) == price_violations
    late_violations = {
        (date(2025, 3, 3), check)
        for check in ("missing_rate_rise", "unseen_rate", "category_distance")
    }
    for _ in range(2):
        assert (
            get_violations(baseline_df.union(drifted_df).union(late_df))
            == price_violations | late_violations
        )


def test_monitor_handles_out_of_order_tied_and_replayed_batches(spark, tmp_path):
    baseline_df = _make_weekly_requests(
        spark, 0, "2025-03-04", "2025-03-20", "id % 10", "id % 2"
    )
    tied_df = _make_weekly_requests(
        spark, 1_000, "2025-03-04", "2025-03-20", "id % 10 + 9", "id % 2"
    )
    earlier_df = _make_weekly_requests(
        spark, 2_000, "2025-03-11", "2025-03-11", "id % 10", "'new'"
    )
    incremental, full_load = (
        DriftMonitor(spark, f"{tmp_path}/{name}") for name in ("steps", "fresh")
    )
    for monitor in (incremental, full_load):
        monitor.set_baseline(baseline_df, ["price"], ["plan"])
    for batch_df in (baseline_df, tied_df, earlier_df.union(tied_df)):
        violations_df = incremental.check(batch_df)
    assert violations_df.count() == 3
    assert_same_rows(
        violations_df, full_load.check(baseline_df.union(tied_df).union(earlier_df))
    )


def test_monitor_detects_missing_rate_increase_in_tech_support(spark, larger_warehouse):
    violations_df = drift_monitor_job(spark, larger_warehouse).filter(
        "check_name = 'missing_rate_rise'"
    )
    assert {row.column_name for row in violations_df.collect()} == {"tech_support"}
