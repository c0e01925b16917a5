import pytest

from stayscore.plans.registry import Registry, register_evaluated
from stayscore.queries import jobs, scoring
from stayscore.queries.jobs_sql import APPROVE_MODELS_JOB
from stayscore.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql


def test_registration_is_idempotent(spark, warehouse, tmp_path, caplog):
    first_run = jobs.register_model_job(spark, warehouse, str(tmp_path)).collect()
    assert (
        any(row.is_new for row in first_run)
        and "Cannot read the figures" in caplog.text
    )
    second_run = jobs.register_model_job(spark, warehouse, str(tmp_path)).collect()
    assert len(second_run) == len(first_run) and not any(
        row.is_new for row in second_run
    )
    versions = Registry(spark, str(tmp_path)).versions().collect()
    assert len({row.version_id for row in versions}) == len(versions)
    assert all(len(row.coefficients) == 24 for row in versions)
    assert all("ROC AUC" in row.description for row in versions if row.submission)


def test_registering_without_evaluations_fails(spark, warehouse, tmp_path):
    artifacts_df = read_table(spark, warehouse, "artifact_files").filter(
        "object_key LIKE '%.bak'"
    )
    runs_df = read_table(spark, warehouse, "training_runs")
    with pytest.raises(FileNotFoundError):
        register_evaluated(Registry(spark, str(tmp_path)), artifacts_df, runs_df)


def test_handles_late_and_duplicate_decisions(spark, warehouse, tmp_path):
    registry = Registry(
        spark, str(tmp_path), read_table(spark, warehouse, "model_versions")
    )
    decisions_df = read_table(spark, warehouse, "approval_decisions")
    for remainder in (1, 0, 1):
        versions_df = registry.decide(
            decisions_df.filter(f"decision_id % 2 = {remainder}")
        )
    expected = run_sql(warehouse, APPROVE_MODELS_JOB).drop_columns("old_status")
    assert_same_rows(versions_df.select(*expected.column_names), expected)
    quarantined = registry.quarantine.read().collect()
    assert {row.reason for row in quarantined} == {"unknown status", "unknown version"}
    assert len({row.decision_id for row in quarantined}) == len(quarantined)


def test_logs_unparseable_thresholds(spark, warehouse, caplog):
    scoring.serving_models(spark, warehouse)
    assert "override 'high' is no number" in caplog.text
    assert "no threshold can be read" in caplog.text
