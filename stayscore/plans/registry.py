"""Persistent model registry: submit evaluated models and apply approval decisions."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal, is_in, struct_of
from stayscore.functions.values import json_field, json_number
from stayscore.layout import EVALUATION_PREFIX
from stayscore.operators.lookup import LookupTable
from stayscore.operators.ordering import with_row_index
from stayscore.operators.versions import APPROVED, PENDING, STATUSES
from stayscore.runtime.frames import (
    aggregate,
    max_row_by_key,
    create_local_dataframe,
    window_clause,
    with_columns,
)
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.files import require_files
from stayscore.sources.tables import SCHEMAS
from stayscore.storage.tables import StoredTable

log = logging.getLogger(__name__)

_SCHEMA = (
    f"{SCHEMAS['model_versions']}, description string, roc_auc double, pr_auc double,"
    " submission string, initial_status string, decision_id bigint, decided_at timestamp_ntz,"
    " review_note string"
)
_NOW = "convert_timezone('UTC', localtimestamp())"
_EVALUATION_KEY_PATTERN = EVALUATION_PREFIX + r"([^/]+)/evaluation\.json\z"


def filter_trained_runs(runs_df: DataFrame) -> DataFrame:
    """Return the training runs that produced a model."""
    return runs_df.filter("coefficients IS NOT NULL AND intercept IS NOT NULL")


class Registry:
    """A stored table of model versions. Reads return the seed rows until the first write."""

    def __init__(
        self, spark: SparkSession, location: str, seed: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._seed = seed
        self._table = StoredTable(spark, f"{location}/versions")
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", lambda df: df.distinct()
        )

    def versions(self) -> DataFrame:
        """Return all model versions."""
        if self._table.exists:
            return self._table.read()
        empty_df = create_local_dataframe(self._spark, [], _SCHEMA)
        if self._seed is None:
            return empty_df
        return empty_df.unionByName(self._seed, allowMissingColumns=True)

    def submit(self, candidates_df: DataFrame) -> DataFrame:
        """Add a pending version for each candidate whose ``job_name`` is not yet registered.

        Candidates must have ``model_group``, ``job_name``, the model, ``roc_auc`` and ``pr_auc``;
        ``evaluation_key`` is optional. Returns all versions, with ``is_new`` set on the added ones.
        """
        versions_df = self.versions()
        submission_id = literal(uuid.uuid4().hex)
        max_versions_df = aggregate(
            versions_df, ["model_group"], "max(version_no) AS _last_no"
        )
        unregistered_df = candidates_df.join(versions_df, "job_name", "left_anti")
        ranked_df = (
            with_row_index(unregistered_df, ["model_group", "job_name"], "_rank")
            .join(max_versions_df, "model_group", "left")
            .withColumn("_last_id", versions_df.selectExpr("max(version_id)").scalar())
        )
        new_versions_df = ranked_df.selectExpr(
            "* EXCEPT (_rank, _last_no, _last_id)",
            "coalesce(_last_id, 0) + _rank + 1 AS version_id",
            f"coalesce(_last_no, 0) + row_number() {window_clause(['model_group'], '_rank')} AS version_no",
            f"{literal(PENDING)} AS approval_status",
            f"{_NOW} AS created_at",
            "concat_ws(', ', 'Churn model of ' || job_name, 'ROC AUC ' || round(roc_auc, 3),"
            " 'PR AUC ' || round(pr_auc, 3)) AS description",
            f"{submission_id} AS submission",
        )
        self._table.replace(
            versions_df.unionByName(new_versions_df, allowMissingColumns=True)
        )
        return self.versions().selectExpr(
            "*", f"submission <=> {submission_id} AS is_new"
        )

    def decide(self, decisions_df: DataFrame) -> DataFrame:
        """Apply each version's latest valid decision and return all versions with ``is_serving``.

        Each version stores its current decision, so decisions may arrive out of order, in any
        batches and more than once. Invalid decisions are written to ``quarantine`` with a reason.
        """
        versions_df = self.versions()
        is_valid_status = is_in("new_status", STATUSES)
        known_ids_df = versions_df.selectExpr("version_id", "TRUE AS known")
        checked_df = decisions_df.join(known_ids_df, "version_id", "left").selectExpr(
            "* EXCEPT (known)",
            f"CASE WHEN {is_valid_status} IS NOT TRUE THEN 'unknown status'"
            " WHEN known IS NULL THEN 'unknown version' END AS reason",
        )

        def build_decision_struct(status: str) -> str:
            return struct_of(
                at="decided_at", id="decision_id", status=status, note="review_note"
            )

        incoming_expr = f"max({build_decision_struct('new_status')}) AS incoming"
        latest_df = aggregate(
            decisions_df.filter(is_valid_status), ["version_id"], incoming_expr
        )
        merged_df = versions_df.join(latest_df, "version_id", "left").selectExpr(
            "* EXCEPT (incoming)",
            f"greatest(incoming, {build_decision_struct('approval_status')}) AS winner",
        )
        updates = {
            "initial_status": "coalesce(initial_status, approval_status)",
            "approval_status": "winner.status",
            "decision_id": "winner.id",
            "decided_at": "winner.at",
            "review_note": "winner.note",
        }
        run_concurrently(
            self._spark,
            lambda: self._table.replace(
                with_columns(merged_df, updates).drop("winner")
            ),
            lambda: self.quarantine.add(checked_df.filter("reason IS NOT NULL")),
        )
        is_approved = f"approval_status = {literal(APPROVED)}"
        ranking_window = window_clause(
            ["model_group"], f"{is_approved} DESC, created_at DESC, version_no DESC"
        )
        is_serving_expr = (
            f"{is_approved} AND row_number() {ranking_window} = 1 AS is_serving"
        )
        return self.versions().selectExpr("*", is_serving_expr)

    def set_status(
        self, version_id: int, status: str, note: str | None = None
    ) -> DataFrame:
        """Set one version's approval status as of now and return the result of ``decide``."""
        version_df = self.versions().filter(f"version_id = {literal(version_id)}")
        if version_df.isEmpty():
            raise LookupError(f"The registry has no version {version_id}")
        return self.decide(
            version_df.selectExpr(
                "unix_micros(current_timestamp()) AS decision_id",
                "version_id",
                f"{_NOW} AS decided_at",
                f"{literal(status)} AS new_status",
                f"string({literal(note)}) AS review_note",
            )
        )


def register_evaluated(
    registry: Registry, artifacts_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Submit each group's most recently evaluated run and return the ``Registry.submit`` result.

    A group whose latest evaluation cannot be parsed is logged and skipped. There is no fallback to
    an older evaluation, since it belongs to a superseded model.
    """
    job_name_expr = (
        f"regexp_extract(object_key, {literal(_EVALUATION_KEY_PATTERN)}, 1) AS job_name"
    )
    evaluations_df = artifacts_df.selectExpr("*", job_name_expr).filter(
        "job_name != ''"
    )
    evaluated_runs_df = require_files(evaluations_df, "evaluation file").join(
        filter_trained_runs(runs_df), "job_name"
    )
    run_cols = ["model_group", "job_name", "coefficients", "intercept"]
    metric_names = ["roc_auc", "pr_auc"]
    latest_df = max_row_by_key(
        evaluated_runs_df, ["model_group"], "modified_at", "object_key"
    ).selectExpr(
        *run_cols,
        "object_key",
        *(
            f"{json_field('string(body)', f'test.{name}')} AS {name}"
            for name in metric_names
        ),
    )
    metric_exprs = (f"{json_number(name)} AS {name}" for name in metric_names)
    candidates = LookupTable.of(
        latest_df.selectExpr(*run_cols, "object_key AS evaluation_key", *metric_exprs)
    )
    for row in candidates:
        if None in (row["roc_auc"], row["pr_auc"]):
            log.warning(
                "Cannot read the figures in %s; not registered", row["evaluation_key"]
            )
    return registry.submit(
        candidates.table.filter("roc_auc IS NOT NULL AND pr_auc IS NOT NULL")
    )
