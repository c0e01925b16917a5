"""Select model versions from a registry table and resolve their decision thresholds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal
from stayscore.functions.values import finite_or_null, json_field, parse_number
from stayscore.layout import DEFAULT_THRESHOLD
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import max_row_by_key, window_clause

log = logging.getLogger(__name__)

APPROVED = "Approved"
REJECTED = "Rejected"
PENDING = "PendingManualApproval"
STATUSES = (APPROVED, REJECTED, PENDING)


def newest_versions(versions: DataFrame, status: str = APPROVED) -> DataFrame:
    """Return each group's latest version with a status, breaking ties by highest version number."""
    eligible_df = versions.filter(
        f"approval_status = {literal(status)} AND model_group IS NOT NULL"
    )
    return max_row_by_key(eligible_df, ["model_group"], "created_at", "version_no")


def approved_periods(versions: DataFrame) -> DataFrame:
    """Return approved versions with ``replaced_at``, the next approved version's creation time."""
    approved_df = versions.filter(
        f"approval_status = {literal(APPROVED)} AND model_group IS NOT NULL"
    )
    return approved_df.selectExpr(
        "*",
        f"lead(created_at) {window_clause(['model_group'], 'created_at, version_no')} AS replaced_at",
    )


def resolve_thresholds(versions: DataFrame, artifacts: DataFrame) -> LookupTable:
    """Return the versions with ``threshold`` and ``threshold_source`` columns added.

    A manual override takes precedence, then the best threshold from the version's evaluation, then
    the default. A source that is specified but unreadable is skipped with a warning.
    """
    tuned_expr = (
        f"try_cast({json_field('string(body)', 'test.threshold_star')} AS STRING)"
    )
    evaluations_df = artifacts.selectExpr(
        "object_key AS evaluation_key", f"{tuned_expr} AS _tuned_text"
    )
    parsed_df = versions.join(evaluations_df, "evaluation_key", "left").selectExpr(
        "* EXCEPT (_tuned_text)",
        f"{finite_or_null(parse_number('threshold_override'))} AS _typed",
        f"{finite_or_null(parse_number('_tuned_text'))} AS _tuned",
    )
    models = LookupTable.of(
        parsed_df.selectExpr(
            "* EXCEPT (_typed, _tuned)",
            f"coalesce(_typed, _tuned, {literal(DEFAULT_THRESHOLD)}) AS threshold",
            "CASE WHEN _typed IS NOT NULL THEN 'override' WHEN _tuned IS NOT NULL THEN 'evaluation'"
            " ELSE 'default' END AS threshold_source",
        )
    )
    for model in models:
        version_id = model["version_id"]
        source = model["threshold_source"]
        override = model["threshold_override"]
        evaluation_key = model["evaluation_key"]
        if override is not None and source != "override":
            log.warning("Version %d: override %r is no number", version_id, override)
        if evaluation_key is not None and source == "default":
            log.warning(
                "Version %d: no threshold can be read from %s",
                version_id,
                evaluation_key,
            )
    return models


def serving_models(versions: DataFrame, artifacts: DataFrame) -> LookupTable:
    """Return each group's latest approved version with its threshold."""
    return resolve_thresholds(newest_versions(versions), artifacts)
