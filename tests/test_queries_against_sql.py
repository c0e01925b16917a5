"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

import importlib
import importlib.util

import pytest

from stayscore.queries.catalog import discover_queries
from tests.comparing import assert_same_rows, run_sql


def _definition(query) -> str | None:
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


_QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if _definition(query)
}

# Together, these queries cover every plan that is used only for small inputs.
_SIZE_DEPENDENT = [
    "fit_apply_features",
    "iqr_outliers",
    "live_model_quality",
    "register_model_job",
    "roc_curve",
    "split_metrics",
    "threshold_sweep",
    "verify_predictions_job",
]


def _assert_matches_sql(spark, warehouse: str, name: str) -> None:
    actual_df = _QUERIES_WITH_SQL[name](spark, warehouse)
    expected = run_sql(warehouse, _definition(_QUERIES_WITH_SQL[name]))
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("name", _QUERIES_WITH_SQL)
def test_large_input_plans_match_sql_on_edge_case_data(
    spark, awkward_warehouse, at_scale, name
):
    _assert_matches_sql(spark, awkward_warehouse, name)


@pytest.mark.parametrize("name", _SIZE_DEPENDENT)
def test_small_input_plans_match_sql_on_typical_data(spark, warehouse, name):
    _assert_matches_sql(spark, warehouse, name)


@pytest.mark.parametrize(
    "name", ["one_hot_encode", "roc_auc", "score_as_of_request", "unseen_categories"]
)
def test_non_broadcast_lookup_joins_match_sql(
    spark, awkward_warehouse, at_scale, limits, name
):
    with limits(localRows=0, broadcastBytes=0):
        _assert_matches_sql(spark, awkward_warehouse, name)
