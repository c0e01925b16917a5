"""Test queries against hand-computed results on a tiny synthetic warehouse.

The serving model of group g multiplies the odds by 3 for each month of tenure.
"""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayscore.layout import CATEGORICAL
from stayscore.queries.catalog import discover_queries
from tests.comparing import assert_same_rows

LN3, NAN = math.log(3), math.nan
MAR2, MAR3 = date(2025, 3, 2), date(2025, 3, 3)
APR7 = date(2025, 4, 7)
APR8 = date(2025, 4, 8)
APR10 = date(2025, 4, 10)
_DEFAULT_FEATURES = dict.fromkeys(CATEGORICAL, "x") | {"senior_citizen": 0}


def _at(month: int, day: int) -> datetime:
    return datetime(2025, month, day)


def _make_coefficients(tenure_coefficient: float) -> list[float]:
    return [tenure_coefficient] + [0.0] * 23


_TABLES = {
    "subscribers": (
        _DEFAULT_FEATURES,
        "row_id tenure monthly_charges total_charges contract churn",
        (1, 0, 10.0, " ", "A", "Yes"),
        (2, 0, NAN, "1,5", " A\t", "no"),
        (3, 2, 30.0, "60", "B", "TRUE"),
        (4, 2, 20.0, "40", "B", "0"),
        (5, None, None, None, None, None),
        (6, None, 5.0, "5", "", "No"),
    ),
    "saved_features": (
        {"divisor": 1.0},
        "feature_name source_column category fill_value",
        ("f0", "tenure", None, "0"),
        ("f1", "contract", "A", "A"),
        *((f"f{n}", "contract", f"unused {n}", "A") for n in range(2, 24)),
    ),
    "artifact_files": (
        {"modified_at": _at(3, 1)},
        "object_key body",
        ("good", '{"test": {"threshold_star": 0.6}}'),
        ("broken", '{"test": {"threshold_star": 0.6'),
        ("artifacts/preprocess/class_weights.json", '{"0": 0.5, "1": 4}'),
    ),
    "model_versions": (
        {"job_name": "run", "intercept": 0.0},
        "version_id model_group version_no approval_status created_at coefficients"
        " evaluation_key threshold_override",
        (1, "g", 1, "Approved", _at(3, 1), _make_coefficients(-LN3), "good", " 0.7 "),
        (2, "g", 2, "Approved", _at(4, 7), _make_coefficients(LN3), "good", "high"),
        (
            3,
            "g",
            3,
            "PendingManualApproval",
            _at(5, 1),
            _make_coefficients(-LN3),
            "broken",
            None,
        ),
        (4, "h", 1, "Approved", _at(3, 1), _make_coefficients(LN3), None, None),
        (5, "h", 2, "Approved", _at(3, 1), _make_coefficients(LN3), "good", "5e-1"),
        (6, "k", 1, "Approved", _at(3, 1), _make_coefficients(LN3), "broken", ""),
        (7, "r", 1, "Rejected", _at(3, 1), _make_coefficients(LN3), None, None),
    ),
    "score_requests": (
        _DEFAULT_FEATURES,
        "request_id customer_id model_group requested_at received_at tenure contract"
        " monthly_charges",
        (1, "a", "g", _at(3, 3), _at(3, 3), 2, "A", 10.0),
        (2, "a", "g", _at(4, 7), _at(4, 9), 1, "A", 10.0),
        (3, "a", "g", _at(4, 7), _at(4, 8), -1, "A ", 40.0),
        *[(4, "b", "g", _at(4, 7), _at(5, 1), 1, "C", 100.0)] * 2,
        (5, "c", "g", _at(4, 8), _at(4, 8), 1, "C", NAN),
        (6, None, "G", _at(4, 8), _at(4, 8), None, None, None),
    ),
    "churn_outcomes": (
        {"received_at": _at(5, 1)},
        "outcome_id customer_id observed_at churn",
        (1, "a", _at(3, 2), "Yes"),
        (2, "a", _at(3, 3), "Yes"),
        (3, "a", _at(4, 10), "No"),
        *[(4, "b", _at(4, 10), "1")] * 2,
        (5, "c", _at(4, 10), "No"),
        (6, "c", _at(4, 10), "maybe"),
    ),
    "feature_rows": (
        {f"f{n}": 0.0 for n in range(24)},
        "row_id model_group split_name f0 label",
        (1, "g", "train", 0, 1),
        (2, "g", "train", 0, 0),
        (3, "g", "train", NAN, 0),
        (4, "g", "train", 0, 0),
        (5, None, "train", 0, 1),
        (6, "g", "test", 1, 1),
        (7, "g", "test", -1, 0),
        (8, "h", "train", 0, 0),
    ),
    "scored_examples": (
        {"example_id": 1, "job_name": "run"},
        "split_name proba label contract",
        *(
            ("test", proba, label, "A")
            for proba, label in [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
        ),
        ("test", 0.8, 1, "B"),
        *(
            ("test", proba, label, None)
            for proba, label in [(0.7, 1), (0.3, 0), (0.2, 0)]
        ),
        *(
            ("test", proba, label, "A")
            for proba, label in [(NAN, 1), (1.5, 1), (0.4, -1)]
        ),
        *(
            ("val", proba, label, None)
            for proba, label in [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
        ),
    ),
}

_TEST_SPLIT_FILTER = " where split_name = 'test'"

# For each query: the columns to compare, with an optional filter, followed by the expected rows.
_EXPECTED = {
    "table_overview": (
        "column_name column_type kind non_null n_rows n_columns where non_null < 6",
        ("tenure", "bigint", "numeric", 4, 6, 20),
        ("monthly_charges", "double", "numeric", 4, 6, 20),
        ("total_charges", "double", "numeric", 3, 6, 20),
        ("contract", "string", "categorical", 5, 6, 20),
        ("churn", "string", "target", 5, 6, 20),
    ),
    "null_rows": ("*", (1, 0, 10.0, " "), (2, 0, None, "1,5"), (5, None, None, None)),
    "null_mask": (
        "row_id tenure monthly_charges total_charges contract where row_id IN (2, 5, 6)",
        (2, False, True, True, False),
        (5, True, True, True, True),
        (6, True, False, False, False),
    ),
    "null_patterns": (
        "*",
        ("", 0, 2, 1 / 3),
        ("tenure", 1, 1, 1 / 6),
        ("total_charges", 1, 1, 1 / 6),
        ("monthly_charges,total_charges", 2, 1, 1 / 6),
        ("churn,contract,monthly_charges,tenure,total_charges", 5, 1, 1 / 6),
    ),
    "null_breakdown": ("*", (0, 2)),
    "churn_rate_by_category": (
        "category n_rows churned churn_percent place where column_name = 'contract'",
        ("A", 2, 1, 50.0, 1),
        ("B", 2, 1, 50.0, 2),
        ("", 1, 0, 0.0, 3),
    ),
    "class_weights": ("*", ("g", 0, 3, 2 / 3), ("g", 1, 1, 2.0), ("h", 0, 1, 1.0)),
    "weight_rows": (
        "*",
        *((row_id, 1, 1.0, 1.5, 4.0) for row_id in (1, 5)),
        *((row_id, 0, 1.0, 0.75, 0.5) for row_id in (2, 3, 4, 8)),
    ),
    "binary_metrics": (
        f"threshold accuracy precision recall f1{_TEST_SPLIT_FILTER} AND threshold IN (0.5D, 0.55D, 0.95D)",
        (0.5, 7 / 8, 0.8, 1.0, 8 / 9),
        (0.55, 7 / 8, 1.0, 0.75, 6 / 7),
        (0.95, 0.5, 0.0, 0.0, 0.0),
    ),
    "classification_report": (
        f"report_row precision recall f1 support accuracy{_TEST_SPLIT_FILTER}",
        ("0", 1.0, 0.75, 6 / 7, 4, 7 / 8),
        ("1", 0.8, 1.0, 8 / 9, 4, 7 / 8),
        ("macro avg", 0.9, 7 / 8, 55 / 63, 8, 7 / 8),
        ("weighted avg", 0.9, 7 / 8, 55 / 63, 8, 7 / 8),
    ),
    "roc_curve": (
        f"tp fp threshold tpr fpr{_TEST_SPLIT_FILTER}",
        (0, 0, None, 0.0, 0.0),
        (1, 0, 0.9, 0.25, 0.0),
        (3, 0, 0.7, 0.75, 0.0),
        (4, 1, 0.5, 1.0, 0.25),
        (4, 4, 0.1, 1.0, 1.0),
    ),
    "pr_curve": (
        f"flagged threshold precision recall baseline{_TEST_SPLIT_FILTER}",
        (0, None, 1.0, 0.0, 0.5),
        (1, 0.9, 1.0, 0.25, 0.5),
        (2, 0.8, 1.0, 0.5, 0.5),
        (3, 0.7, 1.0, 0.75, 0.5),
        (5, 0.5, 0.8, 1.0, 0.5),
        (6, 0.3, 2 / 3, 1.0, 0.5),
        (7, 0.2, 4 / 7, 1.0, 0.5),
        (8, 0.1, 0.5, 1.0, 0.5),
    ),
    "threshold_sweep": (
        f"flagged threshold threshold_ref f1{_TEST_SPLIT_FILTER}",
        (0, None, 0.9, 0.0),
        (1, 0.9, 0.8, 0.4),
        (2, 0.8, 0.7, 2 / 3),
        (3, 0.7, 0.5, 6 / 7),
        (5, 0.5, 0.3, 8 / 9),
        (6, 0.3, 0.2, 0.8),
        (7, 0.2, 0.1, 8 / 11),
        (8, 0.1, 0.0, 2 / 3),
    ),
    "segment_metrics": (
        "*",
        ("run", "contract", "A", 4, 2, 3, 2 / 3, 1.0, 7 / 8),
        ("run", "contract", "B", 1, 1, 1, 1.0, 1.0, None),
    ),
    "outreach_gains": (
        f"tenths threshold contacted reached gain lift{_TEST_SPLIT_FILTER}",
        (1, 0.9, 1, 1, 0.25, 2.0),
        (2, 0.8, 2, 2, 0.5, 2.0),
        (3, 0.7, 3, 3, 0.75, 2.0),
        *((tenths, 0.5, 5, 4, 1.0, 1.6) for tenths in (4, 5, 6)),
        (7, 0.3, 6, 4, 1.0, 4 / 3),
        (8, 0.2, 7, 4, 1.0, 8 / 7),
        *((tenths, 0.1, 8, 4, 1.0, 1.0) for tenths in (9, 10)),
    ),
    "calibrate_scores_job": (
        "proba calibrated",
        *[
            (0.1, 0.0),
            (0.2, 0.0),
            (0.3, 0.25),
            (0.5, 0.5),
            (0.7, 0.75),
            (0.8, 1.0),
            (0.9, 1.0),
        ],
    ),
    "serving_models": (
        "*",
        ("g", 2, 2, "run", 0.6, "evaluation"),
        ("h", 5, 2, "run", 0.5, "override"),
        ("k", 6, 1, "run", 0.5, "default"),
    ),
    "score_latest_approved": (
        "*",
        *((row_id, 2, "scored", 0.5, 0) for row_id in (1, 2, 4)),
        (3, 2, "bad_features", None, None),
        (5, None, "no_model", None, None),
        (6, 2, "scored", 0.75, 1),
        (7, 2, "scored", 0.25, 0),
        (8, 5, "scored", 0.5, 1),
    ),
    "encode_saved_features": (
        "request_id f0 f1",
        *[(1, 2.0, 1.0), (2, 1.0, 1.0), (3, -1.0, 1.0)],
        *[(4, 1.0, 0.0), (5, 1.0, 0.0), (6, 0.0, 1.0)],
    ),
    "score_raw_requests": (
        "*",
        (1, "a", "g", 2, 0.9, 1),
        (2, "a", "g", 2, 0.75, 1),
        (3, "a", "g", 2, 0.25, 0),
        (4, "b", "g", 2, 0.75, 1),
        (5, "c", "g", 2, 0.75, 1),
        (6, None, "G", None, None, None),
    ),
    "score_as_of_request": (
        "*",
        (1, 1, 0.7, 0.1, 0),
        *((request_id, 2, 0.6, 0.75, 1) for request_id in (2, 4, 5)),
        (3, 2, 0.6, 0.25, 0),
        (6, None, None, None, None),
    ),
    "compare_pending_version": ("*", ("g", 2, 3, 5, 0, 4, 1, 0.56, 0.8)),
    "version_leaderboard": (
        "version_id n_rows roc_auc pr_auc place",
        *[
            (1, 2, 0.0, 0.5, 3),
            (2, 2, 1.0, 1.0, 1),
            (3, 2, 0.0, 0.5, 2),
            (4, 0, None, None, 2),
        ],
        *((version_id, 0, None, None, 1) for version_id in (5, 6, 7)),
    ),
    "upsert_customer_risk": (
        "*",
        *[
            ("a", 3, "g", 0.25, 0, 3),
            ("b", 4, "g", 0.75, 1, 1),
            ("c", 5, "g", 0.75, 1, 1),
        ],
    ),
    "retention_list": ("*", ("g", 1, "b", 4, 0.75), ("g", 2, "c", 5, 0.75)),
    "risk_by_segment": ("*", ("A", "x", 1, 0, 0.25, 10.0), ("C", "x", 2, 2, 1.5, 75.0)),
    "explain_flagged_requests": (
        "*",
        (1, 1, 2, "tenure", LN3 * 4 / 3),
        *((request_id, 1, 2, "tenure", LN3 / 3) for request_id in (2, 4, 5)),
    ),
    "numeric_drift": (
        "* where column_name = 'tenure'",
        (MAR3, "tenure", 1, 0.0, 1 / 3, 2.0, 1.0, 1.0),
        (APR7, "tenure", 5, 0.2, 1 / 3, 0.5, 1.0, -0.5),
    ),
    "category_drift": (
        "* where column_name = 'contract'",
        (MAR3, "contract", 1, 0, 0, 2 / 3),
        (APR7, "contract", 5, 1, 2, 0.5),
    ),
    "unseen_categories": ("*", ("contract", "C", 2, 2, APR7, APR8)),
    "live_model_quality": (
        "*",
        ("g", date(2025, 3, 1), 0, 0, 0, 1, None),
        ("g", date(2025, 4, 1), 1, 1, 0, 1, 0.75),
    ),
    "stream_score_requests": (
        "*",
        (1, MAR3, "a", 2, 0.9, 1),
        (2, APR7, "a", 2, 0.75, 1),
        (3, APR7, "a", 2, 0.25, 0),
        (4, APR7, "b", 2, 0.75, 1),
        (5, APR8, "c", 2, 0.75, 1),
    ),
    "stream_daily_risk": (
        "*",
        *[
            (MAR3, "g", 1, 1, 0, 0.9),
            (APR7, "g", 3, 2, 2, 7 / 12),
            (APR8, "g", 1, 1, 0, 0.75),
        ],
    ),
    "stream_first_alerts": (
        "*",
        *[("a", 1, MAR3, 2, 0.9), ("b", 4, APR7, 1, 0.75), ("c", 5, APR8, 1, 0.75)],
    ),
    "stream_input_quality": (
        "* where request_day > '2025-04-01'",
        *[(APR7, "tenure", 3, 0, 0), (APR7, "contract", 3, 0, 1)],
        *[(APR8, "tenure", 2, 1, 0), (APR8, "contract", 2, 1, 1)],
    ),
    "stream_outcome_confusion": (
        "*",
        *[
            (MAR2, 0, 1, 0, 0, 0, 0),
            (MAR3, 0, 0, 0, 0, 0, 1),
            (APR10, 1, 0, 1, 1, 0, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_warehouse(warehouse, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tiny")
    for name, (defaults, columns, *rows) in _TABLES.items():
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        table = pa.Table.from_pylist(
            records, pq.read_schema(f"{warehouse}/{name}.parquet")
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", _EXPECTED)
def test_query_matches_hand_computed_result(spark, tiny_warehouse, name):
    selection, *rows = _EXPECTED[name]
    columns, _, condition = selection.partition(" where ")
    result = discover_queries()[name](spark, tiny_warehouse)
    actual_df = result.filter(condition or "TRUE").select(columns.split())
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in rows]
    )
