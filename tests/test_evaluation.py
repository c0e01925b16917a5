from collections import defaultdict

import numpy as np
import pytest

from stayscore.operators import curves
from stayscore.queries import evaluation
from stayscore.runtime.frames import create_local_dataframe
from stayscore.storage.documents import read_json
from tests import brute_force
from tests.comparing import records


def _read_score_groups(warehouse: str) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for row in brute_force.table(warehouse, "scored_examples"):
        if (
            row["label"] in (0, 1)
            and row["proba"] is not None
            and 0 <= row["proba"] <= 1
        ):
            groups[row["job_name"], row["split_name"]].append(
                (row["label"], row["proba"])
            )
    return {key: np.array(pairs).T for key, pairs in groups.items()}


@pytest.mark.parametrize("small_bytes", [0, 1 << 20], ids=["sliced", "whole"])
def test_evaluate_handles_tied_scores_and_null_group_key(spark, limits, small_bytes):
    pairs = (
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.6, 1),
        (0.5, 0),
        (0.3, 0),
        (0.2, 0),
        (0.1, 1),
    )
    df = create_local_dataframe(
        spark, [(None, *pair) for pair in pairs], "run string, proba double, label int"
    )
    with limits(smallInputBytes=small_bytes):
        actual = curves.evaluate(df, ["run"]).first()
    assert (actual.roc_auc, actual.pr_auc) == (
        0.65625,
        pytest.approx(0.729167, abs=1e-6),
    )
    assert (actual.tn, actual.fp, actual.fn, actual.tp) == (2, 2, 1, 3)
    assert (actual.best.threshold, actual.best.lower.threshold) == (0.6, 0.5)


@pytest.mark.parametrize("fixture", ["awkward_warehouse", "larger_warehouse"])
def test_approx_metrics_are_within_error_bounds_for_clustered_scores(
    spark, request, fixture
):
    warehouse = request.getfixturevalue(fixture)
    groups = _read_score_groups(warehouse)
    auc_rows = records(evaluation.approx_ranking_metrics(spark, warehouse))
    assert len(auc_rows) == len(groups)
    for row in auc_rows:
        y, scores = groups[row["job_name"], row["split_name"]]
        exact = brute_force.metrics(y, scores)
        tolerance = 0.002 + 1 / max(y.sum(), 1)
        assert (row["positives"], row["negatives"]) == (y.sum(), (1 - y).sum())
        assert row["roc_auc"] == pytest.approx(exact["roc_auc"], abs=tolerance)
        assert row["pr_auc"] == pytest.approx(exact["pr_auc"], abs=tolerance)

    thresholds = records(evaluation.approx_best_threshold(spark, warehouse))
    assert len(thresholds) == sum(y.any() for y, _ in groups.values())
    for row in thresholds:
        y, scores = groups[row["job_name"], row["split_name"]]
        best_f1 = brute_force.f1(y, scores, brute_force.find_best_threshold(y, scores))
        assert row["f1"] == pytest.approx(brute_force.f1(y, scores, row["threshold"]))
        assert row["f1"] >= best_f1 - 0.002 - 1 / y.sum()


def test_reports_contain_metrics_and_are_written_under_output_dir(
    spark, awkward_warehouse, tmp_path
):
    evaluation.split_metrics(spark, awkward_warehouse, str(tmp_path))
    report_df = evaluation.holdout_threshold_report(
        spark, awkward_warehouse, str(tmp_path)
    )
    tuned = report_df.filter("job_name = 'crowded' AND point = 'tuned'").first()
    test = read_json(spark, f"{tmp_path}/evaluation/crowded/evaluation.json")["test"]
    metrics = read_json(spark, f"{tmp_path}/evaluation/crowded/metrics.json")
    assert (
        test["threshold_star"] == tuned.threshold
        and test["roc_auc"] == metrics["test/roc_auc"]
    )
    assert test["confusion_matrix@t*"] == [[tuned.tn, tuned.fp], [tuned.fn, tuned.tp]]
    assert test["report@t*"]["1"]["recall"] == tuned.recall
    assert [path.name for path in tmp_path.iterdir()] == ["evaluation"]
