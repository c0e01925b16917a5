"""Model evaluation, decision threshold tuning and report publishing."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stayscore.functions.metrics import (
    F1,
    PRECISION,
    RECALL,
    array_dot,
    confusion_matrix_aggs,
    sigmoid,
)
from stayscore.functions.sql import (
    array_of,
    double_array_literal,
    literal,
    is_in,
    struct_of,
)
from stayscore.layout import DEFAULT_THRESHOLD, PROCESSED_PREFIX
from stayscore.operators import curves
from stayscore.operators.confusion import with_classification_report
from stayscore.operators.lookup import LookupTable
from stayscore.plans.evaluation_documents import (
    build_evaluation_document,
    evaluation_path,
    model_card,
)
from stayscore.plans.registry import filter_trained_runs
from stayscore.runtime.frames import aggregate, max_row_by_key, union_all
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import ColumnContract
from stayscore.sources.encoded_files import EncodedSplits, read_splits
from stayscore.storage.documents import write_json, write_text
from stayscore.storage.scratch import materialize, scratch_scope

_RUN_KEYS = ["model_group", "job_name"]
_CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
_AUC_COLUMNS = ("roc_auc", "pr_auc")
_RUNS_PER_PASS = 100
_CURVES = {
    "roc": curves.roc_curve,
    "precision_recall": curves.pr_curve,
    "sweep": curves.threshold_sweep,
}


@scratch_scope()
def evaluate_newest_runs(
    runs: DataFrame,
    files: DataFrame,
    contract: ColumnContract | None,
    output: str,
    groups: Sequence[str] | None = None,
    prefix: str = PROCESSED_PREFIX,
) -> DataFrame:
    """Evaluate the latest trained run of each model group on the test split.

    Returns each run's confusion matrix counts at three operating points: the ``default``
    threshold, the ``best`` threshold by F1, and the next lower score (``shifted``). Writes a model
    card and an ``evaluation.json`` per run. The JSON file is written last, atomically, and
    references its curve tables, so a rerun fully replaces a run's reports.
    """
    trained_runs = filter_trained_runs(
        runs if groups is None else runs.filter(is_in("model_group", groups))
    )
    latest_runs, test = run_concurrently(
        runs.sparkSession,
        lambda: LookupTable.of(
            max_row_by_key(trained_runs, ["model_group"], "created_at", "job_name")
        ),
        lambda: read_splits(files, contract, ["test"], prefix),
    )
    if latest_runs.is_empty:
        raise LookupError("There is no trained run to evaluate")
    batches = itertools.batched(latest_runs, _RUNS_PER_PASS)
    return union_all(_evaluate_runs(batch, test, output) for batch in batches)


@scratch_scope()
def _evaluate_runs(runs: Sequence[dict], test: EncodedSplits, output: str) -> DataFrame:
    """Evaluate a batch of runs and write their curves and reports.

    Returns three rows per run, collected into memory so they survive scratch table cleanup.
    """
    spark = test.rows.sparkSession
    threshold_counts = materialize(
        curves.counts_by_threshold(_score_with_each_run(runs, test), _RUN_KEYS)
    )
    attempt_id = uuid.uuid4().hex
    curve_paths = {name: f"{output}/curves/{attempt_id}/{name}" for name in _CURVES}

    def write_curve(name: str) -> None:
        _CURVES[name](threshold_counts, _RUN_KEYS).write.parquet(curve_paths[name])

    evaluations, *_ = run_concurrently(
        spark,
        lambda: _group_points_by_run(
            _select_operating_points(
                curves.summarize_curves(threshold_counts, _RUN_KEYS)
            ),
            _RUN_KEYS,
        ),
        *(partial(write_curve, name) for name in _CURVES),
    )
    if evaluations.is_empty:
        raise ValueError("The test files hold no usable record")
    for run in evaluations:
        document = build_evaluation_document(run, "best") | {"tables": curve_paths}
        card_path = evaluation_path(output, run["job_name"], "model_card.md")
        write_text(
            spark, card_path, model_card(run["model_group"], document), replace=True
        )
        write_json(
            spark, evaluation_path(output, run["job_name"]), document, replace=True
        )
    points_df = evaluations.table.selectExpr("*", "inline(points)").selectExpr(
        "model_group",
        "point",
        "job_name",
        "threshold",
        *_CONFUSION_COLUMNS,
        f"{F1} AS f1",
        *_AUC_COLUMNS,
    )
    return spark.createDataFrame(points_df.toArrow(), points_df.schema)


def _score_with_each_run(runs: Sequence[dict], test: EncodedSplits) -> DataFrame:
    num_features = len(test.contract.features)
    if mismatched_jobs := [
        run["job_name"] for run in runs if len(run["coefficients"]) != num_features
    ]:
        raise ValueError(
            f"These runs do not take the contract's {num_features} features: {mismatched_jobs}"
        )
    models_expr = array_of(
        struct_of(
            **{name: literal(run[name]) for name in (*_RUN_KEYS, "intercept")},
            coefficients=double_array_literal(run["coefficients"]),
        )
        for run in runs
    )
    proba_expr = sigmoid(
        f"intercept + {array_dot('coefficients', 'features', num_features)}"
    )
    exploded_df = test.rows.selectExpr("*", f"inline({models_expr})")
    return exploded_df.selectExpr(*_RUN_KEYS, "label", f"{proba_expr} AS proba")


def _select_operating_points(summary_df: DataFrame) -> DataFrame:
    point_exprs = (
        struct_of(
            point="'default'", threshold=literal(DEFAULT_THRESHOLD), tp="tp", fp="fp"
        ),
        struct_of(
            point="'best'", threshold="best.threshold", tp="best.tp", fp="best.fp"
        ),
        struct_of(
            point="'shifted'",
            threshold="coalesce(best.lower.threshold, 0D)",
            tp="best.tp + coalesce(best.lower.pos, 0)",
            fp="best.fp + coalesce(best.lower.neg, 0)",
        ),
    )
    points_df = summary_df.selectExpr("*", f"explode({array_of(point_exprs)}) AS at")
    return points_df.selectExpr(
        *_RUN_KEYS,
        *_AUC_COLUMNS,
        "at.*",
        "negatives - at.fp AS tn",
        "positives - at.tp AS fn",
    )


def holdout_report(scored_df: DataFrame, output: str) -> DataFrame:
    """Tune each run's threshold on val and report test metrics at the tuned and default thresholds.

    Tuning on a separate split avoids optimistically biased metrics. Writes one
    ``evaluation.json`` per run that has both splits.
    """
    holdout_df = scored_df.filter("split_name IN ('val', 'test')")
    runs_df = aggregate(
        curves.evaluate(holdout_df, ["job_name", "split_name"]),
        ["job_name"],
        "max(best.threshold) FILTER (WHERE split_name = 'val') AS tuned",
        *(
            f"max({auc_col}) FILTER (WHERE split_name = 'test') AS {auc_col}"
            for auc_col in _AUC_COLUMNS
        ),
    )
    thresholds_expr = (
        f"stack(2, 'default', {literal(DEFAULT_THRESHOLD)}, 'tuned', tuned)"
    )
    tuned_df = runs_df.filter("tuned IS NOT NULL")
    points = LookupTable.of(
        tuned_df.selectExpr(
            "* EXCEPT (tuned)", f"{thresholds_expr} AS (point, threshold)"
        )
    )
    test_df = points.join_to(scored_df.filter("split_name = 'test'"), ["job_name"])
    confusion_df = aggregate(
        test_df, points.table.columns, *confusion_matrix_aggs("proba >= threshold")
    )
    evaluations = _group_points_by_run(confusion_df, ["job_name"])
    for run in evaluations:
        path = evaluation_path(output, run["job_name"])
        write_json(
            scored_df.sparkSession,
            path,
            build_evaluation_document(run, "tuned"),
            replace=True,
        )
    metric_exprs = f"{PRECISION} AS precision", f"{RECALL} AS recall", f"{F1} AS f1"
    return evaluations.table.selectExpr("*", "inline(points)").selectExpr(
        "job_name",
        "point",
        "threshold",
        *_CONFUSION_COLUMNS,
        *metric_exprs,
        *_AUC_COLUMNS,
    )


def write_split_metrics(scored_df: DataFrame, output: str) -> DataFrame:
    """Write one ``metrics.json`` per run, keyed by ``split/metric``, and return the metrics."""
    keys = ["job_name", "split_name"]
    metrics_df = curves.unpivot_metrics(curves.evaluate(scored_df, keys), keys)
    metrics_agg = (
        "sort_array(collect_list(struct(split_name, metric, metric_value))) AS figures"
    )
    runs = LookupTable.of(aggregate(metrics_df, ["job_name"], metrics_agg))
    for run in runs:
        document = {
            f"{metric['split_name']}/{metric['metric']}": metric["metric_value"]
            for metric in run["figures"]
        }
        path = evaluation_path(output, run["job_name"], "metrics.json")
        write_json(scored_df.sparkSession, path, document, replace=True)
    return runs.table.selectExpr("job_name", "inline(figures)")


def _group_points_by_run(points_df: DataFrame, run_keys: Sequence[str]) -> LookupTable:
    """Return one row per run with its operating ``points`` and their classification reports."""
    points_agg = "collect_list(struct(point, threshold, tn, fp, fn, tp, accuracy, report)) AS points"
    return LookupTable.of(
        aggregate(
            with_classification_report(points_df),
            [*run_keys, *_AUC_COLUMNS],
            points_agg,
        )
    )
