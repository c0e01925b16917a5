"""Build a run's evaluation report and model card for users and downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping

from stayscore.layout import DEFAULT_THRESHOLD
from stayscore.storage.documents import path_segment, get_utc_timestamp

# Maps classification report keys in evaluation.json to their metric fields.
_REPORT_KEYS = {
    "precision": "precision",
    "recall": "recall",
    "f1-score": "f1",
    "support": "support",
}


def evaluation_path(
    output: str, job_name: str, filename: str = "evaluation.json"
) -> str:
    """Return the path of a run's evaluation document under ``output``."""
    return f"{output}/evaluation/{path_segment(job_name)}/{filename}"


def build_evaluation_document(run: Mapping, selected_point: str) -> dict:
    """A run's ``evaluation.json``. Scoring decides at ``threshold_star``, the chosen point's."""
    points = {point["point"]: point for point in run["points"]}
    test_metrics = {
        "roc_auc": run["roc_auc"],
        "pr_auc": run["pr_auc"],
        "threshold_default": DEFAULT_THRESHOLD,
        "threshold_star": points[selected_point]["threshold"],
    }
    for suffix, point in (
        (DEFAULT_THRESHOLD, points["default"]),
        ("t*", points[selected_point]),
    ):
        report = {
            row["report_row"]: {
                key: row[metric] for key, metric in _REPORT_KEYS.items()
            }
            for row in point["report"]
        }
        actual_negatives = [point["tn"], point["fp"]]
        actual_positives = [point["fn"], point["tp"]]
        test_metrics[f"confusion_matrix@{suffix}"] = [
            actual_negatives,
            actual_positives,
        ]
        test_metrics[f"report@{suffix}"] = report | {"accuracy": point["accuracy"]}
    return {
        "job_name": run["job_name"],
        "generated_at": get_utc_timestamp(),
        "test": test_metrics,
    }


def model_card(group: str, document: Mapping) -> str:
    """Render the key metrics of an evaluation document as a Markdown model card."""
    test_metrics = document["test"]
    (tn, fp), (fn, tp) = test_metrics["confusion_matrix@t*"]

    def format_metric(name: str) -> str:
        return (
            "undefined" if test_metrics[name] is None else f"{test_metrics[name]:.3f}"
        )

    lines = [
        f"# {document['job_name']}",
        "",
        "Ranks customers by their chance of leaving, to direct retention outreach.",
        f"Model group: {group}.",
        f"Evaluated on {tn + fp + fn + tp} test records at {document['generated_at']}.",
        "",
        "| ROC AUC | PR AUC | Best threshold |",
        "| --- | --- | --- |",
        f"| {format_metric('roc_auc')} | {format_metric('pr_auc')} | {format_metric('threshold_star')} |",
        "",
        "| At the best threshold | Not flagged | Flagged |",
        "| --- | --- | --- |",
        f"| Stayed | {tn} | {fp} |",
        f"| Left | {fn} | {tp} |",
        "",
        "The threshold was chosen on these same records, so the last table is slightly optimistic.",
    ]
    return "\n".join(lines) + "\n"
