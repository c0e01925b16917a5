"""Single-node reference implementations of steps SQL cannot express: CSV parsing, splitting and fitting."""

import csv
import gzip
import io
import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq

from stayscore.sources.raw_exports import IDENTIFIER_HEADERS, NULL_TOKENS

FEATURES = [f"f{n}" for n in range(24)]

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LABELS = {"yes": 1, "true": 1, "1": 1, "no": 0, "false": 0, "0": 0}


def table(warehouse: str, name: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{name}.parquet").to_pylist()


def number(text: str | None) -> float | None:
    numeric_match = text and re.fullmatch(
        f"{_DECIMAL}|[+-]?inf(inity)?", text.strip(), re.IGNORECASE
    )
    return float(text.strip()) if numeric_match else None


def label(text: str | None) -> int | None:
    return _LABELS.get((text or "").strip().lower())


def parse_file(file: dict) -> tuple[str, list[str], list[list[str]]]:
    """Parse a CSV file and return its encoding, header and records."""
    is_gzipped = file["object_key"].lower().endswith(".gz")
    content = gzip.decompress(file["body"]) if is_gzipped else file["body"]
    is_utf8 = content.decode(errors="ignore").encode() == content
    text = content.decode("utf-8-sig" if is_utf8 else "latin-1")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return "utf-8" if is_utf8 else "latin-1", header, records


def read_export_records(
    warehouse: str, pattern: str = r"\.csv(\.gz)?$"
) -> tuple[set[str], dict]:
    """Return all column names and each valid record's non-null fields, keyed by file and record number."""
    columns, records = set(), {}
    for file in table(warehouse, "raw_files"):
        if re.search(pattern, file["object_key"]):
            _, header, rows = parse_file(file)
            header = [
                "customerID" if name in IDENTIFIER_HEADERS else name for name in header
            ]
            columns.update(header)
            for record_no, row in enumerate(rows, 1):
                if len(row) <= len(header):
                    fields = {
                        h: v for h, v in zip(header, row) if v and v not in NULL_TOKENS
                    }
                    records[file["object_key"], record_no] = fields
    return columns, records


def read_typed_exports(
    warehouse: str, *pattern: str
) -> tuple[list[str], list[str], dict]:
    """Return the numeric column names, categorical column names and cleaned records."""
    columns, records = read_export_records(warehouse, *pattern)
    features = sorted(columns - {"customerID", "Churn"})
    non_numeric = {
        name for row in records.values() for name in row if number(row[name]) is None
    }
    numeric = [
        name for name in features if name == "TotalCharges" or name not in non_numeric
    ]
    cleaned = {
        key: {
            name: number(text) if name in numeric else text.strip()
            for name, text in row.items()
        }
        for key, row in records.items()
    }
    return numeric, [name for name in features if name not in numeric], cleaned


def is_finite_decimal(text: str) -> bool:
    return bool(re.fullmatch(_DECIMAL, text)) and math.isfinite(float(text))


def read_encoded_records(
    warehouse: str, pattern: str, columns: list[str]
) -> dict[tuple, list[float]]:
    """Read the given columns, keeping only records in which they are all finite numbers."""
    records = {}
    for file in table(warehouse, "processed_files"):
        if re.fullmatch(pattern, file["object_key"]):
            _, header, rows = parse_file(file)
            for record_no, row in enumerate(rows, 1):
                raw_values = [dict(zip(header, row)).get(name, "") for name in columns]
                if len(row) == len(header) and all(map(is_finite_decimal, raw_values)):
                    records[file["object_key"], record_no] = list(
                        map(float, raw_values)
                    )
    return records


def read_split_records(warehouse: str, split: str) -> dict[tuple, list[float]]:
    records = read_encoded_records(
        warehouse, rf"data/processed/{split}/[^/]*\.csv", [*FEATURES, "label"]
    )
    return {key: values for key, values in records.items() if values[-1] in (0, 1)}


def read_split_matrix(warehouse: str, split: str) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(list(read_split_records(warehouse, split).values()))
    return values[:, :-1], values[:, -1]


def read_usable_rows(
    warehouse: str, split: str, **filters
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the features, labels and IDs of matching rows with finite features and a binary label."""
    rows = [
        row
        for row in table(warehouse, "feature_rows")
        if (filters | {"split_name": split}).items() <= row.items()
        and row["label"] in (0, 1)
        and all(row[name] is not None and math.isfinite(row[name]) for name in FEATURES)
    ]
    x = np.array([[row[name] for name in FEATURES] for row in rows]).reshape(
        -1, len(FEATURES)
    )
    return x, np.array([row["label"] for row in rows]), [row["row_id"] for row in rows]


def encoder(train: list[dict], numeric: list[str], categorical: list[str]):
    """Return a function that imputes, scales and one-hot encodes cleaned rows using training statistics."""

    def get_numeric_column(rows: list[dict], name: str) -> np.ndarray:
        values = np.array([row.get(name) for row in rows], dtype=float)
        return np.where(np.isfinite(values), values, np.nan)

    def encode(rows: list[dict]) -> np.ndarray:
        columns = []
        for name in sorted(numeric):
            if not np.isnan(get_numeric_column(train, name)).all():
                fill_value = np.nanmedian(get_numeric_column(train, name))
                imputed = np.nan_to_num(get_numeric_column(train, name), nan=fill_value)
                scale = imputed.std() if np.ptp(imputed) else 1.0
                columns.append(
                    np.nan_to_num(get_numeric_column(rows, name), nan=fill_value)
                    / scale
                )
        for name in sorted(categorical):
            counts = Counter(row[name] for row in train if row.get(name) is not None)
            fill_value = max(sorted(counts), key=counts.get, default=None)
            values = [
                fill_value if row.get(name) is None else row[name] for row in rows
            ]
            columns += [
                [value == category for value in values] for category in sorted(counts)
            ]
        return np.array(columns, dtype=float).T

    return encode


def expected_split_counts(
    class_counts: tuple[int, int], holdout_fraction: float
) -> tuple[int, int | None]:
    """Return the number of rows a split step retains and, if it is stratified, how many have label 0."""
    total = sum(class_counts)
    split_size = total - math.ceil(holdout_fraction * total)
    if (
        not total
        or 1 in class_counts
        or min(split_size, total - split_size) < sum(map(bool, class_counts))
    ):
        return split_size, None
    quotas = [Fraction(split_size * count, total) for count in class_counts]
    remainder = split_size - sum(map(math.floor, quotas))
    return split_size, math.floor(quotas[0]) + (
        remainder if quotas[0] % 1 >= quotas[1] % 1 else 0
    )


def assert_split_sizes(rows: list[dict]) -> None:
    """Assert that the split sizes match the default two-step train/val/test split."""
    for split, holdout_fraction in (("train", 0.2 + 0.1), ("val", 0.6666666666666667)):
        class_counts = Counter(row["label"] for row in rows)
        split_size, n_negatives = expected_split_counts(
            (class_counts[0], class_counts[1]), holdout_fraction
        )
        split_labels = [row["label"] for row in rows if row["split_name"] == split]
        assert len(split_labels) == split_size and n_negatives in (
            None,
            split_labels.count(0),
        )
        rows = [row for row in rows if row["split_name"] != split]
    assert all(row["split_name"] == "test" for row in rows)


def balanced(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))


def predict(x: np.ndarray, params: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -((x * params[:-1]).sum(axis=1) + params[-1])))


def objective(x, y, weights, params, c: float = 1.0) -> float:
    margin = (2 * y - 1) * (x @ params[:-1] + params[-1])
    return params[:-1] @ params[:-1] / 2 + c * weights @ np.logaddexp(0, -margin)


def fit_logistic_regression(x, y, weights, c: float = 1.0) -> np.ndarray:
    """Run a fixed number of damped Newton steps and return the coefficients followed by the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(80):
        p = predict(x, params)
        gradient = penalty @ params + c * design.T @ (weights * (p - y))
        hessian = penalty + c * (design.T * (weights * p * (1 - p))) @ design
        params -= 0.5 * np.linalg.solve(hessian, gradient)
    return params


def compute_confusion_counts(
    y: np.ndarray, scores: np.ndarray, threshold: float
) -> dict[str, int]:
    counts = np.bincount((2 * y + (scores >= threshold)).astype(int), minlength=4)
    return dict(zip(("tn", "fp", "fn", "tp"), counts.tolist()))


def f1(y: np.ndarray, scores: np.ndarray, threshold: float) -> float:
    _, fp, fn, tp = compute_confusion_counts(y, scores, threshold).values()
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def find_best_threshold(y: np.ndarray, scores: np.ndarray) -> float:
    return float(max(np.unique(scores), key=lambda threshold: f1(y, scores, threshold)))


def metrics(y: np.ndarray, scores: np.ndarray) -> dict[str, float | None]:
    pos_scores = scores[y == 1]
    neg_scores = scores[y == 0]
    concordance = (np.sign(pos_scores[:, None] - neg_scores[None, :]) + 1) / 2
    tn, fp, fn, tp = compute_confusion_counts(y, scores, 0.5).values()
    return {
        "roc_auc": float(concordance.mean()) if concordance.size else None,
        "pr_auc": (
            float(np.mean([y[scores >= s].mean() for s in pos_scores]))
            if len(pos_scores)
            else None
        ),
        "accuracy": (tp + tn) / max(len(y), 1),
        "f1": f1(y, scores, 0.5),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
    }
