"""SQL expressions for ratios, confusion matrix metrics and logistic probabilities."""

from __future__ import annotations

from collections.abc import Sequence

# Longer sums use a loop, because their generated code grows too large to compile well.
_MAX_UNROLLED_TERMS = 64


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is zero."""
    return f"IF(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two counts and round half to even, using integer arithmetic to detect exact ties."""
    scale = 10**decimals
    quotient = f"({numerator} * {scale} DIV {denominator})"
    twice_remainder = f"({numerator} * {scale} % {denominator} * 2)"
    round_up = f"{twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1)"
    return f"(({quotient} + int({round_up})) / {scale})"


# Positive-class metrics, computed from columns named tn, fp, fn and tp.
ACCURACY = safe_divide("tp + tn", "tn + fp + fn + tp")
PRECISION = safe_divide("tp", "tp + fp")
RECALL = safe_divide("tp", "tp + fn")
F1 = safe_divide("2 * tp", "2 * tp + fp + fn")


def confusion_matrix_aggs(
    predicted_positive: str, positives: str = "label", negatives: str = "1 - label"
) -> list[str]:
    """Build the tn, fp, fn and tp aggregates. Rows may hold pre-aggregated class counts."""
    return [
        f"sum(IF({predicted_positive}, 0L, {negatives})) AS tn",
        f"sum(IF({predicted_positive}, {negatives}, 0L)) AS fp",
        f"sum(IF({predicted_positive}, 0L, {positives})) AS fn",
        f"sum(IF({predicted_positive}, {positives}, 0L)) AS tp",
    ]


def dot(coefficients: str, values: Sequence[str]) -> str:
    """Return the dot product of a coefficient array and a sequence of scalar expressions."""
    if len(values) > _MAX_UNROLLED_TERMS:
        return array_dot(coefficients, f"array({', '.join(values)})", len(values))
    terms = [f"{coefficients}[{i}] * {value}" for i, value in enumerate(values)]
    return f"({' + '.join(terms) or '0D'})"


def array_dot(coefficients: str, values: str, width: int) -> str:
    """Return the dot product of two arrays of length ``width``."""
    if width <= _MAX_UNROLLED_TERMS:
        return dot(coefficients, [f"{values}[{i}]" for i in range(width)])
    products = f"zip_with({coefficients}, {values}, (c, v) -> c * v)"
    return f"aggregate({products}, 0D, (total, term) -> total + term)"


def sigmoid(margin: str) -> str:
    """Convert a log-odds margin to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"
