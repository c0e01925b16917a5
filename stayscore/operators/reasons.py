"""Reason codes: the columns that raise a flagged request's log odds above the customer average."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.sql import array_of, literal, quote, struct_of
from stayscore.operators.scoring import RequestScorer
from stayscore.runtime.frames import with_codegen_barrier

# Contributions below this threshold are floating-point noise.
_MIN_CONTRIBUTION = 1e-9


def top_reasons(
    requests_df: DataFrame,
    scorer: RequestScorer,
    customers_df: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` largest positive contributions for each flagged request.

    A column's contribution is ``coefficient * (value - customer mean)``, summed over its features.
    Ties are broken by column name. Reasons are ranked within each row, so only the top ones are
    shuffled for deduplication.
    """
    encoding = scorer.encoding
    mean_exprs = (f"avg({quote(name)})" for name in encoding.names)
    means = encoding.encode(customers_df).selectExpr(*mean_exprs).first()

    def build_contribution_expr(source: str) -> str:
        return " + ".join(
            f"coefficients[{index}] * ({quote(feature.feature_name)} - {literal(mean)})"
            for index, (feature, mean) in enumerate(zip(encoding.features, means))
            if feature.source_column == source
        )

    candidates = array_of(
        struct_of(
            negated=f"-({build_contribution_expr(source)})",
            source_column=literal(source),
        )
        for source in encoding.sources
    )
    flagged_df = with_codegen_barrier(
        scorer.score(requests_df).filter("pred = 1")
    ).selectExpr(
        "request_id",
        "version_id",
        f"slice(sort_array({candidates}), 1, {top_n:d}) AS reasons",
    )
    reasons_df = flagged_df.distinct().selectExpr(
        "*", "posexplode(reasons) AS (rank, reason)"
    )
    return reasons_df.filter(
        f"-reason.negated > {literal(_MIN_CONTRIBUTION)}"
    ).selectExpr(
        "request_id",
        "rank + 1 AS place",
        "version_id",
        "reason.source_column",
        "-reason.negated AS contribution",
    )
