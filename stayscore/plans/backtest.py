"""Backtest monthly retraining against the current serving models.

Each month's model trains only on data received before that month began. Examples are packed once,
partitioned by group and the month they became available, and all models share the training passes.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame

from stayscore.functions.metrics import array_dot, sigmoid
from stayscore.functions.sql import array_of, quote
from stayscore.operators.as_of import join_as_of
from stayscore.operators.curves import evaluate
from stayscore.operators.logistic import FitProblem, fit_models
from stayscore.operators.lookup import LookupTable
from stayscore.operators.training_set import TrainingSet
from stayscore.operators.weights import resolve_weights
from stayscore.runtime.frames import aggregate, create_local_dataframe, union_all
from stayscore.storage.scratch import materialize, scratch_scope

_GROUP_MONTH_KEYS = ["model_group", "month_start"]
_MODEL_SCHEMA = (
    "model_group string, month_start date, train_rows bigint, test_rows bigint,"
    " coefficients array<double>, intercept double, objective double"
)


def backtest(
    outcomes: DataFrame, scored_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the retrained model, its ROC AUC and the serving ROC AUC per group and observed month.

    ``outcomes`` must have a ``label``, and the requests in ``scored_df`` must include the encoded
    ``features``. No model is retrained for a month whose training data lacks either class.
    """
    with scratch_scope() as materialize_result:
        examples_df = materialize(
            _build_labelled_examples(outcomes, scored_df, features)
        )
        models = LookupTable.of(_train_monthly_models(examples_df, len(features)))
        retrained_proba_expr = sigmoid(
            f"intercept + {array_dot('coefficients', 'features', len(features))}"
        )
        stacked_scores_df = models.join_to(examples_df, _GROUP_MONTH_KEYS).selectExpr(
            *_GROUP_MONTH_KEYS,
            "label",
            f"stack(2, FALSE, proba, TRUE, {retrained_proba_expr}) AS (retrained, proba)",
        )
        auc_df = aggregate(
            evaluate(
                stacked_scores_df.filter("proba IS NOT NULL"),
                [*_GROUP_MONTH_KEYS, "retrained"],
            ),
            _GROUP_MONTH_KEYS,
            "max(roc_auc) FILTER (WHERE NOT retrained) AS serving_roc_auc",
            "max(roc_auc) FILTER (WHERE retrained) AS retrained_roc_auc",
        )
        return materialize_result(models.table.join(auc_df, _GROUP_MONTH_KEYS))


def _build_labelled_examples(
    outcomes: DataFrame, scored_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """As-of join each labelled outcome to the features and score of the customer's latest request."""
    join_keys = ["customer_id", "observed_at"]
    valid_df = outcomes.filter("label IS NOT NULL AND customer_id IS NOT NULL")
    deduplicated_df = valid_df.select(
        "outcome_id", *join_keys, "received_at", "label"
    ).distinct()
    history_df = scored_df.selectExpr(
        *(
            "customer_id",
            "requested_at",
            "request_id",
            "received_at",
            "model_group",
            "proba",
        ),
        f"{array_of(map(quote, features))} AS features",
    )
    keys_df = valid_df.select(join_keys).distinct()
    matches_df = join_as_of(
        keys_df, history_df, *join_keys, "requested_at", "request_id"
    )
    available_at_expr = "greatest(observed_at, received_at, match.received_at)"
    return deduplicated_df.join(
        matches_df.filter("match IS NOT NULL"), join_keys
    ).selectExpr(
        "match.model_group AS model_group",
        "trunc(to_date(observed_at), 'month') AS month_start",
        f"trunc(to_date({available_at_expr}), 'month') AS known_in",
        "concat(known_in, ' ', model_group) AS part",
        "label",
        "match.features",
        "match.proba",
    )


def _train_monthly_models(examples_df: DataFrame, width: int) -> DataFrame:
    spark = examples_df.sparkSession
    monthly_counts_df = aggregate(
        examples_df, _GROUP_MONTH_KEYS, "count(*) AS test_rows"
    )
    partition_counts_df = aggregate(
        examples_df,
        ["model_group", "known_in", "part"],
        "count(*) AS n",
        "sum(label) AS ones",
    )
    prior_months_filter = "FILTER (WHERE known_in < month_start)"
    tasks_df = aggregate(
        monthly_counts_df.join(partition_counts_df, "model_group"),
        [*_GROUP_MONTH_KEYS, "test_rows"],
        f"collect_list(part) {prior_months_filter} AS parts",
        f"coalesce(sum(n - ones) {prior_months_filter}, 0) AS zeros",
        f"coalesce(sum(ones) {prior_months_filter}, 0) AS ones",
    )
    model_dfs = [create_local_dataframe(spark, [], _MODEL_SCHEMA)]
    with TrainingSet.of_array(
        examples_df, "features", width, part="part"
    ) as training_set:
        for batch in itertools.batched(
            LookupTable.of(tasks_df), training_set.probes_per_pass
        ):
            model_dfs.append(
                materialize(
                    create_local_dataframe(
                        spark, _fit_model_batch(training_set, batch), _MODEL_SCHEMA
                    )
                )
            )
    return union_all(model_dfs)


def _fit_model_batch(training_set: TrainingSet, batch: Sequence[dict]) -> list[tuple]:
    class_counts = [(task["zeros"], task["ones"]) for task in batch]
    problems = {
        i: FitProblem(resolve_weights("balanced", class_counts[i]), parts=task["parts"])
        for i, task in enumerate(batch)
        if all(class_counts[i])
    }
    fits = fit_models(training_set, problems)
    models = {i: (*astuple(fit.model), fit.objective) for i, fit in fits.items()}
    return [
        (
            *map(task.get, _GROUP_MONTH_KEYS),
            sum(class_counts[i]),
            task["test_rows"],
            *models.get(i, [None] * 3),
        )
        for i, task in enumerate(batch)
    ]
