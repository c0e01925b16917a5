"""Train one model per model group, sharing data passes across groups regardless of skew."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from stayscore.functions.sql import quote
from stayscore.operators.curves import evaluate
from stayscore.operators.logistic import (
    MAX_ITERATIONS,
    FitResult,
    LinearModel,
    FitProblem,
    fit_models,
)
from stayscore.operators.lookup import LookupTable
from stayscore.operators.scoring import probability
from stayscore.operators.training_set import TrainingSet
from stayscore.operators.versions import newest_versions
from stayscore.operators.weights import resolve_weights
from stayscore.plans.registry import Registry
from stayscore.runtime.frames import aggregate, create_local_dataframe
from stayscore.runtime.tasks import run_concurrently
from stayscore.storage.commits import CommitLog, publish
from stayscore.storage.documents import exists

_MODEL_SCHEMA = (
    "model_group string, version_id bigint, n_rows bigint, positives bigint,"
    " coefficients array<double>, intercept double, objective double, start_objective double,"
    " iterations int"
)


@dataclass(frozen=True)
class _ModelGroup:
    """A model group's row counts and, for a refit, the model version to warm-start from."""

    part: str
    n_rows: int
    positives: int
    version_id: int | None = None
    coefficients: list[float] | None = None
    intercept: float | None = None

    @property
    def name(self) -> str:
        """The checkpoint key. Includes the version and counts so stale checkpoints do not match."""
        version_suffix = (
            "" if self.version_id is None else f" from version {self.version_id}"
        )
        return f"{self.part}{version_suffix} ({self.positives} of {self.n_rows} rows positive)"

    def problem(self, c: float, warm_start: FitResult | None) -> FitProblem:
        """Build a class-balanced fit problem, starting from ``warm_start`` or the model version."""
        if warm_start is None and self.version_id is not None:
            warm_start = FitResult(LinearModel(self.coefficients, self.intercept))
        weights = resolve_weights(
            "balanced", (self.n_rows - self.positives, self.positives)
        )
        return FitProblem(weights, c, [self.part], warm_start)

    def record(self, fit: FitResult | None) -> tuple:
        """Return this group's row for the ``models`` table."""
        group_fields = self.part, self.version_id, self.n_rows, self.positives
        if fit is None:
            return (*group_fields, None, None, None, None, None)
        return (
            *group_fields,
            *astuple(fit.model),
            fit.objective,
            fit.start_objective,
            fit.iterations,
        )


def _build_grouped_training_set(
    train_df: DataFrame, features: Sequence[str]
) -> TrainingSet:
    grouped_df = train_df.filter("model_group IS NOT NULL")
    return TrainingSet.of_columns(grouped_df, features, part="model_group")


def train_per_group(
    train_df: DataFrame, features: Sequence[str], output: str, c: float = 1.0
) -> DataFrame:
    """Fit a class-balanced model for each group and publish the ``models`` table.

    The table is partitioned by ``trained``; a group with only one class is listed without a model.
    """
    with _build_grouped_training_set(train_df, features) as training_set:
        return _fit_groups(
            training_set, training_set.part_sizes(), output, c, MAX_ITERATIONS
        )


def refit_serving_models(
    train_df: DataFrame,
    features: Sequence[str],
    versions_df: DataFrame,
    output: str,
    c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Refit each group from its latest approved model and publish the ``models`` table.

    Progress is checkpointed after every pass, so an interrupted run resumes where it stopped.
    """
    warm_starts_df = newest_versions(versions_df).selectExpr(
        "model_group AS part", "version_id", "coefficients", "intercept"
    )
    run_id = CommitLog(train_df.sparkSession, output).version + 1
    with _build_grouped_training_set(train_df, features) as training_set:
        trainable_df = training_set.part_sizes().filter(
            "positives > 0 AND positives < n_rows"
        )
        groups_df = trainable_df.join(warm_starts_df, "part")
        return _fit_groups(
            training_set,
            groups_df,
            output,
            c,
            max_iterations,
            f"{output}/progress/{run_id}",
        )


def _fit_groups(
    training_set: TrainingSet,
    groups_df: DataFrame,
    output: str,
    c: float,
    max_iterations: int,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Fit the groups in batches that keep each pass's aggregates within their size limit."""
    spark = groups_df.sparkSession
    groups = (_ModelGroup(**row) for row in LookupTable.of(groups_df.orderBy("part")))
    with publish(spark, output) as folder:

        def append_models(records: list[tuple]) -> None:
            models_df = create_local_dataframe(spark, records, _MODEL_SCHEMA).coalesce(
                1
            )
            flagged_df = models_df.selectExpr("*", "intercept IS NOT NULL AS trained")
            flagged_df.write.partitionBy("trained").parquet(
                f"{folder}/models", mode="append"
            )

        for batch_index, batch in enumerate(
            itertools.batched(groups, training_set.probes_per_pass)
        ):
            checkpoint_log = (
                CommitLog(spark, f"{checkpoint_path}/wave{batch_index}")
                if checkpoint_path
                else None
            )
            fits = _fit_model_batch(
                training_set, batch, c, max_iterations, checkpoint_log
            )
            append_models([group.record(fits.get(group.name)) for group in batch])
        if not exists(spark, f"{folder}/models"):
            append_models([])
    return spark.read.schema(f"{_MODEL_SCHEMA}, trained boolean").parquet(
        f"{folder}/models"
    )


def _fit_model_batch(
    training_set: TrainingSet,
    batch: Sequence[_ModelGroup],
    c: float,
    max_iterations: int,
    checkpoint_log: CommitLog | None,
) -> dict[str, FitResult]:
    def save_checkpoint(fits: dict[str, FitResult]) -> None:
        checkpoint_log.commit({name: asdict(fit) for name, fit in fits.items()})

    restored_fits = (
        {name: FitResult.from_dict(fit) for name, fit in checkpoint_log.latest.items()}
        if checkpoint_log
        else {}
    )
    problems = {
        group.name: group.problem(c, restored_fits.get(group.name))
        for group in batch
        if 0 < group.positives < group.n_rows
    }
    return fit_models(
        training_set,
        problems,
        max_iterations,
        save_checkpoint if checkpoint_log else None,
    )


def retrain_and_compare(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    registry: Registry,
    output: str,
) -> DataFrame:
    """Retrain each serving model, compare old and new on the test set, and submit the candidate.

    A candidate's job name includes a hash of its training rows, which makes submission idempotent:
    a rerun on the same rows adds no duplicate version, while new rows create a new version.
    """
    model_expr = "struct(coefficients, intercept)"
    serving_df = newest_versions(registry.versions()).selectExpr(
        "model_group", "version_id", f"{model_expr} AS serving"
    )
    hash_sum_expr = (
        f"sum(CAST(xxhash64(label, {', '.join(map(quote, features))}) AS DECIMAL(28)))"
    )
    job_name_expr = (
        f"concat(model_group, '-retrain-', hex(xxhash64({hash_sum_expr}))) AS job_name"
    )
    serving_lookup, trained_df = run_concurrently(
        train_df.sparkSession,
        lambda: LookupTable.of(
            serving_df.join(
                aggregate(train_df, ["model_group"], job_name_expr), "model_group"
            )
        ),
        lambda: train_per_group(train_df, features, output).filter("trained"),
    )
    candidates_df = trained_df.selectExpr("model_group", f"{model_expr} AS candidate")
    comparison_df = _compare_models(
        LookupTable.of(serving_lookup.table.join(candidates_df, "model_group")),
        test_df,
        features,
    )
    versions_df = registry.submit(
        comparison_df.selectExpr(
            "model_group", "job_name", "candidate.*", "roc_auc", "pr_auc"
        )
    )
    return comparison_df.join(
        versions_df.select("job_name", "version_no"), "job_name"
    ).selectExpr(
        "model_group",
        "version_id",
        "version_no AS new_version_no",
        "coalesce(test_rows, 0) AS test_rows",
        "serving_pr_auc",
        "pr_auc AS candidate_pr_auc",
        "(pr_auc > serving_pr_auc) IS TRUE AS improved",
    )


def _compare_models(
    model_pairs: LookupTable, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    stacked_df = model_pairs.join_to(test_df, ["model_group"]).selectExpr(
        "*", "stack(2, FALSE, serving, TRUE, candidate) AS (is_candidate, model)"
    )
    scored_df = stacked_df.selectExpr("*", f"{probability(features, 'model')} AS proba")
    metrics_df = aggregate(
        evaluate(scored_df, ["model_group", "is_candidate"]),
        ["model_group"],
        "max(n_rows) AS test_rows",
        "max(pr_auc) FILTER (WHERE NOT is_candidate) AS serving_pr_auc",
        "max(pr_auc) FILTER (WHERE is_candidate) AS pr_auc",
        "max(roc_auc) FILTER (WHERE is_candidate) AS roc_auc",
    )
    return LookupTable.of(
        model_pairs.table.join(metrics_df, "model_group", "left")
    ).table
