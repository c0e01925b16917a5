"""Churn model training from split files or raw rows, plus grid search and cross-validation."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import array_of, literal, is_in, quote
from stayscore.layout import DEFAULT_THRESHOLD, PROCESSED_PREFIX
from stayscore.operators.cleaning import labelled
from stayscore.operators.curves import evaluate, unpivot_metrics
from stayscore.operators.logistic import (
    MAX_ITERATIONS,
    FitResult,
    LinearModel,
    FitProblem,
    fit_model,
    fit_models,
    require_both_labels,
)
from stayscore.operators.preprocessing import Preprocessing
from stayscore.operators.scoring import probability
from stayscore.operators.splitting import stratified_folds
from stayscore.operators.training_set import TrainingSet
from stayscore.operators.weights import resolve_weights
from stayscore.runtime.frames import with_codegen_barrier, create_local_dataframe
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.column_contract import ColumnContract, SavedArtifacts
from stayscore.sources.encoded_files import read_splits
from stayscore.storage.commits import resolve_current_folder, publish
from stayscore.storage.documents import read_json, write_json
from stayscore.storage.scratch import scratch_scope

MODEL = "model"

_TEST_METRICS = ("roc_auc", "pr_auc", "accuracy", "f1")


@dataclass(frozen=True)
class TrainSettings:
    """Training hyperparameters. Fitting uses no randomness; the seed is only recorded."""

    c: float = 1.0
    max_iterations: int = MAX_ITERATIONS
    weight_mode: str = "auto"
    seed: int = 42

    def fit(
        self,
        training_set: TrainingSet,
        saved_weights: Mapping[int, float] | None = None,
    ) -> tuple[FitResult, int]:
        """Fit one model with these settings and return the fit result and row count."""
        with training_set:
            return fit_model(
                training_set,
                self.c,
                self.weight_mode,
                saved_weights,
                self.max_iterations,
            )


def save_model(
    spark: SparkSession, folder: str, fit: FitResult, settings: TrainSettings
) -> None:
    """Write the model and its training metadata to a job's output folder."""
    write_json(
        spark,
        f"{folder}/{MODEL}/model.json",
        asdict(fit) | {"settings": asdict(settings)},
    )


def load_model(spark: SparkSession, output: str) -> LinearModel:
    """Load the model published by a training job."""
    saved = read_json(
        spark, f"{resolve_current_folder(spark, output)}/{MODEL}/model.json"
    )
    return LinearModel(**saved["model"])


def as_training_run(
    spark: SparkSession, model_output: str, group: str, job_name: str
) -> DataFrame:
    """Load a published model as a one-row training runs table for evaluation and registration."""
    model = load_model(spark, model_output)
    run_df = create_local_dataframe(
        spark,
        [(job_name, group, model.coefficients, model.intercept)],
        "job_name string, model_group string, coefficients array<double>, intercept double",
    )
    return run_df.selectExpr("*", "localtimestamp() AS created_at")


@scratch_scope()
def train_from_files(
    files: DataFrame,
    saved: SavedArtifacts,
    output: str,
    settings: TrainSettings = TrainSettings(),
    prefix: str = PROCESSED_PREFIX,
) -> DataFrame:
    """Fit on the train split under ``prefix`` and return the validation and test metrics.

    Publishes ``metrics.json``, the ``quarantine``, and ``model`` with its column contract. Any
    saved preprocessing is published with the model, so the output can be loaded as a ``Bundle``.
    """
    spark = files.sparkSession
    splits = read_splits(files, saved.contract, prefix=prefix, label=saved.label)
    train_df = splits.rows.filter("split_name = 'train'")
    training_set = TrainingSet.of_array(
        train_df, "features", len(splits.contract.features)
    )
    with publish(spark, output) as folder:
        (fit, _), *_ = run_concurrently(
            spark,
            lambda: settings.fit(training_set, saved.class_weights),
            lambda: splits.rejected.write.parquet(f"{folder}/quarantine"),
            lambda: splits.contract.save(spark, f"{folder}/{MODEL}"),
        )
        save_model(spark, folder, fit, settings)
        if saved.preprocessing:
            saved.preprocessing.save(spark, f"{folder}/{MODEL}")
        metrics_df = _compute_holdout_metrics(
            splits.rows.filter("split_name != 'train'"), fit.model
        )
        metrics = {
            f"{row.split_name}/{row.metric}": row.metric_value
            for row in metrics_df.collect()
        }
        for path in (folder, f"{folder}/{MODEL}"):
            write_json(spark, f"{path}/metrics.json", metrics)
    return metrics_df


def _compute_holdout_metrics(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute validation and test metrics, reporting a split even if it has no valid records."""
    scored_df = df.selectExpr(
        "split_name", "label", f"{model.on_array('features')} AS proba"
    )
    count_cols = "n_rows", "positives", "tn", "fp", "fn", "tp"
    summary_df = evaluate(scored_df, ["split_name"]).select(
        "split_name", "roc_auc", "pr_auc", *count_cols
    )
    rows_by_split = {row.split_name: row for row in summary_df.collect()}
    holdout_rows = [
        rows_by_split.get(name, (name, None, None, *[0] * len(count_cols)))
        for name in ("val", "test")
    ]
    metrics_df = unpivot_metrics(
        create_local_dataframe(
            df.sparkSession, holdout_rows, summary_df.schema.toDDL()
        ),
        ["*"],
    )
    reported_df = metrics_df.filter(
        f"split_name = 'val' OR {is_in('metric', _TEST_METRICS)}"
    )
    return reported_df.selectExpr(
        "split_name", "metric", "n_rows", "positives", "metric_value"
    )


def train_on_matrix(
    train_df: DataFrame,
    features: Sequence[str],
    output: str,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """Fit a model on valid encoded rows, publish it, and return one row per term."""
    spark = train_df.sparkSession
    fit, n_rows = settings.fit(TrainingSet.of_columns(train_df, features))
    with publish(spark, output) as folder:
        save_model(spark, folder, fit, settings)
        ColumnContract(list(features)).save(spark, f"{folder}/{MODEL}")
    terms = [*zip(features, fit.model.coefficients), ("intercept", fit.model.intercept)]
    return create_local_dataframe(
        spark,
        [(*term, fit.objective, n_rows) for term in terms],
        "term string, coefficient double, objective double, n_rows bigint",
    )


def tune(
    train_df: DataFrame,
    val_df: DataFrame,
    features: Sequence[str],
    output: str,
    c_values: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    weight_modes: Sequence[str] = ("balanced", "none"),
) -> DataFrame:
    """Grid-search in shared data passes and publish the best model by validation average precision.

    Ties are broken by the lower C, then by the weight mode listed first.
    """
    spark = train_df.sparkSession
    grid = list(itertools.product(sorted(c_values), weight_modes))
    with TrainingSet.of_columns(train_df, features) as training_set:
        label_counts = training_set.label_counts()
        require_both_labels(label_counts)
        problems = {
            (c, mode): FitProblem(resolve_weights(mode, label_counts), c)
            for c, mode in grid
        }
        fits = fit_models(training_set, problems)

    models_expr = array_of(fits[params].model.as_struct() for params in grid)
    exploded_df = with_codegen_barrier(val_df).selectExpr(
        "*", f"posexplode({models_expr}) AS (model_no, model)"
    )
    scored_df = exploded_df.selectExpr(
        "model_no", "label", f"{probability(features, 'model')} AS proba"
    )
    summary_df = evaluate(scored_df, ["model_no"]).select(
        "model_no", "n_rows", "roc_auc", "pr_auc"
    )
    metrics = dict.fromkeys(grid, (0, None, None))
    metrics.update(
        (grid[model_no], values) for model_no, *values in summary_df.collect()
    )
    best_params = max(grid, key=lambda params: metrics[params][2] or 0.0)
    with publish(spark, output) as folder:
        save_model(
            spark,
            folder,
            fits[best_params],
            TrainSettings(c=best_params[0], weight_mode=best_params[1]),
        )
        ColumnContract(list(features)).save(spark, f"{folder}/{MODEL}")
    return create_local_dataframe(
        spark,
        [
            (*params, fits[params].objective, *metrics[params], params == best_params)
            for params in grid
        ],
        "c_value double, weight_mode string, objective double, val_rows bigint,"
        " val_roc_auc double, val_pr_auc double, chosen boolean",
    )


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    n_folds: int = 5,
    c: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Return each row's ``fold`` and its out-of-fold ``proba`` from a class-balanced model."""
    folds = stratified_folds(df, key_cols, n_folds, seed)
    fold_ids = range(1, n_folds + 1)

    def sum_label_counts(selected_folds: Sequence[int]) -> list[int]:
        return [sum(counts) for counts in zip(*map(folds.label_counts, selected_folds))]

    require_both_labels(sum_label_counts(fold_ids), least=n_folds)
    problems = {}
    for fold in fold_ids:
        train_folds = [fold_id for fold_id in fold_ids if fold_id != fold]
        weights = resolve_weights("balanced", sum_label_counts(train_folds))
        problems[fold] = FitProblem(weights, c, list(map(str, train_folds)))
    with TrainingSet.of_columns(folds.rows, features, part="fold") as training_set:
        fits = fit_models(training_set, problems)
    models_expr = array_of(fits[fold].model.as_struct() for fold in fold_ids)
    return (
        with_codegen_barrier(folds.rows)
        .selectExpr("*", f"{models_expr}[fold - 1] AS model")
        .selectExpr(
            *map(quote, key_cols),
            "label",
            "fold",
            f"{probability(features, 'model')} AS proba",
        )
    )


@dataclass(frozen=True)
class Bundle:
    """Fitted preprocessing and a model, packaged as one artifact for scoring raw rows."""

    preprocessing: Preprocessing
    model: LinearModel

    def __post_init__(self) -> None:
        if len(self.model.coefficients) != self.preprocessing.width:
            raise ValueError(
                "The model was not trained on this preprocessing's features"
            )

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> Bundle:
        """Load the bundle published by ``train_bundle`` or ``train_from_files``."""
        folder = resolve_current_folder(spark, output)
        return cls(
            Preprocessing.load(spark, f"{folder}/{MODEL}"), load_model(spark, folder)
        )

    def score(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``proba`` and ``pred``, even for missing or unseen values."""
        proba_expr = self.model.on_sum("weighted_sum")
        return self.preprocessing.weigh(
            df, self.model.coefficients, passthrough_cols
        ).selectExpr(
            *map(quote, passthrough_cols),
            f"{proba_expr} AS proba",
            f"int(proba >= {literal(threshold)}) AS pred",
        )


def train_bundle(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    target: str,
    output: str,
    settings: TrainSettings = TrainSettings(),
) -> None:
    """Fit the preprocessing and model on the labelled raw rows and publish them as a bundle."""
    spark = df.sparkSession
    train_df = labelled(df, target)
    preprocessing = Preprocessing.fit(train_df, numeric_cols, categorical_cols)
    sparse_df = preprocessing.encode(train_df, ["label"]).selectExpr(
        "label",
        f"{preprocessing.number_array()} AS numbers",
        f"{preprocessing.slot_array()} AS slots",
    )
    fit, _ = settings.fit(TrainingSet(sparse_df, preprocessing.width))
    with publish(spark, output) as folder:
        preprocessing.save(spark, f"{folder}/{MODEL}")
        save_model(spark, folder, fit, settings)
