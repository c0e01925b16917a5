"""Class-weighted, L2-regularised logistic regression.

The objective is half the sum of squared coefficients plus C times the weighted log loss, with an
unpenalised intercept and no feature standardisation. Passes over the data dominate training cost
at scale, so low-dimensional models use Newton's method: about six passes, shared by all models
being fitted, versus up to a hundred per model for L-BFGS. High-dimensional models use MLlib,
unless they need a warm start or checkpointing, which MLlib does not support.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stayscore.functions.metrics import array_dot, sigmoid
from stayscore.functions.sql import double_array_literal, literal, struct_of
from stayscore.operators.training_set import WHOLE, LossResult, LossRequest, TrainingSet
from stayscore.operators.weights import resolve_weights

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200

# Convergence tolerance: the relative gap between the objective and its minimum.
_TOLERANCE = 1e-5
# Relative improvements below this threshold are indistinguishable from rounding error.
_NOISE_FLOOR = 1e-15
# An objective below this fraction of the baseline (always predicting 0.5) counts as a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted model that renders its parameters and label 1 probability as SQL expressions."""

    coefficients: list[float]
    intercept: float

    def as_struct(self) -> str:
        """Return the model as a struct literal, for queries that pick one of a few models per row."""
        return struct_of(
            coefficients=double_array_literal(self.coefficients),
            intercept=literal(self.intercept),
        )

    def on_array(self, features: str) -> str:
        """Return the probability expression for a dense feature array."""
        return self.on_sum(
            array_dot(
                double_array_literal(self.coefficients),
                features,
                len(self.coefficients),
            )
        )

    def on_sum(self, weighted_sum: str) -> str:
        """Return the probability expression for a precomputed coefficient-feature dot product."""
        return sigmoid(f"{literal(self.intercept)} + {weighted_sum}")


@dataclass(frozen=True)
class FitResult:
    """A model and its training state. The objectives are None until a pass has evaluated them."""

    model: LinearModel
    objective: float | None = None
    start_objective: float | None = None
    iterations: int = 0
    converged: bool = False

    @classmethod
    def from_dict(cls, data: Mapping) -> FitResult:
        """Deserialise the output of ``dataclasses.asdict``."""
        return cls(**{**data, "model": LinearModel(**data["model"])})


@dataclass(frozen=True)
class FitProblem:
    """Settings for one fit: class weights, C, training data splits and an optional warm start."""

    weights: tuple[float, float]
    c: float = 1.0
    parts: Sequence[str] = (WHOLE,)
    start: FitResult | None = None

    def __post_init__(self) -> None:
        if not self.c > 0:
            raise ValueError(f"C must be above 0, not {self.c}")


def require_both_labels(label_counts: Sequence[int], least: int = 1) -> None:
    """Raise ``ValueError`` if either label has fewer than ``least`` training rows."""
    if min(label_counts) < least:
        raise ValueError(
            f"Training needs at least {least} row(s) of each label,"
            f" but label 0 has {label_counts[0]} and label 1 has {label_counts[1]}"
        )


def fit_model(
    training_set: TrainingSet,
    c: float = 1.0,
    weight_mode: str = "balanced",
    saved_weights: Mapping[int, float] | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[FitResult, int]:
    """Fit one model on the full training set and return the result and the row count."""
    label_counts = training_set.label_counts()
    require_both_labels(label_counts)
    problem = FitProblem(resolve_weights(weight_mode, label_counts, saved_weights), c)
    return fit_models(training_set, {WHOLE: problem}, max_iterations)[WHOLE], sum(
        label_counts
    )


def fit_models(
    training_set: TrainingSet,
    problems: Mapping[Hashable, FitProblem],
    max_iterations: int = MAX_ITERATIONS,
    after_pass: Callable[[dict[Hashable, FitResult]], None] | None = None,
) -> dict[Hashable, FitResult]:
    """Fit all models together. ``after_pass`` receives the best fits so far, for checkpointing."""
    needs_resumable_solver = after_pass or any(
        problem.start for problem in problems.values()
    )
    if training_set.is_wide and not needs_resumable_solver:
        fits = {
            key: _fit_with_mllib(training_set, problem, max_iterations)
            for key, problem in problems.items()
        }
    else:
        fits = {}
        solvers = {
            key: _NewtonSolver(problem, training_set.width, max_iterations)
            for key, problem in problems.items()
        }
        while active := [solver for solver in solvers.values() if not solver.finished]:
            losses = training_set.measure([solver.probe() for solver in active])
            for solver, loss in zip(active, losses):
                solver.advance(loss)
            fits = {key: solver.fit for key, solver in solvers.items()}
            if after_pass:
                after_pass(fits)
    for key, fit in fits.items():
        if not fit.converged:
            log.warning(
                "Model %s is unconverged at a limit of %d iterations",
                key,
                max_iterations,
            )
    return fits


class _NewtonSolver:
    """Damped Newton solver for a single problem. Evaluates one candidate point per data pass."""

    def __init__(self, problem: FitProblem, width: int, max_iterations: int) -> None:
        self.fit = problem.start or FitResult(LinearModel([0.0] * width, 0.0))
        self.finished = False
        self._problem = problem
        self._max_iterations = max_iterations
        self._penalised = np.append(np.ones(width), 0.0)
        self._point = np.append(self.fit.model.coefficients, self.fit.model.intercept)
        self._gradient = np.zeros(width + 1)
        self._step = np.zeros(width + 1)

    def probe(self) -> LossRequest:
        return LossRequest(
            self._problem.parts, self._problem.weights, self._point + self._step
        )

    def advance(self, loss: LossResult) -> None:
        """Accept the candidate and compute the next step, or backtrack if it did not improve."""
        point = self._point + self._step
        c = self._problem.c
        has_step = bool(self._step.any())
        objective = float(c * loss.value + point[:-1] @ point[:-1] / 2)
        gradient = c * loss.gradient + self._penalised * point
        if has_step and not objective < self.fit.objective:
            self._shorten(objective - self.fit.objective, gradient)
            return
        self._point, self._gradient = point, gradient
        self._step = _newton_step(
            gradient, c * loss.curvature + np.diag(self._penalised)
        )
        baseline = c * loss.weight * math.log(2)
        self.fit = FitResult(
            LinearModel(point[:-1].tolist(), float(point[-1])),
            objective,
            objective if self.fit.start_objective is None else self.fit.start_objective,
            self.fit.iterations + has_step,
            bool(
                self._is_minimal(objective)
                or objective <= _PERFECT_FIT_TOLERANCE * baseline
            ),
        )
        self.finished = (
            self.fit.converged or self.fit.iterations >= self._max_iterations
        )
        # Newton steps are unreliable from a start worse than the baseline, so reset to zero first.
        if objective > baseline * (1 + _TOLERANCE):
            self._step = -point

    def _is_minimal(self, objective: float) -> bool:
        """Check convergence. The L2 penalty has curvature 1, so ``|grad|^2 / 2`` bounds the gap."""
        expected_decrease = -(self._gradient @ self._step) / 2
        optimality_gap = max(expected_decrease, self._gradient @ self._gradient / 2)
        return (
            optimality_gap <= _TOLERANCE * objective
            or expected_decrease <= _NOISE_FLOOR * objective
        )

    def _shorten(self, increase: float, gradient: np.ndarray) -> None:
        """Backtrack to the intersection of the tangents at the step's endpoints.

        This halves the step on a near-quadratic objective, and jumps straight to the start of any
        sharp increase caused by an outlier feature value. If the remaining improvement is within
        rounding error, the fit is marked as converged.
        """
        start_slope = self._gradient @ self._step
        end_slope = gradient @ self._step
        if -start_slope > _NOISE_FLOOR * self.fit.objective and end_slope > increase:
            self._step = self._step * (end_slope - increase) / (end_slope - start_slope)
        else:
            self.fit, self.finished = replace(self.fit, converged=True), True


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute the Newton step. Diagonal preconditioning preserves accuracy across feature scales."""
    if not np.isfinite(hessian).all():
        raise ValueError("A feature is too large to train on: its square overflows")
    scale = np.sqrt(np.maximum(np.diag(hessian), 1e-9))
    scaled_hessian = hessian / np.outer(scale, scale)
    np.fill_diagonal(scaled_hessian, 1 + 1e-14)
    return -np.linalg.solve(scaled_hessian, gradient / scale) / scale


def _fit_with_mllib(
    training_set: TrainingSet, problem: FitProblem, max_iterations: int
) -> FitResult:
    """Fit from zero with MLlib, which minimises the same objective divided by C * total weight."""
    train_df = training_set.as_vectors(problem.parts, problem.weights)
    objective_scale = problem.c * train_df.selectExpr("sum(weight)").first()[0]
    mllib_model = LogisticRegression(
        regParam=1 / objective_scale,
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-12,
    ).fit(train_df)
    history = mllib_model.summary.objectiveHistory
    model = LinearModel(
        mllib_model.coefficients.toArray().tolist(), mllib_model.intercept
    )
    objective = objective_scale * history[-1]
    gradient = np.append(model.coefficients, 0.0)
    weighted_error = col("weight") * F.abs(
        col("label") - vector_to_array(col("probability"))[1]
    )
    gradient_aggs = Summarizer.sum(
        col("features"), weighted_error + _NOISE_FLOOR
    ), F.sum(weighted_error)
    for label, *gradient_sums in (
        mllib_model.transform(train_df).groupBy("label").agg(*gradient_aggs).collect()
    ):
        gradient += problem.c * (1 - 2 * label) * np.append(*gradient_sums)
    converged = bool(gradient @ gradient / 2 <= _TOLERANCE * objective)
    return FitResult(
        model, objective, objective_scale * math.log(2), len(history) - 1, converged
    )
