"""Logistic regression solver: preconditioned conjugate gradient with exact Hessian-vector products (Daniel, 1967).

Minimizes ``|w|^2 / 2 + C * sum(class weight * log loss)`` with an unregularized intercept. Each pass over the
examples computes the gradient and the product of the Hessian with the search direction. Their dot products
determine both the step size and the next direction, so no line search or history is needed, and the vectors
can be stored in either an array or a table.

A full grid search runs 60 fits that differ only in regularization, class weights and held-out fold.
Run sequentially, they would scan the examples about 2,000 times. Sharing each pass, they need only
as many scans as the slowest fit. A single fit is handled as a search with one trial.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError, TrainingError
from notetriage.kernels import gradients
from notetriage.kernels.gradients import CURVATURE, DIRECTION, GRADIENT, POINT
from notetriage.learning.coefficients import Coefficients, coefficients_for
from notetriage.learning.preconditioner import HEAD_FEATURES, Head, Preconditioner
from notetriage.learning.vectors import Vectors

# Search grid: inverse regularization strengths and class weighting schemes.
C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
CLASS_WEIGHTS = ("none", "balanced")

# Maximum number of coefficients, across a batch of fits, to store in dense arrays (16 MB each).
MAX_DENSE_COEFFICIENTS = 2**21
# Beyond that, coefficients are stored in a table, which has a higher fixed cost per pass. A search that
# fits in dense arrays when split into at most this many batches therefore runs in batches instead.
_MAX_TRIAL_BATCHES = 12
# Dense arrays go through the driver once per task and pass, and both counts grow with the number of examples.
# Above this many examples, the table is used.
_MAX_DENSE_EXAMPLES = 12_000
# With table storage, task memory is bounded by the fits per batch and the sparse entries per task.
_MAX_FITS_PER_TABLE = 20
_MAX_ENTRIES_PER_TASK = 2**22

NO_FOLD = -1

# Each task receives all vectors and returns its own, so it needs at least this many examples to amortize the transfer.
_EXAMPLES_PER_TASK = 4_000

# The objective has curvature of at least 1 and note vectors have unit norm, so the gradient norm
# bounds how far any margin can be from its optimum.
_MARGIN_TOLERANCE = 0.01
_MAX_PASSES = 10_000

_BASIS_VECTORS = np.eye(4)


@dataclass(frozen=True)
class Setting:
    """One point of the search grid."""

    c: float = 1.0
    class_weight: str = "none"

    def __post_init__(self):
        if self.c <= 0 or self.class_weight not in CLASS_WEIGHTS:
            raise ConfigurationError(
                f"{self} needs a positive c and one of {CLASS_WEIGHTS}"
            )


FULL_GRID = tuple(
    Setting(c, weighting) for c in C_VALUES for weighting in CLASS_WEIGHTS
)


@dataclass(frozen=True)
class Objective:
    """Hyperparameters applied to a training set. ``class_sizes`` holds the example counts for labels 0 and 1."""

    setting: Setting
    class_sizes: tuple[int, int]

    def __post_init__(self):
        if not all(self.class_sizes):
            raise TrainingError(
                f"Training needs both classes, but their sizes are {self.class_sizes}"
            )

    @property
    def n_examples(self) -> int:
        """The number of examples, which equals the sum of their class weights under either weighting scheme."""
        return sum(self.class_sizes)

    @property
    def class_weights(self) -> tuple[float, ...]:
        if self.setting.class_weight == "balanced":
            return tuple(self.n_examples / (2 * size) for size in self.class_sizes)
        return (1.0, 1.0)

    @property
    def constant_feature(self) -> float:
        """The value of the intercept feature, scaled so its curvature is similar to that of the other features."""
        return math.sqrt(0.05 + 4 / (self.setting.c * self.n_examples))

    @property
    def base_log_odds(self) -> float:
        """The optimal intercept when all other coefficients are zero."""
        negative, positive = (
            w * n for w, n in zip(self.class_weights, self.class_sizes)
        )
        return math.log(positive / negative)


@dataclass(frozen=True)
class Trial:
    """A fit on all the examples, or on all but one fold."""

    objective: Objective
    held_out_fold: int = NO_FOLD


@dataclass(frozen=True)
class WarmStart:
    """Initial model parameters. ``coefficients`` is ``(feature, coefficient)``, with one row per feature."""

    coefficients: DataFrame
    intercept: float


@dataclass(frozen=True)
class TrialResult:
    """The result of a converged trial. ``total_loss`` includes the class weights but not the factor C."""

    total_loss: float
    coefficient_norm: float
    intercept: float
    held_out_hits: int
    passes: int


def run_trials(
    vectors: Vectors,
    trials: Sequence[Trial],
    max_dense: int,
    head_size: int = HEAD_FEATURES,
    start: WarmStart | None = None,
) -> tuple[list[TrialResult], Coefficients]:
    """Fit every trial on vectors that have ``label`` and ``fold`` columns.

    ``max_dense`` and the number of examples only determine whether coefficients are stored in one dense array, in
    one array per batch, or in a table. ``head_size`` and ``start`` only affect the number of passes, since the
    optimum is unique. The returned coefficients are those of the last batch.
    """
    examples = vectors.rows.select("label", "fold", "indices", "values")
    head = Head.of(examples, head_size)
    n_examples = max(trial.objective.n_examples for trial in trials)
    examples = _repartition_examples(examples, n_examples)
    batches = batch_trials(trials, vectors.width, max_dense)
    use_dense = (
        n_examples <= _MAX_DENSE_EXAMPLES
        and len(batches[0]) * vectors.width <= max_dense
    )
    if not use_dense:
        batches = _chunk_trials(
            trials,
            math.ceil(len(trials) / math.ceil(len(trials) / _MAX_FITS_PER_TABLE)),
        )
    results = []
    for batch in batches:
        coefficients = coefficients_for(examples, vectors.width, len(batch), use_dense)
        try:
            results += _minimize(coefficients, batch, head, start)
            if len(trials) == 1:
                coefficients.store()
        finally:
            coefficients.release()
    return results, coefficients


def batch_trials(
    trials: Sequence[Trial], width: int, max_dense: int
) -> list[Sequence[Trial]]:
    """Split trials into batches that each fit in a dense array, or return a single batch if too many are needed."""
    batch_size = max_dense // max(width, 1)
    if not batch_size < len(trials) <= batch_size * _MAX_TRIAL_BATCHES:
        return [trials]
    return _chunk_trials(trials, batch_size)


def _chunk_trials(trials: Sequence[Trial], size: int) -> list[Sequence[Trial]]:
    return [trials[offset : offset + size] for offset in range(0, len(trials), size)]


def _repartition_examples(examples: DataFrame, n_examples: int) -> DataFrame:
    """Repartition evenly into at most one partition per core, unless the memory limit requires more.

    The partition count is kept low because most features are repeated in every partition.
    """
    n_tasks = math.ceil(n_examples / _EXAMPLES_PER_TASK)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    if n_examples <= _MAX_DENSE_EXAMPLES:
        return examples.repartition(min(n_tasks, n_cores))
    (n_entries,) = examples.agg(F.sum(F.size("indices") + 1)).first()
    min_partitions = math.ceil(n_entries / _MAX_ENTRIES_PER_TASK)
    return examples.repartition(
        max(min_partitions, min(n_tasks, n_cores * math.ceil(min_partitions / n_cores)))
    )


def _minimize(
    coefficients: Coefficients,
    trials: Sequence[Trial],
    head: Head,
    start: WarmStart | None,
) -> list[TrialResult]:
    if start:
        coefficients.begin_at(start.coefficients)
    objectives = {trial.objective.setting: trial.objective for trial in trials}
    preconditioners = {
        setting: Preconditioner(
            head,
            objective.n_examples,
            objective.constant_feature,
            near_optimum=bool(start),
        )
        for setting, objective in objectives.items()
    }
    active_fits = fits = [
        _FitState(
            trial, preconditioners[trial.objective.setting], len(head.features), start
        )
        for trial in trials
    ]
    while active_idx := [i for i, fit in enumerate(active_fits) if not fit.done]:
        active_fits = [active_fits[i] for i in active_idx]
        fit_masks = {
            fit.guide: np.array([other.guide is fit.guide for other in active_fits])
            for fit in active_fits
        }
        stale = [
            preconditioner
            for preconditioner in fit_masks
            if preconditioner.wants_survey
        ]
        refresh_masks = [fit_masks[preconditioner] for preconditioner in stale]
        step_fields = zip(*(fit.next_step() for fit in active_fits))
        pass_stats = coefficients.advance(
            gradients.Step(
                *map(np.array, (active_idx, *step_fields, head.features, refresh_masks))
            )
        )

        curvature_estimates = dict(zip(stale, pass_stats.surveys))
        for preconditioner, mask in fit_masks.items():
            preconditioner.learn(
                pass_stats.sums[mask, gradients.OWN_CURVATURE].mean(),
                curvature_estimates.get(preconditioner),
            )
        for fit, *fit_stats in zip(
            active_fits, pass_stats.sums, pass_stats.products, pass_stats.heads
        ):
            fit.learn(*fit_stats, restart=fit.guide in stale)
    return [fit.outcome for fit in fits]


def _tolerance(gradient_norm_at_zero: float) -> float:
    return max(
        min(_MARGIN_TOLERANCE, 1e-3 * gradient_norm_at_zero),
        1e-9 * (1 + gradient_norm_at_zero),
    )


class _FitState:
    """Computes one fit's steps until it is ``done``, and holds the intercept component of its four state vectors.

    A step consists of ``_weights``, which linearly combine those vectors into a new point and direction, and
    ``_nudge``, the preconditioner's correction to that direction for the head features and the intercept.
    """

    def __init__(
        self,
        trial: Trial,
        preconditioner: Preconditioner,
        head_size: int,
        start: WarmStart | None,
    ):
        self.trial, self.guide = trial, preconditioner
        self.done = False
        self.outcome: TrialResult | None = None
        self._scale = trial.objective.constant_feature
        self._from_zero = start is None
        intercept = start.intercept if start else trial.objective.base_log_odds
        self._intercept = np.array([intercept / self._scale, 0.0, 0.0, 0.0])
        self._weights = _BASIS_VECTORS[[POINT, DIRECTION]]
        self._nudge = np.zeros(head_size + 1)
        self._passes = 0
        self._tolerance = math.inf

    def next_step(self) -> tuple:
        objective = self.trial.objective
        class_costs = objective.setting.c * np.array(objective.class_weights)
        intercepts = self._scale * self._moved_intercept()
        return (
            self._weights,
            intercepts,
            class_costs,
            self.trial.held_out_fold,
            self._nudge[:-1],
        )

    def learn(
        self, sums: np.ndarray, products: np.ndarray, head: np.ndarray, restart: bool
    ) -> None:
        scaled_loss, n_correct, slope, curvature, _, max_margin_delta = sums.tolist()
        self._intercept = np.array(
            [*self._moved_intercept(), self._scale * slope, self._scale * curvature]
        )
        products_with_intercept = (
            products + gradients.products(self._intercept[None, :, None])[0]
        )
        if not self._from_zero:
            # A warm start never evaluates the gradient at zero, but the optimum's coefficient norm is a lower bound on its norm.
            self._tolerance = _tolerance(math.sqrt(products[0]))
        self._plan(
            products_with_intercept,
            np.column_stack([head, self._intercept[GRADIENT:]]),
            max_margin_delta,
            restart,
        )
        self.outcome = TrialResult(
            total_loss=scaled_loss / self.trial.objective.setting.c,
            coefficient_norm=math.sqrt(products[0]),
            intercept=float(self._scale * self._intercept[POINT]),
            held_out_hits=int(n_correct),
            passes=self._passes,
        )

    def _moved_intercept(self) -> np.ndarray:
        return self._weights @ self._intercept + [0.0, self._nudge[-1]]

    def _plan(
        self,
        products: np.ndarray,
        head: np.ndarray,
        max_margin_delta: float,
        restart: bool,
    ) -> None:
        """Compute the next step from the dot products and the largest margin change along the search direction.

        ``restart`` discards the previous direction. It is needed after a preconditioner refresh, when earlier
        directions no longer match the curvature estimate or its inverse.
        """
        _, gradient_norm_sq, slope, curvature, gradient_dot_hvp, hvp_norm_sq = products
        gradient_norm = math.sqrt(gradient_norm_sq)
        if self._from_zero and not self._passes:
            self._tolerance = _tolerance(gradient_norm)
        self.done = gradient_norm <= self._tolerance
        self._passes += 1
        if self._passes > _MAX_PASSES:
            raise TrainingError(f"The fit did not converge in {_MAX_PASSES} passes")

        step_size = -slope / curvature if curvature > 0 else 0.0
        # The curvature of log loss changes by at most a factor of e per unit of margin, which guarantees
        # that this damped Newton step decreases the objective.
        if (max_margin_step := abs(step_size) * max_margin_delta) > 1:
            step_size *= (1 + math.log(max_margin_step)) / max_margin_step
        next_point = _BASIS_VECTORS[POINT] + step_size * _BASIS_VECTORS[DIRECTION]
        next_gradient = _BASIS_VECTORS[GRADIENT] + step_size * _BASIS_VECTORS[CURVATURE]
        head_gradient, head_hvp = head
        next_head_gradient = head_gradient + step_size * head_hvp
        self._nudge = next_head_gradient - self.guide.apply(next_head_gradient)
        beta_numerator = (
            gradient_dot_hvp + step_size * hvp_norm_sq - self._nudge @ head_hvp
        )
        beta = beta_numerator / curvature if curvature > 0 and not restart else 0.0
        self._weights = np.stack(
            [next_point, beta * _BASIS_VECTORS[DIRECTION] - next_gradient]
        )
