"""Fit RBF-kernel support vector classifiers with Newton's method (Keerthi and DeCoste, 2005).

With only one weight per landmark, Spark can aggregate the full Hessian and a fit converges in few
passes. That makes it affordable to recompute the dense similarities on each pass, a thousand rows
at a time, and cache only the sparse rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from threatsift.ml.blocks import Fit, KernelRows
from threatsift.ml.landmarks import LandmarkIndex

log = logging.getLogger(__name__)

# Each pass evaluates the loss at all of these step sizes, in case the full step overshoots.
_LINE_SEARCH_STEPS = np.array([1, 0.6, 0.35, 0.2, 0.1, 0.03, 0.01])
# Above this size, partial sums are reduced on the executors before being collected.
_MAX_COLLECT_BYTES = 24 * 1024 * 1024
_MIN_IMPROVEMENT = 1e-12
# A Hessian update costs about the same for one row as for many, so updates are batched.
_MARGIN_CROSSINGS_PER_BATCH = 2_000


def fit_kernel_weights(
    blocks: RDD,
    kernel: dict,
    fits: Sequence[Fit],
    tolerance: float,
    max_passes: int,
    num_tasks: int,
) -> dict[Fit, np.ndarray]:
    """Train `fits` on `blocks` of `KernelRows`, raising if any needs more than `max_passes`."""
    num_features = kernel["projection"].shape[1]
    solvers = {
        fit: _NewtonSolver(fit.strength, num_features, tolerance) for fit in fits
    }
    kernel_broadcast = blocks.context.broadcast(kernel)
    coalesced_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK).coalesce(num_tasks)
    try:
        active_fits = list(fits)
        for pass_idx in range(max_passes):
            points = [
                (fit.classes[0], solvers[fit].best, solvers[fit].trial)
                for fit in active_fits
            ]
            sums_rdd = coalesced_blocks.mapPartitions(
                partial(_evaluate_objectives, kernel_broadcast, points, pass_idx == 0)
            )
            if num_tasks * len(active_fits) * num_features**2 * 4 > _MAX_COLLECT_BYTES:
                sums_rdd = sums_rdd.reduceByKey(add, min(num_tasks, len(active_fits)))
            totals = dict.fromkeys(active_fits, 0)
            for fit_idx, partial_sums in sums_rdd.collect():
                totals[active_fits[fit_idx]] += partial_sums
            sums_rdd.cleanShuffleDependencies()
            if not (
                active_fits := [
                    fit for fit in active_fits if solvers[fit].advance(totals[fit])
                ]
            ):
                log.info(
                    "%d kernel fits converged within %d passes", len(fits), pass_idx + 1
                )
                return {fit: solver.best[:, None] for fit, solver in solvers.items()}
        raise RuntimeError(
            f"{len(active_fits)} fits have not converged after {max_passes} passes"
        )
    finally:
        blocks.unpersist()
        kernel_broadcast.destroy()


class _NewtonSolver:
    """Minimizes `|w|^2 / 2 + c * loss`. The last weight is the unregularized intercept."""

    def __init__(self, c: float, num_features: int, tolerance: float):
        self.best = self.trial = np.zeros(num_features + 1)
        self._c = c
        self._tolerance = tolerance
        self._value = np.inf
        self._penalised = np.r_[np.ones(num_features), 0]
        self._products = np.zeros((num_features + 1,) * 2)

    def advance(self, totals: np.ndarray) -> bool:
        """Update from the `_evaluate_objectives` totals and return whether another pass is needed.

        The fit converges once the last and predicted objective decreases are within the tolerance.
        """
        losses, loss_gradient, hessian_delta = np.split(
            totals, np.cumsum([len(_LINE_SEARCH_STEPS), len(self.best)])
        )
        points = self.best + _LINE_SEARCH_STEPS[:, None] * (self.trial - self.best)
        objectives = self._c * losses + points**2 @ self._penalised / 2
        if objectives[0] >= self._value:
            self.trial = points[
                objectives.argmin() if objectives.min() < self._value else -1
            ]
            return not np.allclose(self.trial, self.best, rtol=1e-9, atol=1e-9)

        actual_decrease, self._value, self.best = (
            self._value - objectives[0],
            objectives[0],
            self.trial,
        )
        self._products[np.triu_indices(len(self.best))] += hessian_delta
        hessian = 2 * self._c * (self._products + np.triu(self._products, 1).T)
        gradient = self._c * loss_gradient + self._penalised * self.best
        step = np.linalg.solve(
            hessian + np.diag(np.maximum(self._penalised, 1e-6)), gradient
        )
        self.trial, predicted_decrease = self.best - step, gradient @ step / 2
        return (
            predicted_decrease > _MIN_IMPROVEMENT
            and max(actual_decrease, predicted_decrease) > self._tolerance * self._value
        )


def _evaluate_objectives(
    kernel: Broadcast,
    points: Sequence[tuple],
    is_first: bool,
    blocks: Iterable[KernelRows],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each fit's index with its concatenated line search losses, gradient and Hessian delta.

    Only margin violators contribute to the Hessian, so only rows that cross the margin change it.
    """
    classes, best, trial = map(np.array, zip(*points, strict=True))
    projection, (num_fits, num_coefs) = kernel.value["projection"], best.shape
    stacked_coefs = np.vstack([best, trial])
    landmark_coefs = stacked_coefs[:, :-1] @ projection.T
    intercepts = stacked_coefs[:, -1:]
    losses = np.zeros((num_fits, len(_LINE_SEARCH_STEPS)))
    gradients = np.zeros((num_fits, num_coefs))
    landmarks = LandmarkIndex(kernel.value)
    hessian_updates = _HessianUpdates(projection, num_fits, is_first)
    landmark_gradients = np.zeros((num_fits, len(projection)))
    for block in blocks:
        similarities = landmarks.similarities(block.entries, block.squares)
        targets = np.where(block.labels == classes[:, None], 1.0, -1.0)
        slack = 1 - targets * (landmark_coefs @ similarities.T + intercepts).reshape(
            2, num_fits, -1
        )
        # A row that satisfies the margin at both ends of a step has zero loss along the whole step.
        active_rows = np.flatnonzero((slack > 0).any(axis=(0, 1)))
        similarities = similarities[active_rows]
        targets = targets[:, active_rows]
        sample_weights = block.weights[active_rows]
        best_slack, trial_slack = slack.take(active_rows, axis=2)
        for step_idx, step_size in enumerate(_LINE_SEARCH_STEPS):
            losses[:, step_idx] += (
                np.maximum(best_slack + step_size * (trial_slack - best_slack), 0) ** 2
                @ sample_weights
            )
        score_gradients = -2 * targets * np.maximum(trial_slack, 0) * sample_weights
        landmark_gradients += score_gradients @ similarities
        gradients[:, -1] += score_gradients.sum(axis=1)
        hessian_updates.add(
            similarities,
            sample_weights,
            (trial_slack > 0).astype(np.int8) - ((best_slack > 0) & (not is_first)),
        )
    gradients[:, :-1] = landmark_gradients @ projection
    yield from enumerate(
        np.hstack([losses, gradients, hessian_updates.upper_triangles()])
    )


class _HessianUpdates:
    """Accumulates outer products per fit, adding new margin violators and subtracting former ones."""

    def __init__(self, projection: np.ndarray, num_fits: int, is_first: bool):
        self._projection = projection
        self._is_first = is_first
        self._waiting = []
        self._rows = 0
        self._sums = np.zeros((num_fits, *(projection.shape[1] + 1,) * 2))

    def add(
        self,
        similarities: np.ndarray,
        sample_weights: np.ndarray,
        crossings: np.ndarray,
    ) -> None:
        """Buffer `crossings` per fit and row: 1 (new violator), -1 (former) or 0 (unchanged)."""
        if len(changed_rows := np.flatnonzero(crossings.any(axis=0))):
            self._waiting.append(
                (
                    similarities[changed_rows],
                    sample_weights[changed_rows],
                    crossings.T[changed_rows],
                )
            )
            self._rows += len(changed_rows)
        if self._rows >= _MARGIN_CROSSINGS_PER_BATCH:
            self._sum_waiting()

    def upper_triangles(self) -> np.ndarray:
        if self._waiting:
            self._sum_waiting()
        return self._sums[:, *np.triu_indices(self._sums.shape[1])]

    def _sum_waiting(self) -> None:
        similarities, sample_weights, crossings = map(
            np.concatenate, zip(*self._waiting, strict=True)
        )
        self._waiting, self._rows = [], 0
        design_matrix = np.c_[
            similarities @ self._projection, np.ones(len(similarities))
        ]
        design_matrix *= np.sqrt(sample_weights[:, None])
        if self._is_first:
            self._sums += design_matrix.T @ design_matrix
            return
        for hessian_delta, fit_crossings in zip(self._sums, crossings.T, strict=True):
            if len(added_rows := design_matrix[fit_crossings > 0]):
                hessian_delta += added_rows.T @ added_rows
            if len(removed_rows := design_matrix[fit_crossings < 0]):
                hessian_delta -= removed_rows.T @ removed_rows
