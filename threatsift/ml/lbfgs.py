"""L-BFGS on `|w|^2 / 2 + c * loss`, for weights that no one machine has to hold.

The two-loop recursion needs only inner products (Chen, Wang and Zhou, 2014). Each `WeightShard`
keeps the vectors of some features and reports its part of those products. `Descent` sees only
their sums, and answers with a `Move` of a few numbers that every shard applies.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
# A full diagonal preconditioner over-corrects on text (Hsia, Chiang and Lin, 2018).
_PRECONDITIONER_FRACTION = 0.01
# Longer vectors overflow the processor's cache, so they are multiplied in pieces. Those are too
# short for BLAS to start threads, which would go on spinning on the cores that the tasks need.
_LONGEST_WHOLE_VECTOR, _PIECE = 2**16, 1_024


class StepUpdate(NamedTuple):
    """Either `shrink` the last step, or accept it and make the next of the remembered vectors.

    After the move that `is_last`, only the best weights are kept.
    """

    shrink: float | None = None
    remembered: list[int] | None = None
    of_steps: np.ndarray | None = None
    of_changes: np.ndarray | None = None
    is_last: bool = False


class WeightShard:
    """One fit's weights for some features: a row for each, and an unpenalised last for intercepts.

    Steps are taken as if the features were centred and scaled, which tames the raw count but moves
    no optimum.
    """

    def __init__(self, fit: LbfgsOptimizer, features: int):
        self._c, self._precision = fit.c, fit.precision
        self.best = self.trial = self._gradient = np.zeros((features + 1, fit.outputs))
        self._steps = self._changes = np.zeros((0, *self.best.shape), fit.precision)
        self._scaling = self._observed = None

    def observe(self, sums: np.ndarray) -> np.ndarray:
        """Take the `loss_totals` at `trial`, and return the products that `Descent` needs."""
        gradient, *curvature = self._c * sums.astype(float)
        gradient[:-1] += self.trial[:-1]
        step = self.trial - self.best
        change = gradient - self._gradient
        steps = np.concatenate([self._steps, [step]], dtype=self._precision)
        changes = np.concatenate(
            [self._changes, [change, gradient]], dtype=self._precision
        )
        scaling = self._scaling_from(*curvature) if curvature else self._scaling
        self._observed = gradient, scaling, steps, changes
        # A shard is stored in this state after every pass, so it must not hold its history twice.
        self._steps = self._changes = None

        scaled = _precondition(changes, *scaling)
        products = [_inner_products(left, changes).ravel() for left in (steps, scaled)]
        return np.r_[
            np.square(self.trial[:-1]).sum(), (self._gradient * step).sum(), *products
        ]

    def apply(self, move: StepUpdate) -> None:
        (gradient, scaling, steps, changes), self._observed = self._observed, None
        if move.is_last:
            self.best = self.trial = self.best if move.shrink else self.trial
            self._gradient = self._scaling = None
            return
        if move.shrink:
            self.trial = self.best + (self.trial - self.best) * move.shrink
            self._steps, self._changes = steps[:-1], changes[:-2]
            return
        self._gradient, self._scaling = gradient, scaling
        along_steps = np.einsum(
            "v,vfc->fc", move.of_steps.astype(self._precision), steps
        )
        combined = np.einsum(
            "v,vfc->fc", move.of_changes.astype(self._precision), changes
        )
        self.best = self.trial
        self.trial = (
            self.best - along_steps - _precondition(combined[None], *self._scaling)[0]
        )
        self._steps, self._changes = steps[move.remembered], changes[move.remembered]

    def _scaling_from(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centre = first[:-1] / np.maximum(first[-1], 1e-9)
        second[:-1] = np.maximum(second[:-1] - first[:-1] * centre, 0)
        scale = 1 / (1 + _PRECONDITIONER_FRACTION * second)
        return centre.astype(self._precision), scale.astype(self._precision)


class LbfgsOptimizer:
    """The decisions of one fit, a step at a time so that fits can share passes over the data.

    The fit is `done` when three steps improve it by less than `tolerance`, or when no step can
    improve it within the precision of its numbers.
    """

    def __init__(self, c: float, outputs: int, tolerance: float):
        self.c = c
        self.outputs = outputs
        self.tolerance = tolerance
        self.done = False
        # Single precision halves work and traffic, unless it is too coarse to stop on.
        self.precision = np.float32 if tolerance > 1e-6 else np.float64
        self._values = deque([np.inf], maxlen=4)
        self._remembered = 0

    def advance(self, loss: float, products: np.ndarray) -> StepUpdate:
        """Take the loss at the trial point and the sum of all shards' `observe`."""
        (squares, expected), new = products[:2], self._remembered
        value = self.c * loss + squares / 2
        gained = value - self._values[-1]
        if gained > 1e-4 * expected:
            self.done = -expected <= np.finfo(self.precision).eps * self._values[-1]
            shrink = np.clip(expected / (2 * (expected - gained)), 0.05, 0.5)
            return StepUpdate(shrink, is_last=self.done)

        # Rows are steps, then scaled changes; columns are changes, and last the gradient.
        bends, scaled = np.split(products[2:].reshape(-1, new + 2), [new + 1])
        remembered = list(range(new + int(bends[new, new] > 0)))[-_HISTORY_SIZE:]
        self._remembered = len(remembered)
        self._values.append(value)
        self.done = (
            not scaled[-1, -1] or self._values[0] - value <= self.tolerance * value
        )
        if self.done:
            return StepUpdate(is_last=True)

        of_steps = np.zeros(new + 1)
        of_changes = np.zeros(new + 2)
        of_changes[-1] = 1
        for at in reversed(remembered):
            of_changes[at] = -bends[at] @ of_changes / bends[at, at]
        shares = -of_changes
        if remembered:
            of_changes *= bends[(remembered[-1],) * 2] / scaled[(remembered[-1],) * 2]
        else:
            of_changes *= value / (2 * scaled[-1, -1])
        for at in remembered:
            so_far = scaled[at] @ of_changes + bends[:, at] @ of_steps
            of_steps[at] = shares[at] - so_far / bends[at, at]
        return StepUpdate(None, remembered, of_steps, of_changes)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each vector of `left` with each of `right`."""
    if (size := right[0].size) <= _LONGEST_WHOLE_VECTOR:
        return np.einsum("afc,bfc->ab", left, right)
    left = left.reshape(-1, size)
    right = right.reshape(-1, size)
    end = size - size % _PIECE
    rows = left[:, :end].reshape(len(left), -1, _PIECE).transpose(1, 0, 2)
    columns = right[:, :end].reshape(len(right), -1, _PIECE).transpose(1, 2, 0)
    return (rows @ columns).sum(axis=0, dtype=float) + left[:, end:] @ right[:, end:].T


def _precondition(
    vectors: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    scaled = vectors.copy()
    scaled[:, :-1] -= centre * vectors[:, -1:]
    scaled *= scale
    scaled[:, -1] -= np.einsum("fc,vfc->vc", centre, scaled[:, :-1])
    return scaled
