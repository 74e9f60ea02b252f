"""NumPy operations on a single block of rows.

A *design matrix* is a block's sparse feature matrix, as returned by `build_sparse_matrix`. Weight
matrices have one row per feature, followed by one row for the intercepts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threatsift.ml.landmarks import LandmarkIndex, compute_landmark_overlap
from threatsift.ml.parts import SelectionMatrix, downcast_indices, split_into_parts
from threatsift.ml.vectors import SparseEntries, Vectorizer

LINEAR_SVM = "linear"
KERNEL_SVM = "rbf"
LOGISTIC = "logistic"
NAIVE_BAYES = "naive_bayes"
# Two-class logistic regression, fitted as the difference between the two weight vectors.
BINARY_LOGISTIC = "binary_logistic"

# A feature index stores its shard ID above this many bits. Common terms are in shard 0.
SHARD_BITS = 32

# Keep the data gathered for each multiplication within the CPU cache.
_CELLS_PER_BAND = 8_192
_BYTES_GATHERED = 512 * 1024
# Selecting only nonzero rows pays off from this block size, if their fraction is below this limit.
_FEWEST_ROWS_TO_PICK_FROM = 8_000
_MOST_SHARE_PICKED = 0.03
# Splitting into parts pays off from this block size, if they hold under this fraction of entries.
_FEWEST_ROWS_TO_SPLIT = 8_000
_MOST_SHARE_IN_PARTS = 0.6
# Limits the number of scores processed at once, regardless of the number of fits.
_SCORES_PER_BATCH = 480_000
# Keeps the dense similarity matrix of a kernel fit within the CPU cache.
_KERNEL_ROWS_PER_BATCH = 1_000


class Fit(NamedTuple):
    """A convex fit on the training subset at index `subset`, with one weight column per class."""

    subset: int
    kind: str
    strength: float
    classes: tuple[int, ...]


class Reweighting(NamedTuple):
    """The `ratios` of subset IDF to shared IDF, per common feature and training subset."""

    ratios: np.ndarray
    count_position: int


class KernelRows(NamedTuple):
    """The output of `compute_landmark_overlap` for a batch of rows, with labels and weights."""

    entries: tuple
    squares: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Parts(NamedTuple):
    """Row-to-part (`holds`) and part-to-row (`holders`) maps. A row is a scaled sum of parts."""

    holds: SelectionMatrix
    holders: SelectionMatrix
    scales: np.ndarray

    def sums(self, coeffs: np.ndarray, is_sparse: np.ndarray, power: int) -> np.ndarray:
        """Sum `scale^power * coeff` per part and class. `is_sparse` flags mostly zero classes."""
        scaled = coeffs * self.scales**power
        num_parts = len(self.holders.places)
        if not is_sparse.any():
            return self.holders.times(scaled.T)
        sums = np.empty((len(coeffs), num_parts), coeffs.dtype)
        sums[is_sparse] = self.holds.sums_of_nonzero(scaled[is_sparse], num_parts)
        if not is_sparse.all():
            sums[~is_sparse] = self.holders.times(scaled[~is_sparse].T).T
        return np.ascontiguousarray(sums.T)


def build_sparse_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple:
    """Build a sparse matrix as bands of equal-length rows, each multiplied as a dense array."""
    row_order = np.argsort(downcast_indices(rows, num_rows), kind="stable")
    lengths = np.bincount(rows)
    lengths = lengths[nonempty_rows := np.flatnonzero(lengths).astype(np.int32)]
    starts = np.cumsum(lengths) - lengths
    bands = []
    for length in np.unique(lengths):
        matching_rows = np.flatnonzero(lengths == length)
        num_bands = min(
            len(matching_rows), 1 + len(matching_rows) * length // _CELLS_PER_BAND
        )
        for band in np.array_split(matching_rows, num_bands):
            entry_indices = row_order[starts[band, None] + np.arange(length)]
            bands.append(
                (nonempty_rows[band], columns[entry_indices], values[entry_indices])
            )
    return num_rows, bands


def times(design: tuple, dense: np.ndarray) -> np.ndarray:
    num_rows, bands = design
    product = np.zeros((num_rows, dense.shape[1]), dense.dtype)
    for rows, columns, values in bands:
        if columns.shape[1] == 1:
            product[rows] = values * dense.take(columns[:, 0], axis=0)
            continue
        chunk_size = 1 + _BYTES_GATHERED // (
            columns.shape[1] * dense.shape[1] * dense.itemsize
        )
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            product[rows[chunk]] = (
                values[chunk, None] @ dense.take(columns[chunk], axis=0)
            )[:, 0]
    return product


def compute_rbf_similarities(entries: tuple, num_rows: int, kernel: dict) -> np.ndarray:
    return LandmarkIndex(kernel).similarities(
        *compute_landmark_overlap(entries, num_rows, kernel)
    )


@dataclass
class Block:
    """Rows packed once and reused across passes. Scores and derivatives have one row per class.

    The design matrix columns are the `common` features, then the `rare` slots used in this block.
    Its rows are the block's `parts`, if any. `problem` identifies the fits that read the block.
    """

    problem: int
    design: tuple
    transposed: tuple
    labels: np.ndarray
    weights: np.ndarray
    common: np.ndarray
    rare: np.ndarray
    parts: Parts | None = field(default=None, kw_only=True)

    def row_weights(self, subsets: np.ndarray) -> np.ndarray:
        return self.weights

    def scores(self, weights: np.ndarray, subsets: np.ndarray) -> np.ndarray:
        scores = times(self.design, weights)
        if self.parts:
            return (
                np.ascontiguousarray(self.parts.holds.times(scores).T)
                * self.parts.scales
            )
        return np.ascontiguousarray(scores.T)

    def feature_sums(
        self, coeffs: np.ndarray, subsets: np.ndarray, power: int
    ) -> np.ndarray:
        """Sum `x^power * coeff` per feature. Most rows soon clear the margin and contribute 0."""
        num_rows = len(self.labels)
        num_features = self.transposed[0]
        is_sparse = (
            np.count_nonzero(nonzero := coeffs != 0, axis=1)
            < _MOST_SHARE_PICKED * num_rows
        )
        is_sparse &= num_rows >= _FEWEST_ROWS_TO_PICK_FROM
        if self.parts:
            return times(
                _elementwise_power(self.transposed, power),
                self.parts.sums(coeffs, is_sparse, power),
            )
        sums = np.empty((num_features, len(coeffs)), coeffs.dtype)
        if is_sparse.any():
            class_indices, rows = np.divmod(
                np.flatnonzero(nonzero[is_sparse]), num_rows
            )
            selected = (
                rows,
                class_indices,
                coeffs[np.flatnonzero(is_sparse)[class_indices], rows],
            )
            sums[:, is_sparse] = _sum_selected_terms(
                self.design, selected, (num_features, is_sparse.sum()), power
            )
        if not is_sparse.all():
            dense_coeffs = coeffs[~is_sparse] if is_sparse.any() else coeffs
            sums[:, ~is_sparse] = times(
                _elementwise_power(self.transposed, power),
                np.ascontiguousarray(dense_coeffs.T),
            )
        return sums


@dataclass
class SharedBlock(Block):
    """A block shared by several training subsets. Rows have zero weight outside their subsets.

    A subset's design matrix is the shared one with columns multiplied by its `ratios` and rows by
    its `scales`. The raw `counts` are left unscaled.
    """

    ratios: np.ndarray
    scales: np.ndarray
    counts: np.ndarray
    count_columns: np.ndarray

    def row_weights(self, subsets: np.ndarray) -> np.ndarray:
        return self.weights[subsets]

    def scores(self, weights: np.ndarray, subsets: np.ndarray) -> np.ndarray:
        scores = super().scores(weights * self.ratios.take(subsets, axis=1), subsets)
        scores *= self.scales[subsets]
        for column in self.count_columns:
            scores += (
                weights[column, :, None] * ((1 - self.scales) * self.counts)[subsets]
            )
        return scores

    def feature_sums(
        self, coeffs: np.ndarray, subsets: np.ndarray, power: int
    ) -> np.ndarray:
        sums = super().feature_sums(
            coeffs * self.scales[subsets] ** power, subsets, power
        )
        sums *= (self.ratios**power).take(subsets, axis=1)
        for column in self.count_columns:
            sums[column] = coeffs @ self.counts**power
        return sums


class TrainingRows:
    """A batch of labelled vectors, reweighted for each training subset.

    The `subsets` column flags the subsets a row belongs to. A rare term's `weights` hold its slot,
    followed by its IDF ratio for each subset.
    """

    def __init__(
        self, batch: pa.RecordBatch, vectorizer: Vectorizer, reweighting: Reweighting
    ):
        self._common_ratios = reweighting.ratios
        self.height = len(batch)
        self.width, self.subsets = reweighting.ratios.shape
        self.rows, self.columns, self._values, _, rare_weights, self._lengths = (
            vectorizer.entries_of(batch)
        )
        self.labels = batch["label"].to_numpy()
        subset_mask = batch["subsets"].flatten().to_numpy(zero_copy_only=False)
        self.inside = subset_mask.reshape(-1, self.subsets).T
        self._rare = rare_weights.reshape(-1, 1 + self.subsets)
        self._is_rare = self.columns >= self.width
        self._is_count = self.columns == reweighting.count_position

    def values(self, subset: int) -> np.ndarray:
        """Return the feature values reweighted for `subset`, with 0 for rows outside it."""
        scales = np.where(self._is_count, 1, self._scales(subset)[self.rows])
        return (
            self._values
            * self._ratios(subset)
            * scales
            * self.inside[subset, self.rows]
        )

    def kernel_rows(
        self, subset: int, class_weights: np.ndarray, kernel: dict
    ) -> list[KernelRows]:
        values, batches = self.values(subset), []
        weights = class_weights[subset, self.labels] * self.inside[subset]
        for start in range(0, self.height, _KERNEL_ROWS_PER_BATCH):
            end = min(start + _KERNEL_ROWS_PER_BATCH, self.height)
            batch_slice = slice(*np.searchsorted(self.rows, [start, end]))
            entries = (
                self.rows[batch_slice] - start,
                self.columns[batch_slice],
                values[batch_slice],
            )
            overlap = compute_landmark_overlap(entries, end - start, kernel)
            batches.append(
                KernelRows(*overlap, self.labels[start:end], weights[start:end])
            )
        return batches

    def term_block(self, class_weights: np.ndarray) -> Block:
        """Build a block, merging same-slot terms (which are adjacent) into their L2 norm."""
        slots = self.columns.astype(np.int64)
        slots[self._is_rare] = self._rare[:, 0]
        is_first = (np.diff(slots, prepend=-1) != 0) | (
            np.diff(self.rows, prepend=-1) != 0
        )
        norms = np.sqrt(np.bincount(np.cumsum(is_first) - 1, self._values**2))
        starts = np.flatnonzero(is_first)
        values = np.where(self._is_rare[starts], norms, self._values[starts])
        used_slots, first_indices, columns = np.unique(
            slots[starts], return_index=True, return_inverse=True
        )
        rows, columns, first_indices = (
            self.rows[starts],
            columns.astype(np.int32),
            starts[first_indices],
        )
        parts, (rows, columns, values) = self._in_parts(rows, columns, values)
        num_rows = len(parts.holders.places) if parts else self.height
        block_args = (
            build_sparse_matrix(
                rows, downcast_indices(columns, len(used_slots)), values, num_rows
            ),
            build_sparse_matrix(
                columns, downcast_indices(rows, num_rows), values, len(used_slots)
            ),
            downcast_indices(self.labels, class_weights.shape[1]),
            self._row_weights(class_weights),
            used_slots[used_slots < self.width],
            used_slots[used_slots >= self.width],
        )
        if self.subsets == 1:
            return Block(0, *block_args, parts=parts)
        ratios = np.stack(
            [self._ratios(i)[first_indices] for i in range(self.subsets)], axis=1
        )
        scales = np.stack([self._scales(i) for i in range(self.subsets)])
        counts = np.bincount(self.rows, self._values * self._is_count, self.height)
        if not len(count_columns := np.flatnonzero(self._is_count[first_indices])):
            counts = counts[:0]
        factors = (array.astype(np.float32) for array in (ratios, scales, counts))
        return SharedBlock(0, *block_args, *factors, count_columns, parts=parts)

    def _in_parts(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> tuple[Parts | None, tuple]:
        """Return shared parts and their entries, or the row entries if splitting saves little."""
        if self.height >= _FEWEST_ROWS_TO_SPLIT:
            unscaled = values * self._lengths[rows]
            (row_ids, part_ids), entries = split_into_parts(
                rows, columns, unscaled, self.height
            )
            if len(entries[0]) < _MOST_SHARE_IN_PARTS * len(rows):
                scales = (1 / self._lengths).astype(np.float32)
                return (
                    Parts(
                        SelectionMatrix.of(row_ids, part_ids),
                        SelectionMatrix.of(part_ids, row_ids),
                        scales,
                    ),
                    entries,
                )
        return None, (rows, columns, values.astype(np.float32))

    def _row_weights(self, class_weights: np.ndarray) -> np.ndarray:
        dtype = bool if (class_weights == 1).all() else np.float32
        return np.ascontiguousarray(class_weights[:, self.labels] * self.inside, dtype)

    def _ratios(self, subset: int) -> np.ndarray:
        ratios = self._common_ratios[np.where(self._is_rare, 0, self.columns), subset]
        ratios[self._is_rare] = self._rare[:, 1 + subset]
        return ratios

    def _scales(self, subset: int) -> np.ndarray:
        """Return the factors that L2-normalize each row's terms after applying the subset's IDF."""
        term_values = self._values * ~self._is_count
        old_sq_norms = np.bincount(self.rows, term_values**2, self.height)
        new_sq_norms = np.bincount(
            self.rows, (term_values * self._ratios(subset)) ** 2, self.height
        )
        return np.sqrt(
            np.divide(
                old_sq_norms,
                new_sq_norms,
                out=np.ones(self.height),
                where=new_sq_norms > 0,
            )
        )


def split_by_fit(array: np.ndarray, fits: Sequence[Fit], axis: int) -> list[np.ndarray]:
    """Split an array into one view per fit along `axis`, which spans the classes of all `fits`."""
    return np.split(array, np.cumsum([len(fit.classes) for fit in fits])[:-1], axis)


def compute_loss_totals(
    block: Block, fits: Sequence[Fit], weights: np.ndarray, with_curvature: bool
) -> tuple[list[float], np.ndarray]:
    """Aggregate loss and gradient over a block for `fits`, whose `weights` are column-stacked.

    Returns each fit's loss and gradient, the per-feature sum of `x * slope`. `with_curvature` adds
    the sums of `x * curvature` and `x^2 * curvature`. Matrix products are shared across fits.
    """
    if not block.parts:
        return _compute_batch_loss_totals(block, fits, weights, with_curvature)
    offsets = np.cumsum([0, *(len(fit.classes) for fit in fits)])
    batch_ids = offsets[:-1] * len(block.labels) // _SCORES_PER_BATCH
    losses, sums = [], []
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(fits)]
    ):
        batch_weights = np.ascontiguousarray(weights[:, offsets[start] : offsets[end]])
        batch_losses, batch_sums = _compute_batch_loss_totals(
            block, fits[start:end], batch_weights, with_curvature
        )
        losses += batch_losses
        sums.append(batch_sums)
    return losses, np.concatenate(sums, axis=2)


def _compute_batch_loss_totals(
    block: Block, fits: Sequence[Fit], weights: np.ndarray, with_curvature: bool
) -> tuple[list[float], np.ndarray]:
    subsets = np.array([fit.subset for fit in fits for _ in fit.classes])
    scores = block.scores(weights[:-1], subsets) + weights[-1, :, None]
    loss_terms = map(
        partial(_compute_loss_and_derivatives, labels=block.labels),
        fits,
        split_by_fit(scores, fits, 0),
    )
    row_weights = np.broadcast_to(block.row_weights(subsets), scores.shape)
    weighted_terms = np.empty((2 + with_curvature, *scores.shape), scores.dtype)
    fit_views = split_by_fit(row_weights, fits, 0), split_by_fit(
        weighted_terms, fits, 1
    )
    for fit_terms, fit_row_weights, fit_outputs in zip(
        loss_terms, *fit_views, strict=True
    ):
        for output in fit_outputs:
            np.multiply(next(fit_terms), fit_row_weights, out=output)
    losses, slopes = weighted_terms[:2]
    aggregations = [
        (slopes, 1),
        *((curvatures, power) for curvatures in weighted_terms[2:] for power in (1, 2)),
    ]
    sums = np.empty((len(aggregations), *weights.shape), slopes.dtype)
    for total, (coeffs, power) in zip(sums, aggregations, strict=True):
        total[:-1], total[-1] = block.feature_sums(coeffs, subsets, power), coeffs.sum(
            axis=1
        )
    return [
        fit_losses.sum(dtype=np.float64) for fit_losses in split_by_fit(losses, fits, 0)
    ], sums


def compute_member_scores(
    entries: SparseEntries, models: list, kernel: dict | None
) -> list[np.ndarray]:
    """Compute the rows' class scores for each `(kind, weights)` pair in `models`.

    A term's `rare_weights` hold its weights for every model and class.
    """
    rows, columns, values, num_rows, rare_weights, _ = entries
    coo_entries = (rows, columns, values)
    rare_weights = rare_weights.reshape(-1, len(models), models[0][1].shape[1])
    similarities = kernel and compute_rbf_similarities(coo_entries, num_rows, kernel)
    design = None
    scores = []
    for model_index, (kind, weights) in enumerate(models):
        if kind == KERNEL_SVM and kernel:
            scores.append(
                similarities @ (kernel["projection"] @ weights[:-1]) + weights[-1]
            )
            continue
        if design is None:
            local_columns = _reindex_rare_columns(
                columns, len(weights) - 1, np.arange(len(rare_weights))
            )
            design = build_sparse_matrix(rows, local_columns, values, num_rows)
        scores.append(
            times(design, np.vstack([weights[:-1], rare_weights[:, model_index]]))
            + weights[-1]
        )
    return scores


def probabilities(
    kind: str, scores: np.ndarray, sigmoids: np.ndarray | None
) -> np.ndarray:
    """Convert an ensemble member's scores to class probabilities, applying any calibration."""
    if sigmoids is not None:
        return _softmax(-np.logaddexp(0, -(scores * sigmoids[:, 0] + sigmoids[:, 1])))
    return (
        _margins_to_probabilities(scores)
        if kind in (LINEAR_SVM, KERNEL_SVM)
        else _softmax(scores)
    )


def stack_by_row(matrices: list[np.ndarray]) -> pa.Array:
    """Build a nested Arrow array whose element `i` lists row `i` of each matrix."""
    nested = pa.array(np.stack(matrices, axis=1).ravel())
    for length in (matrices[0].shape[1], len(matrices)):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, length, np.int32), nested
        )
    return nested


def _sum_selected_terms(
    design: tuple, selected: tuple, shape: tuple, power: int
) -> np.ndarray:
    """Sum `x^power * coeff` per feature and class over the selected (row, class, coeff) entries."""
    (num_rows, bands), (rows, class_indices, coeffs) = design, selected
    positions, offsets = np.full(num_rows, -1), [0]
    for band_rows, _, _ in bands:
        positions[band_rows] = np.arange(offsets[-1], offsets[-1] + len(band_rows))
        offsets.append(offsets[-1] + len(band_rows))
    order = np.argsort(positions := positions[rows])
    indices_by_band = np.split(order, np.searchsorted(positions[order], offsets[:-1]))[
        1:
    ]
    flat_indices = [np.zeros(0, np.int64)]
    contributions = [np.zeros(0)]
    for (_, columns, values), start, indices in zip(
        bands, offsets[:-1], indices_by_band, strict=True
    ):
        if len(local_rows := positions[indices] - start):
            flat_indices.append(
                (
                    columns[local_rows].astype(np.int64) * shape[1]
                    + class_indices[indices, None]
                ).ravel()
            )
            contributions.append(
                (values[local_rows] ** power * coeffs[indices, None]).ravel()
            )
    sums = np.bincount(
        np.concatenate(flat_indices), np.concatenate(contributions), shape[0] * shape[1]
    )
    return sums.reshape(shape)


def _reindex_rare_columns(
    columns: np.ndarray, num_common: int, rare_indices: np.ndarray
) -> np.ndarray:
    """Reindex the rare columns so that they follow the common ones."""
    local_columns = columns.copy()
    local_columns[columns >= num_common] = num_common + rare_indices
    return local_columns.astype(np.int32, copy=False)


def _compute_loss_and_derivatives(
    fit: Fit, scores: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the loss and its first two derivatives. `scores` has one row per class."""
    is_class = labels == np.array(fit.classes, labels.dtype)[:, None]
    if fit.kind == BINARY_LOGISTIC:
        signs = np.float32(2) * is_class - 1
        losses = np.maximum(-signs * scores, 0) + np.log1p(np.exp(-np.abs(scores)))
        error_probs = -np.expm1(-losses)
        yield from (losses, -signs * error_probs)
        # Halve the curvature so that step sizes match those of a two-class softmax.
        yield error_probs * (1 - error_probs) / 2
    elif fit.kind == LOGISTIC:
        shifted = scores - scores.max(axis=0)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=0))
        probs = np.exp(log_probs)
        yield from (-log_probs * is_class, probs - is_class)
        yield probs * (1 - probs)
    else:
        signs = np.float32(2) * is_class - 1
        hinge = np.maximum(0, 1 - signs * scores)
        yield from (hinge**2, -2 * signs * hinge)
        yield np.float32(2) * (hinge > 0)


def _elementwise_power(design: tuple, power: int) -> tuple:
    if power == 1:
        return design
    return design[0], [
        (rows, columns, values**power) for rows, columns, values in design[1]
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert squared-hinge margins to class probabilities.

    The margin estimates `2p - 1` (Zhang, 2004), so it needs no calibration. The small softmax term
    preserves the class ranking where the estimate is clipped to 0 or 1.
    """
    probs = np.clip((margins + 1) / 2, 0, 1) + 1e-6 * _softmax(margins)
    return probs / probs.sum(axis=1, keepdims=True)
