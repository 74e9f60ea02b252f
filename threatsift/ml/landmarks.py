"""RBF similarities between a block's sparse rows and a kernel's landmarks."""

from __future__ import annotations

import numpy as np

from threatsift.ml.parts import downcast_indices

# Treat a column as dense if more than this fraction of (row, landmark) pairs have it in common.
_DENSE_TERM_THRESHOLD = 0.002


def compute_landmark_overlap(
    coo_entries: tuple, num_rows: int, kernel: dict
) -> tuple[tuple, np.ndarray]:
    """Return the entries in columns used by the landmarks, and each full row's squared norm.

    `coo_entries` must be sorted by row. The returned entries are a tuple of per-row entry counts,
    indices into the landmark columns, and values.
    """
    rows, columns, values = coo_entries
    is_shared = np.isin(columns, kernel["columns"])
    col_indices = np.searchsorted(kernel["columns"], columns[is_shared])
    row_nnz = np.bincount(rows[is_shared], minlength=num_rows)
    num_cols = len(kernel["columns"])
    entries = (
        downcast_indices(row_nnz, num_cols),
        downcast_indices(col_indices, num_cols),
        values[is_shared],
    )
    return entries, np.bincount(rows, values**2, num_rows)


class LandmarkIndex:
    """A kernel's landmarks, indexed by column.

    The few terms found in most rows and landmarks use a single dense matrix multiplication. Each
    remaining term is multiplied only with the few landmarks that contain it.
    """

    def __init__(self, kernel: dict):
        self._gamma = kernel["gamma"]
        landmarks = kernel["landmarks"]
        self._doubled = 2 * self._gamma * landmarks
        self._offsets = -self._gamma * np.einsum("fl,fl->l", landmarks, landmarks)
        columns, self._holders = np.nonzero(landmarks != 0)
        self._amounts = self._doubled[columns, self._holders]
        self._sizes = np.bincount(columns, minlength=len(landmarks))
        self._ends = np.cumsum(self._sizes)

    def similarities(self, entries: tuple, squared_norms: np.ndarray) -> np.ndarray:
        """Return `exp(-gamma * squared distance)` for each (row, landmark) pair.

        The arguments are the output of `compute_landmark_overlap`.
        """
        (row_nnz, columns, values), num_rows, num_landmarks = (
            entries,
            len(squared_norms),
            len(self._offsets),
        )
        rows = np.repeat(np.arange(num_rows), row_nnz)
        columns = columns.astype(np.intp)
        pair_counts = np.bincount(columns, minlength=len(self._sizes)) * self._sizes
        is_dense = pair_counts > _DENSE_TERM_THRESHOLD * num_rows * num_landmarks

        # The last two columns of `left` subtract the squared norms. Before they are set, the last
        # one serves as scratch space for entries in sparse columns.
        right = np.vstack(
            [
                self._doubled[is_dense],
                self._offsets,
                np.full(num_landmarks, -self._gamma),
            ]
        )
        left = np.zeros((num_rows, len(right)))
        num_cols = len(right)
        dense_indices = np.where(is_dense, np.cumsum(is_dense), num_cols) - 1
        left.ravel()[rows * num_cols + dense_indices[columns]] = values
        left[:, -2], left[:, -1] = 1, squared_norms
        exponents = left @ right

        sparse_idx = np.flatnonzero(~is_dense[columns])
        self._add_products(
            exponents, rows[sparse_idx], columns[sparse_idx], values[sparse_idx]
        )
        return np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)

    def _add_products(
        self,
        exponents: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> None:
        col_nnz = self._sizes[columns]
        match_indices = np.arange(col_nnz.sum()) + np.repeat(
            self._ends[columns] - np.cumsum(col_nnz), col_nnz
        )
        flat_indices = (
            np.repeat(rows * exponents.shape[1], col_nnz) + self._holders[match_indices]
        )
        products = np.repeat(values, col_nnz) * self._amounts[match_indices]
        # Without the views, arrays derived from unpickled data miss NumPy's `add.at` fast path.
        np.add.at(exponents.ravel().view(float), flat_indices, products.view(float))
