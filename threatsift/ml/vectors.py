"""Build TF-IDF vectors per batch in the task that consumes them, so they are never persisted."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatsift.functions.term_counts import TermCounts, count_terms, get_parent_indices

# Input columns for `Vectorizer.entries`.
VECTOR_INPUTS = ("_tokens", "_count", "_cells")


class SparseEntries(NamedTuple):
    """A sparse matrix of `height` rows in coordinate (COO) format.

    `rare_weights` holds the weights of the rare columns. If the rows are L2-normalized, `lengths`
    holds the norms that their term values were divided by.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    rare_weights: np.ndarray
    lengths: np.ndarray | None = None


@dataclass(frozen=True)
class Vectorizer:
    """A TF-IDF vectorizer holding the common `terms`, ordered by position, and their `idf`."""

    terms: pa.Array
    idf: np.ndarray
    longest: int
    with_count: bool

    def entries(
        self, tokens: pa.ListArray, count: pa.Array, rare_terms: pa.ListArray
    ) -> SparseEntries:
        """Vectorize a batch. `rare_terms` holds each occurrence's `position`, `idf` and `weights`."""
        if count.null_count:
            raise ValueError("The count feature must not be null")
        (term_counts, positions), num_rows = self._looked_up(tokens), len(tokens)
        is_common = positions >= 0
        rows = term_counts.rows[is_common]
        columns = positions[is_common]
        position_order = np.argsort(rows << 32 | columns)
        rows = rows[position_order]
        columns = columns[position_order]
        values = term_counts.repeats[is_common][position_order] * self.idf[columns]
        rare_rows, rare_columns, rare_values, rare_weights = _rare_entries(rare_terms)

        sum_squares = np.bincount(rows, values**2, num_rows)
        norms = np.sqrt(sum_squares + np.bincount(rare_rows, rare_values**2, num_rows))
        norms[norms == 0] = 1
        count_rows = np.flatnonzero(counts := count.to_numpy())
        values = np.r_[
            values / norms[rows], counts[count_rows], rare_values / norms[rare_rows]
        ]
        columns = np.r_[
            columns, np.full(len(count_rows), len(self.terms)), rare_columns
        ]
        rows = np.r_[rows, count_rows, rare_rows].astype(np.int32)
        row_order = np.argsort(rows, kind="stable")
        return SparseEntries(
            rows[row_order],
            columns[row_order],
            values[row_order],
            num_rows,
            rare_weights,
            norms,
        )

    def entries_of(self, batch: pa.RecordBatch) -> SparseEntries:
        return self.entries(*(batch[name] for name in VECTOR_INPUTS))

    def other_terms(self, tokens: pa.ListArray) -> pa.ListArray:
        """Return each row's occurrences of terms outside the common vocabulary."""
        term_counts, positions = self._looked_up(tokens)
        unmatched_indices = np.repeat(
            np.arange(len(positions)), term_counts.repeats * (positions < 0)
        )
        offsets = np.searchsorted(
            term_counts.rows[unmatched_indices], np.arange(len(tokens) + 1)
        )
        terms = term_counts.terms.take(term_counts.places[unmatched_indices])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), terms)

    def _looked_up(self, tokens: pa.ListArray) -> tuple[TermCounts, np.ndarray]:
        term_counts = count_terms(tokens, self.longest)
        positions = pc.index_in(term_counts.terms, self.terms).fill_null(-1).to_numpy()
        return term_counts, positions[term_counts.places]


def _rare_entries(rare_terms: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, position, summed IDF and weights of each distinct rare term per row."""
    rows, (positions, idf, weights) = (
        get_parent_indices(rare_terms),
        rare_terms.flatten().flatten(),
    )
    order = np.lexsort((positions := positions.to_numpy(), rows))
    starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(positions[order], prepend=-1)
    )
    first_indices = order[starts]
    counts = np.diff(starts, append=len(rows))
    values = idf.to_numpy()[first_indices] * counts
    return (
        rows[first_indices],
        positions[first_indices],
        values,
        weights.take(first_indices).flatten().to_numpy(),
    )
