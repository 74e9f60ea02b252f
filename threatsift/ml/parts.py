"""Decompose a block's rows into sums of deduplicated parts, each stored and scored only once.

A part is either a single (term, value) entry or the group of all frequent entries in a row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Entries in at least this fraction of rows are frequent. This affects the parts, not their sums.
_FREQUENCY_THRESHOLD = 0.02
_ENTRIES_PER_BAND = 16_384


class SelectionMatrix(NamedTuple):
    """A sparse binary matrix. Each row is stored as one column of a band, located by `places`."""

    bands: list[np.ndarray]
    places: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray) -> SelectionMatrix:
        """Build from COO indices, padding similar-length rows into bands. No row may be empty."""
        lengths = np.bincount(rows)
        pad_idx = columns.max() + 1
        col_indices = np.r_[
            columns[np.argsort(downcast_indices(rows, len(lengths)), kind="stable")],
            pad_idx,
        ]
        col_indices = downcast_indices(col_indices, pad_idx)
        row_starts = np.cumsum(lengths) - lengths
        padded_lengths = lengths + -lengths % 2 ** np.maximum(
            np.log2(lengths).astype(int) - 2, 0
        )
        bands = []
        for length in np.unique(padded_lengths):
            bucket_rows = np.flatnonzero(padded_lengths == length)
            offsets = np.arange(length)[:, None]
            num_bands = min(
                len(bucket_rows), 1 + len(bucket_rows) * length // _ENTRIES_PER_BAND
            )
            for band_rows in np.array_split(bucket_rows, num_bands):
                bands.append(
                    col_indices[
                        np.where(
                            offsets < lengths[band_rows],
                            row_starts[band_rows] + offsets,
                            -1,
                        )
                    ]
                )
        return cls(
            bands,
            downcast_indices(
                np.argsort(np.argsort(padded_lengths, kind="stable")), len(lengths)
            ),
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        padded = np.empty((len(dense) + 1, dense.shape[1]), dense.dtype)
        padded[:-1], padded[-1] = dense, 0
        sums = [
            np.ones(len(band), dense.dtype)
            @ padded.take(band, axis=0).reshape(len(band), -1)
            for band in self.bands
        ]
        return (
            np.concatenate(sums).reshape(-1, dense.shape[1]).take(self.places, axis=0)
        )

    def sums_of_nonzero(self, left: np.ndarray, num_cols: int) -> np.ndarray:
        """Multiply `left` by this matrix of `num_cols` columns, skipping zero entries of `left`."""
        left_rows, rows = np.divmod(np.flatnonzero(left != 0), left.shape[1])
        order = np.argsort(positions := self.places[rows], kind="stable")
        band_starts = np.cumsum([0, *(band.shape[1] for band in self.bands[:-1])])
        entries_by_band = np.split(
            order, np.searchsorted(positions[order], band_starts[1:])
        )
        flat_indices, values = [], []
        for band, start, entry_idx in zip(
            self.bands, band_starts, entries_by_band, strict=True
        ):
            flat_indices.append(
                (
                    band[:, positions[entry_idx] - start]
                    + left_rows[entry_idx] * (num_cols + 1)
                ).ravel()
            )
            values.append(
                np.tile(left[left_rows[entry_idx], rows[entry_idx]], len(band))
            )
        sums = np.bincount(
            np.concatenate(flat_indices),
            np.concatenate(values),
            len(left) * (num_cols + 1),
        )
        return sums.reshape(len(left), -1)[:, :-1]


def split_into_parts(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[tuple, tuple]:
    """Factor row-sorted entries into a `(rows, parts)` mapping and `(parts, columns, values)`."""
    values = values.astype(np.float32)
    entry_ids = _dictionary_encode(
        pa.array(columns.astype(np.int64) << 32 | values.view(np.uint32))
    )
    is_frequent = (np.bincount(entry_ids) >= _FREQUENCY_THRESHOLD * num_rows)[entry_ids]
    end_offsets = (
        np.cumsum(np.bincount(rows[is_frequent], minlength=num_rows))
        * entry_ids.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(np.r_[0, end_offsets]),
        pa.py_buffer(entry_ids[is_frequent]),
    ]
    group_ids = _dictionary_encode(
        pa.Array.from_buffers(pa.large_binary(), num_rows, buffers)
    )

    part_ids = group_ids[rows]
    part_ids[~is_frequent] = (
        group_ids.max() + 1 + _dictionary_encode(pa.array(entry_ids[~is_frequent]))
    )
    mapping_rows = np.r_[np.arange(num_rows), rows[~is_frequent]]
    mapping_parts = np.r_[group_ids, part_ids[~is_frequent]]
    representative_rows = np.empty(mapping_parts.max() + 1, np.int64)
    representative_rows[mapping_parts] = mapping_rows
    is_representative = rows == representative_rows[part_ids]
    return (mapping_rows, mapping_parts), (
        part_ids[is_representative],
        columns[is_representative],
        values[is_representative],
    )


def downcast_indices(indices: np.ndarray, max_value: int) -> np.ndarray:
    return indices.astype(np.min_scalar_type(max_value))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
