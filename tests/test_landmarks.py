"""Tests comparing RBF similarities to landmarks with the dense kernel formula."""

from __future__ import annotations

import numpy as np
import pytest

from threatsift.ml import blocks


@pytest.mark.parametrize(
    "shares", [[0.9] * 5 + [0.01] * 300, [0.01] * 50, [1.0] * 3, [0.0] * 3]
)
def test_rbf_similarities_are_exact_without_gathering_all_landmarks_per_term(
    monkeypatch, shares
):
    rng = np.random.default_rng(0)
    shape = (400, len(shares))
    matrix = rng.random(shape) * (rng.random(shape) < shares)
    matrix[-1] = 0
    active_columns = np.flatnonzero(matrix[:60].any(axis=0))
    kernel = {
        "gamma": 0.7,
        "columns": active_columns,
        "landmarks": matrix[:60, active_columns].T,
    }
    expected = np.exp(-0.7 * np.square(matrix[:, None] - matrix[:60]).sum(axis=2))

    monkeypatch.delattr(blocks, "times")
    coo_entries = (*np.nonzero(matrix), matrix[matrix > 0])
    np.testing.assert_allclose(
        blocks.compute_rbf_similarities(coo_entries, 400, kernel), expected, rtol=1e-12
    )
