"""Compare blocks factored into sums of shared parts with unfactored blocks on synthetic requests."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest

from threatsift.functions.term_counts import count_terms
from threatsift.ml import blocks
from threatsift.ml.blocks import LINEAR_SVM, LOGISTIC, Fit, Reweighting, TrainingRows
from threatsift.ml.vectors import Vectorizer

NUM_ROWS = 8_000
CELL_TYPE = pa.struct(
    {"position": pa.int64(), "idf": pa.float64(), "weights": pa.list_(pa.float64())}
)


def requests(num_subsets: int) -> TrainingRows:
    """Generate requests from many clients to a few pages, including repeated tokens and empty rows."""
    rng = np.random.default_rng(0)
    pages = [[f"w{word_id}" for word_id in rng.integers(30, size=12)] for _ in range(9)]
    documents = [
        [*pages[i % 9], *(f"c{client_id}" for client_id in rng.integers(200, size=2))]
        for i in range(NUM_ROWS)
    ]
    tokens = pa.array([None, *documents[2:], []])
    terms = count_terms(tokens, 1).terms
    batch = {
        "_tokens": tokens,
        "_count": rng.integers(50, size=NUM_ROWS)
        * (rng.random(NUM_ROWS) < 0.05).astype(float),
        "_cells": pa.array([[]] * NUM_ROWS, pa.list_(CELL_TYPE)),
        "label": rng.integers(3, size=NUM_ROWS, dtype=np.int32),
        "subsets": (rng.random((NUM_ROWS, num_subsets)) < 0.8).tolist(),
    }
    ratios = np.ones((len(terms) + 1, num_subsets))
    ratios[:-1, 1:] += rng.random((len(terms), num_subsets - 1))
    vectorizer = Vectorizer(terms, 1 + rng.random(len(terms)), 1, True)
    return TrainingRows(
        pa.record_batch(batch), vectorizer, Reweighting(ratios, len(terms))
    )


def test_terms_shared_across_rows_are_stored_once():
    assert len(pickle.dumps(requests(1).term_block(np.ones((1, 3))))) / NUM_ROWS < 50


@pytest.mark.parametrize("subsets", [1, 4])
def test_factored_block_matches_unfactored_losses_and_sums(monkeypatch, subsets):
    training_rows = requests(subsets)
    rng = np.random.default_rng(1)
    class_weights = 1 + rng.random((subsets, 3))
    factored_block = training_rows.term_block(class_weights)
    monkeypatch.setattr(blocks, "_FEWEST_ROWS_TO_SPLIT", NUM_ROWS + 1)
    unfactored_block = training_rows.term_block(class_weights)
    assert factored_block.parts and not unfactored_block.parts

    model_specs = [
        (LOGISTIC, (0, 1, 2)),
        *((LINEAR_SVM, (label,)) for label in range(3)),
    ]
    fits = [
        Fit(subset, kind, 1.0, classes)
        for subset in range(subsets)
        for kind, classes in model_specs
    ]
    weights = rng.normal(size=(len(unfactored_block.common) + 1, 6 * subsets))
    actual, expected = (
        blocks.compute_loss_totals(block, fits, weights, True)
        for block in (factored_block, unfactored_block)
    )
    np.testing.assert_allclose(actual[0], expected[0], rtol=1e-6)
    np.testing.assert_allclose(actual[1], expected[1], rtol=1e-5, atol=1e-4)


@pytest.mark.parametrize("shares", [[0.01, 1, 0], [0.02], [0]])
def test_factored_feature_sums_with_few_margin_violations(shares):
    training_rows = requests(1)
    rng = np.random.default_rng(2)
    coefficients = rng.normal(size=NUM_ROWS) * (rng.random(NUM_ROWS) < np.c_[shares])
    dense_matrix = np.zeros((NUM_ROWS, training_rows.width))
    dense_matrix[training_rows.rows, training_rows.columns] = training_rows.values(0)
    sums = training_rows.term_block(np.ones((1, 3))).feature_sums(
        coefficients * training_rows.inside, None, 2
    )
    np.testing.assert_allclose(
        sums, (coefficients @ dense_matrix**2).T, rtol=1e-5, atol=1e-5
    )


def test_unweighted_subsets_add_minimal_storage_per_row():
    one_subset_bytes, five_subset_bytes = (
        len(pickle.dumps(requests(n).term_block(np.ones((n, 3))))) for n in (1, 5)
    )
    scale_bytes, flag_bytes, count_bytes = 4, 1, 4
    assert (five_subset_bytes - one_subset_bytes) / NUM_ROWS < 5 * (
        scale_bytes + flag_bytes
    ) + count_bytes
