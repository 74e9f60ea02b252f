"""Tests for the sparse random forest against brute-force split search, using synthetic text."""

from __future__ import annotations

import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from tests.support import collect_rows
from tests.test_learning import examples
from threatsift.ml import forest, recipes
from threatsift.ml.classifier import Classifier
from threatsift.ml.vectors import SparseEntries


def test_large_vocabulary_forest_caches_compact_rows_and_round_trips(
    spark, monkeypatch, tmp_path
):
    cached_sizes, original_persist = [], RDD.persist

    def spy_persist(rdd, storage_level):
        cached_sizes.append(len(pickle.dumps(rdd.collect())))
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    logs_expr = "concat('page', id, ' kind', id % 3) as logs"
    df = spark.range(3_000).selectExpr(
        "id ingest_seq", logs_expr, "0L count", "int(id % 3) label"
    )
    classifier = recipes.web_forest((), max_depth=6).fit(df)
    assert len(classifier.pipeline.stages[0].vocabulary) == 5_000
    assert len(classifier.forest.splits) == 100 and max(cached_sizes) / 3_000 < 250

    classifier.save(spark, str(tmp_path))
    rescored_df = Classifier.load(spark, str(tmp_path)).score(df)
    assert collect_rows(rescored_df, "probabilities") == collect_rows(
        classifier.score(df), "probabilities"
    )
    assert collect_rows(rescored_df, "prediction") == collect_rows(df, "label")


def test_forest_is_independent_of_arrow_batch_size(spark, settings):
    df = examples(spark, 3)
    recipe = recipes.web_forest((), max_depth=3)
    expected = recipe.fit(df).forest
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    actual = recipe.fit(df).forest
    np.testing.assert_equal(
        [actual.splits, actual.shares], [expected.splits, expected.shares]
    )


def test_best_split_minimizes_gini_impurity_for_each_leaf():
    rng = np.random.default_rng(0)
    salt = np.uint64(12_345)
    class_weights = np.array([1, 2.5, 0.5])
    matrix = rng.integers(8, size=(400, 5)) * (
        rng.random((400, 5)) < [1, 0.5, 0.2, 0.1, 0]
    )
    labels = rng.integers(3, size=400)
    keys = rng.integers(2**64, size=400, dtype=np.uint64)
    leaves, row_class_counts = rng.integers(3, size=400), np.eye(3, dtype=int)[labels]
    row_class_counts *= forest._copies(keys, salt)[:, None]
    leaf_counts = np.array(
        [row_class_counts[leaves == leaf].sum(axis=0) for leaf in range(3)]
    )
    level_broadcast = SimpleNamespace(value={0: (salt, np.arange(5), leaf_counts)})

    def make_block(rows: slice):
        indices = np.nonzero(submatrix := matrix[rows])
        columns = forest._ColumnIndex.of(
            SparseEntries(*indices, submatrix[indices], len(submatrix), np.zeros(0))
        )
        return forest._Block(columns, labels[rows], keys[rows], [leaves[rows]])

    def gini_impurity(*child_masks: np.ndarray) -> float:
        weighted_counts = [
            row_class_counts[mask].sum(axis=0) * class_weights for mask in child_masks
        ]
        return sum(
            counts.sum() - (counts**2).sum() / counts.sum()
            for counts in weighted_counts
            if counts.any()
        )

    histograms = [
        dict(forest._build_histograms(level_broadcast, make_block(slice(n, None, 2))))[
            0
        ]
        for n in (0, 1)
    ]
    _, split_leaves, best_splits, right_counts = forest._find_best_splits(
        level_broadcast, class_weights, (0, forest._merge_histograms(*histograms))
    )
    new_leaves = make_block(slice(None)).columns.descend(
        leaves, np.c_[0 * split_leaves, split_leaves, best_splits, 3 + split_leaves]
    )
    for leaf in range(3):
        in_leaf = leaves == leaf
        split_masks = [
            column > threshold for column in matrix.T for threshold in range(8)
        ]
        min_impurity = min(
            gini_impurity(in_leaf & mask, in_leaf & ~mask) for mask in split_masks
        )
        assert gini_impurity(
            new_leaves == leaf, new_leaves == 3 + leaf
        ) == pytest.approx(min_impurity)
        assert (
            row_class_counts[new_leaves == 3 + leaf].sum(axis=0) == right_counts[leaf]
        ).all()
