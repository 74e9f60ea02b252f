"""Fits that share training rows match independent fits while using less compute and storage."""

from __future__ import annotations

import pickle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tests.support import collect_rows
from tests.test_learning import TEXT, examples
from threatsift import runtime
from threatsift.ml import blocks, descent, lbfgs, vote
from threatsift.ml.blocks import KERNEL_SVM, LINEAR_SVM, LOGISTIC, NAIVE_BAYES
from threatsift.ml.features import BROADCAST_TERMS_SETTING, TextFeatures
from threatsift.ml.training import VoteRecipe
from threatsift.ml.vote import EnsembleMember
from threatsift.runtime import get_shared_folder


@pytest.fixture
def packed(monkeypatch):
    """Capture the training blocks passed to the optimizer during a test."""
    captured_blocks = []

    def spy_descend_together(spark, problems, max_passes):
        captured_blocks.extend(
            block for problem in problems.values() for block in problem.blocks.collect()
        )
        return descent.descend_together(spark, problems, max_passes)

    monkeypatch.setattr(vote, "descend_together", spy_descend_together)
    return captured_blocks


def add_unique_words(df):
    """Append two row-specific words to each text, repeating the second one."""
    augmented_text = F.format_string("%1$s a%2$d b%2$d b%2$d", "logs", "ingest_seq")
    return df.withColumn("logs", augmented_text)


def member_probabilities(classifier, df) -> np.ndarray:
    return np.array(collect_rows(classifier.score(df), "member_probabilities"))


def test_overlapping_training_sets_pack_each_row_once(spark, packed):
    subsets = [F.col("ingest_seq") % 5 != fold for fold in range(-1, 5)]
    VoteRecipe(TEXT, False, (EnsembleMember(LINEAR_SVM, 0.1),)).fit_each(
        examples(spark, 3), subsets
    )
    assert sum(len(block.labels) for block in packed) == 90


@pytest.mark.parametrize("max_terms", [None, 4])
def test_jointly_fitted_subset_matches_independent_fit(spark, settings, max_terms):
    train_df = add_unique_words(examples(spark, 3))
    subset_filter = F.col("fold") == 0
    members = tuple(
        EnsembleMember(kind, 0.1)
        for kind in (LINEAR_SVM, KERNEL_SVM, NAIVE_BAYES, LOGISTIC)
    )
    text_features = TextFeatures("logs", max_terms=max_terms, with_count=True)
    recipe = VoteRecipe(text_features, True, members, 1e-6)
    expected = member_probabilities(
        recipe.fit(train_df.filter(subset_filter)), train_df
    )

    settings({BROADCAST_TERMS_SETTING: "40"})
    _, subset_classifier = recipe.fit_each(train_df, [F.lit(True), subset_filter])
    np.testing.assert_allclose(
        member_probabilities(subset_classifier, train_df), expected, atol=2e-3
    )


def test_single_document_terms_are_merged_for_fitting_but_keep_separate_weights(
    spark, settings, packed
):
    train_df = add_unique_words(examples(spark, 2))
    single_term_df = train_df.withColumn(
        "logs", F.expr("concat(if(fold = 0, 'a', 'b'), ingest_seq)")
    )
    recipe = VoteRecipe(
        TextFeatures("logs"), False, (EnsembleMember(LOGISTIC, 1.0),), 1e-6
    )
    expected = member_probabilities(recipe.fit(train_df), single_term_df)

    settings({BROADCAST_TERMS_SETTING: "10"})
    sharded_classifier = recipe.fit(train_df)
    assert (sharded_classifier.vote.rare.count(), len(packed[-1].rare)) == (180, 90)
    np.testing.assert_allclose(
        member_probabilities(sharded_classifier, single_term_df), expected, atol=1e-4
    )


def test_kernel_fit_does_not_shuffle_blocks_above_broadcast_limit(
    spark, settings, monkeypatch
):
    settings({BROADCAST_TERMS_SETTING: "4"})
    monkeypatch.delattr(descent, "_ShardedPasses")
    classifier = VoteRecipe(TEXT, False, (EnsembleMember(KERNEL_SVM, 0.1),)).fit(
        examples(spark, 3)
    )
    assert classifier.vote.rare.count() == 6


def test_kernel_fit_caches_sparse_rows_and_converges_in_few_passes(
    spark, settings, monkeypatch
):
    cached_blocks, original_persist = [], RDD.persist

    def spy_persist(rdd, storage_level):
        cached_blocks.extend(rdd.collect())
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    settings({vote.MAX_PASSES_SETTING: "15"})
    VoteRecipe(TEXT, False, (EnsembleMember(KERNEL_SVM, 50.0),), 1e-6).fit(
        examples(spark, 3, 5_000)
    )
    assert 0 < len(pickle.dumps(cached_blocks)) / 5_000 < 100


def test_naive_bayes_derives_class_totals_from_term_sums(spark, settings, monkeypatch):
    settings({BROADCAST_TERMS_SETTING: "4"})
    monkeypatch.delattr(vote.VotingTrainer, "_totals")
    naive_bayes = EnsembleMember(NAIVE_BAYES, 0.5)
    model = VoteRecipe(TEXT, False, (naive_bayes,)).fit(examples(spark, 3)).vote
    weights = [
        *model.weights[naive_bayes][:-1],
        *(row.weights for row in model.rare.collect()),
    ]
    np.testing.assert_allclose(np.exp(weights).sum(axis=0), 1)


def test_fit_leaves_only_weights_in_shared_folder(spark, settings, monkeypatch):
    settings({BROADCAST_TERMS_SETTING: "4"})
    monkeypatch.setattr(descent, "_PASSES_PER_CHECKPOINT", 2)
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    VoteRecipe(TEXT, False, (EnsembleMember(LINEAR_SVM, 0.1),), 0.1).fit(
        examples(spark, 2)
    )
    new_files = set(shared_dir.rglob("part-*")) - existing_files
    assert new_files and all("rare-weights" in str(file) for file in new_files)


def test_scoring_with_rare_terms_evaluates_input_once(spark, settings):
    settings({BROADCAST_TERMS_SETTING: "4"})
    train_df = examples(spark, 2)
    udf_calls = spark.sparkContext.accumulator(0)
    classifier = VoteRecipe(TEXT, False, (EnsembleMember(NAIVE_BAYES, 1.0),)).fit(
        train_df
    )
    counting_udf = F.udf(lambda text: udf_calls.add(1) or text).asNondeterministic()
    scored_df = classifier.score(train_df.withColumn("logs", counting_udf("logs")))
    assert len(scored_df.collect()) == udf_calls.value == 90


@pytest.mark.parametrize("power", [1, 2])
def test_feature_sums_skip_rows_outside_the_margin(monkeypatch, power):
    rng = np.random.default_rng(0)
    operand_widths = []
    original_times = blocks.times
    matrix = rng.random((10_000, 12)) * (rng.random((10_000, 12)) < 0.2)
    coefficients = rng.normal(size=(4, 10_000)) * (
        rng.random((4, 10_000)) < [[0.01], [1], [0], [0.02]]
    )
    (rows, columns), values = np.nonzero(matrix), matrix[matrix > 0]
    design_matrices = blocks.build_sparse_matrix(
        rows, columns, values, 10_000
    ), blocks.build_sparse_matrix(columns, rows, values, 12)
    block = blocks.Block(
        0, *design_matrices, np.zeros(10_000), np.ones(10_000), np.arange(12), rows[:0]
    )
    monkeypatch.setattr(
        blocks,
        "times",
        lambda x, y: operand_widths.append(y.shape[1]) or original_times(x, y),
    )
    np.testing.assert_allclose(
        block.feature_sums(coefficients, None, power), (coefficients @ matrix**power).T
    )
    assert operand_widths == [1]


def test_serialized_shard_does_not_duplicate_lbfgs_history():
    optimizer = descent.LbfgsOptimizer(1.0, 1, 1e-12)
    shard = descent.WeightShard(optimizer, 5_000)
    size_ratios = []
    curvatures = np.linspace(1, 1_000, 5_001)[:, None]
    for _ in range(15):
        residuals = shard.trial - 1
        inner_products = shard.observe(
            np.stack([curvatures * residuals, 0 * curvatures, 0 * curvatures])
        )
        size_ratios.append(len(pickle.dumps(shard)) / shard.trial.nbytes)
        shard.apply(
            optimizer.advance((curvatures * residuals**2).sum() / 2, inner_products)
        )
    assert 20 < max(size_ratios) < 32


@pytest.fixture
def widths(monkeypatch):
    """Capture the number of weights per term evaluated in each sharded pass during a test."""
    captured_widths = []
    original_run = descent._ShardedPasses.run

    def spy_run(passes, trials, pass_number):
        captured_widths.extend(weights.shape[1] for _, weights in trials.values())
        return original_run(passes, trials, pass_number)

    monkeypatch.setattr(descent._ShardedPasses, "run", spy_run)
    return captured_widths


def test_shards_store_one_weight_per_term_for_binary_classification(
    spark, settings, widths
):
    train_df = examples(spark, 2)
    recipe = VoteRecipe(TEXT, False, (EnsembleMember(LOGISTIC, 1.0),), 1e-6)
    expected = member_probabilities(recipe.fit(train_df), train_df)

    settings({BROADCAST_TERMS_SETTING: "4"})
    np.testing.assert_allclose(
        member_probabilities(recipe.fit(train_df), train_df), expected, atol=2e-4
    )
    assert set(widths) == {1}


def test_inner_products_avoid_pairwise_scans_of_large_history(monkeypatch):
    left, right = np.random.default_rng(0).random((2, 5, 40_001, 2), np.float32)
    expected = np.einsum("afc,bfc->ab", left[1:].astype(float), right)
    monkeypatch.delattr(np, "einsum")
    np.testing.assert_allclose(
        lbfgs._inner_products(left[1:], right), expected, rtol=1e-6
    )


def test_fits_with_many_rare_terms_are_batched_and_match_unbatched_results(
    spark, settings, monkeypatch, widths
):
    settings({BROADCAST_TERMS_SETTING: "40"})
    train_df = add_unique_words(examples(spark, 3))
    members = tuple(EnsembleMember(LINEAR_SVM, c) for c in (0.01, 0.02, 0.03, 0.04))
    recipe = VoteRecipe(TextFeatures("logs"), False, members, 0.1)
    batched_probabilities = member_probabilities(recipe.fit(train_df), train_df)
    assert max(widths) == 9

    monkeypatch.setattr(descent, "_FEWEST_FITS_PER_PASS", 12)
    np.testing.assert_allclose(
        batched_probabilities,
        member_probabilities(recipe.fit(train_df), train_df),
        atol=1e-5,
    )
    assert max(widths) == 12


def test_shard_retains_only_weights_after_convergence():
    optimizer = descent.LbfgsOptimizer(1.0, 1, 1e-3)
    shard = descent.WeightShard(optimizer, 5_000)
    curvatures = np.linspace(1, 10, 5_001)[:, None]
    while not optimizer.done:
        residuals = shard.trial - 1
        inner_products = shard.observe(
            np.stack([curvatures * residuals, 0 * curvatures, 0 * curvatures])
        )
        shard.apply(
            optimizer.advance((curvatures * residuals**2).sum() / 2, inner_products)
        )
    np.testing.assert_allclose(
        shard.best[:-1], (curvatures / (1 + curvatures))[:-1], atol=0.01
    )
    assert len(pickle.dumps(shard)) < 1.1 * shard.best.nbytes


def test_rare_term_join_tables_are_deleted_before_optimization(
    spark, settings, monkeypatch
):
    settings({BROADCAST_TERMS_SETTING: "4"})
    written_paths = []
    remaining_dirs = []
    original_stored_at = runtime.stored_at

    def spy_stored_at(df, path):
        written_paths.append(Path(urlparse(path).path))
        return original_stored_at(df, path)

    def spy_descend_together(*args):
        remaining_dirs.extend(
            table_path.parent.name
            for table_path in written_paths
            if table_path.exists()
        )
        return descent.descend_together(*args)

    monkeypatch.setattr(runtime, "stored_at", spy_stored_at)
    monkeypatch.setattr(vote, "descend_together", spy_descend_together)
    VoteRecipe(TEXT, False, (EnsembleMember(NAIVE_BAYES, 1.0),)).fit(examples(spark, 2))
    table_names = [
        name.removeprefix("threatsift-").rpartition("-")[0] for name in remaining_dirs
    ]
    assert (table_names.count("terms"), table_names.count("rare-cells")) == (1, 0)
