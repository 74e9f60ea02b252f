"""Tests for distributed training against small dense reference solutions and on limited data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests.support import collect_rows
from threatsift.ml import recipes
from threatsift.ml.blocks import KERNEL_SVM, LINEAR_SVM, LOGISTIC, NAIVE_BAYES
from threatsift.ml.classifier import Classifier
from threatsift.ml.features import (
    BROADCAST_TERMS_SETTING,
    DEFAULT_BROADCAST_TERMS,
    TextFeatures,
)
from threatsift.ml.training import MLlibRecipe, VoteRecipe
from threatsift.ml.validation import cross_validate, tune_voting_classifier
from threatsift.ml.vote import MAX_PASSES_SETTING, EnsembleMember
from threatsift.runtime import create_literal_df

SCHEMA = "ingest_seq long, logs string, count long, label int, fold int"
TEXT = TextFeatures("logs", with_count=True)
TIGHT_TOLERANCE = 1e-9


def examples(spark, num_classes: int, num_rows: int = 90):
    """Generate noisy texts with label-correlated tokens and one token identifying the fold."""
    rng, rows = random.Random(num_classes), []
    for seq in range(num_rows):
        label, fold = seq % num_classes, seq % 4 // 2
        words = [
            f"w{rng.choice([label, rng.randrange(8)])}" for _ in range(rng.randrange(4))
        ]
        rows.append(
            (
                seq,
                " ".join([*words, f"fold{fold}"]),
                rng.randrange(2 + label),
                label,
                fold,
            )
        )
    return create_literal_df(spark, rows, SCHEMA)


def to_dense_arrays(classifier: Classifier, df) -> tuple[np.ndarray, np.ndarray]:
    vectors_df = classifier.pipeline.transform(classifier.text.with_terms(df))
    arrays_df = vectors_df.select(
        "ingest_seq", "label", vector_to_array("features").alias("x")
    )
    return np.array(collect_rows(arrays_df, "x")), np.array(
        collect_rows(arrays_df, "label")
    )


def solve_newton(features: np.ndarray, loss_derivatives) -> np.ndarray:
    """Minimize `|w|^2 / 2 + loss` with an unregularized intercept and return the decision scores."""
    design = np.c_[features, np.ones(len(features))]
    penalty = np.diag([*[1.0] * features.shape[1], 1e-12])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        gradient, curvature = loss_derivatives(design @ weights)
        hessian = penalty + design.T * curvature @ design
        weights -= np.linalg.solve(hessian, penalty @ weights + design.T @ gradient) / 2
    return design @ weights


def svm_probabilities(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    def fit_margins(targets: np.ndarray) -> np.ndarray:
        return solve_newton(
            features,
            lambda s: (
                -2 * targets * np.maximum(0, 1 - targets * s),
                2 * (targets * s < 1),
            ),
        )

    scores = np.clip(
        [(fit_margins(2.0 * (labels == n) - 1) + 1) / 2 for n in range(3)], 0, 1
    ).T
    return scores / scores.sum(axis=1, keepdims=True)


def test_binary_logistic_regression_converges_to_optimum(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    df = examples(spark, 2)
    classifier = VoteRecipe(
        TEXT, False, (EnsembleMember(LOGISTIC, 1.0),), TIGHT_TOLERANCE
    ).fit(df)
    features, labels = to_dense_arrays(classifier, df)

    def sigmoid(scores):
        return 1 / (1 + np.exp(-scores))

    scores = solve_newton(
        features, lambda s: (sigmoid(s) - labels, sigmoid(s) * sigmoid(-s))
    )
    actual = np.array(collect_rows(classifier.score(df), "probabilities"))
    np.testing.assert_allclose(actual[:, 1], sigmoid(scores), rtol=1e-3)


def test_ensemble_members_match_dense_solutions_after_save_and_load(spark, tmp_path):
    df = examples(spark, 3)
    members = (
        EnsembleMember(LINEAR_SVM, 1.0),
        EnsembleMember(KERNEL_SVM, 1.0),
        EnsembleMember(NAIVE_BAYES, 0.5),
    )
    VoteRecipe(TEXT, False, members, TIGHT_TOLERANCE).fit(df).save(spark, str(tmp_path))
    classifier = Classifier.load(spark, str(tmp_path))
    features, labels = to_dense_arrays(classifier, df)

    # The dataset is small enough that every row is a landmark, so the kernel is exact.
    squared_distances = ((features[:, None] - features) ** 2).sum(axis=2)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.exp(-squared_distances / (features.shape[1] * features.var()))
    )
    counts = np.array([features[labels == n].sum(axis=0) + 0.5 for n in range(3)])
    likelihoods = np.exp(
        features @ np.log(counts / counts.sum(axis=1, keepdims=True)).T
    )
    expected = np.stack(
        [
            svm_probabilities(features, labels),
            svm_probabilities(eigenvectors * np.sqrt(eigenvalues.clip(0)), labels),
            likelihoods / likelihoods.sum(axis=1, keepdims=True),
        ],
        axis=1,
    )
    scored_rows = collect_rows(
        classifier.score(df), "member_probabilities", "probabilities", "prediction"
    )
    member_probs, ensemble_probs, predictions = map(np.array, zip(*scored_rows))
    np.testing.assert_allclose(member_probs, expected, atol=2e-3)
    np.testing.assert_allclose(ensemble_probs, member_probs.mean(axis=1))
    assert (predictions == ensemble_probs.argmax(axis=1)).all()


def test_cross_validation_does_not_leak_held_out_fold(spark):
    # The label equals the fold, so a correct held-out prediction indicates data leakage.
    df = examples(spark, 2).selectExpr(
        "ingest_seq", "logs", "count", "fold as label", "fold"
    )
    held_out_df, final_model = cross_validate(
        VoteRecipe(TEXT, False, (EnsembleMember(NAIVE_BAYES, 0.1),)), df
    )
    assert all(
        label != prediction
        for label, prediction in collect_rows(held_out_df, "label", "prediction")
    )
    assert all(
        label == prediction
        for label, prediction in collect_rows(
            final_model.score(df), "label", "prediction"
        )
    )


def test_broadcast_term_limit_does_not_change_probabilities(spark, settings, tmp_path):
    df = examples(spark, 3)
    members = [
        EnsembleMember(kind, 0.1)
        for kind in (LINEAR_SVM, KERNEL_SVM, NAIVE_BAYES, LOGISTIC)
    ]
    recipe = VoteRecipe(TEXT, True, tuple(members), 1e-7)
    expected = np.array(collect_rows(recipe.fit(df).score(df), "member_probabilities"))

    settings(
        {
            BROADCAST_TERMS_SETTING: "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
        }
    )
    recipe.fit(df).with_members(members[::-1]).save(spark, str(tmp_path))
    classifier = Classifier.load(spark, str(tmp_path))
    assert classifier.vote.rare.count() == 6
    actual = np.array(collect_rows(classifier.score(df), "member_probabilities"))
    np.testing.assert_allclose(actual[:, ::-1], expected, atol=1e-3)


def test_large_vocabulary_uses_rare_terms_and_ignores_unseen_terms(spark):
    words_expr = (
        "array_join(transform(sequence(1, 100), n -> concat('w', id, 'x', n)), ' ')"
    )
    columns = ("id as ingest_seq", f"{words_expr} as logs", "int(id % 2) as label")
    df = spark.range(2_700).selectExpr(*columns)
    classifier = VoteRecipe(
        TextFeatures("logs"), False, (EnsembleMember(LOGISTIC, 10.0),)
    ).fit(df)
    assert classifier.vote.rare.count() == 270_000 - DEFAULT_BROADCAST_TERMS

    unseen_text = " ".join(f"unseen{n}" for n in range(60))
    texts = ["w998x1", "w999x1", f"w999x1 {unseen_text}", unseen_text]
    scored_df = classifier.score(
        create_literal_df(spark, enumerate(texts), "ingest_seq long, logs string")
    )
    even_prob, odd_prob, padded_prob, unseen_prob = (
        probs[1] for probs in collect_rows(scored_df, "probabilities")
    )
    assert even_prob < unseen_prob < odd_prob == padded_prob


def test_fit_raises_when_not_converged(spark, settings):
    settings({MAX_PASSES_SETTING: "2"})
    with pytest.raises(RuntimeError, match="not converged after 2 passes"):
        VoteRecipe(TEXT, False, (EnsembleMember(LOGISTIC, 1.0),)).fit(
            examples(spark, 2)
        )


def test_web_forest_learns_rare_predictive_term(spark):
    texts = [
        (f"page{n % 40} {'fine' if n % 2 else 'failed'}", n % 2) for n in range(1_000)
    ]
    texts += [(f"page{n} fine backdoor", 0) for n in range(10)]
    texts += [("page30 fine backdoor", None), ("page30 fine", None)]
    rows = [(n, text, 0, label, 0) for n, (text, label) in enumerate(texts)]
    df = create_literal_df(spark, rows, SCHEMA)
    train_df = df.filter("label is not null")
    test_df = df.filter("label is null")
    assert collect_rows(
        recipes.web_forest(()).fit(train_df).score(test_df), "prediction"
    ) == [0, 1]


@pytest.mark.parametrize("size", [1_000_000, 2_000_000])
def test_boosting_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    def get_max_partition_size(recipe, documents, subsets):
        partition_counts_df = (
            documents.selectExpr("spark_partition_id() as task").groupBy("task").count()
        )
        return [max(row_count for _, row_count in partition_counts_df.collect())]

    monkeypatch.setattr(MLlibRecipe, "_fit_all", get_max_partition_size)
    df = spark.range(size).selectExpr(
        "id as ingest_seq", "'' as statement", "0 as label"
    )
    assert recipes.injection_boosting().fit(df) < 21_000


def test_grid_search_on_empty_input_returns_no_scores(spark):
    search = tune_voting_classifier(
        create_literal_df(spark, [], SCHEMA), TEXT, recipes.TWO_MEMBER_GRID, False
    )
    assert search.scores.isEmpty()


def test_single_class_input_produces_constant_model(spark, tmp_path):
    df = examples(spark, 3)
    recipes.web_naive_bayes(()).fit(df.filter("label = 2")).save(spark, str(tmp_path))
    assert set(
        collect_rows(Classifier.load(spark, str(tmp_path)).score(df), "prediction")
    ) == {2}


@pytest.mark.parametrize(("threshold", "largest"), [(100, 300_000), (12_345, 14_000)])
def test_flood_forest_learns_threshold_over_wide_count_range(spark, threshold, largest):
    packets_df = spark.range(1, largest).selectExpr(
        "id as ingest_seq", "id as count", f"int(id >= {threshold}) as label"
    )
    scored_df = recipes.fit_flood_forest(packets_df).score(
        packets_df.filter("count < 14000")
    )
    assert set(collect_rows(scored_df.filter("label != prediction"), "count")) <= {
        threshold - 1,
        threshold,
    }


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        Classifier.load(spark, str(tmp_path))
