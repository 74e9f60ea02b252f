"""Tests for grid search candidate predictions computed from ensemble member probabilities."""

from __future__ import annotations

import numpy as np

from threatsift.ml.classifier import Classifier
from threatsift.ml.validation import predict_per_candidate
from threatsift.runtime import materialize, create_literal_df


def test_soft_voting_supports_any_ensemble_size_and_breaks_ties_by_lowest_class(spark):
    probabilities = np.random.default_rng(0).integers(3, size=(40, 4, 3)) / 4
    schema = "fold int, label int, member_probabilities array<array<double>>"
    df = create_literal_df(
        spark,
        [(n, 0, row_probs.tolist()) for n, row_probs in enumerate(probabilities)],
        schema,
    )
    ensembles = [[0, 1, 2], [3, 1], [2]]
    classes = (0, 2, 5)
    predictions_df = predict_per_candidate(
        materialize(df), ensembles, Classifier(classes)
    )

    assert sorted(
        map(tuple, predictions_df.select("fold", "candidate", "prediction").collect())
    ) == [
        (n, candidate, classes[row_probs[member_indices].mean(axis=0).argmax()])
        for n, row_probs in enumerate(probabilities)
        for candidate, member_indices in enumerate(ensembles)
    ]


def test_candidate_plan_has_no_interpreted_lambdas(spark, capsys):
    df = create_literal_df(
        spark, [], "fold int, label int, member_probabilities array<array<double>>"
    )
    predict_per_candidate(materialize(df), [[0, 1]], Classifier((0, 1))).explain()
    assert "lambdafunction" not in capsys.readouterr().out
