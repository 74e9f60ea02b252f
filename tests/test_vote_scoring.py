"""Check the query plan and output of scoring with a soft-voting ensemble."""

from __future__ import annotations

import numpy as np

from tests.support import collect_rows
from tests.test_learning import TEXT, examples
from threatsift.ml.blocks import NAIVE_BAYES
from threatsift.ml.training import VoteRecipe
from threatsift.ml.vote import EnsembleMember


def test_soft_voting_averages_member_probabilities_without_interpreted_lambdas(
    spark, capsys
):
    train_df = examples(spark, 3)
    members = (EnsembleMember(NAIVE_BAYES, 0.1), EnsembleMember(NAIVE_BAYES, 9.0))
    scored_df = VoteRecipe(TEXT, False, members).fit(train_df).score(train_df)
    expected = np.mean(collect_rows(scored_df, "member_probabilities"), axis=1)
    np.testing.assert_array_equal(collect_rows(scored_df, "probabilities"), expected)
    scored_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
