"""Cross-validation and hyperparameter search over DataFrames with a `fold` column."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.ml.blocks import KERNEL_SVM, LINEAR_SVM, LOGISTIC, NAIVE_BAYES
from threatsift.ml.calibration import CalibratedVoteRecipe
from threatsift.ml.classifier import Classifier
from threatsift.ml.features import TextFeatures
from threatsift.ml.training import Recipe, VoteRecipe
from threatsift.ml.vote import EnsembleMember
from threatsift.operators.merging import union_feeds
from threatsift.operators.metrics import fold_accuracies
from threatsift.runtime import create_literal_df

_SCORES_SCHEMA = (
    "candidate int, fold int, svm_c double, kernel string, nb_alpha double, lr_c double, "
    "total_rows bigint, test_rows bigint, accuracy double, mean_accuracy double, is_best boolean"
)


class Candidate(NamedTuple):
    """Soft-voting ensemble hyperparameters. Logistic regression is omitted if `lr_c` is None."""

    svm_c: float
    kernel: str
    nb_alpha: float
    lr_c: float | None = None

    @property
    def members(self) -> tuple[EnsembleMember, ...]:
        base_members = (
            EnsembleMember(self.kernel, self.svm_c),
            EnsembleMember(NAIVE_BAYES, self.nb_alpha),
        )
        return (
            base_members
            if self.lr_c is None
            else (*base_members, EnsembleMember(LOGISTIC, self.lr_c))
        )


def build_param_grid(
    svm_c: Sequence[float],
    nb_alpha: Sequence[float],
    lr_c: Sequence[float | None] = (None,),
) -> list[Candidate]:
    """Return every hyperparameter combination for both the linear and RBF kernels."""
    return [
        Candidate(*params)
        for params in product(svm_c, (LINEAR_SVM, KERNEL_SVM), nb_alpha, lr_c)
    ]


def sample_candidates(
    candidates: Sequence[Candidate], size: int, seed: int
) -> list[Candidate]:
    return random.Random(seed).sample(candidates, min(size, len(candidates)))


def cross_validate(recipe: Recipe, df: DataFrame) -> tuple[DataFrame, Classifier]:
    """Return out-of-fold predictions and a final classifier fitted on all rows."""
    fold_models, final_model = fit_folds(recipe, df)
    return score_folds(fold_models, final_model, df), final_model


def fit_folds(
    recipe: Recipe, df: DataFrame
) -> tuple[dict[int, Classifier], Classifier]:
    """Fit one classifier per held-out fold, plus a final classifier on all rows."""
    folds = sorted(row.fold for row in df.select("fold").distinct().collect())
    *fold_models, final_model = recipe.fit_each(
        df, [*[F.col("fold") != n for n in folds], F.lit(True)]
    )
    return dict(zip(folds, fold_models, strict=True)), final_model


def score_folds(
    fold_models: dict[int, Classifier], final_model: Classifier, df: DataFrame
) -> DataFrame:
    """Score each row with the classifier from `fit_folds` that held out its fold."""
    scored_dfs = [
        model.score(df.filter(F.col("fold") == fold))
        for fold, model in fold_models.items()
    ]
    return union_feeds(*scored_dfs) if scored_dfs else final_model.score(df)


def predict_per_candidate(
    scored_df: DataFrame,
    member_indices: Sequence[Sequence[int]],
    classifier: Classifier,
) -> DataFrame:
    """Return each row's `fold`, `label` and soft-voting `prediction` for every `candidate`.

    `member_indices` lists each candidate's members. Means use plain sums, which support Spark
    code generation; higher-order functions would be interpreted.
    """
    member_probs = [
        F.get("member_probabilities", F.get("_line_up", i))
        for i in range(max(map(len, member_indices)))
    ]

    def compute_mean_prob(class_index: int) -> Column:
        class_probs = (
            F.coalesce(F.get(probs, class_index), F.lit(0.0)) for probs in member_probs
        )
        return sum(class_probs) / F.size("_line_up")

    exploded_candidates = F.posexplode(F.lit(list(map(list, member_indices)))).alias(
        "candidate", "_line_up"
    )
    mean_probs = F.array(*map(compute_mean_prob, range(len(classifier.classes)))).alias(
        "vote"
    )
    probs_df = scored_df.select("*", exploded_candidates).select(
        "fold", "label", "candidate", mean_probs
    )
    return probs_df.withColumn("prediction", classifier.likeliest(F.col("vote"))).drop(
        "vote"
    )


@dataclass(frozen=True)
class SearchResult:
    """`scores` has a row per candidate and fold; `classifier` is `best` fitted on all rows."""

    scores: DataFrame
    best: Candidate
    classifier: Classifier


def tune_voting_classifier(
    df: DataFrame,
    features: TextFeatures,
    candidates: Sequence[Candidate],
    balanced: bool,
    calibrated: bool = False,
) -> SearchResult:
    """Select the candidate with the highest mean held-out accuracy; ties go to the earliest.

    Candidates share members, so each distinct member is fitted and scored only once per fold.
    Evaluating a candidate then only requires averaging its members' probabilities.
    """
    members = tuple(
        dict.fromkeys(
            member for candidate in candidates for member in candidate.members
        )
    )
    recipe_cls = CalibratedVoteRecipe if calibrated else VoteRecipe
    scored_df, full_ensemble = cross_validate(
        recipe_cls(features, balanced, members), df
    )

    member_indices = [
        [members.index(member) for member in candidate.members]
        for candidate in candidates
    ]
    predictions = predict_per_candidate(scored_df, member_indices, full_ensemble)
    fold_metrics = fold_accuracies(predictions, by=["candidate"]).collect()

    _, best_index = min(
        [(-row.mean_accuracy, row.candidate) for row in fold_metrics], default=(0, 0)
    )
    total_rows = sum(
        row.requests for row in fold_metrics if row.candidate == best_index
    )
    scores = [
        (row.candidate, row.fold, *candidates[row.candidate], total_rows, row.requests)
        + (row.accuracy, row.mean_accuracy, row.candidate == best_index)
        for row in fold_metrics
    ]
    best = candidates[best_index]
    scores_df = create_literal_df(df.sparkSession, sorted(scores), _SCORES_SCHEMA)
    return SearchResult(scores_df, best, full_ensemble.with_members(best.members))
