"""Feature definitions and hyperparameters for each detection model."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from threatsift.ml.blocks import KERNEL_SVM, LINEAR_SVM, LOGISTIC
from threatsift.ml.calibration import CalibratedVoteRecipe
from threatsift.ml.classifier import Classifier
from threatsift.ml.features import TextFeatures
from threatsift.ml.training import (
    ForestRecipe,
    MLlibRecipe,
    Recipe,
    VoteRecipe,
    fit_estimator,
    repartition_deterministically,
)
from threatsift.ml.validation import Candidate, build_param_grid
from threatsift.ml.vote import EnsembleMember
from threatsift.operators.splits import DEFAULT_SEED, balanced_weight, class_sizes

NUM_TREES = 100
# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30
# MLlib squares the bin count as a 32-bit integer, so cap it to avoid overflow.
_MAX_BINS = 2**15

# Hyperparameter search grids.
TWO_MEMBER_GRID = build_param_grid(svm_c=(0.1, 1.0, 10.0), nb_alpha=(0.1, 1.0, 10.0))
THREE_MEMBER_GRID = build_param_grid(
    svm_c=(0.1, 1.0, 10.0, 50.0), nb_alpha=(0.1, 1.0, 10.0), lr_c=(0.01, 0.1, 1.0, 10.0)
)
# Default hyperparameters for the served web model when it has not been tuned.
UNTUNED_VOTE = Candidate(svm_c=1.0, kernel=LINEAR_SVM, nb_alpha=1.0, lr_c=1.0)

UNIGRAM_FEATURES = TextFeatures("logs")
UNIGRAM_BIGRAM_FEATURES = TextFeatures("logs", longest=2)
XSS_FEATURES = TextFeatures("statement", "xss", longest=3)
INJECTION_FEATURES = TextFeatures(
    "statement", "lower-case injection", longest=2, max_terms=500
)

WORD_SVM = VoteRecipe(
    UNIGRAM_FEATURES, balanced=False, members=(EnsembleMember(LINEAR_SVM, 10.0),)
)
WORD_VOTE = VoteRecipe(
    UNIGRAM_FEATURES, balanced=False, members=Candidate(10.0, LINEAR_SVM, 1.0).members
)
CALIBRATED_WORD_SVM = CalibratedVoteRecipe(
    UNIGRAM_FEATURES, balanced=False, members=WORD_SVM.members
)
CALIBRATED_WORD_VOTE = CalibratedVoteRecipe(
    UNIGRAM_FEATURES, balanced=False, members=WORD_VOTE.members
)
KERNEL_WEB_SVM = VoteRecipe(
    UNIGRAM_BIGRAM_FEATURES, balanced=False, members=(EnsembleMember(KERNEL_SVM, 1.0),)
)


def request_features(
    stop_words: tuple[str, ...], with_count: bool = True
) -> TextFeatures:
    """Return request features based on the 5,000 most frequent unigrams and bigrams."""
    return TextFeatures(
        "logs", longest=2, max_terms=5_000, stop_words=stop_words, with_count=with_count
    )


def small_request_features(stop_words: tuple[str, ...]) -> TextFeatures:
    return TextFeatures("logs", max_terms=100, stop_words=stop_words, with_count=True)


def web_svm(stop_words: tuple[str, ...]) -> Recipe:
    features = small_request_features(stop_words)
    return VoteRecipe(
        features, balanced=True, members=(EnsembleMember(LINEAR_SVM, 1.0),)
    )


def web_naive_bayes(stop_words: tuple[str, ...]) -> Recipe:
    make_estimator = partial(NaiveBayes, smoothing=1.0)
    return MLlibRecipe(
        small_request_features(stop_words), balanced=False, estimator=make_estimator
    )


def web_logistic(stop_words: tuple[str, ...]) -> Recipe:
    members = (EnsembleMember(LOGISTIC, 1.0),)
    return VoteRecipe(
        request_features(stop_words), balanced=True, members=members, tolerance=1e-4
    )


def web_forest(
    stop_words: tuple[str, ...],
    seed: int = DEFAULT_SEED,
    max_depth: int = MAX_TREE_DEPTH,
) -> Recipe:
    """Return a random forest recipe over all features, sampling sqrt(num_features) per node."""
    features = request_features(stop_words)
    return ForestRecipe(
        features, balanced=True, trees=NUM_TREES, max_depth=max_depth, seed=seed
    )


def served_web_vote(stop_words: tuple[str, ...]) -> Recipe:
    return VoteRecipe(
        request_features(stop_words), balanced=True, members=UNTUNED_VOTE.members
    )


def xss_logistic(tolerance: float = 1e-4) -> Recipe:
    members = (EnsembleMember(LOGISTIC, 1.0),)
    return VoteRecipe(
        XSS_FEATURES, balanced=False, members=members, tolerance=tolerance
    )


def injection_boosting(seed: int = DEFAULT_SEED) -> Recipe:
    make_estimator = partial(
        GBTClassifier, maxIter=8, maxDepth=5, stepSize=0.3, seed=seed
    )
    return MLlibRecipe(INJECTION_FEATURES, balanced=False, estimator=make_estimator)


def fit_flood_forest(packets: DataFrame, seed: int = DEFAULT_SEED) -> Classifier:
    """Fit a class-balanced random forest that predicts `label` from `count` alone.

    Each distinct count gets its own bin, since MLlib's default bins would coarsen the threshold.
    Above MLlib's bin limit, quantile bins are used instead, half of them for each class.
    """
    class_counts = class_sizes(packets)
    if len(class_counts) < 2:
        return Classifier(tuple(class_counts) or (0,))
    num_bins = min(max(2, packets.select("count").distinct().count()), _MAX_BINS)
    assembler = VectorAssembler(inputCols=["count"], outputCol="features")
    weighted_df = repartition_deterministically(packets).withColumn(
        "weight", balanced_weight(class_counts)
    )
    forest = RandomForestClassifier(numTrees=NUM_TREES, maxBins=num_bins, seed=seed)
    model = fit_estimator(forest, assembler.transform(weighted_df), tuple(class_counts))
    return Classifier(tuple(class_counts), pipeline=PipelineModel([assembler, model]))
