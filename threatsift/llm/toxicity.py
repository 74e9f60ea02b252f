"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation confirms toxic texts but rarely clean ones. The classifier is therefore trained on
confirmed positives and unlabelled text, of which a known fraction (the class prior) is also toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import distinct, hash_spans, list_array
from threatsift.llm.tasks import (
    Batches,
    Columns,
    with_arrow_columns,
    bounded_sample,
    iter_slices,
    sum_partitions,
)
from threatsift.llm.words import Words, split_letter_runs

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Word prefixes of these byte lengths also count as terms, so inflected forms share features.
_STEM_BYTES = (4, 6)
_TYPICAL_WORDS = 256


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Document frequencies are computed over all texts. A term that is overrepresented in the
    positives becomes a feature if its likelihood-ratio statistic reaches `min_evidence` and its
    implied precision exceeds `min_precision`. Only the number of hash buckets limits the feature
    count. Weights are then fitted on uniform samples of at most `max_positives` and
    `max_unlabelled` texts.
    """

    max_positives: int = 20_000
    max_unlabelled: int = 50_000
    min_evidence: float = 8.0
    min_precision: float = 0.7
    l2: float = 1e-6
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per hashed term, followed by the intercept."""

    terms: np.ndarray
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Add or replace `score` (0 to 1) and `predicted` (1 if `score` >= `threshold`).

        The score depends only on the full, untruncated text, so duplicate rows get the same score.
        Null texts and texts without letters score 0.
        """

        def score_batch(texts: pa.Array) -> Columns:
            matrix = _DesignMatrix.of(texts, self.terms)
            return {"score": matrix.scores(self.weights) * (matrix.n_words > 0)}

        scored_df = with_arrow_columns(
            docs, F.col(text_col), score_batch, "score double"
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on toxic `positives` and `unlabelled` texts whose toxic fraction is `prior`.

    `key_col` only seeds the sampling and may contain nulls or duplicates. Null texts are treated as
    empty, and rows are not deduplicated. If either DataFrame is empty or the prior is 0, training
    is skipped and the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The class prior must lie between 0 and 1, not {prior}")
    positives, unlabelled = (
        df.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
        for df in (positives, unlabelled)
    )
    positive_counts = _count_terms(positives)
    unlabelled_counts = _count_terms(unlabelled)
    if not (prior and positive_counts[-1] and unlabelled_counts[-1]):
        return ToxicityModel(np.zeros(0, np.int64), np.array([-np.inf]))
    terms = _select_informative_terms(
        positive_counts, unlabelled_counts, prior, settings
    )
    positive_sample = _sample_examples(positives, terms, settings.max_positives)
    unlabelled_sample = _sample_examples(unlabelled, terms, settings.max_unlabelled)
    return ToxicityModel(
        terms,
        _minimise_risk(positive_sample, unlabelled_sample, prior, len(terms), settings),
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse binary design matrix with an implicit trailing intercept column."""

    rows: np.ndarray
    features: np.ndarray
    n_words: np.ndarray

    @staticmethod
    def of(texts: pa.Array, terms: np.ndarray) -> _DesignMatrix:
        words = split_letter_runs(texts)
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[terms] = True
        rows, buckets = _distinct_terms(words, bucket_mask)
        return _DesignMatrix(rows, np.searchsorted(terms, buckets), words.counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(self.rows, weights[self.features], len(self.n_words))
        # Normalise the odds by text length, since chance matches grow in proportion to it.
        logits = term_logits + weights[-1] - np.log1p(self.n_words / _TYPICAL_WORDS)
        return np.exp(-np.logaddexp(0, -logits))

    def risk_as_clean(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all texts as negative (clean)."""
        scores = self.scores(weights)
        logit_gradient = scores * (1 - scores) / len(scores)
        term_gradient = np.bincount(
            self.features, logit_gradient[self.rows], len(weights) - 1
        )
        return scores.mean(), np.append(term_gradient, logit_gradient.sum())


def _minimise_risk(
    positives: _DesignMatrix,
    unlabelled: _DesignMatrix,
    prior: float,
    n_features: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled risk with Adam and return the weights.

    The objective is `prior * (1 - R(positives)) + max(0, R(unlabelled) - prior * R(positives))`,
    where R is `risk_as_clean`. The second term estimates the loss on the negative class. That
    estimate only falls below zero through overfitting, in which case the step performs gradient
    ascent on it instead. The loss must be bounded, or a few very confident examples could mask any
    number of false positives. Term weights are constrained to be non-negative.
    """
    weights, first_moment, second_moment = np.zeros((3, n_features + 1))
    weights[-1] = np.log(prior)
    for step in range(1, settings.steps + 1):
        positive_risk, positive_gradient = positives.risk_as_clean(weights)
        unlabelled_risk, unlabelled_gradient = unlabelled.risk_as_clean(weights)
        clean_gradient = unlabelled_gradient - prior * positive_gradient
        if unlabelled_risk < prior * positive_risk:
            gradient = -clean_gradient
        else:
            gradient = clean_gradient - prior * positive_gradient
        gradient[:n_features] += settings.l2 * weights[:n_features]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= settings.learning_rate * direction
        weights[:n_features] = np.maximum(weights[:n_features], 0)
    return weights


def _distinct_terms(
    words: Words, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, term bucket) pairs, filtered by `bucket_mask` if given."""
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + size) for size in _STEM_BYTES),
    ]
    row_bits = words.owners() << _BUCKET_BITS
    pairs = []
    for end in ends:
        buckets = hash_spans(words.data, words.starts, end).view(np.int64) & (
            _BUCKETS - 1
        )
        selected = slice(None) if bucket_mask is None else bucket_mask[buckets]
        pairs.append(row_bits[selected] | buckets[selected])
    pairs = distinct(np.concatenate(pairs))
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _count_terms(df: DataFrame) -> np.ndarray:
    """Return the document frequency of each bucket, followed by the total document count."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(_BUCKETS + 1, np.int32)
        for batch in batches:
            counts[-1] += batch.num_rows
            for texts in iter_slices(batch["text"]):
                np.add.at(
                    counts, _distinct_terms(split_letter_runs(texts))[1], np.int32(1)
                )
        return counts

    return sum_partitions(df.select("text"), count_partition, _BUCKETS + 1)


def _select_informative_terms(
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    candidates = np.flatnonzero(positive_counts[:-1])
    positive_freq = positive_counts[candidates]
    unlabelled_freq = np.maximum(unlabelled_counts[candidates], 0.5)
    positive_rate = positive_freq / positive_counts[-1]
    unlabelled_rate = unlabelled_freq / unlabelled_counts[-1]
    pooled_rate = (positive_freq + unlabelled_freq) / (
        positive_counts[-1] + unlabelled_counts[-1]
    )
    g_statistic = 2 * (
        positive_freq * np.log(positive_rate / pooled_rate)
        + unlabelled_freq * np.log(unlabelled_rate / pooled_rate)
    )
    meets_precision = positive_rate / unlabelled_rate > max(
        1.0, settings.min_precision / prior
    )
    return candidates[meets_precision & (g_statistic >= settings.min_evidence)]


def _sample_examples(df: DataFrame, terms: np.ndarray, limit: int) -> _DesignMatrix:
    def extract_features(texts: pa.Array) -> Columns:
        matrix = _DesignMatrix.of(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return {
            "features": list_array(matrix.features, offsets),
            "n_words": matrix.n_words,
        }

    def to_features(sample_df: DataFrame) -> DataFrame:
        schema = "features array<long>, n_words long"
        return with_arrow_columns(
            sample_df, F.col("text"), extract_features, schema
        ).drop("key", "text")

    table = bounded_sample(df, limit, to_features)
    features = table["features"].combine_chunks()
    row_indices = pc.list_parent_indices(features).to_numpy()
    return _DesignMatrix(
        row_indices, features.flatten().to_numpy(), table["n_words"].to_numpy()
    )
