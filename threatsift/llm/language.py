"""Language identification with a mixture model that supports multilingual texts.

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates each language's share of a text, and a penalised likelihood
selects the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_segments,
    list_array,
    sizes_to_offsets,
)
from threatsift.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    with_arrow_columns,
    iter_slices,
    sum_partitions,
)
from threatsift.llm.words import Words, split_letter_runs

UNDETERMINED = "und"
# Together with the bucket count, this limits the broadcast model to 128 MiB.
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Words are weighted by byte length, so shares are fractions of the text rather than of its words.
_BYTES_PER_OBSERVATION = 5
# Likelihood floor: names and loanwords occur in any language, so no one word may rule one out.
_FOREIGN_WORD_ODDS = np.float32(1e-3)
_SCHEMA = (
    "lang_pred string, score double, languages array<string>, shares array<double>"
)


@dataclass(frozen=True)
class MixtureSettings:
    """Model selection and convergence settings for the language mixture.

    Each additional language must raise the log likelihood by `penalty * log(1 + observations)`.
    EM converges for a text once no share changes by more than `tolerance` in one step.
    """

    penalty: float = 3.0
    tolerance: float = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte n-grams for each language in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(
        self,
        docs: DataFrame,
        settings: MixtureSettings = MixtureSettings(),
        text: str = "text",
    ) -> DataFrame:
        """Identify the languages of each full text, using only the text column and no shuffle.

        Adds `languages` and `shares` in descending order of share, plus their first elements as
        `lang_pred` and `score`, replacing any existing columns with these names. Ties are broken
        by language sort order. A text that is null or has no letters gets `und`, score 0 and empty
        lists, as does every text if the model has no languages. Duplicate rows get the same result.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        max_bytes = SLICE_BYTES // max(1, len(self.languages) // 16)
        return with_arrow_columns(
            docs,
            F.col(text),
            lambda texts: model.value._infer(texts, settings),
            _SCHEMA,
            max_bytes,
        )

    def _infer(self, texts: pa.Array, settings: MixtureSettings) -> Columns:
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        shares = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages and has_letters.true_count:
            likelihoods = self._evidence(split_letter_runs(texts.filter(has_letters)))
            shares[has_letters.to_numpy(zero_copy_only=False), 1:] = _select_languages(
                likelihoods, settings
            ).T
        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        is_present = sorted_shares > 0
        offsets = sizes_to_offsets(is_present.sum(axis=1))
        return {
            "lang_pred": labels.take(order[:, 0]),
            "score": sorted_shares[:, 0],
            "languages": list_array(labels.take(order[is_present]), offsets),
            "shares": list_array(sorted_shares[is_present], offsets),
        }

    def _evidence(self, words: Words) -> _WordLikelihoods:
        unique_idx, inverse_idx = _deduplicate_words(words)
        scores = np.zeros((len(self.languages), len(unique_idx)), np.float32)
        for word_idx, buckets in _hash_ngrams(words, unique_idx):
            for lang_scores, log_probs in zip(
                scores, self.log_probabilities, strict=True
            ):
                lang_scores += np.bincount(
                    word_idx, log_probs[buckets], len(unique_idx)
                )
        # Every byte contributes to n-grams of each order, so average over the orders.
        likelihoods = (
            np.exp((scores - scores.max(axis=0)) / _MAX_NGRAM_ORDER)
            + _FOREIGN_WORD_ODDS
        )
        weights = ((words.ends - words.starts) / _BYTES_PER_OBSERVATION).astype(
            np.float32
        )
        return _WordLikelihoods(
            likelihoods.take(inverse_idx, axis=1), weights, words.counts
        )


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.01
) -> LanguageModel:
    """Fit a language model from per-language n-gram counts over the full texts.

    A fraction `smoothing` of each language's probability mass is spread uniformly. Rows with a null
    language and languages whose texts have no letters are ignored. Duplicate rows are all counted.
    """
    train_df = docs.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    train_df = train_df.filter(F.col("lang").isNotNull())
    language_rows = (
        train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column {lang} holds more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)

    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            for language, lang_counts in zip(languages, counts, strict=True):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    words = split_letter_runs(texts)
                    unique_idx, inverse_idx = _deduplicate_words(words)
                    occurrences = np.bincount(inverse_idx)
                    for word_idx, buckets in _hash_ngrams(words, unique_idx):
                        np.add.at(lang_counts, buckets, occurrences[word_idx])
        return counts

    counts = sum_partitions(train_df, count_ngrams, len(languages) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[nonempty_idx] / counts[nonempty_idx].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - smoothing) * frequencies + smoothing / _BUCKETS)
    return LanguageModel(
        [languages[index] for index in nonempty_idx], log_probs.astype(np.float32)
    )


@dataclass(frozen=True)
class _WordLikelihoods:
    """Per-language word likelihoods, word weights, and per-text word counts (all > 0)."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> _WordLikelihoods:
        if text_mask.all():
            return self
        word_idx = np.flatnonzero(np.repeat(text_mask, self.counts))
        likelihoods = self.likelihoods.take(word_idx, axis=1)
        return _WordLikelihoods(
            likelihoods, self.weights[word_idx], self.counts[text_mask]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            shares.astype(np.float32), self.counts, axis=1
        )

    def log_likelihood(self, shares: np.ndarray) -> np.ndarray:
        return self.per_text(self.weights * np.log(self.joint(shares).sum(axis=0)))


def _estimate_shares(
    likelihoods: _WordLikelihoods, initial_shares: np.ndarray, tolerance: float
) -> np.ndarray:
    """Estimate the language-by-text share matrix with EM. Shares that start at zero stay zero."""
    shares = initial_shares / initial_shares.sum(axis=0)
    unconverged = (shares > 0).sum(axis=0) > 1
    text_idx = np.arange(len(unconverged))
    while unconverged.any():
        likelihoods = likelihoods.of_texts(unconverged)
        text_idx = text_idx[unconverged]
        joint = likelihoods.joint(shares[:, text_idx])
        joint *= likelihoods.weights / joint.sum(axis=0)
        updated = likelihoods.per_text(joint).astype(np.float64)
        updated /= updated.sum(axis=0)
        unconverged = np.abs(updated - shares[:, text_idx]).max(axis=0) > tolerance
        shares[:, text_idx] = updated
    return shares


def _select_languages(
    likelihoods: _WordLikelihoods, settings: MixtureSettings
) -> np.ndarray:
    """Return each text's shares for the language subset with the best penalised likelihood.

    Languages are added in descending order of their share in the all-language fit. That fit is
    also an upper bound on the likelihood of any subset, which allows early stopping per text.
    """
    n_languages = len(likelihoods.likelihoods)
    text_idx = np.arange(len(likelihoods.counts))
    full_shares = _estimate_shares(
        likelihoods, np.ones((n_languages, len(text_idx))), settings.tolerance
    )
    upper_bound = likelihoods.log_likelihood(full_shares)
    penalty = settings.penalty * np.log1p(likelihoods.per_text(likelihoods.weights))
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    best_shares = np.zeros_like(full_shares)
    best_score = np.full(len(text_idx), -np.inf)
    for size in range(1, n_languages + 1):
        shares = _estimate_shares(
            likelihoods, (full_shares * (rank < size))[:, text_idx], settings.tolerance
        )
        score = likelihoods.log_likelihood(shares) - size * penalty[text_idx]
        improved = score > best_score[text_idx]
        best_shares[:, text_idx[improved]], best_score[text_idx[improved]] = (
            shares[:, improved],
            score[improved],
        )
        can_improve = (
            upper_bound[text_idx] - (size + 1) * penalty[text_idx]
            > best_score[text_idx]
        )
        if not can_improve.any():
            break
        likelihoods = likelihoods.of_texts(can_improve)
        text_idx = text_idx[can_improve]
    return best_shares


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, and the inverse indices."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    inverse_idx = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse_idx] = np.arange(len(inverse_idx))
    return unique_idx, inverse_idx


def _hash_ngrams(
    words: Words, indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the byte n-grams of the words at `indices`, each padded with a space on both sides.

    For each order, yields every n-gram's word (as a position in `indices`) and hash bucket.
    """
    sizes = words.ends[indices] - words.starts[indices] + 2
    word_idx, pos = expand_segments(sizes)
    remaining = sizes[word_idx] - pos
    padded = words.data[words.starts[indices][word_idx] + pos - 1].astype(np.uint64)
    padded[(pos == 0) | (remaining == 1)] = ord(" ")
    packed = np.zeros(len(padded), np.uint64)
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        packed = (packed << np.uint64(8)) | np.roll(padded, 1 - order)
        in_bounds = remaining >= order
        yield word_idx[in_bounds], (
            (packed[in_bounds] * GOLDEN_RATIO_64) >> np.uint64(64 - _BUCKET_BITS)
        ).view(np.int64)
