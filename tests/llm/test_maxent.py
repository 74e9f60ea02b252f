"""Tests for the maxent language model: baseline counts, normalization and held-out performance."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_records,
    words_of,
)
from threatsift.llm import maxent, queries
from threatsift.runtime import create_literal_df

# Keep `frequent_words` low so that many tokens are scored through the counts table.
SETTINGS = maxent.MaxentSettings(frequent_words=40, feature_rows=1 << 14)


def tokenize(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in words_of(text)), b""]


def generate_patterned_text(
    rng: random.Random, skip: bool = True, follow: bool = True
) -> str:
    """Generate "a<n> <any> b<n> c<n>" phrases: a skip-gram predicts b and a bigram predicts c."""
    phrases = []
    for _ in range(30):
        first = rng.randrange(8)
        second = first if skip else rng.randrange(8)
        third = second if follow else rng.randrange(8)
        phrases.append(f"A{first} Ü{rng.randrange(3000)} b{second} c{third}")
    return " ".join(phrases)


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(0)
    return [
        *(generate_patterned_text(rng) for _ in range(600)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return maxent.fit_maxent(documents(spark, training), SETTINGS)


def test_base_scores_match_smoothed_unigram_counts(spark, model, training):
    counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    texts = [*training[-30:], "ü1 a1 unseen", " ".join(training[:600] * 2)]
    assert model.n_tokens == counts.total()
    for row, text in zip(
        collect_sorted_records(model.score(documents(spark, texts))), texts, strict=True
    ):
        token_counts = [counts[token] for token in tokenize(text)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        expected = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row["score"] < 0


def test_ngram_and_skip_features_are_learned(spark, model):
    rng = random.Random(1)
    texts = [
        generate_patterned_text(rng),
        generate_patterned_text(rng, skip=False),
        generate_patterned_text(rng, follow=False),
    ]
    patterned, *perturbed = collect_sorted_records(model.score(documents(spark, texts)))
    assert patterned["score"] > patterned["base_score"] + 60
    assert all(patterned["score"] > row["score"] + 20 for row in perturbed)


def test_next_word_probabilities_sum_to_one(model):
    weights, total = model.weights, 0.0
    tokens, sizes = maxent._tokens(pa.array(["a3 ü7"]))
    leaves = weights.classes.leaves(tokens)
    for leaf in range(len(weights.classes.words) + 1):
        leaves[-1] = leaf
        paths = weights.classes.paths.take(leaves)
        (prediction,) = weights._predict(tokens, sizes, paths)
        total += prediction.probabilities.take(
            prediction.made[-len(paths[-1]) :]
        ).prod()
    assert total == pytest.approx(1, abs=1e-4)


def test_add_to_rows_accumulates_updates_for_duplicate_indices():
    rng = np.random.default_rng(0)
    expected = rng.standard_normal((64, maxent.BRANCHING_FACTOR), np.float32)
    table = maxent._aligned_copy(expected)
    indices = rng.zipf(1.5, 500) % 64
    updates = rng.standard_normal((len(indices), maxent.BRANCHING_FACTOR), np.float32)
    np.add.at(expected, indices, updates)
    maxent._add_to_rows(
        table, indices, table[indices], updates, np.empty(len(table), np.int32)
    )
    np.testing.assert_allclose(table, expected, atol=1e-4)


def test_preserves_rows_with_null_or_duplicate_keys(spark, model):
    rows = [(None, "Ü1 Ü2", 0), (7, "Ü1 Ü2", 0), (7, "Ü1 Ü2", 0)]
    scored = model.score(
        create_literal_df(spark, rows, f"{DOCUMENT_SCHEMA}, score int")
    ).collect()
    assert len(scored) == 3 and len({row[1:] for row in scored}) == 1
    assert model.score(documents(spark, [])).collect() == []


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored = maxent.fit_maxent(documents(spark, []), SETTINGS).score(
        documents(spark, ["a b"])
    )
    assert scored.collect() == [(0, 3, 0, 0.0, 0.0)]


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, medium_site):
    held_out = queries.language_model_scores(spark, medium_site).filter("held_out")
    assert held_out.selectExpr("sum(score) > sum(base_score)").first()[0]
