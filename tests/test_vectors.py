"""Compare batch vectorization with the MLlib pipeline stages on synthetic text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.test_learning import to_dense_arrays, examples
from threatsift import runtime
from threatsift.functions.term_counts import count_terms
from threatsift.ml.blocks import NAIVE_BAYES
from threatsift.ml.features import TextFeatures, with_vector_inputs
from threatsift.ml.training import VoteRecipe
from threatsift.ml.vote import EnsembleMember

BIGRAM_FEATURES = TextFeatures("logs", longest=2, max_terms=20, with_count=True)
NAIVE_BAYES_RECIPE = VoteRecipe(
    BIGRAM_FEATURES, False, (EnsembleMember(NAIVE_BAYES, 1.0),)
)


@pytest.mark.parametrize(
    "texts",
    [[], [None, []], [["a", "b", "a b", "a", "b"], None, ["é"], [], ["b", "a b"]]],
)
def test_count_terms_groups_ngrams_by_string_value(texts):
    expected = Counter(
        (row, " ".join(words[start : start + length]))
        for row, words in enumerate(texts)
        for length in (1, 2, 3)
        for start in range(len(words or []) - length + 1)
    )
    terms, *coo_arrays = count_terms(pa.array(texts, pa.list_(pa.string())), 3)
    assert {
        (row, terms[term_index].as_py()): count
        for row, term_index, count in zip(*coo_arrays)
    } == expected


def test_fit_materializes_only_tokens_and_vectors_match_pipeline(spark, monkeypatch):
    stored_array_columns = set()
    original_stored_at = runtime.stored_at

    def spy_stored_at(df, path):
        stored_array_columns.update(
            name for name, dtype in df.dtypes if dtype.startswith("array")
        )
        return original_stored_at(df, path)

    monkeypatch.setattr(runtime, "stored_at", spy_stored_at)
    classifier = NAIVE_BAYES_RECIPE.fit(train_df := examples(spark, 3))
    assert stored_array_columns == {"_tokens", "subsets"}

    vectorizer = BIGRAM_FEATURES.vectorizer(classifier.pipeline)
    inputs = (
        with_vector_inputs(BIGRAM_FEATURES.with_tokens(train_df), vectorizer)
        .toArrow()
        .sort_by("ingest_seq")
    )
    entries = vectorizer.entries_of(inputs.combine_chunks().to_batches()[0])
    actual = np.zeros((entries.height, 21))
    actual[entries.rows, entries.columns] = entries.values
    np.testing.assert_allclose(
        actual, to_dense_arrays(classifier, train_df)[0], rtol=1e-12
    )
