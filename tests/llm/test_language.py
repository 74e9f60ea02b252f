"""Tests for mixed-language identification, using three synthetic languages with some shared letters."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
)
from threatsift.llm import corpus, queries
from threatsift.llm.language import fit_languages
from threatsift.runtime import create_literal_df

LETTERS = {"aa": "aeioukltmn", "bb": "aeioubdgrz", "cc": "абвгдежзик"}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 300, LETTERS[lang]), lang) for lang in list(LETTERS) * 40
    ]
    rows += [(None, "aa"), ("123", "digits"), (generate_text(rng, 50), None), rows[0]]
    return fit_languages(create_literal_df(spark, rows, SCHEMA))


def test_identifies_languages_and_shares_in_mixed_text(spark, model):
    rng = random.Random(1)
    mixtures = [{"aa": 200}, {"bb": 300, "aa": 1}, {"aa": 700, "bb": 300}]
    mixtures += [{"cc": 300, "bb": 300, "aa": 150}, {"aa": 100_000, "cc": 500}]
    doc_segments = [
        {lang: generate_text(rng, n, LETTERS[lang]) for lang, n in mix.items()}
        for mix in mixtures
    ]
    rows = collect_sorted_records(
        model.identify(
            documents(spark, [" ".join(segments.values()) for segments in doc_segments])
        )
    )
    assert [row["languages"] for row in rows] == [
        ["aa"],
        ["bb"],
        *map(list, mixtures[2:]),
    ]
    for row, segments in zip(rows, doc_segments, strict=True):
        sizes = np.array(
            [len(segments[lang].replace(" ", "").encode()) for lang in row["languages"]]
        )
        np.testing.assert_allclose(row["shares"], sizes / sizes.sum(), atol=0.02)
        assert (row["lang_pred"], row["score"]) == (
            row["languages"][0],
            row["shares"][0],
        )


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(LETTERS)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "😀 ² \u0301 …", "Ж"]
    rows = collect_sorted_records(
        model.identify(documents(spark, texts).selectExpr("*", "'x' as score"))
    )
    for row, text in zip(rows, texts, strict=True):
        assert row["lang_pred"] in (
            LETTERS if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert (0 < row["score"] <= 1) if row["languages"] else (row["score"] == 0)
    assert rows[-1]["lang_pred"] == "cc"
    assert model.identify(documents(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    predictions = fit_languages(create_literal_df(spark, [], SCHEMA)).identify(
        documents(spark, ["word"])
    )
    assert predictions.select("lang_pred", "score").collect() == [("und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_site):
    predictions = queries.document_languages(spark, medium_site).filter("held_out")
    joined = predictions.join(corpus.read_documents(spark, medium_site), "doc_id")
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
