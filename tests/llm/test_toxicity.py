"""Tests for the positive-unlabelled toxicity classifier. The toxic terms are made-up words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
)
from threatsift.llm import corpus, queries
from threatsift.llm.toxicity import ToxicitySettings, fit_toxicity
from threatsift.runtime import create_literal_df

STEMS = ("zorgly", "wuxtor", "qyvern")
ENDINGS = ("", "s", "er", "ish", "ous", "ing")
VOCABULARY = generate_text(random.Random(0), 400).split()


def generate_texts(seed: int, count: int) -> list[str]:
    """Generate `count` random texts, inserting a toxic term into every fifth one."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = rng.choices(VOCABULARY, k=rng.randint(10, 200))
        if i % 5 == 0:
            words.insert(
                rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(ENDINGS)
            )
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a third of the toxic texts labelled positive and the rest unlabelled."""
    docs = documents(spark, generate_texts(1, 1500))
    settings = ToxicitySettings(max_unlabelled=1000)
    return fit_toxicity(docs.filter("doc_id % 15 = 0"), docs, 0.2, settings)


def test_accuracy_on_unseen_texts(spark, model):
    rows = collect_sorted_records(model.score(documents(spark, generate_texts(2, 500))))
    assert (
        np.mean([row["predicted"] == (row["doc_id"] % 5 == 0) for row in rows]) >= 0.99
    )


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = " ".join(VOCABULARY * 250)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *[f"{long_text} “ZORGLY”, wuxtors and qyverning!"] * 2,
    ]
    rows = collect_sorted_records(
        model.score(documents(spark, texts).selectExpr("*", "'x' as score"))
    )
    assert [row["predicted"] for row in rows] == [0] * (len(texts) - 2) + [1, 1]
    assert (
        rows[0]["score"] == rows[1]["score"] == 0
        and rows[-1]["score"] == rows[-2]["score"]
    )
    assert model.score(documents(spark, [])).collect() == []


def test_every_toxic_term_gets_positive_weight(spark):
    rng = random.Random(5)
    toxic_terms = ["".join(rng.choices("qrstuvwxyz", k=9)) for _ in range(1000)]
    toxic = [f"{term} {rng.choice(VOCABULARY)}" for term in toxic_terms * 8]
    clean = [" ".join(rng.choices(VOCABULARY, k=2)) for _ in range(4 * len(toxic))]
    classifier = fit_toxicity(
        documents(spark, toxic), documents(spark, toxic + clean), 0.2
    )
    assert len(classifier.terms) > 2900 and (classifier.weights[:-1] > 0).all()
    rows = collect_sorted_records(
        classifier.score(documents(spark, toxic_terms + VOCABULARY))
    )
    assert [row["predicted"] for row in rows] == [1] * len(toxic_terms) + [0] * len(
        VOCABULARY
    )


@pytest.mark.parametrize("near", [False, True], ids=["exact copies", "near copies"])
def test_training_deduplicates_long_toxic_texts(spark, near):
    rng = random.Random(6)
    clean_text = generate_text(rng, 3000)
    duplicates = [
        f"{clean_text} zorgly {generate_text(rng, int(near))}" for _ in range(400)
    ]
    rows = [
        *enumerate(generate_texts(1, 1500) + duplicates),
        *[(None, duplicates[0])] * 20,
    ]
    labels = [(n, int(n % 5 == 0 or n >= 1500)) for n in range(0, 1900, 3)]
    classifier = corpus.train_toxicity_model(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA),
        create_literal_df(spark, labels, "doc_id long, toxic int"),
    )
    scored = collect_sorted_records(
        classifier.score(documents(spark, [*generate_texts(2, 500), clean_text]))
    )
    assert [row["predicted"] for row in scored] == [1, 0, 0, 0, 0] * 100 + [0]
    assert len(classifier.terms) < 50


def test_training_prefers_labelled_toxic_text_over_clean_near_duplicates(spark):
    rng = random.Random(7)
    clean = [" ".join(rng.choices(VOCABULARY, k=80)) for _ in range(100)]
    toxic = [f"{text} zorgly" for text in clean[:15]]
    near_duplicates = [
        f"{text} {word}" for text in clean[: len(toxic)] for word in VOCABULARY[:10]
    ]
    docs = documents(spark, toxic + clean + near_duplicates)
    labels = docs.selectExpr("doc_id", f"doc_id < {len(toxic)} as toxic")
    rows = collect_sorted_records(corpus.train_toxicity_model(docs, labels).score(docs))
    assert all(row["predicted"] == (row["doc_id"] < len(toxic)) for row in rows)


def test_scores_are_zero_without_toxic_labels(spark):
    docs = documents(spark, generate_texts(3, 10))
    labels = create_literal_df(
        spark, [(0, None), (None, 1), (99, 1)], "doc_id long, toxic int"
    )
    assert {
        row["score"]
        for row in collect_sorted_records(
            corpus.train_toxicity_model(docs, labels).score(docs)
        )
    } == {0}


def test_rejects_out_of_range_prior(spark):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(documents(spark, []), documents(spark, []), 1.5)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(data_dir, flip_labels: bool) -> list[dict]:
        held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(600)]
        labels = [
            (n, int((n % 5 == 0) != (flip_labels and is_held_out)))
            for n, is_held_out in enumerate(held_out)
        ]
        documents(spark, generate_texts(4, 600)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        labels_df = create_literal_df(spark, labels, "doc_id long, toxic int")
        labels_df.write.parquet(f"{data_dir}/labels.parquet")
        rows = collect_sorted_records(queries.toxicity_scores(spark, str(data_dir)))
        assert [row["held_out"] for row in rows] == held_out
        return rows

    baseline = compute_scores(tmp_path / "honest", False)
    assert baseline == compute_scores(tmp_path / "flipped", True)
    assert all(
        row["predicted"] == (row["doc_id"] % 5 == 0)
        for row in baseline
        if row["held_out"]
    )
