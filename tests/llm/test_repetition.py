"""Tests for repetition coverage metrics against a pure Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    words_of,
)
from threatsift.llm.repetition import RepetitionRules, apply_repetition_rules
from threatsift.runtime import create_literal_df


def find_repeated_ngram_words(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[i] for i in positions]


def compute_expected_metrics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    line_counts = Counter((text or "").split("\n"))
    duplicate_lines = list(
        filter(
            None, map(words_of, (line_counts - Counter(set(line_counts))).elements())
        )
    )
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(len("".join(line)) for line in duplicate_lines),
        "n_repeat_words": len(find_repeated_ngram_words(words, 8)),
    } | {
        f"dup_{n}gram_chars": len("".join(find_repeated_ngram_words(words, n)))
        for n in RepetitionRules().max_ngram_coverage
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é\t",
        "longer-than-8 ",
        "longer-than-9 ",
        "\n",
        "\r\n",
        "# ",
    ]
    texts = ["".join(rng.choices(fragments[: 2 + n % 8], k=n % 90)) for n in range(400)]
    long_text = generate_text(rng, 120_000)
    texts += [*EDGE_CASE_TEXTS, *texts[-3:], f"{long_text}\n{long_text[:900]}"]
    for row, text in zip(
        collect_sorted_records(apply_repetition_rules(documents(spark, texts))),
        texts,
        strict=True,
    ):
        expected = compute_expected_metrics(text)
        assert {name: row[name] for name in expected} == expected, repr(text)[:200]


def test_rules_at_threshold_boundaries(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 15)
    repeated_words = " ".join(
        word for word in generate_text(rng, 12).split() for _ in range(6)
    )
    texts = [
        generate_text(rng, 19),
        generate_text(rng, 20),
        f"{passage} {generate_text(rng, 70)} {passage}",
        f"{passage} {generate_text(rng, 69)} {passage}",
        repeated_words,
        None,
    ]
    rows = collect_sorted_records(apply_repetition_rules(documents(spark, texts)))
    assert [row["base_failed"] for row in rows] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert [row["kept"] for row in rows] == [False, True, True, False, False, False]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    schema = "doc_id long, body string, KEPT string, t string"
    docs = create_literal_df(spark, [(None, "a b", "x", "y")], schema)
    result = apply_repetition_rules(docs, text="body")
    assert "KEPT" not in result.columns
    assert result.select("doc_id", "kept", "t", "n_words").first() == (
        None,
        False,
        "y",
        2,
    )
    assert apply_repetition_rules(docs.limit(0), text="body").collect() == []
