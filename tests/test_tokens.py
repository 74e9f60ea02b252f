"""Compare tokenizers and TF-IDF with pure-Python reference code. Attack payloads are synthetic."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.logs import lines
from tests.support import assert_same_rows, expected_table, collect_rows
from threatsift.functions import tokens
from threatsift.functions.tokens import (
    INJECTION_SIGNATURES,
    SQL_SIGNATURES,
    XSS_SIGNATURES,
)
from threatsift.operators import tfidf
from threatsift.plans import text_features

FRAGMENTS = [
    *"<>'\";=()1xé_² \n\r\u00a0\u0301",
    *("<script", "</script>", "<img", "<a", "<svg", "</svg>", "<form", "</form>"),
    *("<embed", "</embed>", "href=", "on", "alert(", ");", "javascript:", "&#x1f;"),
    *("--", "/*", "*/", "OR", "UNION", "SELECT", "DROP", "TABLE", "OR\t'", "'='"),
]

# One entry per signature, in order: fragments that match partially but never complete a match.
NEAR_MISSES = [
    ("<script", ">", "</script"),
    ("javascript", " "),
    ("on", " "),
    ("<img", "on"),
    ("<iframe", ">", "</iframe"),
    ("<svg", ">", "</svg"),
    ("<a", "href ", "href='javascript:\n"),
    ("<object", ">", "</object"),
    ("<embed", ">", "</embed"),
    ("<form", ">", "</form"),
    ("&#x", "1"),
    ("alert ", "("),
    ("<", "alert(", ");"),
    ("1", " ", "= "),
    ("OR", " ", "1 "),
    ("OR '", "' ", "' = "),
    ("UNION", " ", "SELECTx"),
    ("/*x", "*"),
    ("DROP ", " ", "TABLEx"),
]


def scan(text: str, signatures) -> list[tuple[str, bool]]:
    """Split text on signature matches, then tokenize the remainder into words and delimiters."""
    tagged_tokens = []
    for index, segment in enumerate(re.split(f"({'|'.join(signatures)})", text)):
        plain_tokens = re.findall(r"""['";=<>]|[^'";=<>\s]+""", segment)
        tagged_tokens += (
            [(segment, True)]
            if index % 2
            else [(token, False) for token in plain_tokens]
        )
    return tagged_tokens


def count_xss_terms(text: str) -> Counter:
    words = [token for token, _ in scan(text.lower(), XSS_SIGNATURES)]
    return Counter(
        " ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)
    )


def test_signatures_match_inside_words(spark):
    texts_df = lines(spark, "Condition=1", "id=21=1", "a--b", "x UNION SELECT y")
    tokenized_df = texts_df.withColumns(
        {
            "xss": tokens.xss_tokens(F.col("message")),
            "injection": tokens.injection_tokens(F.col("message")),
            "lowered": tokens.injection_tokens(F.col("message"), lowercase=True),
        }
    )
    assert collect_rows(tokenized_df, "xss")[0] == ["c", "ondition=", "1"]
    assert collect_rows(tokenized_df, "injection")[1:] == [
        ["id", "=", "2", "1=1"],
        ["a--b"],
        ["x", "UNION SELECT", "y"],
    ]
    assert collect_rows(tokenized_df, "lowered")[3] == ["x", "union", "select", "y"]


@pytest.mark.parametrize(
    "signatures", [XSS_SIGNATURES, INJECTION_SIGNATURES], ids=["xss", "sql"]
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(dice=st.randoms(use_true_random=True))
def test_tokenizer_matches_reference_on_random_fragments(spark, signatures, dice):
    fragment_pools = [dice.sample(FRAGMENTS, 12) for _ in range(3_000)]
    texts = [
        "".join(dice.choices(pool, k=dice.randrange(25))) for pool in fragment_pools
    ]
    tagged_tokens = F.transform(
        tokens.signature_tokens(F.col("message"), signatures),
        lambda token: F.struct(
            token.alias("token"), tokens.is_signature(token, signatures)
        ),
    )
    results = collect_rows(
        lines(spark, *texts).withColumn("marked", tagged_tokens), "marked"
    )
    for text, result in zip(texts, results, strict=True):
        assert [tuple(token.values()) for token in result] == scan(
            text, signatures
        ), repr(text)


def test_signature_pattern_uses_first_character_lookahead_without_missing_matches(
    spark,
):
    assert tokens._build_signature_pattern(XSS_SIGNATURES).startswith("(?:(?=[&<ajo])")
    variable_prefix_signatures = [["a?b"], ["a|b"], ["[ab]"], ["a{0,1}b"]]
    counts = (
        tokens.count_signatures(F.col("message"), signatures)
        for signatures in variable_prefix_signatures
    )
    assert lines(spark, "b").select(*counts).first() == (1, 1, 1, 1)


def test_detects_attack_at_end_of_long_text(spark):
    text = "w" * 200_000 + " word" * 20_000 + "<script>x</script>"
    actual_tokens = (
        lines(spark, text).select(tokens.xss_tokens(F.col("message"))).first()[0]
    )
    assert (len(actual_tokens), actual_tokens[-1]) == (20_002, "<script>x</script>")


@pytest.mark.parametrize(
    ("signature", "pieces"),
    list(zip(XSS_SIGNATURES + SQL_SIGNATURES, NEAR_MISSES, strict=True)),
)
def test_signatures_avoid_catastrophic_backtracking(spark, signature, pieces):
    """Tokenize about 4,800 characters of partial matches, first grouped and then interleaved.

    Cubic-time backtracking would take about a minute.
    """
    grouped_text = "".join(
        fragment * (4_800 // len(pieces) // len(fragment)) for fragment in pieces
    )
    adversarial_df = lines(
        spark, grouped_text, "".join(pieces) * (4_800 // len("".join(pieces)))
    )
    signatures = XSS_SIGNATURES if signature in XSS_SIGNATURES else INJECTION_SIGNATURES
    start_time = time.monotonic()
    adversarial_df.select(
        tokens.signature_tokens(F.col("message"), signatures)
    ).collect()
    assert time.monotonic() - start_time < 3


def test_detects_event_handler_after_many_partial_matches(spark):
    attack = "<img " + "one " * 50_000 + "onerror='x'"
    assert lines(spark, attack).select(tokens.xss_tokens(F.col("message"))).first()[
        0
    ] == [attack]


def test_ngrams_are_built_after_stop_word_removal(spark):
    terms = tokens.ngrams(tokens.word_tokens(F.col("message"), ["get"]), 3)
    result_df = lines(spark, "Ab GET /É_1/x cd", "ab", "").withColumn("terms", terms)
    assert collect_rows(result_df, "terms") == [
        ["ab", "é_1", "cd", "ab é_1", "é_1 cd", "ab é_1 cd"],
        ["ab"],
        [],
    ]


@pytest.mark.parametrize(
    ("job", "prepare", "signatures"),
    [
        (text_features.xss_tokens, str.lower, XSS_SIGNATURES),
        (text_features.injection_tokens, str, INJECTION_SIGNATURES),
    ],
)
def test_token_jobs_match_reference(spark, medium_site, job, prepare, signatures):
    expected = [
        (row["ingest_seq"], pos, *token)
        for row in expected_table("clean_labelled_payloads", medium_site).to_pylist()
        for pos, token in enumerate(scan(prepare(row["query_text"]), signatures))
    ]
    assert sorted(job(spark, medium_site).collect()) == sorted(expected)


def test_tfidf_scales_partition_count_to_limit_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "_MOST_OCCURRENCES_PER_TASK", 300)
    columns = ("id as ingest_seq", "array('hot', 'hot', concat('w', id)) as terms")
    documents_df = spark.range(2_000).selectExpr(*columns)
    weights_df = tfidf.compute_tfidf_weights(
        documents_df, tfidf.compute_term_statistics(documents_df, 2_000)
    )
    rows = weights_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 4_000 and max(Counter(row.task for row in rows).values()) <= 300
    expected_weight = 2 / math.hypot(2, math.log(2_001 / 2) + 1)
    assert [row.weight for row in rows if row.term == "hot"] == pytest.approx(
        [expected_weight] * 2_000
    )


def test_statement_tfidf_weights_match_reference(spark, medium_site):
    payloads = expected_table("clean_labelled_payloads", medium_site).to_pylist()
    corpus = [
        p["query_text"]
        for p in payloads
        if p["corpus"] == "xss" and p["label"] in (0, 2)
    ]
    doc_frequencies = Counter(term for text in corpus for term in count_xss_terms(text))
    idf = {
        term: math.log((1 + len(corpus)) / (1 + n)) + 1
        for term, n in doc_frequencies.items()
    }
    expected = []
    for row in expected_table("route_statements", medium_site).to_pylist():
        term_counts = count_xss_terms(row["statement"]) if row["route"] == "XSS" else {}
        raw_weights = {
            term: count * idf[term]
            for term, count in term_counts.items()
            if term in idf
        }
        l2_norm = math.hypot(*raw_weights.values())
        expected += [
            {"ingest_seq": row["ingest_seq"], "term": term, "weight": weight / l2_norm}
            for term, weight in raw_weights.items()
        ]
    actual = text_features.statement_tfidf_features(spark, medium_site).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected))
