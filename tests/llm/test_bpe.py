"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
)
from threatsift.llm import corpus, queries
from threatsift.llm.bpe import BytePairCodec
from threatsift.runtime import create_literal_df

# Pre-tokenization regex that corresponds to the rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"   \n\t\r\x1c\u0085\u00a0\u2028\u3000'.!à²7日😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return corpus.load_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], corpus.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_ids_offsets_and_round_trip(spark, codec, expected_ids):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 90_000),
        " ".join(map(chr, range(0x3100))),
    ]
    rows = collect_sorted_records(codec.decode(codec.encode(documents(spark, texts))))
    for row, text in zip(rows, [text or "" for text in texts], strict=True):
        assert row["token_ids"] == expected_ids(text), repr(text)[:200]
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())
        spans = list(zip(row["token_starts"], row["token_ends"], strict=True))
        assert spans == codec.tokenizer.encode(text).offsets


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_chars(
    spark, codec, expected_ids
):
    ids = expected_ids("a𓀀")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], [ids[0], -1, None, 10**6], [], None]
    df = create_literal_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    texts = [row["decoded_text"] for row in collect_sorted_records(codec.decode(df))]
    assert texts == ["a𓀀", "a\ufffd", "a" + "\ufffd" * 3, "", ""]


def test_handles_conflicting_columns_null_text_and_empty_input(spark, codec):
    docs = create_literal_df(
        spark, [(None, None, "x")], "doc_id long, text string, token_ids string"
    )
    assert codec.encode(docs).collect() == [(None, None, [], [], [])]
    assert codec.decode(codec.encode(docs.limit(0))).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec.from_ranks({b"a": 0})


def test_sample_corpus_digests_match_reference(spark, small_site, expected_ids):
    docs = collect_sorted_records(corpus.read_documents(spark, small_site))
    for row, doc in zip(
        collect_sorted_records(queries.token_digests(spark, small_site)),
        docs,
        strict=True,
    ):
        ids = expected_ids(doc["text"])
        assert (row["n_tokens"], row["last_offset"]) == (len(ids), len(doc["text"]))
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
