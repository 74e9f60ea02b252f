"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm import (
    corpus,
    embedding_dedup,
    jaccard,
    language,
    maxent,
    mixing,
    repetition,
    url_filter,
    warc,
)
from threatsift.llm.tasks import Columns, with_arrow_columns
from threatsift.llm.words import word_count
from threatsift.runtime import resolve_job_folder, materialize, create_literal_df

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# DuckDB reference SQL for two of the queries. Tests compare its results with the Spark output.
URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, place, 5))::INT]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training."""
    held_out = _is_held_out(folds=4)
    docs = corpus.read_documents(spark, data_dir)
    labels = corpus.read_table(spark, data_dir, "labels")
    model = corpus.train_toxicity_model(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    return embedding_dedup.find_duplicates(
        corpus.read_table(spark, data_dir, "embeddings")
    ).vectors


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's n-gram and line repetition metrics and flag whether it is kept."""
    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    verdicts = repetition.apply_repetition_rules(docs)
    return verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", verdicts.colRegex("`dup_.*_chars`")),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip every page through WARC files and return the size and digest of each payload.

    Revisit records resolve to the payload of the response record they reference.
    """
    pages = corpus.read_table(spark, data_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, resolve_job_folder(spark, output_dir))
    )
    records = materialize(
        records.select(
            *("page_id", "record_id", "record_type"),
            F.coalesce("refers_to_record", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            _hex_to_base32(F.sha1("payload")).alias("payload_digest"),
        ),
        "warc-records",
    )
    responses = records.filter(F.col("record_type") == "response").select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("original"),
    )
    resolved = records.select("page_id", "record_type", "response_id").join(
        materialize(responses.distinct(), "warc-responses"), "response_id", "left"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a seventh of them from training."""
    held_out = _is_held_out(folds=7)
    docs = corpus.read_documents(spark, data_dir)
    model = maxent.fit_maxent(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(train_tokens, "base_score", "score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = corpus.read_documents(spark, data_dir)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(sizes, "document-sizes")
    weights = mixing.assign_cyclic_weights(sizes, corpus.SOURCE_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, F.col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and decoded bytes."""
    codec = corpus.load_codec(tokenizer_dir)
    encoded = codec.encode(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "token_ids",
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "last_offset"
        ),
    )
    hashed = with_arrow_columns(
        encoded, F.col("token_ids"), _hash_ids, "ids_sha256 string"
    )
    return codec.decode(hashed).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "last_offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, holding out a quarter of them from training."""
    held_out = _is_held_out(folds=4)
    docs = corpus.read_documents(spark, data_dir)
    predictions = language.fit_languages(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "languages",
        "shares",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = url_filter.build_rule_index(rules).judge(
        corpus.read_table(spark, data_dir, "pages")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.cluster_by_jaccard(corpus.read_documents(spark, data_dir)).drop(
        "n_rows"
    )


def _is_held_out(folds: int) -> Column:
    """Flag the holdout fold, which is deterministic across tables and runs and excludes null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32.

    Each chunk of ten hex digits becomes eight base-32 digits. The result is then translated because
    `conv` does not use the standard Base32 alphabet.
    """
    chunks = F.regexp_extract_all(sha1_hex, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _hash_ids(lists: pa.ListArray) -> Columns:
    ids = lists.values.to_numpy().view("<u4")
    offsets = lists.offsets.to_pylist()
    spans = zip(offsets[:-1], offsets[1:], strict=True)
    return {
        "ids_sha256": [
            hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans
        ]
    }
