"""Prepare the hand-labelled attack payloads used to train the statement models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.text import capture_groups
from threatsift.rules import INJECTION, ROUTE_INJECTION, ROUTE_XSS, SAFE, XSS, Rules

# One training corpus per statement model, plus a holdout set that is never used for training.
INJECTION_CORPUS = "sqli"
XSS_CORPUS = "xss"
XSS_CHECK_CORPUS = "xss_check"

# One CSV record: quoted or unquoted text, a comma and a numeric label.
PAYLOAD_RECORD = r'\A(?:"((?:[^"]++|"")++)"|([^,"\r\n]++)),(\d{1,9})\z'


def clean_payloads(records: DataFrame) -> DataFrame:
    """Parse well-formed CSV records and deduplicate them by corpus, text and label.

    Each row keeps its earliest `ingest_seq` and its number of `copies`. A text with conflicting
    labels is kept once per label, since there is no way to tell which is correct.
    """
    quoted, unquoted, label = (F.get("_groups", index) for index in (1, 2, 3))
    text = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
    return (
        with_computed(
            records, "_groups", capture_groups(F.col("message"), PAYLOAD_RECORD)
        )
        .filter(label.isNotNull())
        .groupBy("corpus", text.alias("query_text"), label.cast("int").alias("label"))
        .agg(F.min("ingest_seq").alias("ingest_seq"), F.count("*").alias("copies"))
    )


def get_corpus_examples(
    records: DataFrame, corpus: str, attack_label: int
) -> DataFrame:
    """Return the cleaned payloads of `corpus` labelled `SAFE` or `attack_label`, as `statement`."""
    cleaned = clean_payloads(records.filter(F.col("corpus") == corpus))
    examples = cleaned.filter(F.col("label").isin(SAFE, attack_label))
    return examples.select(
        "ingest_seq", F.col("query_text").alias("statement"), "label"
    )


def audit_route_coverage(payloads: DataFrame, rules: Rules) -> DataFrame:
    """Count cleaned payloads per route, flagging attacks not routed to the model for their type."""
    label = F.col("label")
    route = F.col("route")
    count = F.col("payloads")
    routed = payloads.withColumn("route", rules.route(F.col("query_text")))
    missed_injection = (label == INJECTION) & (route != ROUTE_INJECTION)
    missed_xss = (label == XSS) & (route != ROUTE_XSS)
    return (
        routed.groupBy("corpus", "label", "route")
        .agg(F.count("*").alias("payloads"))
        .withColumn(
            "share", count / F.sum(count).over(Window.partitionBy("corpus", "label"))
        )
        .withColumn("missed", missed_injection | missed_xss)
    )
