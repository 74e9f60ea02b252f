"""Jobs that score each type of relayed event with its saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import format_utc_timestamp
from threatsift.ml.serving import FLOOD_MODEL, STATEMENT_MODELS, WEB_MODEL
from threatsift.operators import database_logs, relay
from threatsift.plans.served import load_predictor
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import Rules


def score_web_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify relayed web requests, using the prior hit count per client and URL as a feature."""
    site = Site(spark, data_dir, rules)
    predictor = load_predictor(site, models_dir, [WEB_MODEL])
    scored = predictor.requests(
        site.relayed_requests().withColumnRenamed("prior", "count")
    )
    return scored.select(
        "ingest_seq", "log", (F.col("count") + 1).alias("count"), "prediction"
    )


def score_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify relayed database statements by applying the allowlist, then each route's model."""
    site = Site(spark, data_dir, rules)
    statements = relay.statements(site.tables.read("relay_lines"))
    routed = database_logs.route_statements(statements, rules)
    scored = load_predictor(site, models_dir, STATEMENT_MODELS).statements(routed)
    return scored.select(
        "ingest_seq", F.col("statement").alias("log"), "route", "prediction"
    )


def score_packet_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score relayed packets with the flood model on sliding-window request counts per source IP."""
    site = Site(spark, data_dir, rules)
    scored = load_predictor(site, models_dir, [FLOOD_MODEL]).packets(
        site.relayed_packets()
    )
    time_text = format_utc_timestamp(F.col("event_time")).alias("time_text")
    return scored.select(
        "ingest_seq", "pos", time_text, "src_ip", "count", "prediction"
    )
