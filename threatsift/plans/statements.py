"""Jobs that route and classify database statements without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import database_logs, payloads, relay
from threatsift.operators.connections import with_connections
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import Rules, is_threat
from threatsift.sources.tables import LogTables


def route_statements(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the allowlist and keyword router to select the model for each statement."""
    routed = Site(spark, data_dir, rules).routed_statements()
    return routed.select("ingest_seq", "event_time", "statement", "route")


def split_statement_lists(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode each relayed database entry as a comma-separated list and route each element."""
    entries = relay.statements(LogTables(spark, data_dir).read("relay_lines"))
    statements = database_logs.explode_statement_lists(
        entries.select("ingest_seq", "statement")
    )
    return database_logs.route_statements(statements, rules)


def signature_statement_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each logged statement using the attack signatures for its route."""
    classified = database_logs.classify_by_signatures(
        Site(spark, data_dir, rules).routed_statements()
    )
    return classified.select(
        "ingest_seq", "event_time", "route", "signature_hits", "prediction"
    )


def trace_statement_attacks(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each signature-detected attack with its connection, account and client host."""
    site = Site(spark, data_dir, rules)
    classified = database_logs.classify_by_signatures(site.routed_statements())
    attacks = classified.filter(is_threat(F.col("prediction")))
    attacks = attacks.select(
        "ingest_seq", "event_time", "prediction", "log_host", "thread_id"
    )
    connection_filter = F.col("message").contains("Connect") | F.col(
        "message"
    ).contains("Quit")
    commands = database_logs.extract_commands(
        site.tables.read("query_lines").filter(connection_filter)
    )
    return with_connections(attacks, commands, site.tables.rows("query_lines"))


def router_blind_spots(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Audit route coverage on labelled payloads to find attacks that miss their intended model."""
    return payloads.audit_route_coverage(Site(spark, data_dir).payloads(), rules)
