"""Parse the database general log and classify its statements. All transformations are stateless."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.text import capture_groups, strip
from threatsift.functions.times import ISO_TIMESTAMP_PATTERN, parse_iso_timestamp
from threatsift.functions.tokens import SQL_SIGNATURES, XSS_SIGNATURES, count_signatures
from threatsift.rules import (
    INJECTION,
    ROUTE_INJECTION,
    ROUTE_XSS,
    SAFE,
    STATEMENT_CLASSES,
    XSS,
    Rules,
    class_name,
)

# Line formats: the general log, and the flattened form with only a timestamp and a statement.
GENERAL_LOG_LINE = r"(\S+T\S+Z)\s+(\d+)\s+(\S+)\s+([^\r\n]*)"
FLAT_STATEMENT_LINE = rf"({ISO_TIMESTAMP_PATTERN}) (.*)"


def parse_command_lines(lines: DataFrame) -> DataFrame:
    """Add typed command fields. Banners and continuation lines get a null `command`."""
    # The leftmost match never starts inside a word, so the lookbehind skips those positions.
    groups = capture_groups(F.col("message"), rf"(?<!\S){GENERAL_LOG_LINE}")
    time_text, thread_id, command, text = (
        F.get("_groups", index) for index in range(1, 5)
    )
    fields = {
        "time_text": time_text,
        "event_time": parse_iso_timestamp(time_text),
        "thread_id": thread_id.try_cast("bigint"),
        "command": command,
        "query_or_message": text,
        "is_statement": command == "Query",
    }
    return with_computed(lines, "_groups", groups).withColumns(fields).drop("_groups")


def extract_commands(lines: DataFrame) -> DataFrame:
    """Extract commands from raw general-log lines. Invalid timestamps yield a null `event_time`."""
    return parse_command_lines(lines).filter(F.col("command").isNotNull())


def extract_statements(lines: DataFrame) -> DataFrame:
    """Extract the `Query` commands, with their SQL text in `statement`."""
    commands = parse_command_lines(lines.filter(F.col("message").contains("Query")))
    return commands.filter("is_statement").withColumnRenamed(
        "query_or_message", "statement"
    )


def flatten_statement_lines(lines: DataFrame) -> DataFrame:
    """Extract statements and add `log_entry`: the raw timestamp and statement, space-separated."""
    log_entry = F.concat_ws(" ", "time_text", "statement")
    return extract_statements(lines).withColumn("log_entry", log_entry)


def normalize_flat_lines(lines: DataFrame) -> DataFrame:
    """Parse flattened statement lines into typed fields; `parsed` is false for unmatched lines."""
    groups = capture_groups(F.col("message"), rf"(?s)\A{FLAT_STATEMENT_LINE}")
    time_text = F.get("_groups", 1)
    statement = F.get("_groups", 2)
    fields = {
        "parsed": time_text.isNotNull(),
        "event_time": parse_iso_timestamp(time_text),
        "sql_query": statement,
    }
    return with_computed(lines, "_groups", groups).withColumns(fields).drop("_groups")


def explode_statement_lists(statements: DataFrame) -> DataFrame:
    """Explode `statement` into one row per non-blank comma-separated item, indexed by `pos`.

    Commas inside quotes also act as delimiters, so use this only on input known to be a list.
    """
    items = F.transform(F.split("statement", ","), lambda item: strip(item))
    exploded = F.posexplode(F.array_remove(items, "")).alias("pos", "statement")
    return statements.select(
        *[name for name in statements.columns if name != "statement"], exploded
    )


def route_statements(statements: DataFrame, rules: Rules) -> DataFrame:
    return with_computed(statements, "route", rules.route(F.col("statement")))


def classify_by_signatures(routed: DataFrame) -> DataFrame:
    """Add `signature_hits` and a rule-based `prediction`: any hit for the route is an attack."""
    statement = F.col("statement")
    is_xss_route = F.col("route") == ROUTE_XSS
    hits = (
        F.when(is_xss_route, count_signatures(F.lower(statement), XSS_SIGNATURES))
        .when(
            F.col("route") == ROUTE_INJECTION,
            count_signatures(statement, SQL_SIGNATURES),
        )
        .otherwise(0)
    )
    label = (
        F.when(F.col("signature_hits") == 0, SAFE)
        .when(is_xss_route, XSS)
        .otherwise(INJECTION)
    )
    with_hits = with_computed(routed, "signature_hits", hits)
    return with_hits.withColumn("prediction", class_name(label, STATEMENT_CLASSES))
