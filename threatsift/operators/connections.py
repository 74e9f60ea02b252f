"""Match statements to their database connections with an as-of self-join of the general log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.text import capture_groups
from threatsift.operators.merging import union_feeds
from threatsift.operators.running import OrderedGroups

# Captures the account and client host from a Connect command.
_ACCOUNT_HOST_PATTERN = r"\A([^@\s]*)@(\S+)"
_THREAD_KEYS = ("log_host", "thread_id")


def with_connections(
    statements: DataFrame, commands: DataFrame, row_bound: int | None = None
) -> DataFrame:
    """Add `connect_seq`, `connected_at`, `account` and `client_host` to each statement.

    Values come from the latest Connect on the same host and thread at or before the statement's
    time, with ties going to the first logged. All are null if there is no such Connect, or a Quit
    falls strictly in between. Thread IDs are reused, so this uses a running maximum per thread
    instead of a many-to-many join.
    """
    event_time = F.col("event_time")
    is_connect = F.col("command") == "Connect"
    event = F.struct(
        event_time,
        is_connect.alias("opens"),
        F.bitwise_not("ingest_seq"),
        "ingest_seq",
        "query_or_message",
    )
    connection_events = commands.filter(
        F.col("command").isin("Connect", "Quit")
    ).select(
        *_THREAD_KEYS,
        event_time,
        event.alias("_mark"),
        F.when(is_connect, -1).otherwise(1).alias("_turn"),
    )
    events_df = union_feeds(
        statements.withColumn("_turn", F.lit(0)), connection_events.dropna()
    )
    # Statements with a null timestamp sort before all connection events, so they match none.
    events_df = events_df.withColumn(
        "_micros", F.coalesce(F.unix_micros(event_time), F.lit(-(2**63)))
    )
    thread_groups = OrderedGroups(_THREAD_KEYS, ["_micros", "_turn"], row_bound)
    enriched_df = thread_groups.max(events_df, "_latest", F.col("_mark")).filter(
        F.col("_turn") == 0
    )

    connect_event = F.when(F.col("_latest.opens"), F.col("_latest"))
    account_host = capture_groups(
        connect_event["query_or_message"], _ACCOUNT_HOST_PATTERN
    )
    return enriched_df.select(
        *statements.columns,
        connect_event["ingest_seq"].alias("connect_seq"),
        connect_event["event_time"].alias("connected_at"),
        F.get(account_host, 1).alias("account"),
        F.get(account_host, 2).alias("client_host"),
    )
