"""Serialize and parse the relay feed, which multiplexes all three logs as `event_type|entry`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.json_values import parse_json_objects, json_string
from threatsift.functions.text import strip_prefix
from threatsift.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    combine_date_and_time,
    time_gap_exceeds,
    utc_date,
)
from threatsift.operators import database_logs, packet_logs, web_logs
from threatsift.operators.merging import union_feeds
from threatsift.rules import DATABASE_FEED, PACKET_FEED, WEB_FEED

# Tags for malformed lines, and the error message for missing packet data.
PARSE_FAILURE = "_grokparsefailure"
MISSING_PACKET_DATA = "missing_parsed_data"
MISSING_PACKET_DATA_ERROR = "No parsed data available"

# A web entry requires ip, method, url, status, size and referrer.
_WEB_ENTRY_FIELDS = 6


def tag_spool_lines(spool: DataFrame) -> DataFrame:
    """Format flattened web and database lines as relay `message`s.

    A line that fails to parse keeps its original text and gets a `tag`. Other feeds are dropped.
    """
    web = web_logs.normalize_flat_lines(spool.filter(F.col("feed") == WEB_FEED))
    database = database_logs.normalize_flat_lines(
        spool.filter(F.col("feed") == DATABASE_FEED)
    )
    events = union_feeds(web, database.withColumnRenamed("sql_query", "relay_entry"))
    return events.select(
        F.col("feed").alias("event_type"),
        "ingest_seq",
        F.coalesce(F.concat("feed", F.lit("|"), "relay_entry"), "message").alias(
            "message"
        ),
        F.when(~F.col("parsed"), PARSE_FAILURE).alias("tag"),
    )


def tag_capture_lines(captures: DataFrame) -> DataFrame:
    """Format each capture line as a relay `message`. Malformed lines yield null packet fields."""
    return packet_logs.parse_capture_lines(captures).select(
        F.lit(PACKET_FEED).alias("event_type"),
        "ingest_seq",
        "received_at",
        F.concat(F.lit(f"{PACKET_FEED}|"), "relay_entry").alias("message"),
    )


def triage_relay_lines(lines: DataFrame) -> DataFrame:
    """Split relay lines into `event_type` and `log_entry`, and tag malformed lines.

    Tagged lines are still `stored` so that analysts can find them; lines without an entry are not.
    """
    parts = F.when(F.col("message").contains("|"), F.split("message", r"\|", 2))
    event_type = F.col("event_type")
    log_entry = F.col("log_entry")
    last_field = F.get(_split_web_fields(log_entry), _WEB_ENTRY_FIELDS - 1)
    tag = F.when(
        F.col("_parts").isNull() | ((event_type == WEB_FEED) & last_field.isNull()),
        PARSE_FAILURE,
    ).when(
        (event_type == PACKET_FEED) & parse_json_objects(log_entry, ()).isNull(),
        MISSING_PACKET_DATA,
    )
    parsed = with_computed(lines, "_parts", parts).withColumns(
        {
            "event_type": F.nullif(F.get("_parts", 0), F.lit("")),
            "log_entry": F.nullif(F.get("_parts", 1), F.lit("")),
        }
    )
    status_columns = {
        "error": F.when(F.col("tag") == MISSING_PACKET_DATA, MISSING_PACKET_DATA_ERROR),
        "stored": log_entry.isNotNull(),
    }
    return with_computed(parsed, "tag", tag).withColumns(status_columns).drop("_parts")


def extract_web_entries(lines: DataFrame) -> DataFrame:
    """Extract well-formed web entries, with `ip`, `url`, `status` and the model input `logs`."""
    fields = F.col("_fields")
    entries = with_computed(
        _extract_feed_entries(lines, WEB_FEED),
        "_fields",
        _split_web_fields(F.col("log")),
    )
    columns = {
        "ip": F.get(fields, 0),
        "url": F.get(fields, 2),
        "status": F.get(fields, 3),
        "logs": F.array_join(F.slice(fields, 1, _WEB_ENTRY_FIELDS), " "),
    }
    return (
        entries.filter(F.size(fields) >= _WEB_ENTRY_FIELDS)
        .withColumns(columns)
        .drop("_fields")
    )


def statements(lines: DataFrame) -> DataFrame:
    """Extract non-empty database entries as `statement`."""
    entries = _extract_feed_entries(lines, DATABASE_FEED).filter(F.col("log") != "")
    return entries.withColumnRenamed("log", "statement")


def packets(lines: DataFrame) -> DataFrame:
    """Return one typed row per relayed packet with a `src_ip`; `pos` is its index in the line.

    Packets carry only a time of day. It is combined with the date the line was received, or with
    the previous date if the result would otherwise be more than twelve hours in the future.
    """
    packet_array = parse_json_objects(F.col("log"), packet_logs.PACKET_KEYS)
    exploded = _extract_feed_entries(lines, PACKET_FEED).select(
        "ingest_seq", "received_at", F.posexplode(packet_array).alias("pos", "_packet")
    )
    packet = F.col("_packet")
    received_at = F.col("received_at")
    same_day_ts = F.col("_same_day")
    same_day_expr = combine_date_and_time(
        utc_date(received_at), json_string(packet["timestamp"])
    )
    prev_day_ts = F.timestamp_micros(
        F.unix_micros(same_day_ts) - DAY * MICROS_PER_SECOND
    )
    event_time = F.when(
        time_gap_exceeds(same_day_ts, received_at, 12 * HOUR), prev_day_ts
    ).otherwise(same_day_ts)
    return (
        with_computed(exploded, "_same_day", same_day_expr)
        .withColumns({"event_time": event_time, **packet_logs.packet_fields(packet)})
        .filter(F.col("src_ip").isNotNull())
        .drop("_packet", "_same_day")
    )


def _extract_feed_entries(lines: DataFrame, feed: str) -> DataFrame:
    prefix = f"{feed}|"
    feed_lines = lines.filter(F.col("message").startswith(prefix))
    return feed_lines.withColumn("log", strip_prefix(F.col("message"), prefix))


def _split_web_fields(entry: Column) -> Column:
    return F.when(entry.contains("|"), F.split(entry, r"\|")).otherwise(
        F.split(entry, " ")
    )
