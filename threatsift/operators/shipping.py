"""Stateless transforms that parse, route and decode log shipper events for the message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.json_values import parse_json_object, json_path, json_string
from threatsift.functions.times import parse_iso_timestamp

# Broker topics for the two plain-text logs.
WEB_TOPIC = "nginx-logs"
DATABASE_TOPIC = "mysql-logs"


def unwrap_envelopes(events_df: DataFrame) -> DataFrame:
    """Extract the timestamp, raw log line and source file path from each shipper `envelope`."""
    parsed_json = parse_json_object(F.col("envelope"), ("@timestamp", "message", "log"))
    envelope = F.col("_envelope")
    fields = {
        "is_valid": envelope.isNotNull(),
        "shipped_at": parse_iso_timestamp(json_string(envelope["@timestamp"])),
        "message": json_string(envelope["message"]),
        "file_path": json_string(json_path(envelope["log"], "file.path")),
    }
    return (
        with_computed(events_df, "_envelope", parsed_json)
        .withColumns(fields)
        .drop("_envelope")
    )


def route_to_topics(events_df: DataFrame) -> DataFrame:
    """Return events with a non-empty `topic`, using the raw log line as the `value` to publish."""
    routable_df = unwrap_envelopes(events_df.filter(F.col("topic") != ""))
    return routable_df.select("event_id", "topic", F.col("message").alias("value"))


def filter_unrouted_events(events_df: DataFrame) -> DataFrame:
    """Return events with a null or empty `topic`, which `route_to_topics` excludes."""
    return events_df.filter(F.col("topic").isNull() | (F.col("topic") == ""))


def decode_topic_lines(records_df: DataFrame, topic: str) -> DataFrame:
    """Filter to `topic` and decode each payload into `message`. Invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return records_df.filter(F.col("topic") == topic).withColumn("message", text)
