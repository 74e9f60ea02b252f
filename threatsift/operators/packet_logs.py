"""Parse packet captures from text or JSON records. All transformations are stateless."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.json_values import (
    json_integer,
    parse_json_object,
    json_string,
)
from threatsift.functions.text import capture_groups, is_ipv4
from threatsift.functions.times import (
    TIME_OF_DAY_PATTERN,
    DATE_PATTERN,
    combine_date_and_time,
)

REQUEST, REPLY = "request", "reply"

# The JSON keys of a packet, in serialization order.
PACKET_KEYS = ("timestamp", "dst_host", "id", "length", "type", "seq", "src_ip")
# Labelled captures use different keys for the source and destination of a reply.
RECORD_KEYS = (*PACKET_KEYS, "src_host", "dst_ip", "label")


def echo_line_pattern(direction: str) -> str:
    """Return the regex for an echo request or reply in capture text."""
    return (
        rf"(?:({DATE_PATTERN}) )?({TIME_OF_DAY_PATTERN}) IP (\S+) > (\S+): "
        rf"ICMP echo {direction}, id (\d+), seq (\d+), length (\d+)"
    )


def echo_direction(line: Column) -> Column:
    """Identify a capture line as a request or a reply, even if it is otherwise malformed."""
    return F.coalesce(
        *[
            F.when(line.contains(f"echo {direction}"), direction)
            for direction in (REQUEST, REPLY)
        ]
    )


def parse_capture_lines(lines: DataFrame) -> DataFrame:
    """Parse requests and replies into a common schema; `parsed` is false if parsing fails.

    The remote host must be an IPv4 address, while the local host may be a hostname. A missing date
    defaults to `capture_date`, never the current date. `relay_entry` is the JSON to be forwarded.
    """
    message = F.col("message")
    icmp_type = F.col("icmp_type")
    groups = F.coalesce(
        *[
            F.when(icmp_type == d, capture_groups(message, echo_line_pattern(d)))
            for d in (REQUEST, REPLY)
        ]
    )
    remote_host = F.get("_matched", F.when(icmp_type == REQUEST, 3).otherwise(4))
    df = lines.withColumn("icmp_type", echo_direction(message))
    df = with_computed(df, "_matched", groups)
    df = with_computed(df, "_groups", F.when(is_ipv4(remote_host), F.col("_matched")))

    date, time_of_day, src_ip, dst_host, icmp_id, icmp_seq, length = (
        F.get("_groups", n) for n in range(1, 8)
    )
    event_date = F.coalesce(
        F.nullif(date, F.lit("")), F.col("capture_date").cast("string")
    )
    raw_values = (time_of_day, dst_host, icmp_id, length, icmp_type, icmp_seq, src_ip)
    json_fields = [
        value.alias(key) for key, value in zip(PACKET_KEYS, raw_values, strict=True)
    ]
    fields = {
        "parsed": F.col("_groups").isNotNull(),
        "src_ip": src_ip,
        "dst_host": dst_host,
        "icmp_id": icmp_id.try_cast("bigint"),
        "icmp_seq": icmp_seq.try_cast("bigint"),
        "length": length.try_cast("bigint"),
        "relay_entry": F.to_json(F.struct(*json_fields), {"ignoreNullFields": "false"}),
    }
    with_event_time = with_computed(
        df, "event_time", combine_date_and_time(event_date, time_of_day)
    )
    return with_event_time.withColumns(fields).drop("_matched", "_groups")


def extract_packets(lines: DataFrame) -> DataFrame:
    """Extract echo packets with a valid `event_time` from raw capture lines."""
    return parse_capture_lines(lines).filter(F.col("event_time").isNotNull())


def packet_fields(packet: Column) -> dict[str, Column]:
    """Return the typed fields of a JSON packet, excluding its timestamp."""
    return {
        "icmp_type": json_string(packet["type"]),
        "src_ip": json_string(packet["src_ip"]),
        "dst_host": json_string(packet["dst_host"]),
        "icmp_id": json_integer(packet["id"]),
        "icmp_seq": json_integer(packet["seq"]),
        "length": json_integer(packet["length"]),
    }


def parse_packet_records(records: DataFrame) -> DataFrame:
    """Parse labelled capture records into typed rows, keeping only single JSON objects."""
    packet = F.col("_packet")
    fields = {
        **packet_fields(packet),
        "src_host": json_string(packet["src_host"]),
        "dst_ip": json_string(packet["dst_ip"]),
        "label": json_integer(packet["label"]).cast("int"),
    }
    df = with_computed(
        records, "_packet", parse_json_object(F.col("message"), RECORD_KEYS)
    )
    event_time = combine_date_and_time(
        F.col("capture_date"), json_string(packet["timestamp"])
    )
    df = with_computed(df.filter(packet.isNotNull()), "event_time", event_time)
    return df.withColumns(fields).drop("_packet")


def filter_countable_packets(packets: DataFrame) -> DataFrame:
    """Keep packets that have the `src_ip` and `event_time` required for sliding-window counts."""
    return packets.filter(F.col("src_ip").isNotNull() & F.col("event_time").isNotNull())
