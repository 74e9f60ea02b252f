"""Parse web access and error logs. All transforms are stateless and support streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.functions.text import capture_groups, strip, words
from threatsift.functions.times import HTTP_TIMESTAMP_PATTERN, parse_http_timestamp

# Patterns for the combined access log format (lenient and strict) and its flattened form.
LENIENT_ACCESS_LINE = r'(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" (\d{3}) (\d+) "([^"]*)" "([^"]+)"'
STRICT_ACCESS_LINE = r'([\d.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/[^"]+" (\d{3}) (\d+) "([^"]*)" "([^"]+)"'
FLAT_ACCESS_LINE = (
    rf"(\S+) ({HTTP_TIMESTAMP_PATTERN}) (\w+) (/\S*) (\S+) (\d{{3}}) (\d+) (\S+) (.*)"
)

ACCESS_FIELDS = (
    "ip",
    "time_text",
    "method",
    "path",
    "status",
    "size",
    "referrer",
    "user_agent",
)

# Suffix of the process ID in error lines written by the server's main process.
MAIN_PROCESS_MARKER = "#1:"
# Canonical error entry format: date, time, level, event number and message.
CANONICAL_ERROR_LINE = '"%s %s %s %s #1: %s",'


def extract_access_fields(lines_df: DataFrame) -> DataFrame:
    """Add `ACCESS_FIELDS` as unvalidated strings: empty if unmatched, null if the line is null."""
    # The leftmost match never starts inside a number, so the lookbehind skips those positions.
    groups = capture_groups(F.col("message"), rf"(?<!\d){LENIENT_ACCESS_LINE}")
    default_value = F.when(F.col("message").isNotNull(), "")
    fields = {
        name: F.coalesce(F.get("_groups", index), default_value)
        for index, name in enumerate(ACCESS_FIELDS, start=1)
    }
    return (
        with_computed(lines_df, "_groups", groups).withColumns(fields).drop("_groups")
    )


def flatten_access_lines(lines_df: DataFrame) -> DataFrame:
    """Extract the eight access fields and join them with spaces into `log_entry`."""
    return extract_access_fields(lines_df).withColumn(
        "log_entry", F.concat_ws(" ", *ACCESS_FIELDS)
    )


def parse_access_lines(lines_df: DataFrame) -> DataFrame:
    """Add typed request fields and the model input `logs`. `event_time` is null if malformed."""
    groups = capture_groups(F.col("message"), rf"\A{STRICT_ACCESS_LINE}")
    ip, time, method, url, status, size, referrer, user_agent = _groups(8)
    parsed_df = with_computed(
        with_computed(lines_df, "_groups", groups),
        "event_time",
        parse_http_timestamp(time),
    )
    status_code = status.cast("int")
    return parsed_df.withColumns(
        {
            "ip": ip,
            "method": method,
            "url": url,
            "status": status_code,
            "size": size.try_cast("bigint"),
            "referrer": referrer,
            "user_agent": user_agent,
            "logs": F.concat_ws(
                " ", ip, method, url, status_code.cast("string"), size, referrer
            ),
        }
    ).drop("_groups")


def extract_requests(lines_df: DataFrame) -> DataFrame:
    """Parse raw access log lines and keep only well-formed requests."""
    return parse_access_lines(lines_df).filter(F.col("event_time").isNotNull())


def normalize_flat_lines(lines_df: DataFrame) -> DataFrame:
    """Parse flattened access lines into typed fields; `parsed` is false for unmatched lines.

    `relay_entry` is the pipe-delimited record to forward, with number formatting preserved.
    """
    groups = capture_groups(F.col("message"), rf"(?s)\A{FLAT_ACCESS_LINE}")
    ip, time, method, url, version, status, size, referrer, user_agent = _groups(9)
    relay_entry = F.concat_ws("|", ip, method, url, status, size, referrer, user_agent)
    fields = {
        "parsed": ip.isNotNull(),
        "event_time": parse_http_timestamp(time),
        "client_ip": ip,
        "method": method,
        "url": url,
        "http_version": version,
        "status_code": status.cast("int"),
        "response_size": size.try_cast("bigint"),
        "referrer": referrer,
        "user_agent": user_agent,
        "relay_entry": F.when(ip.isNotNull(), relay_entry),
    }
    return (
        with_computed(lines_df, "_groups", groups).withColumns(fields).drop("_groups")
    )


def parse_error_lines(lines_df: DataFrame) -> DataFrame:
    """Parse error lines into header fields, message `detail` and a normalized `canonical` line.

    `parsed` is false for null lines and for lines with too few tokens.
    """
    sections = F.split("message", MAIN_PROCESS_MARKER, 3)
    tokens = F.col("_head")
    has_marker = F.col("message").contains(MAIN_PROCESS_MARKER)
    trailing_text = F.when(
        F.size(tokens) > 4, F.array_join(F.slice(tokens, 5, F.size(tokens)), " ")
    )
    fields = {
        "log_date": F.get(tokens, 0),
        "log_time": F.get(tokens, 1),
        "log_level": F.get(tokens, 2),
        "event_number": F.coalesce(F.get(tokens, 3), F.lit("N/A")),
        "detail": F.coalesce(strip(F.get(sections, 1)), trailing_text, F.lit("N/A")),
    }
    return (
        with_computed(lines_df, "_head", words(sections[0]))
        .withColumns(fields)
        .withColumn(
            "parsed", F.get(tokens, F.when(has_marker, 3).otherwise(2)).isNotNull()
        )
        .withColumn("canonical", F.format_string(CANONICAL_ERROR_LINE, *fields))
        .drop("_head")
    )


def client_address(logs: Column) -> Column:
    """Extract the first IPv4-like address from a request's model input text, or null if absent."""
    return F.regexp_substr(logs, F.lit(r"(?<!\d)\d+\.\d+\.\d+\.\d+"))


def _groups(num_groups: int) -> list[Column]:
    return [F.get("_groups", index) for index in range(1, num_groups + 1)]
