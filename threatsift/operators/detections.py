"""Build one detections table from the three logs, using rules or any other predictor."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators import database_logs, packet_logs, web_logs
from threatsift.operators.flood_windows import with_trailing_counts
from threatsift.operators.merging import union_feeds
from threatsift.operators.web_counters import with_failed_login_streaks
from threatsift.rules import (
    DATABASE_FEED,
    PACKET_CLASSES,
    PACKET_FEED,
    WEB_CLASSES,
    WEB_FEED,
    Rules,
    class_name,
)
from threatsift.runtime import run_in_parallel, materialize


class RawLogs(NamedTuple):
    """The raw lines of the three logs. Fields are named after their input tables."""

    access_lines: DataFrame
    query_lines: DataFrame
    icmp_lines: DataFrame


class Predictor(Protocol):
    """Interface for adding a `prediction` column to each event type."""

    # Web request columns the predictor needs in addition to `url`, `status` and `count`.
    request_columns: tuple[str, ...]

    def requests(self, requests: DataFrame) -> DataFrame:
        """Classify web requests that have the behavioural feature `count`."""

    def statements(self, routed: DataFrame) -> DataFrame:
        """Classify database statements that have a `route`."""

    def packets(self, packets: DataFrame) -> DataFrame:
        """Classify packets that have a sliding-window request `count`."""


class RulePredictor:
    """Predictor that uses only thresholds and signatures, so no trained model is needed."""

    request_columns = ("referrer",)

    def __init__(self, rules: Rules):
        self.rules = rules

    def requests(self, requests: DataFrame) -> DataFrame:
        label = self.rules.four_class_label(F.col("count"))
        return requests.withColumn("prediction", class_name(label, WEB_CLASSES))

    def statements(self, routed: DataFrame) -> DataFrame:
        return database_logs.classify_by_signatures(routed)

    def packets(self, packets: DataFrame) -> DataFrame:
        label = self.rules.flood_label(F.col("count"))
        return packets.withColumn("prediction", class_name(label, PACKET_CLASSES))


class Detector:
    """Converts raw lines into detections: one row per valid event, including benign events.

    Reports that do not use `log_entry` set `keep_text` to false, which keeps the raw line, by far
    the widest column, out of every intermediate table.
    """

    def __init__(
        self, rules: Rules, predictor: Predictor | None = None, keep_text: bool = True
    ):
        self.rules = rules
        self.judge = predictor or RulePredictor(rules)
        self._text = F.when(F.lit(keep_text), F.col("message")).alias("message")

    def web(
        self,
        lines: DataFrame,
        row_bound: int | None = None,
        streak_state: DataFrame | None = None,
    ) -> DataFrame:
        """Classify web log lines, resuming any open failed-login streaks in `streak_state`."""
        requests = self._request_fields(web_logs.extract_requests(lines))
        return self.parsed_requests(requests, row_bound, streak_state)

    def database(self, lines: DataFrame) -> DataFrame:
        return self.parsed_statements(database_logs.extract_statements(lines))

    def parse(self, logs: RawLogs) -> RawLogs:
        """Parse all log lines into the fields needed for detection, null where parsing fails."""
        requests, commands, packets = parse_logs(logs)
        command_fields = (
            "ingest_seq",
            "event_time",
            self._text,
            "command",
            "is_statement",
        )
        return RawLogs(
            self._request_fields(requests),
            commands.select(
                *command_fields, F.col("query_or_message").alias("statement")
            ),
            self._packet_fields(packets),
        )

    def parsed_requests(
        self,
        requests: DataFrame,
        row_bound: int | None,
        streak_state: DataFrame | None = None,
    ) -> DataFrame:
        """Return detections for parsed requests (the second stage of `web`)."""
        streaks = with_failed_login_streaks(
            requests, self.rules, row_bound, streak_state
        )
        predictions = self.judge.requests(streaks.withColumnRenamed("streak", "count"))
        return _to_detections(
            predictions.withColumnRenamed("ip", "source_ip"), WEB_FEED
        )

    def parsed_statements(self, statements: DataFrame) -> DataFrame:
        """Return detections for parsed statements (the second stage of `database`)."""
        projected = statements.select(
            "ingest_seq", "event_time", "statement", self._text
        )
        predictions = self.judge.statements(
            database_logs.route_statements(projected, self.rules)
        )
        null_columns = {
            "source_ip": F.lit(None).cast("string"),
            "count": F.lit(None).cast("bigint"),
        }
        return _to_detections(predictions.withColumns(null_columns), DATABASE_FEED)

    def with_rejects(
        self, logs: RawLogs, web_row_bound: int, packet_row_bound: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return detections and malformed lines for all three logs, from one materialized parse."""
        materialize_tasks = [
            partial(materialize, df, "parsed") for df in self.parse(logs)
        ]
        parsed = RawLogs(
            *run_in_parallel(logs.access_lines.sparkSession, *materialize_tasks)
        )
        requests, statements, packets = filter_valid_events(parsed)
        with_counts = with_trailing_counts(
            packets, self.rules.window_seconds, packet_row_bound
        )
        detections = union_feeds(
            self.parsed_requests(requests, web_row_bound),
            self.counted_packets(with_counts),
            self.parsed_statements(statements),
        )
        return detections, get_malformed_lines(parsed)

    def rejudge_statements(self, detections: DataFrame) -> DataFrame:
        """Reclassify database detections from `log_entry`. `old_prediction` is rule-based."""
        lines = detections.drop("prediction").withColumn("message", F.col("log_entry"))
        statements = database_logs.extract_statements(lines)
        baseline = RulePredictor(self.rules).statements(
            database_logs.route_statements(statements, self.rules)
        )
        predictions = self.judge.statements(
            baseline.withColumnRenamed("prediction", "old_prediction")
        )
        return predictions.select(*detections.columns, "old_prediction")

    def network(self, lines: DataFrame, row_bound: int | None = None) -> DataFrame:
        with_counts = with_trailing_counts(
            self.packets_in(lines), self.rules.window_seconds, row_bound
        )
        return self.counted_packets(with_counts)

    def packets_in(self, lines: DataFrame) -> DataFrame:
        """Extract packets (the first stage of `network`) for callers with custom counting logic."""
        return self._packet_fields(packet_logs.extract_packets(lines))

    def counted_packets(self, packets: DataFrame) -> DataFrame:
        """Return detections for packets that have a `count` (the second stage of `network`)."""
        predictions = self.judge.packets(packets)
        return _to_detections(
            predictions.withColumnRenamed("src_ip", "source_ip"), PACKET_FEED
        )

    def _request_fields(self, requests: DataFrame) -> DataFrame:
        columns = (
            "ingest_seq",
            "event_time",
            "ip",
            "url",
            "status",
            *self.judge.request_columns,
        )
        return requests.select(*columns, self._text)

    def _packet_fields(self, packets: DataFrame) -> DataFrame:
        return packets.select(
            "ingest_seq", "event_time", "src_ip", "icmp_type", self._text
        )


def to_streak_input(web_detections: DataFrame) -> DataFrame:
    """Rename web detection columns to the names that `open_streaks` expects."""
    return web_detections.withColumnsRenamed({"source_ip": "ip", "count": "streak"})


def parse_logs(logs: RawLogs) -> RawLogs:
    """Parse all lines of the three logs into typed fields, which are null where parsing fails."""
    return RawLogs(
        web_logs.parse_access_lines(logs.access_lines),
        database_logs.parse_command_lines(logs.query_lines),
        packet_logs.parse_capture_lines(logs.icmp_lines),
    )


def filter_valid_events(parsed: RawLogs) -> RawLogs:
    """Filter the output of `Detector.parse` to valid requests, statements and packets."""
    has_event_time = F.col("event_time").isNotNull()
    requests, commands, packets = parsed
    return RawLogs(
        requests.filter(has_event_time),
        commands.filter("is_statement"),
        packets.filter(has_event_time),
    )


def to_rejected_rows(lines: DataFrame, feed: str, reason: str) -> DataFrame:
    """Project lines to the schema of the `rejected` outputs."""
    event_type_col = F.lit(feed).alias("event_type")
    reason_col = F.lit(reason).alias("reason")
    return lines.select(event_type_col, "ingest_seq", reason_col, "message")


def get_malformed_lines(parsed: RawLogs) -> DataFrame:
    """Return the malformed lines in the output of `Detector.parse` for manual review."""
    missing_time = F.col("event_time").isNull()
    missing_command = F.col("command").isNull()
    rejected = {
        WEB_FEED: parsed.access_lines.filter(missing_time),
        DATABASE_FEED: parsed.query_lines.filter(missing_command),
        PACKET_FEED: parsed.icmp_lines.filter(missing_time),
    }
    return union_feeds(
        *[to_rejected_rows(df, feed, "unreadable") for feed, df in rejected.items()]
    )


def _to_detections(predictions: DataFrame, feed: str) -> DataFrame:
    return predictions.select(
        F.lit(feed).alias("event_type"),
        "ingest_seq",
        "event_time",
        "source_ip",
        F.col("message").alias("log_entry"),
        "count",
        "prediction",
    )
