"""Intermediate DataFrames shared across jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import (
    database_logs,
    flood_windows,
    packet_logs,
    relay,
    web_counters,
    web_logs,
)
from threatsift.operators.detections import Detector, Predictor, RawLogs
from threatsift.operators.merging import union_feeds
from threatsift.operators.payloads import clean_payloads, get_corpus_examples
from threatsift.rules import Rules
from threatsift.runtime import materialize
from threatsift.sources.tables import LogTables

DEFAULT_RULES = Rules()

_LABELLING_COLUMNS = ("ingest_seq", "ip", "url", "status", "referrer")


class Site:
    """Builds intermediate DataFrames from a site's input tables and detection rules.

    Each method selects only the columns needed downstream, because ordered counts over large
    inputs materialize their rows once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark, self.rules = spark, rules
        self.tables = LogTables(spark, data_dir)

    @cached_property
    def access_rows(self) -> int:
        return self.tables.rows("access_lines")

    def raw_logs(self) -> RawLogs:
        return RawLogs(*map(self.tables.read, RawLogs._fields))

    def requests(self) -> DataFrame:
        return web_logs.extract_requests(self.tables.read("access_lines"))

    def login_bursts(self) -> DataFrame:
        logins = web_counters.extract_login_requests(
            self.tables.read("access_lines"), self.rules
        )
        return web_counters.login_bursts(logins, self.rules)

    def three_class_requests(self) -> DataFrame:
        requests = self.requests().select(*_LABELLING_COLUMNS, "logs", "event_time")
        return web_counters.label_without_bursts(
            requests, self.login_bursts(), self.rules
        )

    def four_class_requests(self, *extra_cols: str) -> DataFrame:
        requests = self.requests().select(*_LABELLING_COLUMNS, *extra_cols)
        return web_counters.label_with_streaks(requests, self.rules, self.access_rows)

    def four_class_training_set(self) -> DataFrame:
        """Return the labelled requests, materialized because training reads them repeatedly."""
        requests = self.four_class_requests("logs").select(
            "ingest_seq", "logs", "count", "label"
        )
        return materialize(requests, "labelled")

    def served_requests(self) -> DataFrame:
        """Return four-class requests with a `served_label` based on `prior`, not the streak."""
        requests = web_counters.with_prior_hits(
            self.four_class_requests(), self.access_rows
        )
        return requests.withColumn(
            "served_label", self.rules.four_class_label(F.col("prior"))
        )

    def routed_statements(self) -> DataFrame:
        statements = database_logs.extract_statements(self.tables.read("query_lines"))
        return database_logs.route_statements(statements, self.rules)

    def counted_packets(self, *extra_cols: str) -> DataFrame:
        """Return captured packets with their trailing-window `count` and flood `label`."""
        packets = packet_logs.extract_packets(self.tables.read("icmp_lines"))
        projected = packets.select(
            "ingest_seq", "event_time", "src_ip", "icmp_type", *extra_cols
        )
        with_counts = flood_windows.with_trailing_counts(
            projected, self.rules.window_seconds, self.tables.rows("icmp_lines")
        )
        return self._with_flood_label(with_counts)

    def counted_records(self, capture_set: str | None = None) -> DataFrame:
        """Return labelled packet records with `count`, rule-based `label` and `recorded_label`.

        Counts are computed separately for each capture set.
        """
        records = self.tables.read("packet_records")
        if capture_set is not None:
            records = records.filter(F.col("capture_set") == capture_set)
        packets = packet_logs.filter_countable_packets(
            packet_logs.parse_packet_records(records)
        ).select(
            "capture_set",
            "ingest_seq",
            "event_time",
            "src_ip",
            "icmp_type",
            F.col("label").alias("recorded_label"),
        )
        max_rows = self.tables.rows("packet_records")
        keys = ("capture_set", "src_ip")
        with_counts = flood_windows.with_trailing_counts(
            packets, self.rules.window_seconds, max_rows, keys
        )
        return self._with_flood_label(with_counts)

    def relayed_requests(self) -> DataFrame:
        """Return relayed web entries with their `prior` hit counts."""
        entries = relay.extract_web_entries(self.tables.read("relay_lines")).drop(
            "message", "received_at"
        )
        return web_counters.with_prior_hits(entries, self.tables.rows("relay_lines"))

    def relayed_packets(self) -> DataFrame:
        """Return relayed packets with their per-call `count` and flood `label`."""
        packets = packet_logs.filter_countable_packets(
            relay.packets(self.tables.read("relay_lines"))
        )
        projected = packets.select(
            "ingest_seq", "pos", "src_ip", "event_time", "icmp_type"
        )
        with_counts = flood_windows.with_call_counts(
            projected, self.rules.window_seconds, self.tables.rows("relay_lines")
        )
        return self._with_flood_label(with_counts)

    def payloads(self) -> DataFrame:
        return clean_payloads(self.tables.read("payload_records"))

    def examples(self, corpus: str, attack_label: int) -> DataFrame:
        """Return one labelled corpus, materialized because training reads it repeatedly."""
        records = self.tables.read("payload_records")
        return materialize(get_corpus_examples(records, corpus, attack_label), "corpus")

    def detections(
        self, predictor: Predictor | None = None, keep_text: bool = True
    ) -> DataFrame:
        detector = Detector(self.rules, predictor, keep_text)
        return union_feeds(
            self._sourced(detector), detector.database(self.tables.read("query_lines"))
        )

    def detections_and_rejects(
        self, predictor: Predictor | None = None
    ) -> tuple[DataFrame, DataFrame]:
        row_bounds = self.access_rows, self.tables.rows("icmp_lines")
        return Detector(self.rules, predictor).with_rejects(
            self.raw_logs(), *row_bounds
        )

    def sourced_detections(self) -> DataFrame:
        """Return rule-based detections, without text, from the logs with source IPs (web, ICMP)."""
        return self._sourced(Detector(self.rules, keep_text=False))

    def _sourced(self, detector: Detector) -> DataFrame:
        return union_feeds(
            detector.web(self.tables.read("access_lines"), self.access_rows),
            detector.network(
                self.tables.read("icmp_lines"), self.tables.rows("icmp_lines")
            ),
        )

    def _with_flood_label(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", self.rules.flood_label(F.col("count")))
