"""Incremental daily loads into the detection store."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.times import DAY, periods_since_epoch, utc_date
from threatsift.operators import web_counters
from threatsift.operators.detections import Detector, RawLogs, to_streak_input
from threatsift.operators.flood_windows import with_trailing_counts
from threatsift.operators.merging import union_feeds
from threatsift.operators.packet_logs import echo_direction
from threatsift.rules import PACKET_FEED, WEB_FEED
from threatsift.runtime import (
    materialize_lookup,
    run_in_parallel,
    materialize,
    short_lived_scratch,
    create_literal_df,
)
from threatsift.sources import filesystem
from threatsift.sources.stores import DetectionStore
from threatsift.sources.tables import LogTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyBatch:
    """Metadata for the lines received on one UTC day, given in days since the Unix epoch.

    `lines_so_far` is cumulative, so adding lines to a day forces all later days to be reloaded.
    `in_order` is true if all its access lines have a higher `ingest_seq` than those of prior days.
    """

    day: int
    previous_day: int | None
    lines: int
    lines_so_far: int
    first_access_seq: int | None
    in_order: bool


class DailyLoader:
    """Loads daily batches into `folder/store` and tracks completed loads in `folder/loads`.

    Each load reads that day's lines, the previous day's open streaks, and stored packets in nearby
    time windows, so its cost does not grow with the store's history.
    """

    def __init__(self, tables: LogTables, folder: str, detector: Detector):
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.detector = detector
        self.store = DetectionStore(self.spark, f"{folder}/store")

    def deliveries(self) -> list[DailyBatch]:
        """List the daily batches in date order, reading only `received_at` and `ingest_seq`."""
        day = periods_since_epoch(F.col("received_at"), DAY).alias("day")
        access_lines, *other_logs = map(self.tables.scan, RawLogs._fields)
        lines = union_feeds(access_lines, *[df.drop("ingest_seq") for df in other_logs])
        daily_stats = lines.groupBy(day).agg(
            F.count("*").alias("lines"),
            F.min("ingest_seq").alias("first_access_seq"),
            F.max("ingest_seq").alias("last"),
        )
        day_window = Window.orderBy("day")
        prior_max_seq = F.max("last").over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        window_cols = {
            "previous_day": F.lag("day").over(day_window),
            "lines_so_far": F.sum("lines").over(day_window),
            "in_order": F.coalesce(
                F.col("first_access_seq") > prior_max_seq, F.lit(True)
            ),
        }
        batches = daily_stats.withColumns(window_cols).drop("last").orderBy("day")
        return [DailyBatch(**row.asDict()) for row in batches.collect()]

    def is_loaded(self, batch: DailyBatch) -> bool:
        recorded_count = filesystem.read_text(
            self.spark, self._record(batch.day, "finished")
        )
        return recorded_count == str(batch.lines_so_far)

    def load(self, batch: DailyBatch) -> None:
        """Upsert a day's detections and any stored ones they affect. Loads are idempotent."""
        log.info("Loading %d lines of %s", batch.lines, _epoch_day_to_date(batch.day))
        start, end = (F.timestamp_seconds(F.lit((batch.day + n) * DAY)) for n in (0, 1))
        day_filter = (F.col("received_at") >= start) & (F.col("received_at") < end)
        logs = RawLogs(
            *[self.tables.scan(name).filter(day_filter) for name in RawLogs._fields]
        )

        self.store.recover()
        stored = self.store.read()
        with short_lived_scratch(self.spark):
            feed_detections = run_in_parallel(
                self.spark,
                lambda: self._web(logs.access_lines, stored, batch),
                lambda: self._network(logs.icmp_lines, stored, batch),
                lambda: self.detector.database(logs.query_lines),
            )
            already_loaded = stored.filter(F.col("segment") == batch.day)
            changes = _exclude_stored(union_feeds(*feed_detections), already_loaded)
            segment = F.coalesce("segment", F.lit(batch.day))
            self.store.upsert(self.store.rows_for(changes, segment))
        marker_path = self._record(batch.day, "finished")
        filesystem.write_text(self.spark, marker_path, str(batch.lines_so_far))

    def _web(self, lines: DataFrame, stored: DataFrame, batch: DailyBatch) -> DataFrame:
        """Return the day's web detections, plus stored ones whose streak count has changed."""
        if batch.in_order:
            return self._streaks(lines, self._open_streaks(batch.previous_day), batch)

        # Out-of-order batch: reprocess stored requests that follow its first `ingest_seq`.
        history = stored.filter(_is_feed(WEB_FEED) & (F.col("segment") < batch.day))
        needs_replay = F.col("ingest_seq") > batch.first_access_seq
        prior_streaks = web_counters.open_streaks(
            to_streak_input(history.filter(~needs_replay))
        )
        replay_rows = history.filter(needs_replay).withColumnRenamed(
            "log_entry", "message"
        )
        combined = union_feeds(lines, replay_rows.select("ingest_seq", "message"))
        detections = self._streaks(combined, prior_streaks, batch, replay_rows.count())
        is_unchanged = F.col("count").eqNullSafe(F.col("stored_count"))
        return _join_stored(detections, replay_rows).filter(~is_unchanged)

    def _streaks(
        self,
        lines: DataFrame,
        prior_streaks: DataFrame,
        batch: DailyBatch,
        replay_count: int = 0,
    ) -> DataFrame:
        detections = materialize(
            self.detector.web(lines, batch.lines + replay_count, prior_streaks)
        )
        open_streaks = web_counters.open_streaks(
            to_streak_input(detections), prior_streaks
        )
        open_streaks.write.parquet(self._record(batch.day, "open_streaks"), "overwrite")
        return detections

    def _network(
        self, lines: DataFrame, stored: DataFrame, batch: DailyBatch
    ) -> DataFrame:
        """Return the day's packet detections, plus stored ones whose window has new packets."""
        window_seconds = self.detector.rules.window_seconds
        event_time = F.col("event_time")
        period = periods_since_epoch(event_time, window_seconds).alias("period")
        packets = materialize(self.detector.packets_in(lines), "packets")
        shifted_times = F.array(
            *[
                F.timestamp_add("SECOND", F.lit(n * window_seconds), event_time)
                for n in (-1, 0, 1)
            ]
        )
        nearby_periods = packets.select(
            "src_ip", F.explode(shifted_times).alias("event_time")
        )
        nearby_periods = nearby_periods.select(
            "src_ip", period, utc_date(event_time).alias("date")
        )
        nearby_periods = materialize_lookup(nearby_periods.distinct(), "periods")
        dates = [row.date for row in nearby_periods.select("date").distinct().collect()]

        other_segments = stored.filter(
            _is_feed(PACKET_FEED) & (F.col("segment") != batch.day)
        )
        candidates = other_segments.filter(F.col("event_date").isin(dates))
        nearby_packets = (
            candidates.withColumnsRenamed(
                {"source_ip": "src_ip", "log_entry": "message"}
            )
            .select("*", period, echo_direction(F.col("message")).alias("icmp_type"))
            .join(nearby_periods, ["src_ip", "period"], "left_semi")
        )
        combined = packets.unionByName(nearby_packets.select(*packets.columns))
        counted = with_trailing_counts(
            combined, window_seconds, batch.lines + candidates.count()
        )
        # New packets can only increase a count. Stored packets at the range boundary have partial
        # windows and are undercounted, so the filter below treats them as unaffected.
        detections = _join_stored(
            self.detector.counted_packets(counted), nearby_packets
        )
        return detections.filter(F.col("count") > F.coalesce("stored_count", F.lit(-1)))

    def _open_streaks(self, day: int | None) -> DataFrame:
        if day is None:
            return create_literal_df(self.spark, [], web_counters.OPEN_STREAKS_SCHEMA)
        reader = self.spark.read.schema(web_counters.OPEN_STREAKS_SCHEMA)
        return reader.parquet(self._record(day, "open_streaks"))

    def _record(self, day: int, name: str) -> str:
        return f"{self.folder}/loads/{_epoch_day_to_date(day)}/{name}"


def _join_stored(detections: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `stored_count` and `segment` from the store. Both are null for new detections."""
    stored_counts = stored.select(
        "ingest_seq", "segment", F.col("count").alias("stored_count")
    )
    return detections.join(stored_counts, "ingest_seq", "left")


def _exclude_stored(detections: DataFrame, stored: DataFrame) -> DataFrame:
    join_cols = ("event_type", "ingest_seq", "count", "prediction")
    join_conditions = [F.expr(f"found.{name} <=> stored.{name}") for name in join_cols]
    return detections.alias("found").join(
        stored.alias("stored"), join_conditions, "left_anti"
    )


def _is_feed(feed: str) -> Column:
    return F.col("event_type") == feed


def _epoch_day_to_date(day: int) -> date:
    return date(1970, 1, 1) + timedelta(days=day)
