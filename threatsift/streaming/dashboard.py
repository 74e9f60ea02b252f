"""Hourly aggregate table for the live dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import utc_date
from threatsift.operators import reports
from threatsift.operators.techniques import attach_techniques
from threatsift.runtime import materialize
from threatsift.sources.stores import KeyedTable


class HourlyDashboard(KeyedTable):
    """Running totals per hour, feed and verdict, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schema=(
                "hour_start timestamp, event_type string, prediction string, mitre_id string, "
                "events bigint, first_seen timestamp, last_seen timestamp, "
                "last_batch bigint, day date"
            ),
            key=("hour_start", "event_type", "prediction"),
            partition_by=("day",),
        )

    def add(self, detections: DataFrame, batch_id: int) -> None:
        """Merge a batch into the totals. Tracking `last_batch` per row makes replays idempotent."""
        self.recover()
        stored = self.read()
        batch_id_col = F.lit(batch_id).cast("bigint")
        already_applied = stored.filter(F.col("last_batch") == batch_id_col)
        increments = reports.hourly_totals(detections).join(
            already_applied, self.key, "left_anti"
        )
        increments = materialize(increments, "totals")
        prior_totals = stored.join(increments, self.key, "left_semi").select(
            *increments.columns
        )
        totals = attach_techniques(
            reports.add_hourly_totals(increments.union(prior_totals))
        )
        day = utc_date(F.col("hour_start"))
        self.upsert(totals.withColumns({"last_batch": batch_id_col, "day": day}))
