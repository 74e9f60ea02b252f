"""Partitioned Parquet tables with upsert support, including the detection store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatsift.functions.times import utc_date
from threatsift.operators.merging import union_feeds
from threatsift.operators.techniques import TECHNIQUE_COLUMNS, attach_techniques
from threatsift.rules import DATABASE_FEED, PACKET_FEED, WEB_FEED
from threatsift.runtime import cached, create_literal_df
from threatsift.sources import filesystem

TECHNIQUE_SCHEMA = ", ".join(f"{name} string" for name in TECHNIQUE_COLUMNS)
# Stored detection columns, excluding the raw log line and technique details.
VERDICT_COLUMNS = (
    "event_type",
    "ingest_seq",
    "event_time",
    "source_ip",
    "count",
    "prediction",
    "mitre_id",
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """A single-writer Parquet table with one row per key.

    A key must always map to the same partition, and partition values must be dates, numbers or
    strings that need no path escaping. All writes are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._columns = StructType.fromDDL(schema).names
        self._staged_rows = f"{path}/_upsert/rows"
        self._staged_flag = f"{path}/_upsert/unpublished"

    def read(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self._columns)
        )

    def replace_all(self, df: DataFrame) -> None:
        self._write(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(df, "dynamic")

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` by key, rewriting only the affected partitions.

        Partition overwrites are not atomic and there is no other copy of the existing rows, so the
        merged rows are staged first. If the job is interrupted, `recover` completes the write.
        """
        self.recover()
        folder = self._partition_folder()
        with cached(df.select(*self._columns)) as changes:
            affected_paths = [
                row[0] for row in changes.select(folder).distinct().collect()
            ]
            existing_paths = [
                path for path in affected_paths if filesystem.exists(self.spark, path)
            ]
            if existing_paths:
                unchanged = (
                    self.read()
                    .filter(folder.isin(existing_paths))
                    .join(changes, self.key, "left_anti")
                )
                merged = unchanged.unionByName(
                    changes.filter(folder.isin(existing_paths))
                )
                merged.write.mode("overwrite").parquet(self._staged_rows)
                filesystem.write_text(self.spark, self._staged_flag, "yes")
                self._publish(changes.filter(~folder.isin(existing_paths)))
            elif affected_paths:
                self.replace_partitions(changes)

    def recover(self) -> None:
        """Complete an interrupted `upsert`. Call this before deriving changes from `read`."""
        if filesystem.read_text(self.spark, self._staged_flag):
            self._publish()

    def _publish(self, *extra_dfs: DataFrame) -> None:
        staged = self.spark.read.schema(self.schema).parquet(self._staged_rows)
        self.replace_partitions(union_feeds(staged, *extra_dfs))
        filesystem.write_text(self.spark, self._staged_flag, "")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to write one file per small partition and split skewed ones across tasks.
        rebalanced = df.select(*self._columns).hint("rebalance", *self.partition_by)
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _partition_folder(self) -> Column:
        path_parts = [F.lit(self.path)]
        for name in self.partition_by:
            value = F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            path_parts += [F.lit(f"/{name}="), value]
        return F.concat(*path_parts)


class DetectionStore(KeyedTable):
    """Detections with their techniques, partitioned by event date, feed and `segment`.

    `segment` identifies the load or micro-batch that ingested the row. Late-arriving rows therefore
    go to a new partition, and existing partitions are rewritten only when a row is updated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schema=(
                "event_type string, ingest_seq bigint, event_time timestamp, source_ip string, "
                f"log_entry string, count bigint, prediction string, {TECHNIQUE_SCHEMA}, "
                "event_date date, segment bigint"
            ),
            key=("event_type", "ingest_seq"),
            partition_by=("event_date", "event_type", "segment"),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DetectionStore:
        """Open an existing store, raising `FileNotFoundError` if there is none at `path`."""
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"There is no detection store in {path}")
        return cls(spark, path)

    @staticmethod
    def rows_for(detections: DataFrame, segment: int | Column = 0) -> DataFrame:
        """Add the technique and partition columns required by the store's schema."""
        partition_cols = {
            "event_date": utc_date(F.col("event_time")),
            "segment": F.lit(segment).cast("bigint"),
        }
        return attach_techniques(detections).withColumns(partition_cols)


class RelayStore(KeyedTable):
    """Relayed events with their verdicts and techniques, partitioned by day, feed and micro-batch.

    Senders can use arbitrary event types, so unknown types are grouped under the feed "other".
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schema=(
                "ingest_seq bigint, received_at timestamp, event_type string, log_entry string, "
                f"tag string, error string, count bigint, prediction string, {TECHNIQUE_SCHEMA}, "
                "received_date date, feed string, segment bigint"
            ),
            key=("feed", "ingest_seq"),
            partition_by=("received_date", "feed", "segment"),
        )

    def rows_for(self, events: DataFrame, segment: int) -> DataFrame:
        is_known_feed = F.col("event_type").isin(WEB_FEED, DATABASE_FEED, PACKET_FEED)
        partition_cols = {
            "received_date": utc_date(F.col("received_at")),
            "feed": F.when(is_known_feed, F.col("event_type")).otherwise("other"),
            "segment": F.lit(segment).cast("bigint"),
        }
        return (
            attach_techniques(events).withColumns(partition_cols).select(*self._columns)
        )
