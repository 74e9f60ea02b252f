"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.sources import files, filesystem

_LOG_LINES_SCHEMA = (
    "ingest_seq bigint, received_at timestamp, log_host string, message string"
)

# `ingest_seq` is unique within each table and reflects arrival order.
SCHEMAS = {
    "access_lines": _LOG_LINES_SCHEMA,
    "error_lines": _LOG_LINES_SCHEMA,
    "query_lines": _LOG_LINES_SCHEMA,
    "icmp_lines": f"{_LOG_LINES_SCHEMA}, capture_date date",
    "shipper_events": "event_id bigint, topic string, envelope string",
    "topic_records": (
        "ingest_seq bigint, topic string, topic_partition int, topic_offset bigint, "
        "appended_at timestamp, payload binary"
    ),
    "spool_lines": "ingest_seq bigint, feed string, message string",
    "relay_lines": "ingest_seq bigint, received_at timestamp, message string",
    "packet_records": "ingest_seq bigint, capture_set string, capture_date date, message string",
    "payload_records": "ingest_seq bigint, corpus string, message string",
    "counter_resets": "reset_id bigint, reset_at timestamp",
    "stop_words": "word string",
}

MAX_STOP_WORDS = 100_000

# The default `maxFileAge` ignores files a week older than the newest, which would skip backfills.
_UNLIMITED_FILE_AGE = "100000d"

# Logs are highly compressible, so even this much input gives one core enough parsing work.
_MIN_BYTES_PER_TASK = 256 * 1024
# At or above this many bytes per core, Spark's file splitting is cheaper than an extra shuffle.
_NATIVE_SPLIT_THRESHOLD_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class LogTables:
    """Reads input tables stored in `folder` as `<name>.parquet` or as raw files under `<name>/`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table, repartitioning it for parallelism if it is too small for Spark to split."""
        df = self.scan(name)
        size_bytes = filesystem.size_in_bytes(self.spark, self._locate(name))
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
        if num_partitions > 1 and size_bytes < cores * _NATIVE_SPLIT_THRESHOLD_BYTES:
            return df.repartition(num_partitions, df.columns[0])
        return df

    def rows(self, name: str) -> int:
        """Return a table's row count. For Parquet, this does not read any column data."""
        return self.scan(name).count()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a Parquet table as files are added to it, oldest file first.

        By default the whole backlog is one micro-batch, so file order does not matter. With
        `files_per_batch`, files must have been added in `ingest_seq` order.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if filesystem.exists(
            self.spark, f"{self.folder}/{name}.parquet/_spark_metadata"
        ):
            # This table is another stream's sink. Read its batches whole to preserve their order.
            return reader.parquet(f"{self.folder}/{name}.parquet")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, which lets the file source also accept a single file.
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}", recursiveFileLookup=True
        )

    def stop_words(self) -> tuple[str, ...]:
        """Return the curated stop words. The list is capped because it is saved with each model."""
        words = self.scan("stop_words").filter(F.col("word").isNotNull()).distinct()
        word_rows = words.limit(MAX_STOP_WORDS + 1).collect()
        if len(word_rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"stop_words holds more than {MAX_STOP_WORDS} different words"
            )
        return tuple(sorted(row.word for row in word_rows))

    def scan(self, name: str) -> DataFrame:
        """Read a table from Parquet or raw files, without size-based repartitioning."""
        path = self._locate(name)
        if path.endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                path, recursiveFileLookup=True
            )
        read_raw = (
            files.read_payload_csv if name == "payload_records" else files.read_lines
        )
        return files.conform_to_schema(read_raw(self.spark, path), SCHEMAS[name])

    def _locate(self, name: str) -> str:
        parquet_path = f"{self.folder}/{name}.parquet"
        raw_path = f"{self.folder}/{name}"
        for path in (parquet_path, raw_path):
            if filesystem.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"Found neither {parquet_path} nor {raw_path}")
