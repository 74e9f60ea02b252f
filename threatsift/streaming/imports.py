"""Import rotated text logs exactly once.

Spark's file source tracks files by path, but log rotation renames them, so it would re-ingest
`access.log.2` and miss the next `access.log.1`. The importer tracks processed files in a ledger.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from threatsift.runtime import materialize, short_lived_scratch, create_literal_df
from threatsift.sources import files, filesystem
from threatsift.sources.tables import SCHEMAS

# Matches files still being written: names ending in ".log" with no rotation number or date.
LIVE_FILE_PATTERN = r"\A(?!.*(\.\d+\.|\d{4}-?\d\d-?\d\d)).*\.log\z"
FILES_PER_BATCH = 10_000

_FILE_STATUS_SCHEMA = "file_path string, modified bigint, length bigint"
_LEDGER_SCHEMA = f"{_FILE_STATUS_SCHEMA}, content string, lines bigint, batch int"


class LogImporter:
    """Appends log lines from `source` to `folder/<table>.parquet`, one partition per batch."""

    def __init__(
        self, spark: SparkSession, source: str, folder: str, table: str, live_files: str
    ):
        self.spark = spark
        self.source = source
        self.table = table
        self.live_files = live_files
        self._parts = f"{folder}/{table}.parquet"
        self._ledger = f"{folder}/checkpoints/{table}"

    def import_batch(self, max_files: int = FILES_PER_BATCH) -> bool:
        """Process the oldest closed files that are new or renamed. Return False if there are none.

        Ledger entries are written first but are committed only once the batch's data is written,
        so a batch interrupted by a crash is retried.
        """
        with short_lived_scratch(self.spark):
            batch_id, ledger = self._finished_batches()
            if not (pending_files := self._unseen(ledger).limit(max_files).collect()):
                return False
            paths = [
                re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path) for row in pending_files
            ]
            lines = materialize(files.read_lines(self.spark, *paths), "lines")
            new_files = materialize(
                _find_files_with_new_content(lines, ledger), "contents"
            )
            self._record(batch_id, pending_files, new_files)

            # Safe to broadcast: one row per file, and at most `max_files` files.
            new_lines = lines.join(F.broadcast(new_files), "file_path")
            numbered = new_lines.withColumn(
                "ingest_seq", F.col("ingest_seq") + F.col("shift")
            )
            output_df = files.conform_to_schema(numbered, SCHEMAS[self.table])
            output_df.write.parquet(f"{self._parts}/batch={batch_id}", "overwrite")
            return True

    def _finished_batches(self) -> tuple[int, DataFrame]:
        if not filesystem.exists(self.spark, self._ledger):
            return 0, create_literal_df(self.spark, [], _LEDGER_SCHEMA)
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)
        last_id = ledger.agg(F.max("batch")).first()[0] or 0
        next_id = last_id + filesystem.exists(
            self.spark, f"{self._parts}/batch={last_id}/_SUCCESS"
        )
        return next_id, ledger.filter(F.col("batch") < next_id)

    def _unseen(self, ledger: DataFrame) -> DataFrame:
        listing = self.spark.read.load(
            self.source, "binaryFile", recursiveFileLookup=True
        )
        closed_files = listing.filter(
            ~F.col("_metadata.file_name").rlike(self.live_files)
        )
        statuses = closed_files.select("path", "length", *files.file_position())
        statuses = statuses.withColumn("modified", F.unix_micros("file_time"))
        pending_files = statuses.join(
            ledger, ["file_path", "modified", "length"], "anti"
        )
        return pending_files.orderBy(*files.oldest_first_order()).drop("file_time")

    def _record(
        self, batch_id: int, pending_files: list[Row], new_files: DataFrame
    ) -> None:
        statuses = [(row.file_path, row.modified, row.length) for row in pending_files]
        entries = create_literal_df(self.spark, statuses, _FILE_STATUS_SCHEMA).join(
            new_files, "file_path", "left"
        )
        partition_path = f"{self._ledger}/batch={batch_id}"
        entries.drop("shift").coalesce(1).write.parquet(partition_path, "overwrite")


def _find_files_with_new_content(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate each log's files by `content` fingerprint, excluding those already imported.

    `shift` is the offset to add to a file's `ingest_seq` values to continue the table's sequence.
    """
    checksum = F.sum(F.xxhash64("message").cast("decimal(38)"))
    fingerprints = lines.groupBy("file_path").agg(
        F.concat_ws(" ", files.log_name(), F.count("*"), checksum).alias("content"),
        F.count("*").alias("lines"),
        F.min("ingest_seq").alias("first"),
    )
    new_files = fingerprints.join(ledger, "content", "anti").groupBy("content", "lines")
    first_path = F.min_by("file_path", "first").alias("file_path")
    new_files = new_files.agg(first_path, F.min("first").alias("first"))
    imported_count = ledger.agg(F.sum("lines")).first()[0] or 0
    start_seq = (
        F.sum("lines").over(Window.orderBy("first")) - F.col("lines") + imported_count
    )
    return new_files.select(
        "file_path", "content", "lines", (start_seq - F.col("first")).alias("shift")
    )
