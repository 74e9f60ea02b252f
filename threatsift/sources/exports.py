"""Batch exports for users and downstream systems. Each overwrites the previous run's output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from threatsift.runtime import materialize
from threatsift.sources import filesystem
from threatsift.sources.files import CSV_OPTIONS, file_position, assign_ingest_seq

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 10_000

# Spark's default format would truncate timestamps to milliseconds.
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Columns allowed in an export of labelled requests.
_LABELLED_COLUMN_TYPES = {
    "ingest_seq": "bigint",
    "logs": "string",
    "count": "bigint",
    "label": "int",
}


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    df.select(column).write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**TIME_FORMAT).json(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Write rejected lines as JSON Lines and log their count."""
    write_json_lines(rejects, path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Set %d lines aside in %s",
            rejects.sparkSession.read.text(path).count(),
            path,
        )


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).options(**TIME_FORMAT).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header so that values round-trip unchanged.

    Spark's defaults would trim whitespace and escape with backslashes.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, **TIME_FORMAT).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_csv`. The header must match the schema."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **TIME_FORMAT)
    return reader.csv(path, lineSep="\n", enforceSchema=False)


def read_labelled_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read exported labelled requests, assigning `ingest_seq` in file order if it is absent.

    Rows with a missing or malformed field are dropped, and their count is logged as a warning.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if not {"logs", "label"} <= set(header) <= set(_LABELLED_COLUMN_TYPES):
        raise ValueError(
            f"{path} has the header {header}, not that of labelled requests"
        )
    df = read_csv(
        spark,
        path,
        ", ".join(f"{name} {_LABELLED_COLUMN_TYPES[name]}" for name in header),
    )
    if "ingest_seq" not in header:
        df = assign_ingest_seq(df.select(*header, *file_position())).select(
            "ingest_seq", *header
        )
    # Multiline CSV is not splittable (one task per file), so repartition for parallelism.
    df = materialize(df.repartition("ingest_seq"), "labelled")
    if invalid_count := df.count() - df.dropna().count():
        log.warning("Left out %d incomplete rows of %s", invalid_count, path)
    return df.dropna()


def report(metrics: DataFrame, folder: str, name: str) -> list[Row]:
    """Log `metrics`, write them as JSON Lines under `folder/reports`, and return the rows."""
    rows = metrics.limit(MAX_REPORT_ROWS + 1).collect()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"The report {name} has over {MAX_REPORT_ROWS} rows; export it as a table"
        )
    lines = "".join(json.dumps(row.asDict(), default=str) + "\n" for row in rows)
    log.info("%s:\n%s", name, lines or "(no rows)")
    filesystem.write_text(metrics.sparkSession, f"{folder}/reports/{name}.jsonl", lines)
    return rows
