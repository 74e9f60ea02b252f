"""Readers for text logs, JSON Lines captures and payload CSVs that number rows in file order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatsift.functions.times import DATE_PATTERN

# Standard CSV: quotes are escaped by doubling, fields may span lines, and backslashes are literal.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}

_ROTATION_NUMBER_PATTERN = r"\.(\d{1,4})(?:\.(?:gz|bz2|zst|lz4))?\z"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as `message` rows, with `ingest_seq` by `oldest_first_order`, then line."""
    lines = spark.read.option("recursiveFileLookup", True).text(
        list(paths), lineSep="\n"
    )
    return assign_ingest_seq(
        lines.select(F.col("value").alias("message"), *file_position())
    )


def read_payload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `Query,Label` CSVs as one uniformly quoted record per row. Corrupt records become null.

    Multiline CSV is not splittable (one task per file), so rows are repartitioned after reading.
    """
    schema = "text string, label string, unreadable string"
    records = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="unreadable", **CSV_OPTIONS
    )
    quoted = F.concat(
        F.lit('"'), F.replace("text", F.lit('"'), F.lit('""')), F.lit('",'), "label"
    )
    message = F.when(F.col("unreadable").isNull(), quoted)
    numbered = assign_ingest_seq(
        records.select(message.alias("message"), *file_position())
    )
    return numbered.repartition("ingest_seq")


def file_position() -> list[Column]:
    """Return source file metadata columns. These must be selected directly from a file source."""
    return [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("file_block"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    ]


def log_name() -> Column:
    """Return `file_path` without extensions, including rotation and compression suffixes."""
    return F.regexp_replace("file_path", r"\.[^/]*\z", "")


def oldest_first_order() -> list[Column]:
    """Return file sort keys: rotation number (descending), log name, modification time and path.

    Rotation number takes precedence because copying or compressing can change modification times.
    """
    rotation = F.regexp_extract("file_path", _ROTATION_NUMBER_PATTERN, 1).try_cast(
        "int"
    )
    return [
        rotation.desc_nulls_last(),
        log_name(),
        F.col("file_time"),
        F.col("file_path"),
    ]


def assign_ingest_seq(df: DataFrame) -> DataFrame:
    """Add `ingest_seq` to rows that have the `file_position()` columns and have not been shuffled.

    Rows are numbered within each file block, which is read by a single task. Only the per-block
    row counts are sorted globally, to compute each block's starting offset.
    """
    block_key = ["file_path", "file_time", "file_block"]
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    sizes = rows.groupBy(*block_key).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    block_window = Window.orderBy(*oldest_first_order(), "file_block")
    preceding_rows = F.sum("_rows").over(block_window) - F.col("_rows")
    offsets = sizes.select(
        *block_key, (preceding_rows - F.col("_first")).alias("_shift")
    )
    numbered = rows.join(offsets, block_key).withColumn(
        "ingest_seq", F.col("_row") + F.col("_shift")
    )
    return numbered.drop("_row", "_shift", "file_block")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Project numbered rows onto an input schema, deriving missing columns from file metadata.

    The file name up to the first dot supplies the host, feed, capture set or corpus. The last date
    in the path supplies `capture_date`, and the modification time supplies `received_at`.
    """
    stem = F.regexp_extract("file_path", r"/([^/.]*)[^/]*\z", 1)
    column_exprs = {
        "ingest_seq": F.col("ingest_seq"),
        "received_at": F.col("file_time"),
        "capture_date": F.regexp_extract(
            "file_path", f".*({DATE_PATTERN})", 1
        ).try_cast("date"),
        **dict.fromkeys(("message", "word"), F.col("message")),
        **dict.fromkeys(("log_host", "feed", "capture_set", "corpus"), stem),
    }
    column_names = StructType.fromDDL(schema).names
    if missing := [name for name in column_names if name not in column_exprs]:
        raise ValueError(f"Raw files cannot supply the columns {missing}")
    return df.select(*[column_exprs[name].alias(name) for name in column_names])
