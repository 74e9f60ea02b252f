"""Kafka source and sink helpers. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_BITS = 16
_RECORDS_PER_BATCH = 20_000_000


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a topic from its earliest offsets, using the `topic_records` schema.

    A large backlog is split across multiple micro-batches.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("maxOffsetsPerTrigger", _RECORDS_PER_BATCH)
    return as_topic_records(reader.load(subscribe=topic, startingOffsets="earliest"))


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the `topic_records` schema.

    `ingest_seq` is unique within a topic and preserves offset order within each partition.
    """
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "ingest_seq"
        ),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def producer_options(servers: str) -> dict[str, str]:
    """Return Kafka sink options with gzip compression and leader-only acknowledgements."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.compression.type": "gzip",
        "kafka.acks": "1",
    }
