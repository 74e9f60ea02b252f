"""Streaming jobs that ingest log lines and forward them to the detection jobs."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.text import escape_newlines
from threatsift.operators import database_logs, relay, shipping, web_logs
from threatsift.operators.merging import union_feeds
from threatsift.rules import DATABASE_FEED, WEB_FEED
from threatsift.sources import broker
from threatsift.sources.tables import SCHEMAS, LogTables
from threatsift.streaming.imports import FILES_PER_BATCH, LIVE_FILE_PATTERN, LogImporter
from threatsift.streaming.job import ONE_PASS, StreamJob, StreamOptions


def import_log_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "access_lines",
    live_files: str = LIVE_FILE_PATTERN,
    stream: StreamOptions = ONE_PASS,
) -> DataFrame:
    """Incrementally append rotated text logs to an input table, assigning line sequence numbers.

    Reads `data_dir/<table>/`, oldest file first, and writes `output_dir/<table>.parquet`, which
    other jobs can stream. Files are deduplicated by content, so renamed or compressed copies are
    not reimported. Files matching `live_files` are still active and are skipped until rotated.
    """
    job = StreamJob(spark, output_dir, stream)
    importer = LogImporter(spark, f"{data_dir}/{table}", job.folder, table, live_files)
    max_files = stream.files_per_batch or FILES_PER_BATCH
    while (found_files := importer.import_batch(max_files)) or stream.follow:
        if not found_files:
            time.sleep(stream.trigger_seconds)
    return job.read(f"{table}.parquet", SCHEMAS[table])


def route_shipper_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    brokers: str | None = None,
    stream: StreamOptions = ONE_PASS,
) -> DataFrame:
    """Publish each shipper event's raw line to the topic specified in the event.

    Writes gzip-compressed JSON lines to one folder per topic in `published`. If `brokers` is set,
    publishes to Kafka instead (at-least-once, so a crash may cause duplicates) and returns no rows.
    Events without a topic are written to `withheld`.
    """
    events = LogTables(spark, data_dir).stream("shipper_events", stream.files_per_batch)
    routed = shipping.route_to_topics(events)
    with StreamJob(spark, output_dir, stream) as job:
        if brokers:
            writer = routed.writeStream.format("kafka").options(
                **broker.producer_options(brokers)
            )
            job.start("broker", writer)
        else:
            with_destination = routed.withColumn(
                "destination", _safe_folder_name(F.col("topic"))
            )
            job.append(
                "published", with_destination, "json", "destination", compression="gzip"
            )
        job.append("withheld", shipping.filter_unrouted_events(events), "json")
        job.echo(events)
    return job.read("published", "event_id bigint, topic string, value string", "json")


def preprocess_log_streams(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    brokers: str | None = None,
    stream: StreamOptions = ONE_PASS,
) -> DataFrame:
    """Flatten the web and database topics into text lines for the sender to consume.

    Reads from Kafka if `brokers` is set. Appends the entries with their sequence numbers to the
    `spool_lines` table, from which independent queries write text to the `web` and `database`
    folders. Newlines within an entry are escaped, so each record produces exactly one line.
    """
    with StreamJob(spark, output_dir, stream) as job:
        start_preprocessor(job, LogTables(spark, data_dir), brokers)
    topic = F.when(F.col("feed") == WEB_FEED, shipping.WEB_TOPIC).otherwise(
        shipping.DATABASE_TOPIC
    )
    spool_lines = job.read("spool_lines.parquet", SCHEMAS["spool_lines"])
    return spool_lines.select(
        "ingest_seq", topic.alias("topic"), F.col("message").alias("log_entry")
    )


def forward_tagged_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    spool_dir: str | None = None,
    stream: StreamOptions = ONE_PASS,
) -> DataFrame:
    """Run the sender: union web, database and packet lines, prefixing each with its event type.

    If `spool_dir` is set, reads `spool_lines` from that preprocessor output folder instead of
    `data_dir`. Appends the feed to the `relay_lines` table, then writes it as text to `feed` with
    newlines escaped. Unparseable web and database lines are tagged and written to `rejected`.
    """
    spool_tables = LogTables(spark, spool_dir or data_dir)
    with StreamJob(spark, output_dir, stream) as job:
        spool_lines = spool_tables.stream("spool_lines", stream.files_per_batch)
        start_sender(job, spool_lines, LogTables(spark, data_dir))
    return job.read(
        "relay_lines.parquet", "event_type string, ingest_seq bigint, message string"
    )


def start_preprocessor(
    job: StreamJob, tables: LogTables, brokers: str | None
) -> DataFrame:
    """Start the queries for `preprocess_log_streams` and return its output as a stream."""

    def read_topic_lines(topic: str) -> DataFrame:
        if brokers:
            return shipping.decode_topic_lines(
                broker.read_topic(job.spark, brokers, topic), topic
            )
        records = tables.stream("topic_records", job.options.files_per_batch)
        return shipping.decode_topic_lines(records, topic)

    def to_spool_lines(entries: DataFrame, feed: str) -> DataFrame:
        message = escape_newlines(F.col("log_entry")).alias("message")
        return entries.select("ingest_seq", F.lit(feed).alias("feed"), message)

    web = web_logs.flatten_access_lines(read_topic_lines(shipping.WEB_TOPIC))
    database = database_logs.flatten_statement_lines(
        read_topic_lines(shipping.DATABASE_TOPIC)
    )
    entries = union_feeds(
        to_spool_lines(web, WEB_FEED), to_spool_lines(database, DATABASE_FEED)
    )
    spool_lines = job.hand_over("spool_lines", entries)
    for folder, feed in (("web", WEB_FEED), ("database", DATABASE_FEED)):
        job.append(
            folder, spool_lines.filter(F.col("feed") == feed).select("message"), "text"
        )
    job.echo(spool_lines)
    return spool_lines


def start_sender(
    job: StreamJob, spool_lines: DataFrame, tables: LogTables
) -> DataFrame:
    """Start the queries for `forward_tagged_feed` and return its output as a stream.

    Packets keep the `received_at` of their capture line. Other lines use the processing time.
    """
    tagged = relay.tag_spool_lines(spool_lines)
    is_invalid = F.col("tag").isNotNull()
    valid_lines = (
        tagged.filter(~is_invalid)
        .drop("tag")
        .withColumn("received_at", F.current_timestamp())
    )
    packet_lines = relay.tag_capture_lines(
        tables.stream("icmp_lines", job.options.files_per_batch)
    )
    job.append("rejected", tagged.filter(is_invalid), "json")
    job.echo(union_feeds(tagged, packet_lines))
    relay_lines = job.hand_over("relay_lines", union_feeds(valid_lines, packet_lines))
    job.append("feed", relay_lines.select(escape_newlines(F.col("message"))), "text")
    return relay_lines


def _safe_folder_name(topic: Column) -> Column:
    """Return the topic if it is a portable folder name, else sanitize it and append its hash."""
    sanitized = F.substring(F.regexp_replace(topic, r"[^a-z0-9.-]", "_"), 1, 100)
    return F.when(sanitized == topic, topic).otherwise(
        F.concat_ws("-", sanitized, F.md5(topic))
    )
