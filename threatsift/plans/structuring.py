"""Jobs that parse raw lines and records into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import database_logs, packet_logs, relay, shipping, web_logs
from threatsift.plans.site import Site
from threatsift.rules import DATABASE_FEED, WEB_FEED
from threatsift.runtime import run_in_parallel, resolve_job_folder
from threatsift.sources import exports
from threatsift.sources.tables import LogTables

_ECHO_NUMBERS = ("icmp_id", "icmp_seq", "length")


def unwrap_shipper_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp, raw line and source file from each log shipper envelope."""
    events = shipping.unwrap_envelopes(
        LogTables(spark, data_dir).read("shipper_events")
    )
    return events.select("event_id", "is_valid", "shipped_at", "message", "file_path")


def extract_access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eight unvalidated string fields per access line. Unmatched lines yield empty rows."""
    lines = LogTables(spark, data_dir).read("access_lines")
    return web_logs.extract_access_fields(lines).select(
        "ingest_seq", *web_logs.ACCESS_FIELDS
    )


def structure_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed access lines into typed requests, including the web models' input text."""
    fields = (
        "ip",
        "event_time",
        "method",
        "url",
        "status",
        "size",
        "referrer",
        "user_agent",
    )
    return Site(spark, data_dir).requests().select("ingest_seq", *fields, "logs")


def structure_error_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the web error log into fields and normalize each entry to a canonical format.

    Writes the canonical lines as text to `canonical`, and lines with too few tokens to `skipped`.
    """
    folder = resolve_job_folder(spark, output_dir)
    lines = web_logs.parse_error_lines(LogTables(spark, data_dir).read("error_lines"))
    entries = lines.filter("parsed")
    skipped = lines.filter("not parsed").select("ingest_seq", "message")
    run_in_parallel(
        spark,
        lambda: exports.write_text_lines(entries, "canonical", f"{folder}/canonical"),
        lambda: exports.write_rejects(skipped, f"{folder}/skipped"),
    )
    fields = ("log_date", "log_time", "log_level", "event_number")
    return entries.select(
        "ingest_seq", *fields, F.col("detail").alias("message"), "canonical"
    )


def structure_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the database general log into typed commands, flagging those that ran a statement."""
    commands = database_logs.extract_commands(
        LogTables(spark, data_dir).read("query_lines")
    )
    fields = ("time_text", "event_time", "thread_id", "command", "query_or_message")
    return commands.select("ingest_seq", *fields, "is_statement")


def structure_icmp_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse capture lines into typed echo packets, with one schema for requests and replies."""
    lines = packet_logs.parse_capture_lines(
        LogTables(spark, data_dir).read("icmp_lines")
    )
    fields = ("icmp_type", "parsed", "event_time", "src_ip", "dst_host")
    return lines.select("ingest_seq", *fields, *_ECHO_NUMBERS)


def normalize_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the spool's flattened web lines into typed events, flagging parse failures."""
    lines = (
        LogTables(spark, data_dir).read("spool_lines").filter(F.col("feed") == WEB_FEED)
    )
    request_fields = ("client_ip", "method", "url", "http_version")
    response_fields = ("status_code", "response_size", "referrer", "user_agent")
    events = web_logs.normalize_flat_lines(lines)
    return events.select(
        "ingest_seq", "parsed", "event_time", *request_fields, *response_fields
    )


def normalize_query_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the spool's flattened database lines into time and statement, flagging failures."""
    lines = (
        LogTables(spark, data_dir)
        .read("spool_lines")
        .filter(F.col("feed") == DATABASE_FEED)
    )
    events = database_logs.normalize_flat_lines(lines)
    return events.select("ingest_seq", "parsed", "event_time", "sql_query")


def triage_relay_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split relayed lines into event type and entry, tag invalid lines, and flag which to store.

    Writes both partitions, `triaged/stored=true` and `triaged/stored=false`, in a single pass.
    """
    path = f"{resolve_job_folder(spark, output_dir)}/triaged"
    lines = relay.triage_relay_lines(LogTables(spark, data_dir).read("relay_lines"))
    rejected_message = F.when(~F.col("stored"), F.col("message")).alias("message")
    columns = ("ingest_seq", "event_type", "log_entry", "tag", "error", "stored")
    triaged = lines.select(*columns, rejected_message)
    triaged.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "stored"
    )
    return spark.read.schema(triaged.schema).parquet(path).select(*columns)


def unpack_relay_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode relayed JSON (an object or array) into one typed row per packet with a source IP."""
    packets = relay.packets(LogTables(spark, data_dir).read("relay_lines"))
    fields = ("event_time", "icmp_type", "src_ip", "dst_host")
    return packets.select("ingest_seq", "pos", *fields, *_ECHO_NUMBERS)


def load_packet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled captures into one table, unifying the differing request and reply schemas."""
    records = packet_logs.parse_packet_records(
        LogTables(spark, data_dir).read("packet_records")
    )
    endpoints = ("src_ip", "dst_host", "src_host", "dst_ip")
    return records.select(
        "ingest_seq",
        "capture_set",
        "event_time",
        "icmp_type",
        *endpoints,
        *_ECHO_NUMBERS,
        "label",
    )


def clean_labelled_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hand-labelled payloads, dropping malformed, incomplete and duplicate records."""
    payloads = Site(spark, data_dir).payloads()
    return payloads.select("ingest_seq", "corpus", "query_text", "label", "copies")
