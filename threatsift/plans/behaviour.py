"""Jobs that count activity per client or packet source and aggregate it into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import episodes
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import Rules


def login_bursts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find clients that exceed the login request limit within one clock minute."""
    return Site(spark, data_dir, rules).login_bursts()


def prior_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each relayed web request, count the client's previous requests for the same URL."""
    hits_df = (
        Site(spark, data_dir).relayed_requests().withColumn("count", F.col("prior") + 1)
    )
    return hits_df.select("ingest_seq", "ip", "url", "status", "logs", "prior", "count")


def trailing_request_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count echo requests per source in each packet's trailing minute, and label floods."""
    packets_df = Site(spark, data_dir, rules).counted_packets()
    return packets_df.select(
        "ingest_seq", "event_time", "src_ip", "icmp_type", "count", "label"
    )


def batch_request_counts(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count requests per source for each relayed batch, up to the latest event time seen so far."""
    packets_df = Site(spark, data_dir, rules).relayed_packets()
    return packets_df.select(
        "ingest_seq", "pos", "src_ip", "event_time", "window_end", "count", "label"
    )


def brute_force_episodes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List brute-force incidents and flag those that ended in a successful login."""
    site = Site(spark, data_dir, rules)
    return episodes.find_brute_force_episodes(site.requests(), rules, site.access_rows)


def flood_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = 60,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """List flood incidents per source, with their start, end, size and peak."""
    flood_packets_df = (
        Site(spark, data_dir, rules).counted_packets().filter(F.col("label") == 1)
    )
    return episodes.find_flood_episodes(flood_packets_df, gap_seconds)
