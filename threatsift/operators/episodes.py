"""Aggregate per-event predictions into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.times import time_gap_exceeds, periods_since_epoch
from threatsift.operators.running import OrderedGroups
from threatsift.rules import Rules


def find_brute_force_episodes(
    requests: DataFrame, rules: Rules, row_bound: int | None = None
) -> DataFrame:
    """Return one row per brute-force streak of failed logins, and whether it ended in success.

    Requests are grouped by their client's previous non-failure. That groups a streak with the
    request that ended it, so a single aggregation covers both.
    """
    is_failed = F.col("failed")
    seq = F.col("ingest_seq")
    event_time = F.col("event_time")
    outcomes = requests.select(
        "ip",
        seq,
        event_time,
        rules.is_failed_login().alias("failed"),
        rules.is_successful_login().alias("succeeded"),
    )
    by_client = OrderedGroups(["ip"], ["ingest_seq"], row_bound)
    runs = by_client.max_before(outcomes, "run", F.when(~is_failed, seq))
    return (
        runs.filter(is_failed | F.col("succeeded"))
        .groupBy("ip", "run")
        .agg(
            F.min(F.when(is_failed, seq)).alias("first_seq"),
            F.max(F.when(is_failed, seq)).alias("last_seq"),
            F.count_if(is_failed).alias("attempts"),
            F.min(F.when(is_failed, event_time)).alias("started_at"),
            F.max(F.when(is_failed, event_time)).alias("ended_at"),
            F.bool_or("succeeded").alias("succeeded"),
        )
        .filter(F.col("attempts") >= rules.streak_threshold)
        .select(
            "first_seq",
            "last_seq",
            "ip",
            "attempts",
            "started_at",
            "ended_at",
            "succeeded",
        )
    )


def find_flood_episodes(flood_packets: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize flood packets by source, starting a new episode after a gap over `gap_seconds`.

    Packets in the same time bucket of that length always share an episode, so they are
    pre-aggregated per bucket. A source's window partition then grows with time, not with traffic.
    """
    time_bucket = periods_since_epoch(F.col("event_time"), gap_seconds).alias("period")
    bucket_stats = flood_packets.groupBy("src_ip", time_bucket).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count("*").alias("packets"),
        F.max("count").alias("peak"),
    )
    source_window = Window.partitionBy("src_ip").orderBy("period")
    exceeds_gap = time_gap_exceeds(
        F.col("first"), F.lag("last").over(source_window), gap_seconds
    )
    return (
        bucket_stats.withColumn("after_pause", exceeds_gap)
        .withColumn("episode", F.count_if("after_pause").over(source_window))
        .groupBy("src_ip", "episode")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("packets").alias("packets"),
            F.max("peak").alias("peak_count"),
        )
        .drop("episode")
    )
