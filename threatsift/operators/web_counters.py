"""Per-client web request counters: login bursts, failed-login streaks and repeated URL hits.

See `threatsift.operators.running` for details on `row_bound` and skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.times import MINUTE, time_gap_exceeds, utc_floor
from threatsift.operators.running import MIN_ORDER_VALUE, OrderedGroups
from threatsift.operators.web_logs import extract_requests
from threatsift.rules import Rules
from threatsift.runtime import materialize_lookup

OPEN_STREAKS_SCHEMA = "ip string, streak bigint"
OPEN_VISITS_SCHEMA = (
    "ip string, url string, visit_seq bigint, hits bigint, last_seen timestamp"
)


def extract_login_requests(lines_df: DataFrame, rules: Rules) -> DataFrame:
    """Extract login requests from raw access logs, prefiltering by substring to reduce parsing."""
    candidates_df = lines_df.filter(F.col("message").contains(rules.login_url))
    return extract_requests(candidates_df).filter(rules.is_login())


def login_bursts(requests_df: DataFrame, rules: Rules) -> DataFrame:
    """Return (client, clock minute) pairs that exceed the login limit. Supports streaming input."""
    minute = utc_floor(F.col("event_time"), MINUTE).alias("minute_start")
    grouped_logins = requests_df.filter(rules.is_login()).groupBy("ip", minute)
    return grouped_logins.agg(F.count("*").alias("logins")).filter(
        F.col("logins") > rules.burst_limit
    )


def mark_burst_minutes(requests_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
    """Add `in_burst`, true for every request a client made during one of its `login_bursts`."""
    bucketed_df = requests_df.withColumn(
        "minute_start", utc_floor(F.col("event_time"), MINUTE)
    )
    joined_df = bucketed_df.join(
        materialize_lookup(bursts_df, "bursts"), ["ip", "minute_start"], "left"
    )
    return joined_df.select(
        *requests_df.columns, F.col("logins").isNotNull().alias("in_burst")
    )


def with_failed_login_streaks(
    requests_df: DataFrame,
    rules: Rules,
    row_bound: int | None = None,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Add `streak`, the client's running count of consecutive failed logins in arrival order.

    `state_df` holds the `open_streaks` from previous batches, so streaks continue across batches.
    """
    steps_df = requests_df.withColumn("_step", rules.is_failed_login().cast("bigint"))
    if state_df is not None:
        initial_df = state_df.select(
            "ip",
            F.col("streak").alias("_step"),
            F.lit(MIN_ORDER_VALUE).alias("ingest_seq"),
        )
        steps_df = steps_df.unionByName(initial_df, allowMissingColumns=True)
    by_client = OrderedGroups(["ip"], ["ingest_seq"], row_bound)
    streaks_df = by_client.run_length(steps_df, "streak", F.col("_step")).drop("_step")
    return (
        streaks_df if state_df is None else streaks_df.filter(F.col("url").isNotNull())
    )


def open_streaks(streaks_df: DataFrame, state_df: DataFrame | None = None) -> DataFrame:
    """Return the current streak length for each client whose latest request is a failed login."""
    history_df = streaks_df.select("ip", "streak", "ingest_seq")
    if state_df is not None:
        history_df = history_df.unionByName(
            state_df.withColumn("ingest_seq", F.lit(MIN_ORDER_VALUE))
        )
    latest_df = history_df.groupBy("ip").agg(
        F.max_by("streak", "ingest_seq").alias("streak")
    )
    return latest_df.filter(F.col("streak") > 0)


def with_prior_hits(requests_df: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Add `prior`, the number of previous requests from the same client for the exact same URL."""
    by_client_url = OrderedGroups(["ip", "url"], ["ingest_seq"], row_bound)
    return by_client_url.row_number(requests_df, "prior").withColumn(
        "prior", F.col("prior") - 1
    )


def with_prior_hits_per_visit(
    entries_df: DataFrame,
    state_df: DataFrame,
    idle_seconds: int,
    row_bound: int | None = None,
) -> DataFrame:
    """Sessionize requests by idle timeout, adding `visit_seq` and the per-visit `prior` hit count.

    `state_df` is the output of `get_open_visits` for previous batches. Its rows stay in the result,
    flagged `is_carried`, so that `get_open_visits` can derive the next state.
    """
    current_df = entries_df.withColumns({"hits": F.lit(1), "is_carried": F.lit(False)})
    previous_df = state_df.withColumnRenamed("last_seen", "received_at").withColumns(
        {"ingest_seq": F.lit(MIN_ORDER_VALUE), "is_carried": F.lit(True)}
    )
    combined_df = current_df.unionByName(previous_df, allowMissingColumns=True)

    by_client = OrderedGroups(["ip"], ["ingest_seq"], row_bound)
    combined_df = by_client.max_before(combined_df, "_last_seen", F.col("received_at"))
    timed_out = time_gap_exceeds(
        F.col("received_at"), F.col("_last_seen"), idle_seconds
    )
    visit_start_seq = F.when(F.coalesce(timed_out, F.lit(True)), F.col("ingest_seq"))
    combined_df = by_client.max(
        combined_df, "visit_seq", F.coalesce("visit_seq", visit_start_seq)
    )

    by_visit_url = OrderedGroups(["ip", "visit_seq", "url"], ["ingest_seq"], row_bound)
    counts_df = by_visit_url.sum(combined_df, "prior", F.col("hits"))
    return counts_df.withColumn("prior", F.col("prior") - 1).drop("_last_seen")


def get_open_visits(visits_df: DataFrame) -> DataFrame:
    """Return per-URL hit counts for each client's latest visit, with its `last_seen` time."""
    url_hits_df = visits_df.groupBy("ip", "visit_seq", "url").agg(
        F.sum("hits").alias("hits")
    )
    latest_df = visits_df.groupBy("ip").agg(
        F.max("visit_seq").alias("visit_seq"), F.max("received_at").alias("last_seen")
    )
    return url_hits_df.join(
        materialize_lookup(latest_df, "visitors"), ["ip", "visit_seq"]
    )


def label_without_bursts(
    requests_df: DataFrame, bursts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Build the three-class training set by adding `label` to requests outside burst minutes."""
    non_burst_df = (
        mark_burst_minutes(requests_df, bursts_df)
        .filter(~F.col("in_burst"))
        .drop("in_burst")
    )
    return non_burst_df.withColumn("label", rules.three_class_label())


def label_with_streaks(
    requests_df: DataFrame, rules: Rules, row_bound: int | None = None
) -> DataFrame:
    """Build the four-class training set by adding `count` (the streak length) and `label`."""
    streaks_df = with_failed_login_streaks(
        requests_df, rules, row_bound
    ).withColumnRenamed("streak", "count")
    return streaks_df.withColumn("label", rules.four_class_label(F.col("count")))
