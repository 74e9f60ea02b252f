"""Tests for running aggregates and sliding counts against brute force, with key skew and ties."""

from __future__ import annotations

import random
from collections import Counter, namedtuple

import pytest
from pyspark.sql import functions as F

from tests.logs import at
from tests.support import collect_rows
from threatsift.operators import episodes, flood_windows, running
from threatsift.operators.running import ROWS_PER_SLICE_SETTING, OrderedGroups
from threatsift.runtime import materialize, create_literal_df

Packet = namedtuple("Packet", "ingest_seq src_ip event_time icmp_type")
PACKET_SCHEMA = "ingest_seq long, src_ip string, event_time timestamp, icmp_type string"
WINDOW, LATENESS = at(60) - at(0), at(600) - at(0)


@pytest.fixture(scope="module")
def packets() -> list[Packet]:
    """Generate packets, a third of which share one source and timestamp.

    The rest have delays around the window and allowed-lateness boundaries.
    """
    rng, rows = random.Random(1), []
    lags = [0, 0, 0, 0.000001, 30, 60, 60.000001, 600, 600.000001]
    for seq in range(600):
        lag = rng.choice([*lags, 99 * rng.random()])
        source = rng.choice("aab")
        seconds = seq // 10 * 15 - lag
        if 200 <= seq < 400:
            source, seconds = "a", 280
        rows.append(
            Packet(
                seq, source, at(seconds), rng.choice(["request"] * 3 + ["reply", None])
            )
        )
    return rows


def create_shuffled_df(spark, rows, schema):
    return create_literal_df(spark, random.Random(2).sample(rows, len(rows)), schema)


def filter_requests_by_source(packet: Packet, candidates: list[Packet]) -> list[Packet]:
    return [
        p for p in candidates if p.src_ip == packet.src_ip and p.icmp_type == "request"
    ]


def test_running_aggregates(spark, either_layout):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", "hot", "cold", None, f"once {n}"]) for n in range(400)
    ]
    values = [
        0 if rng.random() < 0.03 else rng.randrange(1, 10 + n) for n in range(400)
    ]
    seqs = [-(2**63), *range(398), 2**63 - 1]
    df = create_shuffled_df(
        spark, [*zip(seqs, keys, values)], "ingest_seq long, key string, value long"
    )

    groups = OrderedGroups(["key"], ["ingest_seq"], 400)
    value = F.col("value")
    df = groups.sum(df, "total", value)
    df = groups.max_before(df, "record", value)
    df = groups.run_length(df, "run", value)

    expected = []
    for n, key in enumerate(keys):
        group_values = [v for k, v in zip(keys[: n + 1], values) if k == key]
        current_run = group_values[::-1][: [*group_values[::-1], 0].index(0)]
        expected.append(
            (sum(group_values), max(group_values[:-1], default=None), sum(current_run))
        )
    assert collect_rows(df, "total", "record", "run") == expected


def test_hot_key_is_distributed_across_partitions(spark, settings):
    settings({ROWS_PER_SLICE_SETTING: "100", "spark.sql.adaptive.enabled": "false"})
    df = spark.range(8_000).withColumn("key", F.lit("hot"))
    numbered_df = OrderedGroups(["key"], ["id"]).row_number(df, "place")
    result = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.place == row.id + 1 for row in result)
    assert max(Counter(row.task for row in result).values()) < 4_000


def test_sliced_row_number_handles_empty_input(spark):
    groups = OrderedGroups([], ["id"], row_bound=10**9)
    assert groups.row_number(spark.range(0), "place").collect() == []


def test_window_bounds_are_inclusive(spark):
    times = (0, 0, 60, 60.000001, 120.000001)
    rows = [(seq, "a", at(seconds), "request") for seq, seconds in enumerate(times)]
    counts_df = flood_windows.with_trailing_counts(
        create_literal_df(spark, rows, PACKET_SCHEMA), 60
    )
    assert collect_rows(counts_df, "count") == [1, 2, 3, 2, 2]


def test_trailing_counts(spark, packets, either_layout):
    def expected_count(p: Packet) -> int:
        start = (p.event_time - WINDOW, -1)
        end = (p.event_time, p.ingest_seq)
        return sum(
            start <= (r.event_time, r.ingest_seq) <= end
            for r in filter_requests_by_source(p, packets)
        )

    counts_df = flood_windows.with_trailing_counts(
        create_shuffled_df(spark, packets, PACKET_SCHEMA), 60
    )
    assert collect_rows(counts_df, "count") == [*map(expected_count, packets)]


def test_call_counts(spark, packets, either_layout):
    batched_packets = [
        packet._replace(ingest_seq=packet.ingest_seq // 7) for packet in packets
    ]

    def expected_count(p: Packet) -> int:
        seen = [other for other in batched_packets if other.ingest_seq <= p.ingest_seq]
        start = max(other.event_time for other in seen) - WINDOW
        return sum(r.event_time >= start for r in filter_requests_by_source(p, seen))

    counts_df = flood_windows.with_call_counts(
        create_shuffled_df(spark, batched_packets, PACKET_SCHEMA), 60
    )
    expected = [(p.ingest_seq, p.src_ip, expected_count(p)) for p in batched_packets]
    assert sorted(collect_rows(counts_df, "ingest_seq", "src_ip", "count")) == sorted(
        expected
    )


def test_arrival_counts(spark, packets, either_layout):
    accepted, expected = [], []
    for p in packets:
        if all(
            o.event_time - p.event_time <= LATENESS
            for o in accepted
            if o.src_ip == p.src_ip
        ):
            accepted.append(p)
            times = [r.event_time for r in filter_requests_by_source(p, accepted)]
            expected.append(
                (
                    p.ingest_seq,
                    sum(p.event_time - WINDOW <= t <= p.event_time for t in times),
                )
            )

    marked_df = flood_windows.mark_late(
        create_shuffled_df(spark, packets, PACKET_SCHEMA), 600
    )
    counts_df = flood_windows.with_arrival_counts(materialize(marked_df), 60)
    assert len(expected) < len(packets)
    assert collect_rows(counts_df, "ingest_seq", "count") == expected


@pytest.mark.parametrize("fullest_window", [0, 1, 8])
def test_arrival_counts_when_out_of_order_packets_fill_a_block(spark, fullest_window):
    """After seven isolated out-of-order packets, those sharing a timestamp start on a block boundary."""
    isolated_times = [100 * n for n in range(7)] if fullest_window else []
    times = [1000, *isolated_times, *[800] * fullest_window]
    rows = [(seq, "a", at(seconds), "request") for seq, seconds in enumerate(times)]
    marked_df = flood_windows.mark_late(
        create_literal_df(spark, rows, PACKET_SCHEMA), 1000, len(rows)
    )
    counts_df = flood_windows.with_arrival_counts(materialize(marked_df), 60, len(rows))
    assert collect_rows(counts_df, "count") == [
        1,
        *[1] * len(isolated_times),
        *range(1, fullest_window + 1),
    ]


def test_gap_of_exactly_one_minute_continues_flood_episode(spark):
    rows = [
        ("a", at(seconds), 100 + n)
        for n, seconds in enumerate((-1, -1, 59, 119, 179.000001))
    ]
    flood_df = create_literal_df(
        spark, rows, "src_ip string, event_time timestamp, count long"
    )
    episodes_df = episodes.find_flood_episodes(flood_df, 60).select(
        "packets", "peak_count"
    )
    assert sorted(episodes_df.collect()) == [(1, 104), (4, 103)]


def test_run_length_skips_sorting_resets_outside_group_increment_range(
    spark, settings, monkeypatch
):
    settings({ROWS_PER_SLICE_SETTING: "100"})
    sliced_row_counts = []
    original_with_slice = running._with_slice

    def spy_with_slice(df, *args):
        sliced_row_counts.append(df.count())
        return original_with_slice(df, *args)

    monkeypatch.setattr(running, "_with_slice", spy_with_slice)
    df = spark.range(1_000).selectExpr("id as ingest_seq", "nullif(id % 10, 0) as key")
    expected_runs = {7: 1, 500: 1, 510: 2, 530: 1, 540: 2}
    increment = F.col("ingest_seq").isin(*expected_runs).cast("int")
    runs_df = OrderedGroups(["key"], ["ingest_seq"], 1_000).run_length(
        df, "run", increment
    )
    assert collect_rows(runs_df, "key", "run") == [
        (n % 10 or None, expected_runs.get(n, 0)) for n in range(1000)
    ]
    assert sliced_row_counts == [6]
