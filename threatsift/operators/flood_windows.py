"""Sliding-window counts of echo requests per source, the feature used for all flood detection.

Flood data is heavily skewed: one source sends most rows within seconds, many with equal timestamps.
These counts therefore avoid self-joins and never assign a whole source, or a minute of its traffic,
to one task. Instead a request adds one on entering the window and subtracts one on expiry, which
makes the count a running sum that `threatsift.operators.running` can partition at any point.

The three counts differ in which rows a packet's window includes:

- `with_trailing_counts`: everything before it in event time, regardless of arrival order;
- `with_call_counts`: its own and earlier lines, in a window ending at the latest time of any source;
- `with_arrival_counts`: earlier lines, in a window ending at its own event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.times import MICROS_PER_SECOND, time_gap_exceeds
from threatsift.operators.packet_logs import REQUEST
from threatsift.operators.running import OrderedGroups
from threatsift.runtime import materialize


def with_request_weight(packets: DataFrame) -> DataFrame:
    """Add `requests`, the number of requests a row represents, unless the column already exists."""
    if "requests" in packets.columns:
        return packets
    return packets.withColumn(
        "requests", F.col("icmp_type").eqNullSafe(REQUEST).cast("bigint")
    )


def with_trailing_counts(
    packets: DataFrame,
    window_seconds: int,
    row_bound: int | None = None,
    keys: tuple[str, ...] = ("src_ip",),
) -> DataFrame:
    """Add `count`: the source's requests in the trailing `window_seconds`, both bounds inclusive.

    Timestamp ties are broken by `ingest_seq`. Replies get a count but do not contribute to it.
    """
    weighted = with_request_weight(packets)
    return _with_window_count(
        weighted, "event_time", F.col("requests"), window_seconds, row_bound, keys
    )


def with_call_counts(
    packets: DataFrame, window_seconds: int, row_bound: int | None = None
) -> DataFrame:
    """Add `window_end` and `count` for lines that each contain a list of packets.

    All packets in a line are added before counting, and all sources share one window end: the
    maximum event time so far. A packet that is older than the window on arrival is never counted.
    """
    by_arrival = OrderedGroups([], ["ingest_seq"], row_bound)
    with_window_end = by_arrival.max(
        with_request_weight(packets), "window_end", F.col("event_time")
    )
    return _with_window_count(
        with_window_end, "window_end", F.col("requests"), window_seconds, row_bound
    )


def mark_late(
    packets: DataFrame, lateness_seconds: int, row_bound: int | None = None
) -> DataFrame:
    """Add `source_clock`, the maximum event time seen from the source so far, and `is_late`."""
    by_arrival = OrderedGroups(["src_ip"], ["ingest_seq", "_time"], row_bound)
    with_micros = with_request_weight(packets).withColumn(
        "_time", F.unix_micros("event_time")
    )
    with_source_clock = by_arrival.max(
        with_micros, "source_clock", F.col("event_time")
    ).drop("_time")
    is_late = time_gap_exceeds(
        F.col("source_clock"), F.col("event_time"), lateness_seconds
    )
    return with_source_clock.withColumn("is_late", is_late)


def with_arrival_counts(
    packets: DataFrame, window_seconds: int, row_bound: int | None = None
) -> DataFrame:
    """Add `count` like `with_trailing_counts`, but over only the packets that have arrived so far.

    Takes the output of `mark_late` and drops late rows. Materialize `packets` first, as it is read
    repeatedly. A packet is *in order* if its event time equals `source_clock`, else *out of order*:

    - an in-order packet is the latest, so its count is that of a window ending at `source_clock`;
    - in-order requests in an out-of-order packet's window arrived before it, so event time suffices;
    - only among out-of-order packets do both event time and arrival order matter.
    """
    is_in_order = F.col("_punctual")
    requests = F.col("requests")
    accepted = packets.filter(~F.col("is_late"))
    accepted = accepted.withColumn(
        "_punctual", F.col("event_time") == F.col("source_clock")
    )
    in_order = _with_window_count(
        accepted, "source_clock", requests, window_seconds, row_bound
    ).filter(is_in_order)

    projected = accepted.select(
        "ingest_seq", "src_ip", "event_time", requests, is_in_order
    )
    in_order_weight = F.when(is_in_order, requests).otherwise(0)
    in_order_counts = _with_window_count(
        projected, "event_time", in_order_weight, window_seconds, row_bound
    )
    partial_counts = in_order_counts.filter(~is_in_order).select("ingest_seq", "count")
    partial_counts = partial_counts.unionByName(
        _compute_partial_counts(projected.filter(~is_in_order), window_seconds)
    )
    totals = partial_counts.groupBy("ingest_seq").agg(F.sum("count").alias("count"))
    out_of_order = accepted.filter(~is_in_order).join(totals, "ingest_seq")
    return in_order.unionByName(out_of_order).drop("_punctual")


def _with_window_count(
    packets: DataFrame,
    window_end_col: str,
    weight: Column,
    window_seconds: int,
    row_bound: int | None,
    keys: tuple[str, ...] = ("src_ip",),
) -> DataFrame:
    """Add `count`: the sliding sum of `weight`, ordered by and ending at `window_end_col`."""
    window_end = F.unix_micros(window_end_col)
    expiry = F.unix_micros("event_time") + window_seconds * MICROS_PER_SECOND
    increment = F.when(expiry >= window_end, weight).otherwise(0)
    expiry_flags = F.when(increment > 0, F.lit([0, 1])).otherwise(F.lit([0]))
    is_expiry = F.col("_leaves") == 1
    deltas = packets.withColumn("_leaves", F.explode(expiry_flags)).select(
        *[
            (
                name
                if name in (*keys, "ingest_seq")
                else F.when(~is_expiry, F.col(name)).alias(name)
            )
            for name in packets.columns
        ],
        "_leaves",
        F.when(is_expiry, expiry).otherwise(window_end).alias("_at"),
        F.when(is_expiry, -increment).otherwise(increment).alias("_change"),
    )
    by_time = OrderedGroups(
        keys, ["_at", "_leaves", "ingest_seq"], row_bound and 2 * row_bound
    )
    with_counts = by_time.sum(deltas, "count", F.col("_change"))
    return with_counts.filter(~is_expiry).drop("_leaves", "_at", "_change")


def _compute_partial_counts(packets: DataFrame, window_seconds: int) -> DataFrame:
    """Return partial counts that sum to the requests in each packet's window as of its arrival.

    Uses dyadic range decomposition. A source's packets are numbered in time order and split into
    blocks of 1, 2, 4, ... packets, up to the largest window. A request contributes to one block per
    level, and any window is an exact union of at most two blocks per level. Running sums per block,
    in arrival order, therefore give all window counts without pairwise packet comparisons.
    """
    if not (row_count := packets.count()):
        return packets.select("ingest_seq", F.col("requests").alias("count"))
    indexed = materialize(
        _with_window_positions(packets, window_seconds, row_count), "stragglers"
    )
    position, level = F.col("_place"), F.col("_level")
    num_levels = indexed.agg(F.max("_in_window")).first()[0].bit_length()

    def get_block_id(index: Column) -> Column:
        return F.call_function("shiftright", index, level)

    def make_block_op(
        condition: Column, block_id: Column, delta: Column, is_query: bool
    ) -> Column:
        fields = (
            block_id.alias("_block"),
            delta.alias("_adds"),
            F.lit(is_query).alias("_asks"),
        )
        return F.when(condition, F.struct(*fields))

    # Blocks in the range [start, end) lie entirely inside the window. Pairs that form a block
    # of the next level are handled at that level.
    start = -get_block_id(F.col("_in_window") - position - 1)
    end = get_block_id(position + 1)
    zero = F.lit(0).cast("bigint")
    block_ops = F.array(
        make_block_op(
            F.col("requests") > 0,
            get_block_id(position),
            F.col("requests"),
            is_query=False,
        ),
        make_block_op(
            (start < end) & (F.pmod(start, 2) == 1), start, zero, is_query=True
        ),
        make_block_op(
            (start < end) & (F.pmod(end, 2) == 1), end - 1, zero, is_query=True
        ),
    )
    blocks = (
        indexed.withColumn(
            "_level", F.explode(F.sequence(F.lit(0), F.lit(num_levels - 1)))
        )
        .select("src_ip", "ingest_seq", "_level", F.inline(block_ops))
        .filter(F.col("_block").isNotNull())
    )
    by_block = OrderedGroups(
        ["src_ip", "_level", "_block"], ["ingest_seq"], 2 * num_levels * row_count
    )
    running_sums = by_block.sum(blocks, "count", F.col("_adds"))
    return running_sums.filter("_asks").select("ingest_seq", "count")


def _with_window_positions(
    packets: DataFrame, window_seconds: int, row_bound: int
) -> DataFrame:
    """Add `_place` (row number per source in time order) and `_in_window` (rows in its window)."""
    with_counts = _with_window_count(
        packets, "event_time", F.lit(1), window_seconds, row_bound
    )
    with_micros = with_counts.withColumn("_time", F.unix_micros("event_time"))
    by_time = OrderedGroups(["src_ip"], ["_time", "ingest_seq"], row_bound)
    return by_time.row_number(with_micros, "_place").select(
        "src_ip", "ingest_seq", "requests", "_place", F.col("count").alias("_in_window")
    )
