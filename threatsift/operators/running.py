"""Per-key running aggregates that stay parallel under heavy key skew.

A window partitioned by client sends all of a high-volume client's rows to one task, and adaptive
query execution cannot split it. Here the rows are first range-partitioned on the *order* columns
into slices of equal size:

1. each (key, slice) is reduced to one partial aggregate;
2. a window over a key's partial aggregates computes each slice's carry-in from earlier slices;
3. the carry-in is added to the slice as an extra first row, and the window runs per (key, slice).

No window partition spans more than one slice of a key, regardless of key distribution or timestamp
ties, and the result is exact. Input that fits into a single slice uses one regular window.

Order columns must be non-null integers. `row_bound` is any cheap upper bound on the input's row
count, such as the size of the table it was parsed from; without it the input is counted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threatsift.runtime import materialize_lookup, materialize

ROWS_PER_SLICE_SETTING = "spark.threatsift.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000

# Sentinel `ingest_seq` for rows that represent state carried over from earlier batches.
MIN_ORDER_VALUE = -(2**63)

# Slices are hash-partitioned, so each partition needs many of them to spread a key evenly.
_SLICES_PER_SHUFFLE_PARTITION = 16
# Together these limit the size of the sample used to choose slice boundaries.
_MOST_SLICES, _SAMPLES_PER_SLICE = 2**14, 20
_SLICE = "_slice"
_VALUE = "_value"
_RESTART = "_restart"
_INHERITED = "_inherited"


class OrderedGroups:
    """Running aggregates grouped by `keys` and sorted by `order`. Each method adds one column."""

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], row_bound: int | None = None
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.row_bound = row_bound

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group. The ordering must have no ties."""
        return self.sum(df, name, F.lit(1))

    def sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of `value` through the current row, including ties."""
        rows = df.withColumn(_VALUE, value.cast("bigint"))
        return self._fold(rows, name, F.sum(_VALUE), _range_through_current_row)

    def max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` through the current row, including ties."""
        return self._fold(
            df.withColumn(_VALUE, value),
            name,
            F.max(_VALUE),
            _range_through_current_row,
        )

    def max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum of `value` over the preceding rows, or null for the first row."""
        return self._fold(
            df.withColumn(_VALUE, value), name, F.max(_VALUE), _rows_before_current_row
        )

    def run_length(self, df: DataFrame, name: str, step: Column) -> DataFrame:
        """Add a running sum of the non-negative `step` that restarts wherever `step` is 0.

        A restart row's total is always 0, so for large inputs the full row skips the sort. Only its
        key and order columns are sorted, and only if it lies between two steps of its group.
        """

        def sum_since_restart(frame: WindowSpec) -> Column:
            total = F.sum(_VALUE).over(frame)
            previous_total = F.sum(_VALUE).over(_rows_before_current_row(frame))
            total_at_restart = F.max(F.when(F.col(_RESTART), previous_total)).over(
                frame
            )
            return total - F.coalesce(total_at_restart, F.lit(0))

        def aggregate_slices(sliced_df: DataFrame) -> DataFrame:
            group_cols = [*self.keys, _SLICE]
            desc_window = Window.partitionBy(*group_cols).orderBy(
                *map(F.desc, self.order)
            )
            flagged_df = sliced_df.withColumn(
                "_cut_off", F.max(_RESTART).over(desc_window)
            )
            return flagged_df.groupBy(*group_cols).agg(
                F.sum(F.when(F.col("_cut_off"), 0).otherwise(F.col(_VALUE))).alias(
                    _VALUE
                ),
                F.max(_RESTART).alias(_RESTART),
            )

        rows = df.withColumns({_VALUE: step.cast("bigint"), _RESTART: step == 0})
        if self._slice_count(rows) == 1:
            return self._accumulate(
                rows,
                name,
                sum_since_restart,
                aggregate_slices,
                _range_through_current_row,
            )

        materialized_df = materialize(rows, "steps")
        is_restart = F.col(_RESTART).eqNullSafe(True)
        steps = materialized_df.filter(~is_restart)
        restarts = materialized_df.filter(is_restart)
        window_input = steps.unionByName(
            self._amid(restarts, steps), allowMissingColumns=True
        )
        window_input = window_input.withColumn("_is_step", ~is_restart)
        runs = self._accumulate(
            window_input,
            name,
            sum_since_restart,
            aggregate_slices,
            _range_through_current_row,
        )
        zero_totals = restarts.withColumn(name, F.lit(0).cast("bigint")).drop(
            _VALUE, _RESTART
        )
        return runs.filter("_is_step").drop("_is_step").unionByName(zero_totals)

    def _amid(self, restarts: DataFrame, steps: DataFrame) -> DataFrame:
        """Return the key and order of `restarts` between their group's first and last `steps`."""
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        keys = [F.col(key).alias(f"_of_{key}") for key in self.keys]
        spans = steps.groupBy(*keys).agg(
            F.min(sort_key).alias("_from"), F.max(sort_key).alias("_to")
        )
        spans = materialize_lookup(spans.filter(F.col("_from") < F.col("_to")), "spans")
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in self.keys
        ]
        join_conditions.append(sort_key.between(F.col("_from"), F.col("_to")))
        projected_df = restarts.select(*self.keys, *self.order, _VALUE, _RESTART)
        return projected_df.join(spans, join_conditions, "semi")

    def _fold(
        self, rows: DataFrame, name: str, aggregate: Column, frame: Callable
    ) -> DataFrame:
        def aggregate_slices(sliced_df: DataFrame) -> DataFrame:
            return sliced_df.groupBy(*self.keys, _SLICE).agg(aggregate.alias(_VALUE))

        return self._accumulate(rows, name, aggregate.over, aggregate_slices, frame)

    def _accumulate(
        self,
        rows: DataFrame,
        name: str,
        window_fn: Callable[[WindowSpec], Column],
        aggregate_slices: Callable[[DataFrame], DataFrame],
        frame: Callable[[WindowSpec], WindowSpec],
    ) -> DataFrame:
        slices = self._slice_count(rows)
        if slices == 1:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumn(name, window_fn(frame(group_window))).drop(
                _VALUE, _RESTART
            )

        # Materialize once so sampling and aggregation read only a few columns, without reparsing.
        sliced_df = _with_slice(materialize(rows, "ordered"), self.order, slices)
        preceding_slices = _rows_before_current_row(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        carry_in_df = (
            aggregate_slices(sliced_df)
            .select(*self.keys, _SLICE, window_fn(preceding_slices).alias(_VALUE))
            .filter(F.col(_VALUE).isNotNull())
            .withColumn(_INHERITED, F.lit(True))
        )
        # Carry-in rows have null order columns, so they sort first.
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        return (
            sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
            .withColumn(name, window_fn(frame(slice_window)))
            .filter(F.col(_INHERITED).isNull())
            .drop(_VALUE, _RESTART, _SLICE, _INHERITED)
        )

    def _slice_count(self, rows: DataFrame) -> int:
        conf = rows.sparkSession.conf
        num_rows = rows.count() if self.row_bound is None else self.row_bound
        rows_per_slice = int(
            conf.get(ROWS_PER_SLICE_SETTING, None) or DEFAULT_ROWS_PER_SLICE
        )
        target_slices = math.ceil(num_rows / rows_per_slice)
        slice_limit = _SLICES_PER_SHUFFLE_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        return max(1, min(target_slices, slice_limit, _MOST_SLICES))


def _range_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_slice(rows: DataFrame, order: Sequence[str], slices: int) -> DataFrame:
    """Assign each row a slice ID by binary search over range boundaries from a small sample.

    The sample only affects slice balance. The final result is the same for any boundaries.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE * slices / max(1, rows.count()))
    sample = sorted(map(tuple, rows.select(*order).sample(fraction, seed=0).collect()))
    bounds = (
        sorted({sample[len(sample) * i // slices] for i in range(1, slices)})
        if sample
        else []
    )

    # Spark constant-folds a single JSON string much faster than thousands of literals.
    bounds_json = json.dumps([dict(zip(order, bound, strict=True)) for bound in bounds])
    fields = ", ".join(f"`{name}`: bigint" for name in order)
    bounds_col = F.from_json(F.lit(bounds_json), f"array<struct<{fields}>>")
    sort_key = F.struct(*[F.col(name).cast("bigint").alias(name) for name in order])
    rows = rows.withColumn(_SLICE, F.lit(0))
    slice_id = F.col(_SLICE)
    for power in reversed(range(len(bounds).bit_length())):
        candidate_id = slice_id + 2**power
        reaches_bound = F.get(bounds_col, candidate_id - 1) <= sort_key
        rows = rows.withColumn(
            _SLICE, F.when(reaches_bound, candidate_id).otherwise(slice_id)
        )
    return rows
