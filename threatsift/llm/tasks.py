"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatsift.llm.arrays import slice_by_budget
from threatsift.runtime import ship_package

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 1024 * 1024

_VECTOR_CHUNK_SIZE = 8192
_VECTORS_PER_CORE = 8
_VECTOR_CHUNK_SCHEMA = "start long, dtype string, part binary"


def iter_slices(values: pa.Array, budget: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most `budget` bytes (for strings) or elements (for lists).

    Values are never split, so a single oversized value can exceed the budget.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for row_slice in slice_by_budget(
        length_fn(values).fill_null(0).to_numpy() + 1, budget
    ):
        yield values[row_slice]


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to `input_col`.

    Only `input_col` is sent to Python, where `iter_slices` splits it. Other columns stay in the JVM.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batch: pa.Array) -> pa.Array:
        _release_memory()
        outputs = (
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in iter_slices(batch, budget)
        )
        return pa.concat_arrays([output.to_struct_array() for output in outputs])

    result = compute_columns(input_col)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def sum_partitions(
    df: DataFrame, aggregate_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `aggregate_fn` returns for each partition.

    Each vector chunk is summed incrementally on an executor, so the driver collects only one
    vector. The number of partial vectors scales with cluster size rather than data size.
    """

    def emit_chunks(batches: Batches) -> Iterator[Columns]:
        vector = aggregate_fn(batches).ravel()
        for start in range(0, size, _VECTOR_CHUNK_SIZE):
            if (chunk := vector[start : start + _VECTOR_CHUNK_SIZE]).any():
                yield _packed(start, chunk)

    def sum_chunks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                partial_sum = _decompress_chunk(row).astype(np.float64)
                sums[row["start"]] = sums.get(row["start"], 0) + partial_sum
        for start, chunk in sums.items():
            yield _packed(start, chunk)

    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.coalesce(
        max(
            shuffle_partitions,
            _VECTORS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    )
    chunks_df = map_batches(df, emit_chunks, _VECTOR_CHUNK_SCHEMA).repartition("start")
    total = np.zeros(size)
    for row in map_batches(chunks_df, sum_chunks, _VECTOR_CHUNK_SCHEMA).collect():
        total[row.start : row.start + _VECTOR_CHUNK_SIZE] = _decompress_chunk(row)
    return total


def bounded_sample(
    df: DataFrame, limit: int, transform: Callable[[DataFrame], DataFrame]
) -> pa.Table:
    """Collect a uniform sample of at most `limit` rows, independent of partitioning.

    `transform` reduces the sampled rows on the executors before they are collected. It must
    preserve the `draw` column.
    """
    fraction = min(1.0, limit / max(df.count(), 1))
    hashed_df = df.withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), F.lit(2**52)) / 2**52
    )
    return (
        transform(hashed_df.where(F.col("draw") < fraction))
        .orderBy("draw")
        .limit(limit)
        .toArrow()
    )


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by non-null `keys` so that no group spans multiple batches.

    Yields each batch with its group offsets. Packing many small groups into one batch avoids the
    per-group overhead of `applyInArrow`. The caller must keep group sizes bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_group_start = np.arange(batch.num_rows) == 0
        for key in keys:
            is_group_start[1:] |= np.asarray(
                pc.not_equal(batch[key][1:], batch[key][:-1])
            )
        offsets = np.flatnonzero(is_group_start)
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = [batch.slice(offset) for offset in offsets[-1:]]
    for batch in pending:
        yield batch, np.array([0, batch.num_rows])


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured.

    A batch of 10,000 documents takes tens of megabytes, and several copies are held in memory
    during the round trip between the JVM and Python.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()


def _packed(start: int, chunk: np.ndarray) -> Columns:
    """Serialize a vector chunk as one row, compressed because counts are mostly zeros."""
    return {
        "start": [start],
        "dtype": [chunk.dtype.str],
        "part": [zstandard.compress(chunk, 1)],
    }


def _decompress_chunk(row: Mapping[str, Any]) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(row["part"]), row["dtype"])
