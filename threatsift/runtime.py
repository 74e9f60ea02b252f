"""Spark session setup, shared scratch storage, and common job utilities."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from threading import Lock
from typing import Any
from urllib.parse import unquote
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatsift.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES_SETTING = "spark.threatsift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hit totals never expire, so keep state on disk in RocksDB with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch and daily load rebuilds the same plans; these two settings reduce that cost.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived_scratch")
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("threatsift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threatsift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted on application exit."""
    path = f"{get_shared_folder(spark)}/threatsift-{purpose}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, path)
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    token = _scoped_scratch_paths.set(created_paths := [])
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            filesystem.remove_temporary_folder(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, including those added later.

    This is a no-op if the package was submitted as an archive, which Spark already distributes.
    """
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        name = f"threatsift-code-{uuid.uuid4().hex}"
        folder = f"{get_shared_folder(spark)}/{name}"
        filesystem.make_temporary_folder(spark, folder)
        filesystem.write_bytes(spark, f"{folder}/{name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{name}.zip")
        _contexts_with_package.add(spark.sparkContext)


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output folder: `output_dir` if given, otherwise a new scratch folder."""
    return (
        output_dir.rstrip("/") if output_dir else create_scratch_folder(spark, "output")
    )


def materialize(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write `df` to a Parquet table in shared scratch storage and read it back.

    Unlike a cache, the table survives executor loss and does not need to be unpersisted.
    Downstream reads also benefit from column pruning.
    """
    return stored_at(df, f"{create_scratch_folder(df.sparkSession, purpose)}/table")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `build`, then delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark, purpose)}/table"
    with short_lived_scratch(spark):
        return stored_at(build(), path)


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its size on disk.

    Spark's size estimates are unreliable here because they ignore the effects of parsing,
    exploding and grouping.
    """
    return with_join_hint(materialize(df, purpose))


def with_join_hint(stored: DataFrame) -> DataFrame:
    """Add a join hint to a table returned by `materialize`, based on its size on disk.

    Small tables are broadcast. Larger ones use a sort-merge join over a plain scan, the plan
    shape that lets adaptive query execution handle skewed keys on the other side.
    """
    spark = stored.sparkSession
    folders = {unquote(file.rpartition("/")[0]) for file in stored.inputFiles()}
    size_bytes = sum(filesystem.size_in_bytes(spark, folder) for folder in folders)
    threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, None) or DEFAULT_BROADCAST_BYTES
    )
    return stored.hint("broadcast" if size_bytes <= threshold else "merge")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the plan, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once or max(1, len(actions))) as pool:
        tasks = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [future.result() for future in futures]
