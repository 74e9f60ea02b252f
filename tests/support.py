"""Shared test helpers for writing input tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threatsift.plans import sql
from threatsift.sources.tables import SCHEMAS


@contextmanager
def side_by_side(run: Callable, cases: Iterable) -> Iterator[dict[object, Future]]:
    """Submit `run(case)` for each case to a thread pool, since jobs on tiny data are mostly idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def add_rows(data_dir: Path, table: str, rows: Sequence[dict] | pa.Table) -> None:
    """Append one Parquet file to an input table. Columns missing from the rows are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in `ingest_seq` order as tuples, or as plain values for a single column."""
    table = df.toArrow().sort_by("ingest_seq")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def read_output_lines(output_dir: Path, pattern: str = "**/part-*") -> list[str]:
    """Read the lines of all matching files in an output directory, in file name order."""
    files = sorted(output_dir.glob(pattern))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_json_records(output_dir: Path, pattern: str = "**/part-*") -> list[dict]:
    return [json.loads(line) for line in read_output_lines(output_dir, pattern)]


def expected_table(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the reference SQL query `query_name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql.statement(query_name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
