"""Upserts and daily loads must be correct, idempotent and recoverable after a failure."""

from __future__ import annotations

import pytest

from tests.logs import at, echo
from threatsift.runtime import create_literal_df
from threatsift.sources.stores import KeyedTable

DAY = 86_400
SCHEMA = "id int, value string, part int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"], ["part"])
    rows = [
        (1, "old", 1),
        (2, "old", 1),
        (3, "old", 2),
        (4, "old", None),
        (5, "old", None),
    ]
    keyed_table.replace_all(create_literal_df(spark, rows, SCHEMA))
    return keyed_table


def list_data_files(directory) -> set:
    return set(directory.glob("[!_]*/**/part-*")) | set(directory.glob("part-*"))


def values(table: KeyedTable) -> list[str]:
    return [row.value for row in sorted(table.read().collect())]


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list_data_files(tmp_path / "table/part=2")
    table.upsert(
        create_literal_df(
            spark, [(1, "new", 1), (4, "new", None), (6, "new", 3)], SCHEMA
        )
    )
    assert values(table) == ["new", "old", "old", "new", "old", "new"]
    assert list_data_files(tmp_path / "table/part=2") == unaffected_files


def test_upsert_recovers_from_partial_partition_overwrite_without_data_loss(
    spark, table, monkeypatch
):
    def fail_after_partial_write(_):
        KeyedTable.replace_partitions(
            table, create_literal_df(spark, [(1, "torn", 1)], SCHEMA)
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "replace_partitions", fail_after_partial_write)
        table.upsert(create_literal_df(spark, [(1, "new", 1)], SCHEMA))
    table.recover()
    assert values(table) == ["new", "old", "old", "old", "old"]
