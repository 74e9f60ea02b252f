"""Helpers for reusing an expensive expression without re-evaluating it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating it.

    During predicate pushdown, Catalyst inlines a projected expression into every filter, which
    would run a log regex once per field. Generator output is never inlined. Filters on other
    columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, binding `value` to a lambda variable so it is evaluated once."""
    return F.transform(F.array(value), lambda x: body(x))[0]
