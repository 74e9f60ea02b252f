"""Union DataFrames with different schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the feeds by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)
