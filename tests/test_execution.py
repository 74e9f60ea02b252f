"""Tests for job execution: physical plans and intermediate data storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from threatsift import runtime
from threatsift.operators import splits
from threatsift.plans import behaviour, structuring
from threatsift.sources import filesystem


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [behaviour.batch_request_counts])
def test_rule_jobs_avoid_python_udfs_and_cross_joins(spark, small_site, plan_of, job):
    plan = plan_of(job(spark, small_site))
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]


def test_regex_runs_once_per_line_and_unused_columns_are_pruned(
    spark, small_site, plan_of
):
    plan = plan_of(
        structuring.structure_access_log(spark, small_site).filter("status = 404")
    )
    assert plan.count("regexp_replace(") == 1
    assert "ReadSchema: struct<ingest_seq:bigint,message:string>" in plan


def test_skew_join_splits_hot_client_when_lookup_is_too_large_to_broadcast(
    spark, settings, plan_of
):
    settings(
        {
            runtime.BROADCAST_BYTES_SETTING: "1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    client = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    logs = F.format_string("10.0.0.%d %s", client, F.md5(F.col("id").cast("string")))
    df = spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("ingest_seq"), logs.alias("logs")
    )
    folds_df = splits.assign_client_folds(df, 4)
    assert len(folds_df.collect()) == 30_000
    assert "skew=true" in plan_of(folds_df)


def test_lookup_is_broadcast_even_if_other_side_is_estimated_smaller(spark, plan_of):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(99_999))).alias("id")
    )
    joined_df = exploded_df.join(
        runtime.materialize_lookup(spark.range(1_000), "ids"), "id"
    )
    assert "BroadcastHashJoin Inner BuildRight" in plan_of(joined_df)


def test_landmark_sampling_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100_000, numPartitions=4).selectExpr(
        "id as ingest_seq", "id % 2 as label"
    )
    assert "row_number(), 240, Partial" in plan_of(splits.sample_per_label(df, 240))


def test_scratch_data_uses_shared_folder_and_is_deleted_on_exit(spark):
    with runtime.short_lived_scratch(spark):
        (materialized_df,) = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(spark.range(3))
        )
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(runtime.get_shared_folder(spark)).path
        )
    assert not path.exists()


def test_externally_created_folders_are_not_removed(spark, tmp_path):
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
