from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import collect_rows
from threatsift.operators import splits
from threatsift.plans import datasets
from threatsift.runtime import create_literal_df


def labelled(spark, num_partitions=1):
    """Build a skewed labelled dataset.

    One client accounts for a third of the rows, some rows have no client address, and one class
    has only two rows.
    """
    rows = []
    for seq in range(303):
        client = "10.0.0.1" if seq % 3 == 0 else f"10.0.1.{seq % 37}"
        logs = "no address" if seq % 50 == 1 else f"{client} GET /"
        rows.append((seq * 11, 2 if seq < 2 else int(seq % 7 == 0), logs))
    df = create_literal_df(spark, rows, "ingest_seq long, label int, logs string")
    return df.repartition(num_partitions)


def compute_fold_imbalance(fold_sizes: Counter, num_folds: int) -> int:
    counts = [fold_sizes[fold] for fold in range(num_folds)]
    return max(counts) - min(counts)


def test_ordered_folds_equal_ntile(spark, either_layout):
    ntile_fold = F.ntile(4).over(Window.partitionBy("label").orderBy("ingest_seq")) - 1
    folds_df = splits.assign_ordered_folds(labelled(spark, 3), 4).withColumn(
        "tile", ntile_fold
    )
    assert all(
        fold == expected for fold, expected in collect_rows(folds_df, "fold", "tile")
    )


def test_shuffled_folds_are_balanced_and_deterministic(spark, either_layout):
    single_partition_rows, multi_partition_rows = (
        collect_rows(
            splits.assign_shuffled_folds(labelled(spark, n), 5), "label", "fold"
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    for label in range(3):
        assert (
            compute_fold_imbalance(
                Counter(
                    fold
                    for row_label, fold in single_partition_rows
                    if row_label == label
                ),
                5,
            )
            <= 1
        )


def test_client_folds_assign_each_client_to_one_fold(spark, either_layout):
    rows = collect_rows(
        splits.assign_client_folds(labelled(spark, 3), 4),
        "client",
        "client_rows",
        "fold",
    )
    client_counts = Counter(client for client, _, _ in rows)
    assert len(rows) == 303 and None in client_counts
    assert len(set(rows)) == len(client_counts)
    assert all(client_counts[client] == row_count for client, row_count, _ in rows)
    assert compute_fold_imbalance(Counter(fold for _, _, fold in rows), 4) <= max(
        client_counts.values()
    )


def test_holdout_split_samples_each_class_proportionally(spark, medium_site):
    rows = collect_rows(datasets.holdout_split(spark, medium_site), "label", "is_test")
    midpoint = len(rows) // 2
    for subset in [
        rows[:midpoint],
        rows[midpoint:],
        *[[row for row in rows if row[0] == label] for label in range(4)],
    ]:
        holdout_count = sum(is_test for _, is_test in subset)
        assert (
            abs(holdout_count - 0.3 * len(subset))
            <= 4 * math.sqrt(0.21 * len(subset)) + 1
        )


def test_fold_jobs_cover_the_same_requests(spark, small_site):
    stratified = datasets.stratified_folds(spark, small_site).toPandas()
    by_client = datasets.client_group_folds(spark, small_site).toPandas()
    assert sorted(stratified.ingest_seq) == sorted(by_client.ingest_seq)
    assert set(stratified.ordered_fold) == set(by_client.fold) == set(range(4))
    assert set(stratified.shuffled_fold) == set(range(5))
    assert by_client.groupby("client").fold.nunique().max() == 1
