"""Holdout splits, cross-validation folds and class weights, all independent of partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.operators.running import OrderedGroups
from threatsift.operators.web_logs import client_address
from threatsift.runtime import materialize_lookup

DEFAULT_SEED = 42
MAX_CLASSES = 64


def assign_holdout(
    df: DataFrame, test_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`, true for a pseudo-random `test_fraction` of the rows."""
    uniform = F.shiftrightunsigned(_shuffle_key(seed), 11) / float(2**53)
    return df.withColumn("is_test", uniform < test_fraction)


def assign_ordered_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add a stratified `fold` by splitting each label into near-equal blocks in arrival order.

    Works like `ntile` per label, but avoids sending the majority class to a single task.
    """
    class_counts = class_sizes(df)
    by_label = OrderedGroups(["label"], ["ingest_seq"], sum(class_counts.values()))
    index = F.col("fold") - 1
    base_size = _lookup_by_label(
        {label: count // num_folds for label, count in class_counts.items()}
    )
    remainder = _lookup_by_label(
        {label: count % num_folds for label, count in class_counts.items()}
    )
    in_larger_fold = index < remainder * (base_size + 1)
    fold = F.when(in_larger_fold, index / (base_size + 1)).otherwise(
        (index - remainder) / base_size
    )
    return by_label.row_number(df, "fold").withColumn("fold", F.floor(fold).cast("int"))


def assign_shuffled_folds(
    df: DataFrame,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    row_bound: int | None = None,
) -> DataFrame:
    """Add a stratified `fold`, assigned round-robin per label in pseudo-random order."""
    by_label = OrderedGroups(["label"], ["_shuffled", "ingest_seq"], row_bound)
    ranked_df = by_label.row_number(
        df.withColumn("_shuffled", _shuffle_key(seed + 1)), "fold"
    )
    return ranked_df.withColumn(
        "fold", F.pmod(F.col("fold") - 1, num_folds).cast("int")
    ).drop("_shuffled")


def assign_client_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add `client`, `client_rows` and `fold`, keeping each client's rows in a single fold.

    Clients are sorted by descending row count and assigned to folds in serpentine order, so fold
    sizes differ by at most the largest client's row count.
    """
    keyed_df = df.withColumn(
        "_client", F.coalesce(client_address(F.col("logs")), F.lit(""))
    )
    clients_df = keyed_df.groupBy("_client").agg(
        F.count("*").alias("client_rows"),
        (-F.count("*")).alias("_negated"),
        F.min("ingest_seq").alias("_first"),
    )
    by_size_desc = OrderedGroups([], ["_negated", "_first"], df.count())
    ranked_df = by_size_desc.row_number(clients_df, "_rank")
    cycle_index = F.pmod(F.col("_rank") - 1, 2 * num_folds)
    fold = (
        F.least(cycle_index, 2 * num_folds - 1 - cycle_index).cast("int").alias("fold")
    )
    folds_df = materialize_lookup(
        ranked_df.select("_client", "client_rows", fold), "clients"
    )
    client = F.nullif(F.col("_client"), F.lit(""))
    return (
        keyed_df.join(folds_df, "_client").withColumn("client", client).drop("_client")
    )


def sample_per_label(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to `sample_size` pseudo-random rows per label.

    For sample sizes up to 1,000, Spark applies the limit within each partition before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("ingest_seq"))
    )
    return (
        df.withColumn("_rank", rank).filter(F.col("_rank") <= sample_size).drop("_rank")
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Return each label's row count (`requests`), `share` of all rows and balancing `weight`."""
    counts_df = df.groupBy("label").agg(F.count("*").alias("requests"))
    count = F.col("requests")
    global_window = Window.partitionBy()
    total = F.sum(count).over(global_window)
    num_classes = F.count("*").over(global_window)
    return counts_df.withColumns(
        {"share": count / total, "weight": total / (num_classes * count)}
    )


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return each row's class weight as in `class_balance`, given the result of `class_sizes`."""
    mean_count = sum(class_counts.values()) / len(class_counts)
    return _lookup_by_label(
        {label: mean_count / count for label, count in class_counts.items()}
    )


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count per `label`, sorted by label."""
    counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"`label` has more than {MAX_CLASSES} values, so it holds no class codes"
        )
    return dict(sorted(map(tuple, counts)))


def _lookup_by_label(values: Mapping[int, float]) -> Column:
    cases = [
        F.when(F.col("label") == label, float(value)) for label, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("double"))


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "ingest_seq")
