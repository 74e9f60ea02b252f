"""Jobs that build, export and split the training datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import packet_logs, splits
from threatsift.operators.running import OrderedGroups
from threatsift.operators.splits import DEFAULT_SEED
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import Rules
from threatsift.runtime import (
    materialize_lookup,
    run_in_parallel,
    resolve_job_folder,
    materialize,
)
from threatsift.sources import exports
from threatsift.sources.tables import LogTables

log = logging.getLogger(__name__)


def label_requests_without_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the three-class web training set, excluding requests made during login bursts.

    Writes it as CSV with the header `logs,label` to `labelled_requests`.
    """
    requests_df = Site(spark, data_dir, rules).three_class_requests()
    labelled_df = requests_df.select("ingest_seq", "ip", "logs", "label")
    return _export_labelled(labelled_df, resolve_job_folder(spark, output_dir))


def label_requests_with_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the four-class web training set, labelling long failed-login streaks as brute force.

    Writes it as CSV with the header `logs,count,label` to `labelled_requests`.
    """
    requests_df = Site(spark, data_dir, rules).four_class_requests("logs")
    labelled_df = requests_df.select("ingest_seq", "ip", "logs", "count", "label")
    return _export_labelled(labelled_df, resolve_job_folder(spark, output_dir))


def merge_packet_captures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the labelled captures into one time-ordered dataset and count the rows per class.

    Writes each record's original JSON to `packets` and the class counts to `label_rows`. Reading
    the `packets` files in filename order yields the records in chronological order.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    tables = LogTables(spark, data_dir)
    records_df = packet_logs.parse_packet_records(tables.read("packet_records"))
    # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
    json_line = F.translate("message", "\r\n", "  ").alias("message")
    micros = F.unix_micros("event_time").alias("micros")
    valid_df = records_df.filter(F.col("event_time").isNotNull())
    valid_df = valid_df.select(
        "ingest_seq", "capture_set", "event_time", "label", json_line, micros
    )
    by_event_time = OrderedGroups(
        [], ["micros", "ingest_seq"], tables.rows("packet_records")
    )
    ranked_df = materialize(by_event_time.row_number(valid_df, "place"), "packets")

    counts_df = ranked_df.groupBy(F.col("label").alias("class")).agg(
        F.count("*").alias("label_rows")
    )
    counts_df = materialize_lookup(counts_df, "labels")
    run_in_parallel(
        spark,
        lambda: exports.write_text_lines(
            ranked_df.orderBy("place"), "message", f"{job_dir}/packets"
        ),
        lambda: exports.write_json_lines(counts_df, f"{job_dir}/label_rows"),
    )
    merged_df = ranked_df.join(counts_df, F.col("label").eqNullSafe(F.col("class")))
    return merged_df.select(
        "ingest_seq", "place", "capture_set", "event_time", "label", "label_rows"
    )


def class_balance_weights(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute class counts and balanced class weights for the four-class training set."""
    return splits.class_balance(Site(spark, data_dir, rules).four_class_requests())


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled requests."""
    return splits.assign_holdout(
        _get_request_labels(Site(spark, data_dir, rules)), test_share, seed
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    ordered: int = 4,
    shuffled: int = 5,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign the labelled requests to both ordered and shuffled stratified folds."""
    site = Site(spark, data_dir, rules)
    folds_df = splits.assign_ordered_folds(
        materialize(_get_request_labels(site), "labels"), ordered
    )
    folds_df = folds_df.withColumnRenamed("fold", "ordered_fold")
    folds_df = splits.assign_shuffled_folds(folds_df, shuffled, seed, site.access_rows)
    return folds_df.withColumnRenamed("fold", "shuffled_fold")


def client_group_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign the labelled requests to balanced folds, keeping each client in a single fold."""
    folds_df = splits.assign_client_folds(
        Site(spark, data_dir, rules).four_class_training_set(), folds
    )
    return folds_df.select("ingest_seq", "label", "client", "client_rows", "fold")


def _get_request_labels(site: Site) -> DataFrame:
    return site.four_class_requests().select("ingest_seq", "label")


def _export_labelled(requests_df: DataFrame, job_dir: str) -> DataFrame:
    labelled_df = materialize(requests_df, "labelled")
    path = f"{job_dir}/labelled_requests"
    exports.write_csv(labelled_df.drop("ingest_seq", "ip"), path)
    if labelled_df.isEmpty():
        log.warning(
            "The access log holds no valid lines, so %s has only its header", path
        )
    return labelled_df
