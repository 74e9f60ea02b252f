"""Jobs that evaluate the detection rules against each other and against recorded labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators import metrics, splits, web_counters
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import WEB_CLASSES, Rules
from threatsift.runtime import resolve_job_folder, materialize
from threatsift.sources.exports import report


def served_count_skew(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag requests whose label changes due to training-serving skew in the count feature.

    The web model is trained on failed-login streaks, but scores the relayed feed on URL hit counts.
    """
    served_df = (
        Site(spark, data_dir, rules)
        .served_requests()
        .withColumnRenamed("count", "streak")
    )
    is_mismatch = (F.col("label") != F.col("served_label")).alias("differs")
    return served_df.select(
        "ingest_seq", "streak", "prior", "label", "served_label", is_mismatch
    )


def verdict_class_report(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report precision, recall and F1 of hit-count predictions against streak-based labels."""
    return metrics.class_report(
        _get_served_predictions(Site(spark, data_dir, rules)), WEB_CLASSES
    )


def fold_accuracy_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    folds: int = 4,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the accuracy of hit-count predictions per stratified fold, with its mean and spread.

    Also reports the confusion matrix summed over the folds.
    """
    predictions_df = materialize(
        _get_served_predictions(Site(spark, data_dir, rules)), "verdicts"
    )
    matrix_df = metrics.confusion_matrix(predictions_df, WEB_CLASSES)
    report(matrix_df, resolve_job_folder(spark, output_dir), "confusion_matrix")
    return metrics.fold_accuracies(splits.assign_ordered_folds(predictions_df, folds))


def labeller_confusion_matrix(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cross-tabulate the four-class and three-class labels, including rows removed as bursts."""
    site = Site(spark, data_dir, rules)
    requests_df = site.four_class_requests("event_time")
    flagged_df = web_counters.mark_burst_minutes(requests_df, site.login_bursts())
    comparison_df = flagged_df.withColumn(
        "prediction", F.when(~F.col("in_burst"), rules.three_class_label())
    )
    columns = {0: "as_normal", 1: "as_suspicious", 2: "as_bypass", None: "removed"}
    return metrics.confusion_matrix(comparison_df, WEB_CLASSES, columns)


def flood_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: tuple[int, ...] = (25, 50, 100, 200, 400),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the flood rule at several thresholds against the captures' recorded labels."""
    recorded_label = F.col("recorded_label")
    labelled_df = (
        Site(spark, data_dir, rules).counted_records().filter(recorded_label.isin(0, 1))
    )
    cutoffs = {threshold: threshold for threshold in thresholds}
    sweep_df = metrics.threshold_sweep(
        labelled_df, F.col("count"), recorded_label == 1, cutoffs, ["capture_set"]
    )
    metric_cols = ("tp", "fp", "fn", "tn", "accuracy", "precision", "recall")
    return sweep_df.select("capture_set", "threshold", *metric_cols)


def _get_served_predictions(site: Site) -> DataFrame:
    served_df = site.served_requests().withColumnRenamed("served_label", "prediction")
    return served_df.select("ingest_seq", "label", "prediction")
