"""Classification metrics for rows with a ground-truth `label` and a `prediction`.

Each metric first aggregates to a few counts, so window functions run only over those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.rules import class_name
from threatsift.runtime import create_literal_df

METRIC_NAMES = ("precision", "recall", "f1")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `support`, `correct` and `METRIC_NAMES` for each actual or predicted class `code`."""
    code, row_count = F.col("code"), F.col("count")
    confusion_counts = predictions.groupBy(*by, "label", "prediction").count()
    is_actual = F.col("label") == code
    is_predicted = F.col("prediction") == code
    totals = (
        confusion_counts.withColumn(
            "code", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*by, "code")
        .agg(
            _sum_where(is_actual, row_count).alias("support"),
            _sum_where(is_predicted, row_count).alias("predicted"),
            _sum_where(is_actual & is_predicted, row_count).alias("correct"),
        )
    )
    correct = F.col("correct")
    support = F.col("support")
    predicted = F.col("predicted")
    return totals.withColumns(
        {
            "precision": safe_divide(correct, predicted),
            "recall": safe_divide(correct, support),
            "f1": safe_divide(2 * correct, support + predicted),
        }
    )


def class_report(
    predictions: DataFrame, classes: Mapping[int, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return per-class metrics plus macro and weighted averages, with `accuracy` on every row."""
    group_window = Window.partitionBy(*by)
    support = F.col("support")
    accuracy = F.sum("correct").over(group_window) / F.sum(support).over(group_window)

    def make_report_row(name: Column, weight: Column) -> Column:
        return F.struct(name.alias("class_name"), weight.cast("bigint").alias("weight"))

    report_rows = F.array(
        make_report_row(class_name(F.col("code"), classes), F.lit(1)),
        make_report_row(F.lit("macro avg"), F.lit(1)),
        make_report_row(F.lit("weighted avg"), support),
    )
    means = [
        (F.sum(F.col(m) * F.col("weight")) / F.sum("weight")).alias(m)
        for m in METRIC_NAMES
    ]
    return (
        class_scores(predictions, by)
        .withColumn("accuracy", accuracy)
        .select("*", F.inline(report_rows))
        .groupBy(*by, "class_name")
        .agg(
            *means, F.sum(support).alias("support"), F.max("accuracy").alias("accuracy")
        )
    )


def overall_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `test_rows`, `correct`, `accuracy` and `macro_f1` per group."""
    grouped_scores = class_scores(predictions, by).groupBy(*by)
    return grouped_scores.agg(
        F.sum("support").alias("test_rows"),
        F.sum("correct").alias("correct"),
        safe_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )


def confusion_matrix(
    predictions: DataFrame,
    classes: Mapping[int, str],
    columns: Mapping[int | None, str] | None = None,
) -> DataFrame:
    """Return one row per class in `classes`, with a count for each predicted code in `columns`."""
    columns = columns or {code: f"as {name}" for code, name in classes.items()}
    counts = [
        F.count_if(F.col("prediction").eqNullSafe(code)).alias(name)
        for code, name in columns.items()
    ]
    all_classes = create_literal_df(
        predictions.sparkSession, classes.items(), "label int, class_name string"
    )
    return all_classes.join(
        predictions.groupBy("label").agg(*counts), "label", "left"
    ).fillna(0)


def fold_accuracies(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per `fold`, plus its unweighted mean and population standard deviation."""
    correct = F.count_if(F.col("label") == F.col("prediction")).alias("correct")
    folds = predictions.groupBy(*by, "fold").agg(
        F.count("*").alias("requests"), correct
    )
    group_window = Window.partitionBy(*by)
    return folds.withColumn(
        "accuracy", F.col("correct") / F.col("requests")
    ).withColumns(
        {
            "mean_accuracy": F.avg("accuracy").over(group_window),
            "std_accuracy": F.stddev_pop("accuracy").over(group_window),
        }
    )


def threshold_sweep(
    df: DataFrame,
    score: Column,
    is_attack: Column,
    cutoffs: Mapping[int, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute binary classification metrics for `score >= cutoff` at every cutoff in one pass.

    `cutoffs` maps each reported `threshold` to the value that `score` is compared against.
    """
    outcomes = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_attack & (score >= cutoff)).alias("tp"),
            F.count_if(~is_attack & (score >= cutoff)).alias("fp"),
        )
        for threshold, cutoff in cutoffs.items()
    ]
    totals = df.groupBy(*by).agg(
        F.count_if(is_attack).alias("attacks"),
        F.count_if(~is_attack).alias("safe"),
        F.array(*outcomes).alias("outcomes"),
    )
    positives, negatives, tp, fp = map(F.col, ("attacks", "safe", "tp", "fp"))
    return totals.select(*by, positives, negatives, F.inline("outcomes")).withColumns(
        {
            "fn": positives - tp,
            "tn": negatives - fp,
            "accuracy": safe_divide(tp + negatives - fp, positives + negatives),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, positives),
        }
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
