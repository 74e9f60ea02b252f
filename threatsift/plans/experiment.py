"""Shared output paths, evaluation and model persistence for the training jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.ml.classifier import Classifier
from threatsift.ml.training import Recipe
from threatsift.ml.validation import SearchResult, fit_folds, score_folds
from threatsift.operators import metrics
from threatsift.runtime import (
    run_in_parallel,
    resolve_job_folder,
    materialize,
    materialize_with_cleanup,
)
from threatsift.sources.exports import report

_TEXT_COLUMNS = ("logs", "statement")


class Experiment:
    """A training run that saves its model to `models/<name>` and reports to `reports/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        classes: Mapping[int, str],
    ):
        self.spark = spark
        self.name = name
        self.classes = classes
        self.folder = resolve_job_folder(spark, output_dir)

    def run_holdout(self, recipe: Recipe, df: DataFrame) -> DataFrame:
        """Fit on the training split, then evaluate and save with `finish_holdout`."""
        return self.finish_holdout(recipe.fit(filter_training_rows(df)), df)

    def finish_holdout(self, classifier: Classifier, df: DataFrame) -> DataFrame:
        """Score all rows, report metrics on the test split, and save the classifier."""
        scored = self._stored(classifier.score(df))
        test_df = scored.filter("is_test")
        self._publish(
            classifier,
            test_classes=metrics.class_report(test_df, self.classes),
            test_confusion=metrics.confusion_matrix(test_df, self.classes),
        )
        return scored

    def run_folds(self, recipe: Recipe, df: DataFrame) -> DataFrame:
        """Cross-validate, report metrics, and save a model fitted on all rows.

        Returns the out-of-fold predictions with each row's `fold_accuracy`.
        """
        fold_models, classifier = fit_folds(recipe, df)

        def score_out_of_fold() -> DataFrame:
            return score_folds(fold_models, classifier, df).drop(*_TEXT_COLUMNS)

        scored = materialize_with_cleanup(self.spark, score_out_of_fold, "scored")
        accuracies = metrics.fold_accuracies(scored)
        self._publish(
            classifier,
            fold_accuracies=accuracies,
            fold_classes=metrics.class_report(scored, self.classes, by=["fold"]),
            confusion=metrics.confusion_matrix(scored, self.classes),
        )
        accuracy_by_fold = accuracies.select(
            "fold", F.col("accuracy").alias("fold_accuracy")
        )
        return scored.join(F.broadcast(accuracy_by_fold), "fold")

    def finish_search(self, search: SearchResult) -> DataFrame:
        """Report the best hyperparameters and save the corresponding classifier."""
        self.report_winner(search)
        self._publish(search.classifier)
        return search.scores

    def report_winner(self, search: SearchResult) -> None:
        best_params = search.scores.filter("is_best").select(
            *search.best._fields, "mean_accuracy"
        )
        report(best_params.distinct(), self.folder, f"{self.name}/best_settings")

    def _stored(self, scored: DataFrame) -> DataFrame:
        return materialize(scored.drop(*_TEXT_COLUMNS), "scored")

    def _publish(self, classifier: Classifier, **tables: DataFrame) -> None:
        report_tasks = [
            partial(report, table, self.folder, f"{self.name}/{report_name}")
            for report_name, table in tables.items()
        ]
        save_task = partial(
            classifier.save, self.spark, f"{self.folder}/models/{self.name}"
        )
        run_in_parallel(self.spark, save_task, *report_tasks)


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test"))
