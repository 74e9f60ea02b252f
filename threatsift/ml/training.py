"""Training recipes that fit classifiers on DataFrames with `ingest_seq` and `label` columns."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.ml.classifier import Classifier
from threatsift.ml.features import TextFeatures
from threatsift.ml.forest import fit_forest
from threatsift.ml.vote import EnsembleMember, VotingTrainer
from threatsift.operators.splits import balanced_weight, class_sizes
from threatsift.runtime import (
    cached,
    run_in_parallel,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)

# Below the minimum, task startup overhead dominates; the maximum bounds memory per task.
_FEWEST_ROWS_PER_TASK = 4_000
_MOST_ROWS_PER_TASK = 100_000
# MLlib's trees store a bin for every row and feature, even for sparse input.
_MAX_BINS_PER_TASK = 10_000_000
# Concurrent fits improve utilization, but each caches its own copy of the training data.
_MAX_CONCURRENT_FITS = 3


@dataclass(frozen=True)
class Recipe(ABC):
    """Text features paired with a training algorithm. `balanced` weights all classes equally."""

    text: TextFeatures
    balanced: bool

    def fit(self, df: DataFrame) -> Classifier:
        return self.fit_each(df, [F.lit(True)])[0]

    def fit_each(self, df: DataFrame, subsets: Sequence[Column]) -> list[Classifier]:
        """Fit one classifier per filter, learning vocabulary and weights from matching rows only."""
        documents = self.text.with_tokens(
            repartition_deterministically(df, self._most_rows_per_task())
        )
        return self._fit_all(documents.drop(self.text.column), subsets)

    def _most_rows_per_task(self) -> int:
        return _MOST_ROWS_PER_TASK

    @abstractmethod
    def _fit_all(
        self, documents: DataFrame, subsets: Sequence[Column]
    ) -> list[Classifier]:
        """Implement `fit_each` for tokenized documents."""


@dataclass(frozen=True)
class MLlibRecipe(Recipe):
    """Trains the MLlib classifier built by the `estimator` factory. Requires `max_terms`."""

    estimator: Callable[[], Estimator]

    def __post_init__(self) -> None:
        if not self.text.max_terms:
            raise ValueError(
                "An MLlib model lives on one machine, so its features need max_terms"
            )

    def _most_rows_per_task(self) -> int:
        return min(
            _MOST_ROWS_PER_TASK, max(1, _MAX_BINS_PER_TASK // self.text.max_terms)
        )

    def _fit_all(
        self, documents: DataFrame, subsets: Sequence[Column]
    ) -> list[Classifier]:
        with cached(documents):
            fit_jobs = [
                partial(self._fit_one, documents.filter(subset)) for subset in subsets
            ]
            return run_in_parallel(
                documents.sparkSession, *fit_jobs, at_once=_MAX_CONCURRENT_FITS
            )

    def _fit_one(self, documents: DataFrame) -> Classifier:
        class_counts = class_sizes(documents)
        if len(class_counts) < 2:
            return Classifier(tuple(class_counts) or (0,))
        pipeline = self.text.fit(documents).pipeline
        weight = balanced_weight(class_counts) if self.balanced else F.lit(1.0)
        vectors = pipeline.transform(self.text.spelled_out(documents)).withColumn(
            "weight", weight
        )
        model = fit_estimator(self.estimator(), vectors, tuple(class_counts))
        return Classifier(
            tuple(class_counts), self.text, PipelineModel([*pipeline.stages, model])
        )


@dataclass(frozen=True)
class ForestRecipe(Recipe):
    """Trains a random forest that samples sqrt(num_features) candidate features per node."""

    trees: int
    max_depth: int
    seed: int

    def __post_init__(self) -> None:
        if not self.text.max_terms:
            raise ValueError(
                "A forest's vocabulary is broadcast, so its features need max_terms"
            )

    def _fit_all(
        self, documents: DataFrame, subsets: Sequence[Column]
    ) -> list[Classifier]:
        with short_lived_scratch(spark := documents.sparkSession):
            documents = materialize(documents, "terms")
            pairs = zip(
                subsets, self.text.fit(documents, subsets).own_pipelines, strict=True
            )
            fit_jobs = [
                partial(self._fit_one, documents.filter(subset), pipeline)
                for subset, pipeline in pairs
            ]
            return run_in_parallel(spark, *fit_jobs, at_once=_MAX_CONCURRENT_FITS)

    def _fit_one(self, documents: DataFrame, pipeline: PipelineModel) -> Classifier:
        classes = tuple(class_counts := class_sizes(documents))
        if len(classes) < 2:
            return Classifier(classes or (0,))
        counts = np.array(list(class_counts.values()))
        weights = counts.mean() / counts if self.balanced else np.ones(len(counts))
        indexed_df = documents.withColumn("label", _class_index(classes))
        vectorizer = self.text.vectorizer(pipeline)
        forest = fit_forest(
            indexed_df, vectorizer, weights, self.trees, self.max_depth, self.seed
        )
        return Classifier(classes, self.text, pipeline, forest=forest)


@dataclass(frozen=True)
class VoteRecipe(Recipe):
    """Trains a soft-voting ensemble of `members`, or a single classifier if there is only one.

    A fit converges when its objective's relative improvement over three steps is below `tolerance`.
    """

    members: tuple[EnsembleMember, ...]
    tolerance: float = 1e-3

    def _fit_all(
        self, documents: DataFrame, subsets: Sequence[Column]
    ) -> list[Classifier]:
        spark = documents.sparkSession
        flags = [F.nvl(subset, F.lit(False)) for subset in subsets]
        # Only the weights are retained after training.
        rare_path = f"{create_scratch_folder(spark, 'rare-weights')}/table"
        with short_lived_scratch(spark):
            documents = materialize(
                documents.withColumn("subsets", F.array(*flags)), "terms"
            )
            classes = tuple(class_sizes(documents)) or (0,)
            train_df = documents.filter(F.array_contains("subsets", True))
            vocabulary = self.text.fit(
                train_df, [F.col("subsets")[n] for n in range(len(subsets))]
            )
            indexed_df = train_df.withColumn("label", _class_index(classes))
            vectorizer = self.text.vectorizer(vocabulary.pipeline)
            trainer = VotingTrainer(
                indexed_df,
                vocabulary,
                vectorizer,
                self.members,
                len(classes),
                self.balanced,
            )
            models = trainer.models(self.tolerance, rare_path)
        pairs = zip(vocabulary.own_pipelines, models, strict=True)
        return [
            Classifier(classes, self.text, pipeline, model) for pipeline, model in pairs
        ]


def repartition_deterministically(
    df: DataFrame, max_rows_per_task: int = _MOST_ROWS_PER_TASK
) -> DataFrame:
    """Partition and sort by `ingest_seq` so that seeded training is independent of input order."""
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, num_rows // _FEWEST_ROWS_PER_TASK),
        1 + num_rows // max_rows_per_task,
    )
    return df.repartition(num_partitions, "ingest_seq").sortWithinPartitions(
        "ingest_seq"
    )


def fit_estimator(
    estimator: Estimator, vectors: DataFrame, classes: Sequence[int]
) -> Model:
    """Fit an MLlib classifier using `label` and `weight`, and configure it for `Classifier`."""
    features_without_metadata = F.col("features").alias(
        "features", metadata={"ml_attr": {}}
    )
    train_df = vectors.select(
        "weight", _class_index(classes), features_without_metadata
    )
    # Tree estimators scan their input three times before caching it; naive Bayes only sums it.
    with nullcontext() if isinstance(estimator, NaiveBayes) else cached(train_df):
        model = estimator.setWeightCol("weight").fit(train_df)
    return (
        model.setProbabilityCol("_probability")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def _class_index(classes: Sequence[int]) -> Column:
    """Encode `label` as the zero-based class index that MLlib expects."""
    index = F.array_position(F.lit(list(classes)), F.col("label")) - 1
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    return index.cast("int").alias("label", metadata=metadata)
