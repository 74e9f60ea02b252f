"""Support vector classifiers, logistic regression, and soft voting over these and naive Bayes.

MLlib's `LinearSVC` is binary and supports neither probabilities nor kernels. Here a support vector
classifier is one-vs-rest with a squared hinge loss, and the RBF kernel is approximated from
landmark rows (the Nystroem method; Williams and Seeger, 2001). Every ensemble member is then a
linear model. Models on term features are fitted together by `threatsift.ml.descent`, and models on
landmark features by `threatsift.ml.kernel_fit`.

Standalone logistic regression uses the same code path: with regularization on unscaled TF-IDF
weights, MLlib's implementation needs hundreds of passes where this one needs tens.
"""

from __future__ import annotations

import io
import math
import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.ml import blocks
from threatsift.ml.blocks import (
    BINARY_LOGISTIC,
    KERNEL_SVM,
    LOGISTIC,
    NAIVE_BAYES,
    Fit,
    TrainingRows,
)
from threatsift.ml.descent import Problem, descend_together
from threatsift.ml.features import Vocabulary, with_vector_inputs
from threatsift.ml.kernel_fit import fit_kernel_weights
from threatsift.ml.lbfgs import LbfgsOptimizer
from threatsift.ml.vectors import VECTOR_INPUTS, Vectorizer
from threatsift.operators.splits import sample_per_label
from threatsift.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_cleanup,
    ship_package,
    stored_at,
)

NUM_LANDMARKS = 240
# Guards against a fit that never converges. Reaching the limit fails the job.
MAX_PASSES_SETTING = "spark.threatsift.maxFitPasses"
DEFAULT_MAX_PASSES = 5_000

_BATCHES_PER_BLOCK = 2
_KERNELS_PER_BATCH = 5
# Factors that recover the weights of two classes from their difference.
_BINARY_CLASS_FACTORS = (-0.5, 0.5)


class EnsembleMember(NamedTuple):
    """A classifier in an ensemble. `strength` is the smoothing for naive Bayes, otherwise C."""

    kind: str
    strength: float


@dataclass(frozen=True)
class VotingModel:
    """The fitted weights of an ensemble. A single classifier is an ensemble with one member.

    `weights` cover the common features. `rare` is the vocabulary's table of rare terms, with each
    term's `weights` for all members and classes. `sigmoids` calibrate some members' margins.
    """

    weights: Mapping[EnsembleMember, np.ndarray]
    kernel: Mapping[str, np.ndarray] | None = None
    rare: DataFrame | None = None
    sigmoids: Mapping[EnsembleMember, np.ndarray] = field(default_factory=dict)

    def only(self, members: Sequence[EnsembleMember]) -> VotingModel:
        kernel = (
            self.kernel
            if any(member.kind == KERNEL_SVM for member in members)
            else None
        )
        classes = self.weights[members[0]].shape[1]
        order = list(self.weights)
        rare = self.rare
        if rare is not None:
            slices = (
                F.slice("weights", order.index(m) * classes + 1, classes)
                for m in members
            )
            rare = rare.withColumn("weights", F.concat(*slices))
        sigmoids = {
            member: self.sigmoids[member]
            for member in members
            if member in self.sigmoids
        }
        return VotingModel(
            {m: self.weights[m] for m in members}, kernel, rare, sigmoids
        )

    def with_scores(
        self,
        documents: DataFrame,
        vectorizer: Vectorizer,
        name: str,
        as_probabilities: bool,
    ) -> DataFrame:
        """Add column `name` to the output of `with_tokens`: an array of class scores per member."""
        vectors = with_vector_inputs(documents, vectorizer, self.rare)
        ship_package(vectors.sparkSession)
        models = [(m.kind, weights) for m, weights in self.weights.items()]
        kernel = self.kernel
        calibrations = [
            (member.kind, self.sigmoids.get(member)) for member in self.weights
        ]

        def score(tokens, count, cells):
            scores = blocks.compute_member_scores(
                vectorizer.entries(tokens, count, cells), models, kernel
            )
            if as_probabilities:
                pairs = zip(calibrations, scores, strict=True)
                scores = [
                    blocks.probabilities(kind, raw, curve)
                    for (kind, curve), raw in pairs
                ]
            return blocks.stack_by_row(scores)

        scores = F.arrow_udf(score, "array<array<double>>")(*VECTOR_INPUTS)
        return vectors.withColumn(name, scores)

    def to_bytes(self) -> bytes:
        """Serialize the model, excluding the rare-term table."""
        arrays = {
            f"{kind} {strength}": array
            for (kind, strength), array in self.weights.items()
        }
        arrays |= {
            f"{m.kind} {m.strength} sigmoids": array
            for m, array in self.sigmoids.items()
        }
        np.savez_compressed(buffer := io.BytesIO(), **arrays, **(self.kernel or {}))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes, rare: DataFrame | None) -> VotingModel:
        weights, kernel, sigmoids = {}, {}, {}
        for name, array in np.load(io.BytesIO(content)).items():
            match name.split():
                case [kind, strength]:
                    weights[EnsembleMember(kind, float(strength))] = array
                case [kind, strength, "sigmoids"]:
                    sigmoids[EnsembleMember(kind, float(strength))] = array
                case _:
                    kernel[name] = array
        return cls(weights, kernel or None, rare, sigmoids)


def mean_probabilities(per_member: Column, members: int, classes: int) -> Column:
    """Average the members' class probabilities (soft voting), using sums that support codegen."""
    totals = (
        sum(per_member[m][label] for m in range(members)) for label in range(classes)
    )
    return F.array(*(total / members for total in totals))


class VotingTrainer:
    """Fits ensemble members on several training subsets that share one copy of the vectors.

    `documents` contains `ingest_seq`, tokens, a `label` below `classes`, and a membership flag per
    subset in `subsets`. With `balanced`, all members except naive Bayes weight each class equally.
    """

    def __init__(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        vectorizer: Vectorizer,
        members: Sequence[EnsembleMember],
        classes: int,
        balanced: bool,
    ):
        self.spark = documents.sparkSession
        self.vocabulary = vocabulary
        self.members, self.classes = members, classes
        self.common_width, self.subsets = vocabulary.reweighting.ratios.shape
        ship_package(self.spark)
        if (rare := vocabulary.rare) is not None:
            ratios = (F.col("own_idf")[n] / F.col("idf") for n in range(self.subsets))
            rare = rare.withColumn(
                "weights", F.array(F.col("slot").cast("double"), *ratios)
            )

        def build_vectors() -> DataFrame:
            inputs = with_vector_inputs(documents, vectorizer, rare)
            return inputs.select("ingest_seq", "label", "subsets", *VECTOR_INPUTS)

        needs_join = rare is not None
        self.vectors = (
            materialize_with_cleanup(self.spark, build_vectors, "vectors")
            if needs_join
            else build_vectors()
        )
        self._read = partial(
            TrainingRows, vectorizer=vectorizer, reweighting=vocabulary.reweighting
        )

        self.sizes = np.zeros((self.subsets, classes))
        subset_counts = (F.count_if(F.col("subsets")[n]) for n in range(self.subsets))
        for label, *sizes in (
            self.vectors.groupBy("label").agg(*subset_counts).collect()
        ):
            self.sizes[:, label] = sizes
        self.sums = self.squares = None
        self.trained = [n for n in range(self.subsets) if self.sizes[n].any()]
        self.class_weights = np.ones_like(self.sizes)
        if balanced:
            mean_sizes = self.sizes.sum(axis=1) / np.maximum(
                np.count_nonzero(self.sizes, 1), 1
            )
            self.class_weights = mean_sizes[:, None] / np.maximum(self.sizes, 1)

    def models(self, tolerance: float, rare_path: str) -> list[VotingModel]:
        """Fit and return one model per subset. Rare-term weights are written to `rare_path`."""
        kernel_members = [
            member for member in self.members if member.kind == KERNEL_SVM
        ]
        kernels, term_problems = {}, {}
        if kernel_members:
            self.sums, self.squares = self._totals()
            results = run_in_parallel(
                self.spark, *[partial(self._fit_kernel, n) for n in self.trained]
            )
            kernels = dict(zip(self.trained, results, strict=True))
        term_members = [member for member in self.members if member.kind != KERNEL_SVM]
        if term_optimizers := self._descents(self.trained, term_members, tolerance):
            term_problems[0] = self._term_problem(term_optimizers)

        max_passes = int(
            self.spark.conf.get(MAX_PASSES_SETTING, None) or DEFAULT_MAX_PASSES
        )
        fit_subset = partial(
            self._kernel_weights, kernel_members, tolerance, max_passes
        )
        (fitted, slots), class_sums, *kernel_weights = run_in_parallel(
            self.spark,
            partial(descend_together, self.spark, term_problems, max_passes),
            self._class_sums,
            *(
                partial(fit_subset, subset, kernel)
                for subset, kernel in kernels.items()
            ),
            at_once=2 + _KERNELS_PER_BATCH,
        )
        for subset_weights in kernel_weights:
            fitted |= subset_weights
        common_sums = np.zeros((self.common_width, self.subsets * self.classes))
        if class_sums is not None:
            position, *sums = class_sums.filter(
                F.col("position") < self.common_width
            ).toArrow()
            common_sums[position.to_numpy()] = np.column_stack(sums)
            totals = (
                class_sums.agg(*map(F.sum, class_sums.columns[1:])).fillna(0.0).first()
            )
            self.sums = np.reshape(tuple(totals), self.sizes.shape)
        rare = self._rare_weights(list(term_optimizers), slots, class_sums, rare_path)

        def build_model(subset: int, sums: np.ndarray) -> VotingModel:
            weights = {m: self._weights(subset, m, fitted, sums) for m in self.members}
            return VotingModel(weights, kernels.get(subset), rare.get(subset))

        return [
            build_model(*args)
            for args in enumerate(np.hsplit(common_sums, self.subsets))
        ]

    def _totals(self) -> np.ndarray:
        """Return the sum and the sum of squares of the feature values per subset and class."""
        read_batch = self._read
        subsets = self.subsets
        classes = self.classes

        def sum_partition(batches):
            totals = np.zeros((2, subsets, classes))
            for rows in map(read_batch, batches):
                for n in range(rows.subsets):
                    labels = rows.labels[rows.rows]
                    values = rows.values(n)
                    totals[0, n] += np.bincount(labels, values, classes)
                    totals[1, n] += np.bincount(labels, values**2, classes)
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        totals = np.zeros((2, subsets, classes))
        partial_sums = self.vectors.mapInArrow(
            sum_partition, "place long, total double"
        )
        for index, total in partial_sums.groupBy("place").sum("total").collect():
            totals.flat[index] = total
        return totals

    def _class_sums(self) -> DataFrame | None:
        """Sum the feature values per `position`, subset and class, if naive Bayes needs them."""
        if all(member.kind != NAIVE_BAYES for member in self.members):
            return None
        read_batch, classes = self._read, self.classes
        names = [
            f"sum_{n}_{label}"
            for n, label in product(range(self.subsets), range(classes))
        ]

        def sum_batches(batches):
            for rows in map(read_batch, batches):
                positions, inverse = np.unique(
                    rows.columns.astype(np.int64), return_inverse=True
                )
                bins = rows.labels[rows.rows] * len(positions) + inverse
                sums = []
                for n in range(rows.subsets):
                    subset_sums = np.bincount(
                        bins, rows.values(n), classes * len(positions)
                    )
                    sums += np.split(subset_sums.astype(float), classes)
                yield pa.record_batch([positions, *sums], ["position", *names])

        schema = ", ".join(["position long", *(f"{name} double" for name in names)])
        by_position = self.vectors.mapInArrow(sum_batches, schema).groupBy("position")
        return materialize(
            by_position.agg(*(F.sum(col).alias(col) for col in names)), "class-sums"
        )

    def _fits(self, subset: int, member: EnsembleMember) -> list[Fit]:
        """Return one joint fit for logistic regression, or one fit per class for one-vs-rest."""
        classes = tuple(range(self.classes))
        if member.kind == NAIVE_BAYES:
            return []
        if self._is_mirrored(member):
            return [Fit(subset, BINARY_LOGISTIC, member.strength, (1,))]
        groups = (
            [classes] if member.kind == LOGISTIC else [(label,) for label in classes]
        )
        return [Fit(subset, *member, group) for group in groups]

    def _is_mirrored(self, member: EnsembleMember) -> bool:
        """Return whether `member` is a binary logistic regression with sharded weights.

        The two classes have opposite weights and every pass rewrites the shards, so only one
        weight vector is stored.
        """
        return (
            member.kind == LOGISTIC and self.classes == 2 and self.vocabulary.shards > 0
        )

    def _descents(
        self,
        subsets: Sequence[int],
        members: Sequence[EnsembleMember],
        tolerance: float,
    ) -> dict[Fit, LbfgsOptimizer]:
        optimizers = {}
        for subset, member in product(subsets, members):
            for fit in self._fits(subset, member):
                # Two jointly fitted classes each get half of the binary model's weights, so their
                # combined penalty is half as large.
                c = fit.strength / 2 if len(fit.classes) == 2 else fit.strength
                optimizers[fit] = LbfgsOptimizer(c, len(fit.classes), tolerance)
        return optimizers

    def _term_problem(self, optimizers: dict[Fit, LbfgsOptimizer]) -> Problem:
        to_block = partial(TrainingRows.term_block, class_weights=self.class_weights)
        block_rdd = self._packed(self.vectors, to_block)
        num_rows = self.vectors.count()
        shard_layout = self.vocabulary.shards, self.vocabulary.slots
        return Problem(
            block_rdd, optimizers, num_rows, self.common_width, *shard_layout
        )

    def _kernel_weights(
        self,
        members: list[EnsembleMember],
        tolerance: float,
        max_passes: int,
        subset: int,
        kernel: dict,
    ) -> dict[Fit, np.ndarray]:
        """Fit a subset's kernel members. Weights are per landmark, so no sharding is needed."""
        kwargs = {
            "subset": subset,
            "class_weights": self.class_weights,
            "kernel": kernel,
        }
        block_rdd = self._packed(
            self._rows_of(subset), partial(TrainingRows.kernel_rows, **kwargs)
        )
        fits = [fit for member in members for fit in self._fits(subset, member)]
        # Limit the task count: concurrent subsets share cores, and each task returns full Hessians.
        cores = self.spark.sparkContext.defaultParallelism
        num_subsets = len(self.trained)
        tasks = min(cores, math.ceil(2 * cores / min(num_subsets, _KERNELS_PER_BATCH)))
        return fit_kernel_weights(
            block_rdd.flatMap(iter), kernel, fits, tolerance, max_passes, tasks
        )

    def _rows_of(self, subset: int) -> DataFrame:
        return self.vectors.filter(F.col("subsets")[subset])

    def _packed(
        self, vectors: DataFrame, to_block: Callable[[TrainingRows], object]
    ) -> RDD:
        """Pack the rows into NumPy blocks. Using an RDD avoids query planning on each pass."""
        broadcast_fns = self.spark.sparkContext.broadcast((to_block, self._read))

        def pack_batches(batches):
            to_block, read_batch = broadcast_fns.value
            while group := list(islice(batches, _BATCHES_PER_BLOCK)):
                block = to_block(read_batch(pa.concat_batches(group)))
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

        blocks_df = vectors.drop("ingest_seq").mapInArrow(pack_batches, "block binary")
        return blocks_df.rdd.map(lambda row: pickle.loads(row.block))

    def _weights(
        self,
        subset: int,
        member: EnsembleMember,
        fitted: Mapping[Fit, np.ndarray],
        common_sums: np.ndarray,
    ) -> np.ndarray:
        if subset not in self.trained:
            return np.zeros((self.common_width + 1, self.classes))
        if member.kind != NAIVE_BAYES:
            weights = np.hstack([fitted[fit] for fit in self._fits(subset, member)])
            return (
                weights * _BINARY_CLASS_FACTORS
                if self._is_mirrored(member)
                else weights
            )
        likelihoods = (common_sums + member.strength) / self._smoothed_sums(
            subset, member
        )
        with np.errstate(divide="ignore"):
            return np.log(
                np.vstack([likelihoods, self.sizes[subset] / self.sizes[subset].sum()])
            )

    def _smoothed_sums(self, subset: int, member: EnsembleMember) -> np.ndarray:
        return self.sums[subset] + member.strength * self.vocabulary.widths[subset]

    def _rare_weights(
        self,
        fits: list[Fit],
        slots: DataFrame | None,
        class_sums: DataFrame | None,
        path: str,
    ) -> dict[int, DataFrame]:
        """Write and return each subset's rare-term weights. `_weights` handles the common terms."""
        if (rare_df := self.vocabulary.rare) is None:
            return {}
        if slots is not None:
            rare_df = rare_df.join(slots, "slot")
        if class_sums is not None:
            rare_df = rare_df.join(class_sums, "position")
        weight_keys = [(fit, label) for fit in fits for label in fit.classes]

        def build_weight_columns(subset: int, member: EnsembleMember) -> list[Column]:
            if member.kind == KERNEL_SVM:
                return [F.lit(0.0)] * self.classes
            if member.kind == NAIVE_BAYES:
                return [
                    F.log((F.col(f"sum_{subset}_{label}") + member.strength) / total)
                    for label, total in enumerate(
                        self._smoothed_sums(subset, member).tolist()
                    )
                ]
            cols = (
                (fit, label)
                for fit in self._fits(subset, member)
                for label in fit.classes
            )
            cols = [
                F.col("fitted")[weight_keys.index(key)] * F.col("share") for key in cols
            ]
            return (
                [cols[0] * factor for factor in _BINARY_CLASS_FACTORS]
                if self._is_mirrored(member)
                else cols
            )

        def build_weight_array(subset: int) -> Column:
            cols = (
                col
                for member in self.members
                for col in build_weight_columns(subset, member)
            )
            return F.array(*cols).alias(f"weights_{subset}")

        idf_cols = (F.col("own_idf")[n].alias(f"idf_{n}") for n in self.trained)
        rare_df = rare_df.select(
            "term", "position", *idf_cols, *map(build_weight_array, self.trained)
        )
        stored_df = stored_at(rare_df, path)
        views = {
            n: stored_df["term", f"idf_{n}", "position", f"weights_{n}"]
            for n in self.trained
        }
        names = ("term", "idf", "position", "weights")
        return {
            n: view.toDF(*names).filter(F.col("idf") > 0) for n, view in views.items()
        }

    def _fit_kernel(self, subset: int) -> dict[str, np.ndarray]:
        """Sample landmarks evenly across classes and compute the Nystroem whitening projection."""
        per_class = NUM_LANDMARKS // int(np.count_nonzero(self.sizes[subset]))
        # Sampling sorts its input, so sample the row IDs first, without the vectors.
        df = self._rows_of(subset)
        ids_df = sample_per_label(df, per_class).select(
            F.col("ingest_seq").alias("_drawn")
        )
        df = df.join(
            F.broadcast(ids_df), F.col("ingest_seq").eqNullSafe(F.col("_drawn")), "semi"
        )
        sample = (
            sample_per_label(df, per_class)
            .toArrow()
            .sort_by("ingest_seq")
            .combine_chunks()
        )
        sample = self._read(sample.to_batches()[0])
        entries = rows, columns, values = (
            sample.rows,
            sample.columns,
            sample.values(subset),
        )
        used_columns, inverse = np.unique(columns, return_inverse=True)
        landmarks = np.zeros((len(used_columns), sample.height))
        landmarks[inverse, rows] = values

        num_features = self.vocabulary.widths[subset]
        matrix_size = num_features * self.sizes[subset].sum()
        mean = self.sums[subset].sum() / matrix_size
        variance = self.squares[subset].sum() / matrix_size - mean**2
        gamma = 1 / (num_features * variance) if variance > 0 else 1.0
        kernel = {
            "gamma": np.float64(gamma),
            "columns": used_columns,
            "landmarks": landmarks,
        }
        eigvals, eigvecs = np.linalg.eigh(
            blocks.compute_rbf_similarities(entries, sample.height, kernel)
        )
        nonzero = eigvals > 1e-10 * eigvals.max()
        return {**kernel, "projection": eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero])}
