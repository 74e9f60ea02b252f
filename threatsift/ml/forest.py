"""A random forest for sparse vectors, trained with one Spark aggregation per level for all trees.

MLlib's forest densifies each row to one bin per feature. Here, tasks build class histograms by
leaf, feature and bin from stored entries only. These are merged per tree, and counts for rows
missing a feature are derived by subtraction (Chen and Guestrin, 2016). Values <= 0 are missing.

Each tree trains on a Poisson bootstrap of all rows and splits by Gini impurity. Its leaves share
one feature sample per level, so the samples along any root-to-leaf path remain independent.
"""

from __future__ import annotations

import io
import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.ml.blocks import stack_by_row
from threatsift.ml.features import with_vector_inputs
from threatsift.ml.vectors import VECTOR_INPUTS, SparseEntries, Vectorizer
from threatsift.runtime import ship_package

# An entry's *code* packs its bin into this many low bits and its feature index above them. The bin
# is the float's leading bits, which gives eight bins per power of two. The sign bit is always 0.
_BIN_BITS = 12
_MAX_TERMS = 2 ** (31 - _BIN_BITS) - 2

_BATCHES_PER_BLOCK = 8
# Each pass replays all splits made since the leaf assignments were last cached.
_LEVELS_PER_CACHE = 4
_MIN_GAIN = 1e-12

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(9)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest, holding each tree's `splits` and leaf class probabilities (`shares`).

    A split is (depth, leaf, threshold code, new leaf). Rows in the leaf move to the new leaf if
    their code for the split feature is at least the threshold; all other rows stay.
    """

    splits: Sequence[np.ndarray]
    shares: Sequence[np.ndarray]

    def with_scores(
        self, documents: DataFrame, vectorizer: Vectorizer, output_col: str
    ) -> DataFrame:
        """Add class probabilities, averaged over all trees, to the output of `with_tokens`."""
        ship_package(documents.sparkSession)

        def score(tokens, count, cells):
            column_index = _ColumnIndex.of(vectorizer.entries(tokens, count, cells))
            total = 0
            for splits, leaf_probs in zip(self.splits, self.shares, strict=True):
                leaves = np.zeros(len(tokens), np.uint8)
                for level in np.split(
                    splits, np.flatnonzero(np.diff(splits[:, 0])) + 1
                ):
                    leaves = column_index.descend(leaves, level)
                total += leaf_probs[leaves]
            return stack_by_row([total / len(self.shares)]).flatten()

        scores = F.arrow_udf(score, "array<double>")(*VECTOR_INPUTS)
        return with_vector_inputs(documents, vectorizer).withColumn(output_col, scores)

    def to_bytes(self) -> bytes:
        np.savez_compressed(buffer := io.BytesIO(), *self.splits, *self.shares)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> ForestModel:
        arrays = list(np.load(io.BytesIO(content)).values())
        return cls(arrays[: len(arrays) // 2], arrays[len(arrays) // 2 :])


def fit_forest(
    documents: DataFrame,
    vectorizer: Vectorizer,
    class_weights: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> ForestModel:
    """Fit a forest on rows with `ingest_seq`, tokens and a `label` that indexes `class_weights`."""
    if len(vectorizer.terms) > _MAX_TERMS:
        raise ValueError(f"A forest can tell at most {_MAX_TERMS} terms apart")
    sc = documents.sparkSession.sparkContext
    rng = np.random.default_rng(seed % 2**64)
    features = np.flatnonzero(np.r_[vectorizer.idf, vectorizer.with_count]).astype(
        np.int32
    )
    max_features = math.ceil(math.sqrt(len(features)))
    salts = rng.integers(2**64, size=num_trees, dtype=np.uint64) | 1
    blocks = _packed(documents, vectorizer, num_trees).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    num_tasks = min(sc.defaultParallelism, blocks.getNumPartitions())
    splits = [np.zeros((0, 4), np.int32)] * num_trees
    pending_splits = []
    broadcasts = []
    try:
        root_counts = blocks.map(partial(_root_counts, salts, len(class_weights))).sum()
        counts = list(root_counts[:, None])
        for depth in range(max_depth):
            active_trees = {
                tree: (
                    salts[tree],
                    np.sort(rng.choice(features, max_features, replace=False)),
                    leaf_counts,
                )
                for tree, leaf_counts in enumerate(counts)
                if _is_impure(leaf_counts).any()
            }
            if not active_trees:
                break
            previous_blocks = blocks
            if len(pending_splits) == _LEVELS_PER_CACHE:
                blocks, pending_splits = (
                    blocks.map(partial(_apply_splits, pending_splits)),
                    [],
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
            broadcasts.append(level := sc.broadcast(active_trees))
            current_blocks = blocks.coalesce(num_tasks).map(
                partial(_apply_splits, pending_splits)
            )
            histograms = current_blocks.flatMap(
                partial(_build_histograms, level)
            ).reduceByKey(_merge_histograms, 1 + num_tasks // 3)
            best_splits, level_splits = (
                histograms.map(partial(_find_best_splits, level, class_weights)),
                {},
            )
            for tree, leaves, thresholds, child_counts in best_splits.collect():
                children = len(counts[tree]) + np.arange(len(leaves))
                level_splits[tree] = np.c_[
                    np.full(len(leaves), depth), leaves, thresholds, children
                ].astype(np.int32)
                splits[tree] = np.vstack([splits[tree], level_splits[tree]])
                counts[tree] = np.vstack([counts[tree], child_counts])
                counts[tree][leaves] -= child_counts
            best_splits.cleanShuffleDependencies()
            broadcasts.pop().destroy()
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            broadcasts.append(sc.broadcast(level_splits))
            pending_splits = [*pending_splits, broadcasts[-1]]
    finally:
        blocks.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()
    # A tiny dataset can yield an empty bootstrap sample; that tree predicts a uniform distribution.
    weighted_counts = [
        leaf_counts * class_weights if leaf_counts.any() else np.ones(leaf_counts.shape)
        for leaf_counts in counts
    ]
    return ForestModel(
        splits,
        [
            leaf_counts / leaf_counts.sum(axis=1, keepdims=True)
            for leaf_counts in weighted_counts
        ],
    )


class _ColumnIndex(NamedTuple):
    """An inverted index of sparse entries: `codes` in ascending order and their `rows`."""

    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, entries: SparseEntries) -> _ColumnIndex:
        bins = entries.values.astype(np.float32).view(np.int32) >> 32 - _BIN_BITS
        codes = entries.columns.astype(np.int64) << _BIN_BITS | bins
        packed_entries = np.sort((codes << 32 | entries.rows)[bins > 0])
        return cls(
            (packed_entries >> 32).astype(np.int32), packed_entries.astype(np.int32)
        )

    def at(self, features: np.ndarray) -> _ColumnIndex:
        bounds = np.searchsorted(
            self.codes, np.stack([features, features + 1]) << _BIN_BITS
        )
        spans = [slice(0), *map(slice, *bounds.tolist())]
        codes, rows = ([array[span] for span in spans] for array in self)
        # Cast to intp once here; otherwise NumPy would cast on every lookup by row.
        return _ColumnIndex(np.concatenate(codes), np.concatenate(rows, dtype=np.intp))

    def descend(self, leaves: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return each row's leaf after applying the `splits` for one level of one tree."""
        if not len(splits):
            return leaves
        _, parents, thresholds, children = splits.T
        threshold_by_leaf, child_by_leaf = np.full(
            (2, children[0]), -(2**_BIN_BITS), np.int32
        )
        threshold_by_leaf[parents], child_by_leaf[parents] = thresholds, children
        codes, rows = self.at(np.unique(thresholds >> _BIN_BITS))
        code_deltas = codes - threshold_by_leaf.take(leaves.take(rows))
        child_rows = rows[code_deltas.view(np.uint32) < 2 ** (_BIN_BITS - 1)]
        leaves = leaves.astype(np.min_scalar_type(children[-1]))
        leaves[child_rows] = child_by_leaf.take(leaves.take(child_rows))
        return leaves


class _Block(NamedTuple):
    """Training rows with random keys for bootstrap sampling and per-tree leaf assignments."""

    columns: _ColumnIndex
    labels: np.ndarray
    keys: np.ndarray
    leaves: list[np.ndarray]


def _packed(documents: DataFrame, vectorizer: Vectorizer, num_trees: int) -> RDD:
    ship_package(documents.sparkSession)

    def pack_blocks(batches):
        while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
            batch = pa.concat_batches(batch_group)
            labels = batch["label"].to_numpy()
            keys = batch["key"].to_numpy().view(np.uint64)
            initial_leaves = [np.zeros(len(batch), np.uint8)] * num_trees
            block = _Block(
                _ColumnIndex.of(vectorizer.entries_of(batch)),
                labels,
                keys,
                initial_leaves,
            )
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    input_df = with_vector_inputs(documents, vectorizer)
    input_df = input_df.select(
        "label", F.xxhash64("ingest_seq").alias("key"), *VECTOR_INPUTS
    )
    return input_df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _copies(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return each row's bootstrap sample count for the tree with the given salt."""
    return _POISSON_LOOKUP.take((keys * salt >> 48).view(np.int64))


def _is_impure(counts: np.ndarray) -> np.ndarray:
    return np.count_nonzero(counts, axis=1) > 1


def _root_counts(salts: np.ndarray, classes: int, block: _Block) -> np.ndarray:
    counts = [
        np.bincount(block.labels, _copies(block.keys, salt), classes) for salt in salts
    ]
    return np.array(counts, np.int64)


def _apply_splits(levels: Sequence[Broadcast[Mapping]], block: _Block) -> _Block:
    leaves = list(block.leaves)
    for level in levels:
        for tree, splits in level.value.items():
            leaves[tree] = block.columns.descend(leaves[tree], splits)
    return block._replace(leaves=leaves)


def _build_histograms(level: Broadcast, block: _Block) -> Iterator[tuple]:
    """Yield each tree's histogram over impure leaves: packed (leaf, code, class) keys and counts."""
    for tree, (salt, features, leaf_counts) in level.value.items():
        codes, rows = block.columns.at(features)
        leaves = block.leaves[tree].take(rows).astype(np.int64)
        sample_counts = _copies(block.keys.take(rows), salt) * _is_impure(
            leaf_counts
        ).take(leaves)
        keys = (leaves << 32 | codes) * leaf_counts.shape[1] + block.labels.take(rows)
        yield tree, np.unique(np.repeat(keys, sample_counts), return_counts=True)


def _merge_histograms(*histograms: tuple) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*histograms, strict=True))
    keys = keys[order := np.argsort(keys, kind="stable")]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _find_best_splits(
    level: Broadcast, class_weights: np.ndarray, entry: tuple
) -> tuple:
    """Return the tree, its leaves worth splitting, their thresholds and new-leaf class counts."""
    tree, (keys, counts) = entry
    *_, leaf_counts = level.value[tree]
    bins, labels = np.divmod(keys, len(class_weights))
    is_new_bin = np.diff(bins, prepend=-1) != 0
    leaves, codes = np.divmod(bins := bins[is_new_bin], 2**32)
    cumulative_counts = np.zeros((len(class_weights), len(bins) + 1), np.int64)
    cumulative_counts[labels, np.cumsum(is_new_bin)] = counts
    cumulative_counts = cumulative_counts.cumsum(axis=1)
    is_lowest_bin = np.diff(bins >> _BIN_BITS, prepend=-1) != 0
    feature_ends = np.r_[np.flatnonzero(is_lowest_bin), len(bins)][
        np.cumsum(is_lowest_bin)
    ]
    right_counts = (
        cumulative_counts.take(feature_ends, axis=1) - cumulative_counts[:, :-1]
    )

    def compute_purity(class_counts: np.ndarray) -> np.ndarray:
        weighted = class_counts * class_weights[:, None]
        return (weighted**2).sum(axis=0) / np.maximum(weighted.sum(axis=0), 1e-300)

    left_counts = leaf_counts.T.take(leaves, axis=1) - right_counts
    gains = (
        compute_purity(right_counts) + compute_purity(left_counts)
    ) / compute_purity(leaf_counts.T)[leaves] - 1
    leaf_starts = np.flatnonzero(np.diff(leaves, prepend=-1))
    max_gains = np.repeat(
        np.maximum.reduceat(gains, leaf_starts), np.diff(leaf_starts, append=len(gains))
    )
    best_idx = np.flatnonzero((gains == max_gains) & (gains > _MIN_GAIN))
    best_idx = best_idx[np.diff(leaves[best_idx], prepend=-1) != 0]
    # Split midway to the next lower bin, or on feature presence if this is the lowest bin.
    presence_thresholds = codes[best_idx] >> _BIN_BITS << _BIN_BITS
    thresholds = np.where(
        is_lowest_bin[best_idx],
        presence_thresholds,
        (codes[best_idx - 1] + codes[best_idx] + 1) // 2,
    )
    return tree, leaves[best_idx], thresholds, right_counts[:, best_idx].T
