"""Language-model scoring with a hashed maximum-entropy model and a class-factored softmax.

A word's probability is the product of the branch probabilities along its path in a class hierarchy
(Goodman, 2001). Each branch choice is a small softmax whose logits are the unigram weights plus
rows of a shared weight table, indexed by hashing the context's n-gram and skip-gram features with
the class (Mikolov et al., 2011). Scoring a token reads only a few rows, even for large vocabularies.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_segments,
    list_array,
    mix64,
    sizes_to_offsets,
)
from threatsift.llm.tasks import (
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    iter_slices,
    sum_partitions,
)
from threatsift.llm.words import split_words
from threatsift.runtime import materialize, with_join_hint

BRANCHING_FACTOR = 8
_END_OF_TEXT, _START_OF_TEXT = 0, 1
_TOKENS_PER_STEP = 1024
_COUNT_BATCH_TOKENS = 2_000_000
# View each weight row as a single element, which NumPy copies much faster than separate floats.
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))
_CACHE_LINE_BYTES = 64
_ROW_SUMS = np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32)
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, log_counts double, log_choices double, rare array<long>"
)


@dataclass(frozen=True)
class MaxentSettings:
    """Model and training hyperparameters.

    Each entry of `features` lists the lags of its context words; the defaults are a bigram, a
    trigram and two skip-grams. The top `frequent_words` words are predicted from context. All
    others share one class, whose probability is split by exact counts kept in a DataFrame.
    `frequent_words` and `feature_rows` bound the broadcast size. Training runs for one epoch, split
    into `merges` rounds, and merges the partitions' updates after each round. A row's learning rate
    is `1 / (prior + curvature * n)` after `n` updates.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    frequent_words: int = 1 << 18
    feature_rows: int = 1 << 18
    merges: int = 2
    prior: float = 40.0
    curvature: float = 0.5

    def __post_init__(self) -> None:
        if self.feature_rows.bit_count() != 1:
            raise ValueError("feature_rows must be a power of two")


@dataclass(frozen=True)
class WordClasses:
    """A Huffman tree of classes over the frequent `words`, with one extra leaf for all other words.

    `paths` holds each leaf's branch choices, encoded as `class * BRANCHING_FACTOR + child_index`.
    `log_shares` holds the maximum-likelihood unigram log probabilities of each class's children.
    """

    words: pd.Index
    log_counts: np.ndarray
    rare_mass: int
    paths: pa.ListArray
    log_shares: np.ndarray

    @staticmethod
    def build(words: np.ndarray, counts: np.ndarray, total_mass: int) -> WordClasses:
        """Build the tree. `total_mass` sums all add-one counts, including rare and unknown words."""
        leaf_masses = [*(counts + 1).tolist(), total_mass - int((counts + 1).sum())]
        n_classes = max(1, math.ceil(len(words) / (BRANCHING_FACTOR - 1)))
        branch_ids = np.zeros(len(leaf_masses) + n_classes, np.int64)
        child_masses = np.zeros((n_classes, BRANCHING_FACTOR))
        heap = sorted(zip(leaf_masses, range(len(leaf_masses)), strict=True))
        # Assign the remainder to the least frequent class so that every other class is full.
        n_children = len(leaf_masses) - (n_classes - 1) * (BRANCHING_FACTOR - 1)
        for class_id in range(n_classes):
            weights, nodes = zip(
                *(heapq.heappop(heap) for _ in range(n_children)), strict=True
            )
            child_masses[class_id, :n_children] = weights
            branch_ids[list(nodes)] = range(
                class_id * BRANCHING_FACTOR, class_id * BRANCHING_FACTOR + n_children
            )
            heapq.heappush(heap, (sum(weights), len(leaf_masses) + class_id))
            n_children = BRANCHING_FACTOR
        with np.errstate(divide="ignore"):
            log_shares = np.log(
                child_masses / child_masses.sum(axis=1, keepdims=True)
            ).astype(np.float32)
        log_counts = np.append(np.log10(counts + 1), 0)
        paths = _build_leaf_paths(branch_ids, len(leaf_masses))
        return WordClasses(
            pd.Index(words), log_counts, leaf_masses[-1], paths, log_shares
        )

    def leaves(self, tokens: np.ndarray) -> np.ndarray:
        return self.words.get_indexer(tokens) % (len(self.words) + 1)


class _ChoiceBatch(NamedTuple):
    """Branch predictions for a mini-batch of tokens.

    `rows` and their `weights` are indexed by feature and branch choice. `made` holds the indices of
    the target branches in the flattened `probabilities`.
    """

    rows: np.ndarray
    weights: np.ndarray
    probabilities: np.ndarray
    made: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Model state broadcast to tasks: word classes, hashed weights and per-row update counts."""

    settings: MaxentSettings
    classes: WordClasses
    table: np.ndarray
    uses: np.ndarray

    def score(self, texts: pa.Array) -> Columns:
        tokens, sizes = _tokens(texts)
        paths = self.classes.paths.take(leaves := self.classes.leaves(tokens))
        target_probs = [
            batch.probabilities.take(batch.made)
            for batch in self._predict(tokens, sizes, paths)
        ]
        log_choices = np.log10(np.concatenate(target_probs)).astype(np.float64)
        offsets = sizes_to_offsets(sizes)
        rare_indices = np.flatnonzero(leaves == len(self.classes.words))
        return {
            "n_tokens": sizes,
            "log_counts": np.add.reduceat(
                self.classes.log_counts[leaves], offsets[:-1]
            ),
            "log_choices": np.add.reduceat(
                log_choices, paths.offsets.to_numpy()[offsets[:-1]]
            ),
            "rare": list_array(
                tokens[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        }

    def descend(self, batches: Batches) -> np.ndarray:
        """Run mini-batch gradient descent over one partition, using a copy of the weight table.

        Returns each row's precision-weighted delta and additional update count, for `merged`.
        """
        # A plain copy would keep the unpickled dtype, which makes `add.at` 30 times slower.
        local = replace(
            self, table=_aligned_copy(self.table), uses=self.uses.astype(float)
        )
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                local._learn(texts)
        weighted_delta = (local.table - self.table) * self._precision(local.uses)[
            :, None
        ]
        return np.column_stack([weighted_delta, local.uses - self.uses]).astype(
            np.float32
        )

    def merged(self, update_sums: np.ndarray) -> Weights:
        """Merge the partitions' deltas, weighted by each partition's precision for the row."""
        update_sums = update_sums.reshape(-1, BRANCHING_FACTOR + 1)
        updated = replace(self, uses=self.uses + update_sums[:, -1])
        delta = update_sums[:, :-1] / self._precision(updated.uses)[:, None]
        return replace(updated, table=(self.table + delta).astype(np.float32))

    def _learn(self, texts: pa.Array) -> None:
        tokens, sizes = _tokens(texts)
        paths = self.classes.paths.take(self.classes.leaves(tokens))
        last_write = np.empty(len(self.table), np.int32)
        for rows, weights, gradients, target_indices in self._predict(
            tokens, sizes, paths
        ):
            rows, gradients = rows.ravel(), gradients.ravel()
            gradients[target_indices] -= 1
            np.add.at(self.uses, rows, 1.0)
            rates = -1 / self._precision(self.uses.take(rows, mode="clip"))
            updates = rates.repeat(BRANCHING_FACTOR).reshape(len(weights), -1)
            updates *= gradients
            _add_to_rows(
                self.table, rows, weights, updates.reshape(weights.shape), last_write
            )

    def _predict(
        self, tokens: np.ndarray, sizes: np.ndarray, paths: pa.ListArray
    ) -> Iterator[_ChoiceBatch]:
        contexts = _hash_contexts(tokens, sizes, self.settings.features)
        offsets = paths.offsets.to_numpy()
        branch_ids = paths.values.to_numpy()
        depths = np.diff(offsets).astype(np.int64)
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            end = min(start + _TOKENS_PER_STEP, len(tokens))
            target_branches = branch_ids[offsets[start] : offsets[end]].astype(np.int64)
            class_ids = target_branches // BRANCHING_FACTOR
            rows = contexts[:, start:end].repeat(depths[start:end], axis=1)
            rows += class_ids
            rows &= len(self.table) - 1
            # The indices are already in range, and "clip" is the cheapest bounds-checking mode.
            weights = self.table.take(rows, axis=0, mode="clip")
            scores = self.classes.log_shares.take(class_ids, axis=0, mode="clip")
            for feature_weights in weights:
                scores += feature_weights
            np.exp(scores, out=scores)
            scores /= scores @ _ROW_SUMS
            target_indices = np.arange(0, scores.size, BRANCHING_FACTOR) + (
                target_branches & (BRANCHING_FACTOR - 1)
            )
            yield _ChoiceBatch(rows, weights, scores, target_indices)

    def _precision(self, update_counts: np.ndarray) -> np.ndarray:
        return self.settings.prior + self.settings.curvature * update_counts.astype(
            np.float32
        )


@dataclass(frozen=True)
class MaxentModel:
    """Trained weights and the materialized `counts` (token, n) of all `n_tokens` training tokens."""

    weights: Weights
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `key`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        `score` is the log10 probability of the full text. `base_score` is its log10 probability
        under a unigram model with add-one smoothing, where all unknown words map to one token.
        Null text is treated as empty and has only the end-of-text token. Keys may be null or
        duplicated, and other columns are ignored.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        df = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        df = with_arrow_columns(
            df,
            F.col("text"),
            lambda texts: broadcast_weights.value.score(texts),
            _PARTIAL_SCORE_SCHEMA,
        )
        df = df.drop("text").withColumn("row", F.monotonically_increasing_id())
        df = materialize(df, "partial-scores")

        rare_tokens = df.select("row", F.explode("rare").alias("token"))
        counts_by_row = rare_tokens.join(with_join_hint(self.counts), "token").groupBy(
            "row"
        )
        rare_stats = counts_by_row.agg(
            F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
        )
        joined = df.withColumn("rare", F.size("rare")).join(
            rare_stats.hint("merge"), "row", "left"
        )

        total_mass = self.n_tokens + self.n_distinct + 1
        rare_mass = self.weights.classes.rare_mass
        rare_log_counts = F.coalesce("logs", F.lit(0.0))
        n_tokens = F.col("n_tokens")
        n_rare = F.col("rare")
        return joined.select(
            F.col("key").alias(key),
            "n_tokens",
            (n_tokens - n_rare + F.coalesce("n", F.lit(0))).alias("n_known"),
            (
                F.col("log_counts")
                + rare_log_counts
                - n_tokens * math.log10(total_mass)
            ).alias("base_score"),
            (
                F.col("log_choices") + rare_log_counts - n_rare * math.log10(rare_mass)
            ).alias("score"),
        )


def fit_maxent(
    docs: DataFrame, settings: MaxentSettings = MaxentSettings(), text: str = "text"
) -> MaxentModel:
    """Train the model on the full text of every document.

    Texts are tokenized into ASCII-lowercased words, represented as 64-bit hashes, followed by an
    end-of-text token. Null text is treated as empty, and rows are not deduplicated. If `docs` is
    empty, every word maps to the unknown token, so all texts score 0.
    """
    texts = docs.select(F.col(text).alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "token long, n long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts"
    )
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    top_tokens = (
        counts.orderBy(F.desc("n"), "token").limit(settings.frequent_words).toArrow()
    )
    classes = WordClasses.build(
        top_tokens["token"].to_numpy(),
        top_tokens["n"].to_numpy(),
        n_tokens + n_distinct + 1,
    )

    table = np.zeros((settings.feature_rows, BRANCHING_FACTOR), np.float32)
    weights = Weights(settings, classes, table, np.zeros(settings.feature_rows))
    bucket = F.pmod(F.xxhash64("text"), F.lit(settings.merges))
    for round_index in range(settings.merges):
        weights = _train_weights(texts.where(bucket == round_index), weights)
    return MaxentModel(weights, counts, n_tokens, n_distinct)


def _train_weights(texts: DataFrame, weights: Weights) -> Weights:
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)
    size = len(weights.table) * (BRANCHING_FACTOR + 1)
    update_sums = sum_partitions(
        texts, lambda batches: broadcast_weights.value.descend(batches), size
    )
    broadcast_weights.destroy()
    return weights.merged(update_sums)


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return an aligned copy of `table` in which no row crosses a cache line boundary."""
    buffer = np.empty(table.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        table.shape, np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = table
    return aligned


def _add_to_rows(
    table: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    updates: np.ndarray,
    last_write: np.ndarray,
) -> None:
    """Scatter-add `updates` into `table`, like `np.add.at(table, rows, updates)`.

    `weights` must hold the rows' current values and is modified in place. Rows are written back
    whole, and `last_write`, a scratch buffer with one entry per table row, records which update was
    written. Only updates overwritten by a duplicate index are then added individually. Viewing each
    pair of weights as one complex number halves the number of additions.
    """
    weights += updates
    table.view(_ROW_DTYPE).put(rows, weights.view(_ROW_DTYPE))
    last_write[rows] = update_ids = np.arange(len(rows), dtype=last_write.dtype)
    overwritten = np.flatnonzero(last_write.take(rows, mode="clip") != update_ids)
    rows = rows.take(overwritten)
    pending = updates.reshape(-1, BRANCHING_FACTOR).take(overwritten, axis=0)
    for column, deltas in zip(
        table.view(np.complex64).T, pending.view(np.complex64).T, strict=True
    ):
        np.add.at(column, rows, deltas)


def _build_leaf_paths(branch_ids: np.ndarray, n_leaves: int) -> pa.ListArray:
    """Return the branch IDs on the path from each leaf to the root.

    `branch_ids` holds the incoming branch of each leaf, then of each class, with the root last.
    """
    leaves = nodes = np.arange(n_leaves)
    levels = []
    while len(nodes):
        levels.append((leaves, branch_ids[nodes]))
        nodes = branch_ids[nodes] // BRANCHING_FACTOR + n_leaves
        leaves = leaves[nodes < len(branch_ids) - 1]
        nodes = nodes[nodes < len(branch_ids) - 1]
    leaf_ids, path_branches = map(np.concatenate, zip(*levels, strict=True))
    branches_by_leaf = path_branches[np.argsort(leaf_ids, kind="stable")].astype(
        np.int32
    )
    return list_array(branches_by_leaf, sizes_to_offsets(np.bincount(leaf_ids)))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens of all texts and the token count per text."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return tokens, words.counts + 1


def _hash_contexts(
    tokens: np.ndarray, sizes: np.ndarray, features: tuple[tuple[int, ...], ...]
) -> np.ndarray:
    """Hash each token's context words per feature, returning shape (n_features, n_tokens)."""
    _, positions = expand_segments(sizes)
    lagged_tokens = {
        lag: np.where(positions >= lag, np.roll(tokens, lag), _START_OF_TEXT).view(
            np.uint64
        )
        for lag in set().union(*features)
    }
    hashes = np.repeat(mix64(np.arange(len(features)))[:, None], len(tokens), axis=1)
    for row, lags in zip(hashes, features, strict=True):
        for lag in lags:
            row *= GOLDEN_RATIO_64
            row += lagged_tokens[lag]
    return mix64(hashes).view(np.int64)


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    def aggregate_counts(tokens: list[np.ndarray]) -> Columns:
        unique_tokens, counts = np.unique(np.concatenate(tokens), return_counts=True)
        return {"token": unique_tokens, "n": counts}

    buffer: list[np.ndarray] = []
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            buffer.append(_tokens(texts)[0])
            if sum(map(len, buffer)) >= _COUNT_BATCH_TOKENS:
                yield aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield aggregate_counts(buffer)
