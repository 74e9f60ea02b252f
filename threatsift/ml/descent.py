"""Fit many linear models using shared passes over the data.

A search over folds, penalties and classes needs well over a hundred convex fits. Run sequentially,
each takes about a hundred passes. Here one Spark job per step computes the gradients of all fits,
so the whole search scans the data only as often as its slowest fit (Sparks et al., 2015).

Common-term weights are broadcast because every block needs them. Rare-term weights stay sharded
on the executors: each block receives only the weights it uses and sends their gradients back.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from threatsift.ml.blocks import (
    SHARD_BITS,
    Block,
    Fit,
    split_by_fit,
    compute_loss_totals,
)
from threatsift.ml.lbfgs import LbfgsOptimizer, StepUpdate, WeightShard
from threatsift.runtime import materialize
from threatsift.sources import filesystem

log = logging.getLogger(__name__)

_CURVATURE_UPDATE_INTERVAL = 3
_PASSES_PER_CHECKPOINT = 10
_MAX_CONCURRENT_FITS = 4
# With fewer fits than this, the scheduling overhead of a pass exceeds its compute time.
_FEWEST_FITS_PER_PASS = 9
# Above this size, per-task gradients are reduced on the executors before being collected.
_MAX_COLLECT_BYTES = 16 * 1024 * 1024
# Limit the volume of rare-term weights and gradients that a task receives.
_MOST_ROWS_PER_TASK = 1_000_000
_MOST_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Problem:
    """Fits that share `blocks`, with `width` common features and rare `slots` across `shards`."""

    blocks: RDD
    descents: Mapping[Fit, LbfgsOptimizer]
    rows: int
    width: int
    shards: int = 0
    slots: int = 0

    @property
    def fits_at_once(self) -> int:
        """Maximum number of concurrent fits, limited because each stores a history per slot."""
        if not self.slots:
            return len(self.descents)
        return max(_FEWEST_FITS_PER_PASS, self.rows // self.slots)


def descend_together(
    spark: SparkSession, problems: Mapping[int, Problem], max_passes: int
) -> tuple[dict[Fit, np.ndarray], DataFrame | None]:
    """Run every fit to convergence. A sharded problem must be the only entry in `problems`.

    Returns each fit's common weights and, if sharded, a DataFrame of `fitted` weights per `slot`,
    concatenated in fit order. Raises `RuntimeError` if any fit has not converged within
    `max_passes`.
    """
    if not problems:
        return {}, None
    optimizers, common_weights, start_passes = {}, {}, {}
    for problem in problems.values():
        optimizers |= problem.descents
        common_weights |= {
            fit: WeightShard(optimizer, problem.width)
            for fit, optimizer in problem.descents.items()
        }

    def schedule_trials(number: int) -> Iterator[tuple]:
        for problem_id, problem in problems.items():
            pending_fits = [fit for fit in problem.descents if not optimizers[fit].done]
            # A fit can only start on a pass that computes curvature.
            if number % _CURVATURE_UPDATE_INTERVAL == 0:
                slowest_first = sorted(pending_fits, key=lambda fit: -fit.strength)
                for fit in slowest_first[: problem.fits_at_once]:
                    start_passes.setdefault(fit, number)
            if fits := [fit for fit in pending_fits if fit in start_passes]:
                if num_failed := sum(
                    number - start_passes[fit] >= max_passes for fit in fits
                ):
                    raise RuntimeError(
                        f"{num_failed} fits have not converged after {max_passes} passes"
                    )
                points = [
                    common_weights[fit].trial.astype(optimizers[fit].precision)
                    for fit in fits
                ]
                yield problem_id, (fits, np.hstack(points))

    def step_optimizer(fit: Fit, fit_totals: dict) -> tuple[Fit, StepUpdate]:
        products = common_weights[fit].observe(fit_totals["sums"]) + fit_totals.get(
            "rare_products", 0
        )
        common_weights[fit].apply(
            update := optimizers[fit].advance(fit_totals["loss"], products)
        )
        return fit, update

    runner_cls = (
        _ShardedPasses
        if any(problem.shards for problem in problems.values())
        else _CommonFeaturePasses
    )
    with (
        closing(runner_cls(spark, problems)) as runner,
        ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool,
    ):
        for number in count():
            if not (
                num_unfinished := sum(
                    not optimizer.done for optimizer in optimizers.values()
                )
            ):
                log.info("%d fits converged within %d passes", len(optimizers), number)
                return {
                    fit: weights.best for fit, weights in common_weights.items()
                }, runner.rare_weights()
            if trials := dict(schedule_trials(number)):
                log.debug("Pass %d, for %d unfinished fits", number + 1, num_unfinished)
                totals = runner.run(trials, number)
                runner.apply(dict(pool.map(step_optimizer, totals, totals.values())))


class _CommonFeaturePasses:
    """Runs passes over blocks that hold only common features, skipping converged problems."""

    def __init__(self, spark: SparkSession, problems: Mapping[int, Problem]):
        self._context = spark.sparkContext
        storage_level = StorageLevel.MEMORY_AND_DISK
        self._cached = {
            problem_id: problem.blocks.persist(storage_level)
            for problem_id, problem in problems.items()
        }
        parallelism = self._context.defaultParallelism
        self._blocks = {
            problem_id: blocks.coalesce(parallelism)
            for problem_id, blocks in self._cached.items()
        }

    def run(self, trials: dict[int, tuple], number: int) -> dict[Fit, dict]:
        # Broadcast size is bounded by the number of common terms times the number of fits.
        points = self._context.broadcast(trials)
        blocks_rdd = reduce(
            RDD.union, [self._blocks[problem_id] for problem_id in trials]
        )
        evaluate = partial(_evaluate_blocks, points, number)
        totals_rdd = blocks_rdd.map(lambda block: (0, block)).mapPartitions(evaluate)
        num_bytes = sum(weights.nbytes for _, weights in trials.values())
        num_partitions = blocks_rdd.getNumPartitions()
        if num_bytes * num_partitions > _MAX_COLLECT_BYTES:
            totals_rdd = totals_rdd.reduceByKey(_merge_totals, num_partitions)
        try:
            return reduce(
                _merge_totals, (subtotals for _, subtotals in totals_rdd.collect()), {}
            )
        finally:
            totals_rdd.cleanShuffleDependencies()
            points.destroy()

    def apply(self, moves: Mapping[Fit, StepUpdate]) -> None:
        """No-op: the executors hold no weights to update."""

    def rare_weights(self) -> DataFrame | None:
        return None

    def close(self) -> None:
        for blocks in self._cached.values():
            blocks.unpersist()


class _ShardedPasses:
    """Runs passes that also shuffle rare-term weights to blocks and gradients back to shards.

    Shuffle files, cached data and checkpoints are released as soon as they are superseded, so disk
    usage does not grow with the number of passes.
    """

    def __init__(self, spark: SparkSession, problems: Mapping[int, Problem]):
        (problem,), parallelism = (
            problems.values(),
            spark.sparkContext.defaultParallelism,
        )
        required_partitions = max(
            problem.rows // _MOST_ROWS_PER_TASK, problem.shards // _MOST_SHARDS_PER_TASK
        )
        num_partitions = min(parallelism, problem.blocks.getNumPartitions()) * (
            1 + required_partitions // parallelism
        )
        keyed_rdd = problem.blocks.zipWithUniqueId().map(lambda pair: pair[::-1])
        # The identity map caches the blocks in a format that `union` does not need to reserialize.
        self._blocks = keyed_rdd.partitionBy(num_partitions).mapValues(
            lambda block: block
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        routes_rdd = self._blocks.flatMap(_build_routes).groupByKey(num_partitions)
        self._shards = routes_rdd.mapValues(partial(_Shard, problem.descents))
        self._shards.persist(StorageLevel.MEMORY_AND_DISK)
        self._spark = spark
        self._moves = {}
        self._broadcasts = []
        self._checkpoints = []

    def run(self, trials: dict[int, tuple], number: int) -> dict[Fit, dict]:
        ((fits, _),), sc = trials.values(), self._spark.sparkContext
        self._broadcasts.append(points := sc.broadcast(trials))
        weights_rdd = self._shards.flatMap(
            partial(_send_trial_weights, self._moves, fits)
        )
        gradients_rdd = _union_copartitioned(weights_rdd, self._blocks).mapPartitions(
            partial(_evaluate_blocks, points, number)
        )
        combined_rdd = _union_copartitioned(gradients_rdd, self._shards)
        updated_rdd = combined_rdd.mapPartitions(
            partial(_update_shards, self._moves, fits), True
        )
        updated_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % _PASSES_PER_CHECKPOINT == 0:
            self._checkpoints.append(f"{sc.getCheckpointDir()}/rdd-{updated_rdd.id()}")
            filesystem.make_temporary_folder(self._spark, self._checkpoints[-1])
            updated_rdd.checkpoint()
        totals = updated_rdd.filter(lambda entry: entry[0] is None).values().collect()

        combined_rdd.cleanShuffleDependencies()
        self._shards.unpersist()
        self._shards = updated_rdd
        # Recomputing lost shards needs the last checkpoint and every broadcast made since.
        if updated_rdd.isCheckpointed():
            self._release(checkpoints_kept=1)
        return reduce(_merge_totals, totals, {})

    def apply(self, moves: Mapping[Fit, StepUpdate]) -> None:
        self._moves = moves

    def rare_weights(self) -> DataFrame:
        rows_rdd = self._shards.flatMap(partial(_emit_weight_rows, self._moves))
        schema = "slot long, fitted array<double>"
        return materialize(
            self._spark.createDataFrame(rows_rdd, schema, verifySchema=False), "slots"
        )

    def close(self) -> None:
        self._blocks.cleanShuffleDependencies()
        self._blocks.unpersist()
        self._shards.unpersist()
        self._release(checkpoints_kept=0)

    def _release(self, checkpoints_kept: int) -> None:
        while self._broadcasts:
            self._broadcasts.pop().destroy()
        while len(self._checkpoints) > checkpoints_kept:
            filesystem.remove_temporary_folder(self._spark, self._checkpoints.pop(0))


class _Shard:
    """Every fit's weights for one shard of rare slots, and the slot indices each block uses."""

    def __init__(
        self, optimizers: Mapping[Fit, LbfgsOptimizer], routes: Iterable[tuple]
    ):
        self.routes = dict(routes)
        self.size = 1 + max(int(indices[-1]) for indices in self.routes.values())
        self.weights = {
            fit: WeightShard(optimizer, self.size)
            for fit, optimizer in optimizers.items()
        }
        self.precision = np.result_type(
            *{optimizer.precision for optimizer in optimizers.values()}
        )

    def apply(self, moves: Mapping[Fit, StepUpdate]) -> None:
        for fit, update in moves.items():
            self.weights[fit].apply(update)

    def observe(
        self, fits: Sequence[Fit], block_sums: Mapping[int, np.ndarray]
    ) -> dict[Fit, dict]:
        num_sums, _, num_columns = next(iter(block_sums.values())).shape
        totals = np.zeros((2 * num_sums - 1, self.size + 1, num_columns))
        for block_id, indices in sorted(self.routes.items()):
            totals[::2, indices] += block_sums[block_id]
        fit_sums = zip(fits, split_by_fit(totals, fits, 2), strict=True)
        return {
            fit: {"rare_products": self.weights[fit].observe(sums)}
            for fit, sums in fit_sums
        }


def _union_copartitioned(messages_rdd: RDD, target_rdd: RDD) -> RDD:
    """Prepend to each partition of `target_rdd` the messages for its keys.

    A union of co-partitioned RDDs concatenates their matching partitions. Unlike `cogroup`, this
    streams the large target records through a task one at a time.
    """
    return messages_rdd.partitionBy(target_rdd.getNumPartitions()).union(target_rdd)


def _evaluate_blocks(
    points: Broadcast, number: int, entries: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each block's rare-term sums by shard ID, then partition totals under negative keys."""
    received_weights = defaultdict(dict)
    losses = defaultdict(float)
    totals = {}
    for block_id, block in entries:
        if not isinstance(block, Block):
            received_weights[block_id] |= block
            continue
        fits, common_weights = points.value[block.problem]
        rare_weights = (
            dict(sorted(received_weights.pop(block_id).items()))
            if len(block.rare)
            else {}
        )
        block_weights = np.vstack(
            [common_weights[block.common], *rare_weights.values(), common_weights[-1]]
        )
        loss, sums = compute_loss_totals(
            block, fits, block_weights, number % _CURVATURE_UPDATE_INTERVAL == 0
        )
        if block.problem not in totals:
            totals[block.problem] = np.zeros(
                (len(sums), *common_weights.shape), sums.dtype
            )
        losses[block.problem] += np.array(loss)
        offset = len(block.common)
        totals[block.problem][:, block.common] += sums[:, :offset]
        totals[block.problem][:, -1] += sums[:, -1]
        for shard_id, weights in rare_weights.items():
            # Skip the middle sum, used for centring: rare features already have near-zero mean.
            yield shard_id, {block_id: sums[::2, offset : offset + len(weights)].copy()}
            offset += len(weights)
    for problem_id, sums in totals.items():
        fits, _ = points.value[problem_id]
        for i, fit_sums in enumerate(split_by_fit(sums, fits, 2)):
            yield -1 - i, {
                fits[i]: {"loss": losses[problem_id][i], "sums": fit_sums.copy()}
            }


def _build_routes(entry: tuple[int, Block]) -> Iterator[tuple]:
    """Yield the slot indices that a block uses in each shard, keyed by shard ID."""
    block_id, block = entry
    shard_ids, starts = np.unique(block.rare >> SHARD_BITS, return_index=True)
    indices_by_shard = np.split(
        (block.rare % 2**SHARD_BITS).astype(np.int32), starts
    )[1:]
    for shard_id, indices in zip(shard_ids, indices_by_shard, strict=True):
        yield int(shard_id), (block_id, indices)


def _send_trial_weights(
    moves: Mapping[Fit, StepUpdate], fits: Sequence[Fit], entry: tuple
) -> Iterator[tuple]:
    shard_id, shard = entry
    if shard_id is not None:
        shard.apply(moves)
        trial_weights = np.hstack(
            [shard.weights[fit].trial.astype(shard.precision) for fit in fits]
        )
        for block_id, indices in shard.routes.items():
            yield block_id, {shard_id: trial_weights[indices]}


def _update_shards(
    moves: Mapping[Fit, StepUpdate], fits: Sequence[Fit], entries: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each shard updated with its gradients, then the partition totals under a `None` key."""
    received_sums, totals = defaultdict(dict), {}
    for key, value in entries:
        if key is None:
            continue
        if isinstance(value, _Shard):
            value.apply(moves)
            _merge_totals(totals, value.observe(fits, received_sums.pop(key)))
            yield key, value
        elif key < 0:
            _merge_totals(totals, value)
        else:
            received_sums[key] |= value
    yield None, totals


def _emit_weight_rows(
    moves: Mapping[Fit, StepUpdate], entry: tuple
) -> Iterator[tuple[int, list]]:
    shard_id, shard = entry
    if shard_id is not None:
        shard.apply(moves)
        fitted_weights = np.hstack([weights.best for weights in shard.weights.values()])
        yield from enumerate(
            map(np.ndarray.tolist, fitted_weights), shard_id << SHARD_BITS
        )


def _merge_totals(totals: dict[Fit, dict], more: Mapping[Fit, dict]) -> dict[Fit, dict]:
    for fit, subtotals in more.items():
        acc = totals.setdefault(fit, {})
        acc.update(
            {name: acc.get(name, 0) + value for name, value in subtotals.items()}
        )
    return totals
