"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.runtime import materialize_lookup, materialize

# Cap the number of sources and of shards per source, since each ranking runs in a single task.
MAX_SOURCES = 1_000_000
_MAX_SHARDS_PER_SOURCE = 65_536


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    `budget` is the output size as a multiple of the corpus token count. Each token is sampled at
    most `max_repeats` times.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 128
    docs_per_shard: int = 512
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = _validate_source_count(
        docs.select(F.col(source).alias("source")).distinct()
    )
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.withColumn("weight", weights[source_index % len(cycle)])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute how many tokens to sample from each document, given its token count `size`.

    The budget is split across sources by `weights` (source, weight). Any amount a source cannot
    supply within `max_repeats` is redistributed to the others. Blocks are allocated to sources and
    then to each source's shards, which spreads a skewed source over many tasks. Each shard treats
    its documents as a circular sequence in seeded random order, and samples its quota of
    consecutive blocks from a seeded starting block.

    Adds or replaces the columns `size`, `source_size`, `target` (the source's target token count),
    `taken` (the document's tokens in the sampled blocks, including repeats) and `copies` (`taken`
    rounded to whole documents).

    Null is a valid source. Sources without a positive weight are not sampled, and duplicate weight
    entries resolve to the maximum. A null size is treated as 0, so the document is never sampled.
    Keys only seed the ordering and may be null. Duplicate rows are treated as separate documents.
    """
    df = docs.select(
        F.struct("*").alias("doc"),
        F.col(source).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(settings.seed), F.col(key)).alias("draw"),
    )
    n_shards = F.least(
        F.ceil(F.count("*") / settings.docs_per_shard), F.lit(_MAX_SHARDS_PER_SOURCE)
    )
    shard_counts = materialize_lookup(
        df.groupBy("source").agg(n_shards.alias("shards")), "mix-layout"
    )
    df = _null_safe_join(df, shard_counts, "source").withColumn(
        "shard", F.pmod("draw", "shards")
    )
    shards = df.groupBy("source", "shard").agg(F.sum("size").alias("ring"))
    shards = materialize(shards, "mix-shards")
    quotas = materialize_lookup(
        _compute_shard_quotas(shards, weights, settings), "mix-quotas"
    )

    shard_window = Window.partitionBy("source", "shard").orderBy("draw", "size")
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = _null_safe_join(
        df.withColumn("start", end_offset - F.col("size")), quotas, "source", "shard"
    )
    n_sampled = _count_tokens_before(F.col("last_token")) - _count_tokens_before(
        F.col("first_token")
    )
    plan_cols = {
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        "taken": F.coalesce(n_sampled, F.lit(0)),
        "copies": F.coalesce(
            F.round(F.try_divide(n_sampled, "size")).cast("int"), F.lit(0)
        ),
    }
    input_cols = {
        name: F.col("doc")[name]
        for name in docs.columns
        if name.lower() not in plan_cols
    }
    return joined.select(
        *(value.alias(name) for name, value in (input_cols | plan_cols).items())
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return each row of `docs` unchanged, replicated by its `copies` count from `plan_mix`."""
    wrapped = docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("doc_id"),
        F.col(source).alias("source"),
        size.alias("size"),
    )
    plan = plan_mix(wrapped, weights, F.col("size"), settings)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def allocate_sainte_lague(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Allocate each group's `seats` to its rows in proportion to `votes`, adding a `won` column.

    Seats go to the highest Sainte-Lague quotients, `votes / (2 * won + 1)`. For a group of n rows,
    the final divisor lies between the exact divisors for `seats - n/2` and `seats + n/2`. The first
    gives a lower bound on each allocation, so only a few quotients per row are ranked, regardless
    of the seat count. Ties are broken by `id_col` in ascending order.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2
    bounds = df.withColumns(
        {
            "certain": F.floor(share * F.greatest(F.col("seats") - margin, F.lit(0))),
            "possible": F.ceil(share * (F.col("seats") + margin)),
        }
    )
    candidates = bounds.withColumn("held", F.explode(F.sequence("certain", "possible")))
    quotient = F.col("votes") / (2 * F.col("held") + 1)
    rank_window = group_window.orderBy(quotient.desc(), F.col(id_col).asc_nulls_last())
    preallocated = F.sum(
        F.when(F.col("held") == F.col("certain"), F.col("certain"))
    ).over(group_window)
    is_selected = (
        F.row_number().over(rank_window) <= F.col("seats") - preallocated
    ) & (F.col("votes") > 0)
    allocation = F.first("certain") + F.count_if("wins")
    return (
        candidates.withColumn("wins", is_selected)
        .groupBy(*df.columns)
        .agg(allocation.alias("won"))
    )


def _compute_shard_quotas(
    shards: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute the range of token offsets to sample from each shard. Ranges may wrap around."""
    source_sizes = _validate_source_count(
        shards.groupBy("source").agg(F.sum("ring").alias("source_size"))
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    targets = _compute_capped_targets(
        _null_safe_join(source_sizes, source_weights, "source", how="left"), settings
    )

    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / settings.block_tokens
    )
    sources = targets.withColumns(
        {"votes": F.col("target"), "seats": total_blocks.cast("long")}
    )
    sources = allocate_sainte_lague(sources, [], "source")
    sources = sources.select(
        "source", "source_size", "target", F.col("won").alias("seats")
    )
    source_shards = _null_safe_join(shards, sources, "source").withColumn(
        "votes", F.col("ring")
    )

    shard_hash = F.xxhash64(F.lit(settings.seed), "source", "shard")
    shard_blocks = F.greatest(F.ceil(F.col("ring") / settings.block_tokens), F.lit(1))
    start_offset = F.pmod(shard_hash, shard_blocks) * settings.block_tokens
    length = F.least(
        F.col("won") * settings.block_tokens, F.col("ring") * settings.max_repeats
    )
    return allocate_sainte_lague(source_shards, ["source"], "shard").select(
        *("source", "shard", "source_size", "target", "ring"),
        start_offset.alias("first_token"),
        (start_offset + length).alias("last_token"),
    )


def _compute_capped_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's capped token target using closed-form water-filling.

    Sort sources by cap-to-weight ratio. For each k, assume the first k are capped and the rest
    split the remaining budget. The largest resulting level is the true tokens per unit of weight.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * settings.max_repeats).otherwise(0)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(F.try_divide(cap, weight), "source")
    capped_tokens = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("source"))
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * settings.budget - capped_tokens
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(cap.cast("double"), weight * F.max("level").over(global_window))
    return levels.select("source", "source_size", target.alias("target"))


def _count_tokens_before(position: Column) -> Column:
    """Count a document's tokens in the first `position` tokens of its shard, with wraparound."""
    remainder = F.try_mod(position, "ring")
    full_passes = F.try_divide(position - remainder, "ring").cast("long")
    return full_passes * F.col("size") + F.least(
        F.greatest(remainder - F.col("start"), F.lit(0)), "size"
    )


def _validate_source_count(sources: DataFrame) -> DataFrame:
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    return sources


def _null_safe_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
