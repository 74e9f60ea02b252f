"""N-gram Jaccard self-join with Bayesian candidate pruning (Satuluri and Parthasarathy, 2012).

1. Identical texts are collapsed into one node, so exact duplicates cost as much as one document.
2. Nodes that match on a MinHash band share an LSH bucket. Large buckets are split into blocks,
   and each pair of blocks forms a tile, so a unit of work never exceeds two blocks.
3. Each tile compares signatures incrementally and prunes a pair as soon as the posterior
   probability that it meets the threshold falls below the tolerance.
4. Only the texts of the remaining candidates are shuffled, once per tile, and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.llm import minhash
from threatsift.llm.arrays import (
    binary_array,
    slice_by_budget,
    to_bytes_and_offsets,
    expand_segments,
    list_array,
    sizes_to_offsets,
)
from threatsift.llm.components import LINK_SCHEMA, LinkAggregator, with_components
from threatsift.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    rebatch_by_group,
)
from threatsift.runtime import materialize_lookup, materialize, with_join_hint

_TILE_KEYS = ("bucket", "low", "high")
_CANDIDATE_SCHEMA = (
    "bucket binary, low int, high int, node long, copies long, partners array<long>"
)
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose Jaccard similarity is at least `threshold`.

    Similarity is computed over shingles of `shingle_words` words. With the defaults, the false
    negative rate from banding or pruning is below 1 in 100,000 at the threshold, and far lower
    for more similar pairs. A lower threshold requires shorter bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 6
    values_per_step: int = 48
    tolerance: float = 1e-6
    block_docs: int = 512
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not (1 <= self.bands <= 256 and 1 <= self.band_values <= 8):
            raise ValueError("A signature has 1 to 256 bands of 1 to 8 values")
        if (1 - self.threshold**self.band_values) ** self.bands > 1e-3:
            raise ValueError(
                "These bands would miss pairs at the threshold; use shorter or more"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def schedule(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.values, self.values_per_step):
            end = min(start + self.values_per_step, self.values)
            min_matches = minhash.compute_min_matches(
                end, self.threshold, self.tolerance
            )
            steps.append((slice(start, end), min_matches))
        return steps


def cluster_by_jaccard(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per document with `doc_id`, `class_id` (the smallest id in the connected
    component), `n_links` (the number of directly linked documents), `kept` (whether `doc_id`
    equals `class_id`) and `n_rows`. Words are compared without normalization.

    A text shorter than one shingle links only to texts with the same words. Null or blank texts
    have no links. Rows with a null id are excluded. The `n_rows` rows that share an id are treated
    as one document, using the text with the smallest SHA-256. Other columns are ignored.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("node"), F.col(text).alias("text")
    )
    texts = texts.filter(F.col("node").isNotNull()).withColumn(
        "digest", _digest(F.col("text"))
    )
    signatures = with_arrow_columns(
        texts,
        F.col("text"),
        partial(_compute_signatures, settings),
        "size long, signature binary",
    )
    documents = materialize(
        signatures.groupBy("node")
        .agg(
            F.min(F.struct("digest", "size", "signature")).alias("one"),
            F.count("*").alias("n"),
        )
        .select("node", "n", "one.*"),
        "signatures",
    )
    nodes = materialize(
        documents.filter(F.col("size") > 0)
        .groupBy("digest", "size", "signature")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies")),
        "distinct-texts",
    )

    tiled = _partition_by_tile(_assign_tiles(nodes, settings), "block", "node")
    pruned = map_batches(
        tiled,
        partial(_prune_candidates, settings, settings.schedule()),
        _CANDIDATE_SCHEMA,
    )
    candidates = materialize(pruned, "surviving-pairs")
    candidate_texts = texts.join(
        with_join_hint(candidates).select("node"), "node", "semi"
    )
    candidate_texts = candidate_texts.groupBy("node").agg(
        F.min_by("text", "digest").alias("text")
    )
    tiled = _partition_by_tile(
        candidates.hint("merge").join(candidate_texts, "node"), "node"
    )
    links = materialize(
        map_batches(tiled, partial(_verify_candidates, settings), LINK_SCHEMA), "links"
    )

    components = with_components(nodes.select("digest", "node", "copies"), links)
    components = materialize_lookup(
        components.filter(F.col("n_links") > 0).drop("node", "copies"), "classes"
    )
    class_id = F.coalesce("component", "node")
    return documents.join(components, "digest", "left").select(
        F.col("node").alias("doc_id"),
        class_id.alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (class_id == F.col("node")).alias("kept"),
        F.col("n").alias("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per cluster from `cluster_by_jaccard`, with all columns unchanged.

    Rows with a null id cannot be compared and are always kept.
    """
    return select_representative_rows(
        docs, cluster_by_jaccard(docs, settings, key, text), key, text
    )


def select_representative_rows(
    docs: DataFrame, clusters: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row for each document marked as kept in `clusters` (doc_id, kept, n_rows).

    Rows with no match in `clusters` pass through unchanged.
    """
    duplicates = clusters.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicates = materialize_lookup(duplicates, "duplicates")
    rows = docs.select(F.col(key).alias("doc_id"), F.struct("*").alias("row"))
    repeated = rows.join(duplicates.filter("kept"), "doc_id", "semi")
    deduplicated = repeated.groupBy("doc_id").agg(
        F.min_by("row", _digest(F.col("row")[text]))
    )
    return rows.join(duplicates, "doc_id", "anti").union(deduplicated).select("row.*")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _compute_signatures(settings: JaccardSettings, texts: pa.Array) -> Columns:
    hashes, counts = minhash.hash_shingles(texts, settings.shingle_words)
    signatures = minhash.signatures(hashes, counts, settings.values)
    offsets = np.arange(len(texts) + 1) * settings.values
    return {"size": counts, "signature": binary_array(signatures.ravel(), offsets)}


def _assign_tiles(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replicate each node to its tiles in every LSH bucket that has more than one node.

    The first byte of a bucket key is the band index.
    """
    band_width = settings.band_values
    buckets = (
        F.concat(
            F.lit(bytes([band])),
            F.substring("signature", band * band_width + 1, band_width),
        )
        for band in range(settings.bands)
    )
    banded = nodes.withColumn("bucket", F.explode(F.array(*buckets)))
    sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("docs"), F.sum("size").alias("total")
    )
    load_factor = F.greatest(
        F.col("docs") / settings.block_docs, F.col("total") / settings.block_shingles
    )
    n_blocks = F.least(F.ceil(load_factor), "docs").cast("int").alias("blocks")
    shared_buckets = materialize_lookup(
        sizes.filter(F.col("docs") > 1).select("bucket", n_blocks), "shared-buckets"
    )
    members = banded.join(shared_buckets, "bucket").select(
        *("bucket", "node", "copies", "signature"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    tile_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return members.withColumns(tile_columns).drop("other")


def _partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort by tile, since hashing could put several full tiles in one task."""
    return df.repartitionByRange(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, *sort_cols
    )


def _prune_candidates(
    settings: JaccardSettings, schedule: list[tuple[slice, int]], batches: Batches
) -> Iterator[Columns]:
    """Prune each tile's candidate pairs and yield the nodes of the remaining pairs.

    Each pair is recorded in the `partners` list of only one of its two nodes.
    """
    for batch, offsets in rebatch_by_group(batches, *_TILE_KEYS):
        for tiles in slice_by_budget(np.diff(offsets) ** 2, _PAIR_BATCH_SIZE):
            bounds = offsets[tiles.start : tiles.stop + 1]
            rows = batch[bounds[0] : bounds[-1]]
            signatures = to_bytes_and_offsets(rows["signature"])[0].reshape(
                len(rows), -1
            )
            bands = to_bytes_and_offsets(rows["bucket"])[0][:: settings.band_values + 1]
            left, right = _candidates(rows, bounds - bounds[0])
            left, right = _deduplicate_pairs_by_band(
                signatures, bands, settings, left, right
            )
            left, right = _filter_likely_pairs(signatures, schedule, left, right)

            n_partners = np.bincount(left, minlength=len(rows))
            members = np.flatnonzero(
                n_partners + np.bincount(right, minlength=len(rows))
            )
            partners = list_array(
                rows["node"].take(right), sizes_to_offsets(n_partners[members])
            )
            columns = {
                name: rows[name].take(members)
                for name in (*_TILE_KEYS, "node", "copies")
            }
            yield {**columns, "partners": partners}


def _candidates(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Generate the candidate pairs in each tile as row indices.

    In a one-block tile, each row is paired with all later rows. In a two-block tile, each row of
    the low block is paired with every row of the high block.
    """
    low, high, block = (rows[name].to_numpy() for name in ("low", "high", "block"))
    tile_idx, _ = expand_segments(np.diff(offsets))
    tile_end = offsets[1:][tile_idx]
    n_high_rows = np.add.reduceat(block == high, offsets[:-1], dtype=np.int64)[tile_idx]
    n_later_rows = tile_end - np.arange(len(rows)) - 1
    left, pos = expand_segments(
        np.where(low == high, n_later_rows, n_high_rows * (block == low))
    )
    return left, tile_end[left] - 1 - pos


def _deduplicate_pairs_by_band(
    signatures: np.ndarray,
    bands: np.ndarray,
    settings: JaccardSettings,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in its first matching band, so that it is counted exactly once."""
    padded = np.zeros((settings.bands, len(signatures), 8), np.uint8)
    padded[..., : settings.band_values] = np.split(signatures, settings.bands, axis=1)
    for band, band_keys in enumerate(padded.view(np.uint64)[: bands.max(), :, 0]):
        is_new = (bands[left] <= band) | (band_keys[left] != band_keys[right])
        left, right = left[is_new], right[is_new]
    return left, right


def _filter_likely_pairs(
    signatures: np.ndarray,
    schedule: list[tuple[slice, int]],
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    matches = np.zeros(len(left), np.int64)
    for step, min_matches in schedule:
        matches = matches + (signatures[left, step] == signatures[right, step]).sum(
            axis=1
        )
        is_likely = matches >= min_matches
        left = left[is_likely]
        right = right[is_likely]
        matches = matches[is_likely]
    return left, right


def _verify_candidates(
    settings: JaccardSettings, batches: Batches
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, *_TILE_KEYS):
        tile_bytes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), offsets[:-1]
        )
        for tiles in slice_by_budget(tile_bytes, SLICE_BYTES):
            bounds = offsets[tiles.start : tiles.stop + 1]
            links = list(
                _aggregate_tile_links(
                    batch[bounds[0] : bounds[-1]], bounds - bounds[0], settings
                )
            )
            yield {
                name: np.concatenate([tile[name] for tile in links])
                for name in links[0]
            }


def _aggregate_tile_links(
    rows: pa.RecordBatch, offsets: np.ndarray, settings: JaccardSettings
) -> Iterator[Columns]:
    hashes, counts = minhash.hash_shingles(rows["text"], settings.shingle_words)
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    hash_offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        partners = rows["partners"][start:end]
        left = pc.list_parent_indices(partners).to_numpy()
        right = np.searchsorted(nodes[start:end], partners.flatten().to_numpy())
        jaccard = minhash.exact_jaccard(
            hashes[hash_offsets[start] : hash_offsets[end]],
            counts[start:end],
            left,
            right,
        )
        is_match = jaccard >= settings.threshold
        aggregator = LinkAggregator(nodes[start:end], copies[start:end])
        aggregator.add(left[is_match], right[is_match])
        yield aggregator.columns()
