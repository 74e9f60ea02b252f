"""Near-duplicate vector detection with per-shard HNSW indexes and brute-force recall audits.

Identical vectors are collapsed into one node. Each label's nodes are hash-partitioned into shards
of bounded size, so label skew increases the number of tasks rather than their size. Each pair of
shards within a label is one search task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import list_array, mix64, sizes_to_offsets
from threatsift.llm.components import LINK_SCHEMA, LinkAggregator, with_components
from threatsift.llm.hnsw import NO_NODE, Graph
from threatsift.runtime import materialize_lookup, materialize, ship_package

# Vectors are compared only within a vector space: the same label and number of dimensions.
_VECTOR_SPACE_KEYS = ("label", "dimensions")
_AUDIT_FIELDS = {"beam": pa.int64(), "recall": pa.float64()}
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class DedupSettings:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    Each search task doubles `search_beam` until recall reaches `min_recall`. Recall is measured on
    `audit_size` of the task's queries plus as many synthetic probes just above the threshold.
    """

    threshold: float = 0.98
    shard_size: int = 16_384
    degree: int = 12
    build_beam: int = 48
    search_beam: int = 16
    min_recall: float = 0.98
    audit_size: int = 128


@dataclass(frozen=True)
class DedupResult:
    """`vectors` has a row per input row; `audits` has each search task's final beam and recall."""

    vectors: DataFrame
    audits: DataFrame


def find_duplicates(
    embeddings: DataFrame,
    settings: DedupSettings = DedupSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DedupResult:
    """Link same-label vectors whose double-precision cosine similarity meets the threshold.

    Returns one row per input row with `vec_id`, `n_links` (the number of directly linked rows),
    `component_id` (the smallest id in the connected component) and `kept` (whether the row has
    that id). Other columns are ignored.

    A row has no links if its id, label or vector is null, or its vector is empty, all zeros, or
    contains a null or non-finite value. A row with a null id has a null component and is kept.
    Vectors of different lengths are never linked. Duplicate rows are linked like any identical
    vectors. An id must not be reused for different vectors, or their links are merged.
    """
    ship_package(embeddings.sparkSession)
    values = F.col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    has_keys = F.col(key).isNotNull() & F.col(label).isNotNull()
    valid_vector = F.when(
        has_keys & is_finite & F.exists(values, lambda value: value != 0), values
    )
    input_df = embeddings.select(
        F.col(key).cast("long").alias("vec_id"),
        F.col(label).alias("label"),
        valid_vector.alias("vector"),
    )
    nodes = materialize(
        input_df.filter(F.col("vector").isNotNull())
        .groupBy("label", F.size("vector").alias("dimensions"), "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    results = materialize(
        _search_shards(_build_shards(nodes, settings), settings), "vector-links"
    )

    components = with_components(nodes, results.filter(F.col("node").isNotNull()))
    components = materialize_lookup(
        components.filter(F.col("n_links") > 0), "vector-components"
    )
    component_id = F.coalesce("component", "vec_id")
    vectors = input_df.join(components, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    return DedupResult(
        vectors, results.filter(F.col("node").isNull()).select(*_AUDIT_FIELDS)
    )


def _build_shards(nodes: DataFrame, settings: DedupSettings) -> DataFrame:
    """Build and materialize one HNSW graph per shard.

    Each node gets its index in the shard (`place`) and its adjacency `lists`, layer 0 first.
    """
    spaces = nodes.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.min("node").alias("space"),
        F.ceil(F.count("*") / settings.shard_size).alias("shards"),
    )
    sharded = nodes.join(
        materialize_lookup(spaces, "vector-spaces"), list(_VECTOR_SPACE_KEYS)
    ).drop(*_VECTOR_SPACE_KEYS)
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(mix64(shard["node"].to_numpy())))
        layers = Graph.build(
            _unit_vectors(shard), settings.degree, settings.build_beam
        ).layers
        node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.concatenate(layers)[np.argsort(node_idx, kind="stable")]
        offsets = sizes_to_offsets(np.bincount(node_idx) * adjacency.shape[1])
        indexed_shard = shard.append_column("place", pa.array(np.arange(len(shard))))
        return indexed_shard.append_column(
            "lists", list_array(adjacency.ravel(), offsets)
        )

    schema = f"{sharded.schema.toDDL()}, place long, lists array<int>"
    return materialize(
        sharded.groupBy("space", "shard").applyInArrow(build_graph, schema), "graphs"
    )


def _search_shards(graphs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Search each pair of shards and return aggregated links plus one audit row per task.

    Cosine similarity is symmetric, so a shard queries only its own graph and earlier shards'.
    """
    shard = F.col("shard")
    targets = graphs.withColumn(
        "asking", F.explode(F.sequence(shard, F.col("shards") - 1))
    )
    queries = graphs.select(
        *(
            F.col(name).alias(name)
            for name in ("space", "node", "copies", "vector", "place")
        ),
        shard.alias("asking"),
        F.explode(F.sequence(F.lit(0), shard)).alias("shard"),
    )

    def search_pair(
        key: tuple[pa.Scalar, ...], target: pa.Table, query: pa.Table
    ) -> pa.Table:
        same_shard = key[1] == key[2]
        return _search(
            target.sort_by("place"), query.sort_by("place"), same_shard, settings
        )

    group_keys = ("space", "shard", "asking")
    cogrouped = targets.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_pair, f"{LINK_SCHEMA}, beam long, recall double"
    )


def _search(
    target: pa.Table, query: pa.Table, same_shard: bool, settings: DedupSettings
) -> pa.Table:
    index = _ShardIndex.load(target, settings)
    query_vectors = _unit_vectors(query)
    self_idx = (
        np.arange(len(query_vectors))
        if same_shard
        else np.full(len(query_vectors), NO_NODE)
    )
    beam, recall = index.audited_beam(query_vectors, self_idx)

    shards = [target] if same_shard else [target, query]
    nodes, copies = (
        np.concatenate([shard[col] for shard in shards]) for col in ("node", "copies")
    )
    aggregator = LinkAggregator(nodes, copies)
    seen_pairs = _SeenPairs(len(target)) if same_shard else None
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, neighbour_idx = index.neighbours(
            query_vectors[batch], self_idx[batch], beam
        )
        query_idx += start if same_shard else start + len(target)
        if same_shard:
            query_idx, neighbour_idx = seen_pairs.first_finds(query_idx, neighbour_idx)
        aggregator.add(query_idx, neighbour_idx)
    audit = pa.table([[beam], [recall]], schema=pa.schema(_AUDIT_FIELDS))
    return pa.concat_tables(
        [pa.table(aggregator.columns()), audit], promote_options="default"
    )


class _SeenPairs:
    """Bitset that deduplicates pairs within a shard, since either endpoint can find a pair."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._bits = np.zeros(size * size // 8 + 1, np.uint8)

    def first_finds(
        self, query_idx: np.ndarray, neighbour_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unseen pairs, excluding self-pairs. Query indices must increase across calls."""
        pair_ids = np.minimum(query_idx, neighbour_idx) * self._size + np.maximum(
            query_idx, neighbour_idx
        )
        byte_idx = pair_ids >> 3
        bit_mask = (1 << (pair_ids & 7)).astype(np.uint8)
        is_forward = query_idx < neighbour_idx
        np.bitwise_or.at(self._bits, byte_idx[is_forward], bit_mask[is_forward])
        is_new = is_forward | (
            (query_idx > neighbour_idx) & (self._bits[byte_idx] & bit_mask == 0)
        )
        return query_idx[is_new], neighbour_idx[is_new]


@dataclass(frozen=True)
class _ShardIndex:
    """A shard's HNSW graph, with double-precision unit vectors for verifying candidates."""

    graph: Graph
    exact: np.ndarray
    settings: DedupSettings

    @staticmethod
    def load(shard: pa.Table, settings: DedupSettings) -> _ShardIndex:
        max_degree = 2 * settings.degree
        adjacency = pc.list_flatten(shard["lists"]).to_numpy().reshape(-1, max_degree)
        n_layers = pc.list_value_length(shard["lists"]).to_numpy() // max_degree
        offsets = sizes_to_offsets(n_layers)[:-1]
        layers = [
            adjacency[offsets[n_layers > level] + level]
            for level in range(n_layers.max())
        ]
        vectors = _unit_vectors(shard)
        return _ShardIndex(Graph(vectors.astype(np.float32), layers), vectors, settings)

    def neighbours(
        self, queries: np.ndarray, self_idx: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) index pairs verified to meet the similarity threshold.

        The beam width does not limit the number of matches: a query whose matches fill half the
        beam falls back to a brute-force scan. All queries do so once a widened beam would visit
        the whole shard anyway.
        """
        if beam > self.settings.search_beam and beam * self.settings.degree >= len(
            self.exact
        ):
            return self.scan(queries)
        candidates = self.graph.search(queries, beam, self_idx)
        cosines = np.stack(
            [(self.exact[nodes] * queries).sum(axis=1) for nodes in candidates.T],
            axis=1,
        )
        is_match = (cosines >= self.settings.threshold) & (candidates != NO_NODE)
        saturated = np.flatnonzero(2 * is_match.sum(axis=1) >= beam)
        is_match[saturated] = False
        query_idx, neighbour_idx = self.scan(queries[saturated])
        return np.append(np.nonzero(is_match)[0], saturated[query_idx]), np.append(
            candidates[is_match], neighbour_idx
        )

    def scan(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(queries @ self.exact.T >= self.settings.threshold)

    def audited_beam(
        self, queries: np.ndarray, self_idx: np.ndarray
    ) -> tuple[int, float]:
        """Double the beam width until mean per-query recall meets the target, and return both."""
        sample_size = self.settings.audit_size
        sample = np.concatenate([queries[:sample_size], self._probes()])
        self_idx = np.append(self_idx[:sample_size], np.full(sample_size, NO_NODE))

        def count_matches(
            query_idx: np.ndarray, neighbour_idx: np.ndarray
        ) -> np.ndarray:
            return np.bincount(
                query_idx[neighbour_idx != self_idx[query_idx]], minlength=len(sample)
            )

        n_true = count_matches(*self.scan(sample))
        beam = self.settings.search_beam
        while True:
            n_found = count_matches(*self.neighbours(sample, self_idx, beam))
            recall = (
                float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
                if n_true.any()
                else 1.0
            )
            if recall >= min(self.settings.min_recall, 1):
                return beam, recall
            beam *= 2

    def _probes(self) -> np.ndarray:
        """Generate synthetic queries whose similarity to a node is just above the threshold.

        These keep the recall audit informative even when real near-duplicates are rare.
        """
        rng = np.random.default_rng(0)
        anchors = self.exact[
            rng.integers(len(self.exact), size=self.settings.audit_size)
        ]
        noise = rng.standard_normal(anchors.shape)
        noise *= (
            np.sqrt(1 - self.settings.threshold**2)
            / np.linalg.norm(noise, axis=1)[:, None]
        )
        return (anchors + noise) / np.linalg.norm(
            anchors + noise, axis=1, keepdims=True
        )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    # Rescale first to avoid overflow or underflow when squaring.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
