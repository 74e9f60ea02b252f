"""Connected components, using array-based union-find within a task and joins across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.tasks import Columns
from threatsift.runtime import materialize_lookup, materialize, with_join_hint

LINK_SCHEMA = "node long, root long, linked long"


class LinkAggregator:
    """Aggregates a task's links so that it emits one row per node instead of one per pair.

    Each node represents `copies` identical rows.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._roots = np.arange(len(nodes))
        self._linked = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at these indices. Each pair must be added at most once."""
        np.add.at(self._linked, left, self._copies[right])
        np.add.at(self._linked, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
        self._roots = roots

    def columns(self) -> Columns:
        """Return each linked node, its local component root and the number of rows it links to."""
        indices = np.flatnonzero(self._linked)
        nodes = self._nodes
        return {
            "node": nodes[indices],
            "root": nodes[self._roots[indices]],
            "linked": self._linked[indices],
        }


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links` and `component` to `nodes` (node, copies).

    `links` is the materialized `LinkAggregator` output. `n_links` is the degree of each copy of a
    node: it counts the node's other copies plus all rows of linked nodes.
    """
    link_counts = materialize_lookup(
        links.groupBy("node").agg(F.sum("linked").alias("linked")), "link-counts"
    )
    roots = with_join_hint(connected_components(links))
    joined = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    return joined.select(
        *nodes.columns,
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("component"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (node, root), map each non-root node to the smallest node in its component.

    Each iteration attaches every tree to its smallest neighbour, compresses paths, and drops edges
    within a tree. The number of trees halves at least every two iterations. High-degree nodes are
    only used as keys in partial aggregations or splittable joins, which limits skew. Each iteration
    is materialized to truncate lineage.
    """
    edges = _drop_self_loops(edges)
    forest = edges.limit(0)
    while not edges.isEmpty():
        parent_edges = edges.groupBy("node").agg(F.min("root").alias("root"))
        forest = _compress_paths(materialize(forest.union(parent_edges), "forest"))
        edges = _drop_self_loops(
            _map_endpoint_to_parent(
                _map_endpoint_to_parent(edges, "node", forest), "root", forest
            )
        )
    return forest


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return materialize(
        edges.filter(F.col("node") != F.col("root")).select(*endpoints), "edges"
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    while not forest.join(
        _build_parent_lookup(forest, "root"), "root", "semi"
    ).isEmpty():
        forest = materialize(_map_endpoint_to_parent(forest, "root", forest), "forest")
    return forest


def _map_endpoint_to_parent(
    edges: DataFrame, endpoint_col: str, forest: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its parent in the forest, if it has one."""
    joined = edges.join(
        _build_parent_lookup(forest, endpoint_col), endpoint_col, "left"
    )
    return joined.withColumn(endpoint_col, F.coalesce("parent", endpoint_col)).select(
        "node", "root"
    )


def _build_parent_lookup(forest: DataFrame, child_col: str) -> DataFrame:
    return with_join_hint(forest).toDF(child_col, "parent")
