"""Tests for the Jaccard join, vector search and connected components against brute-force results."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_records,
    words_of,
)
from threatsift.llm.components import connected_components
from threatsift.llm.embedding_dedup import DedupSettings, _search, find_duplicates
from threatsift.llm.hnsw import NO_NODE, Graph
from threatsift.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from threatsift.runtime import BROADCAST_BYTES_SETTING, create_literal_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def outcomes(n_nodes: int, edges) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node id in its connected component."""
    degrees, roots = [0] * n_nodes, list(range(n_nodes))
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if roots[left] != roots[right]:
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return list(zip(degrees, roots, strict=True))


def find_similar_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    shingles = [
        {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
        for words in map(words_of, texts)
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    overlaps = ((a, b, len(shingles[a] & shingles[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(20, 50), 30)
    edges = [*itertools.pairwise(range(20)), *itertools.pairwise(shuffled), (3, 3)]
    edges += [(99, leaf) for leaf in range(60, 99)] * 2
    actual = connected_components(
        create_literal_df(spark, edges, "node long, root long")
    ).collect()
    roots = [root for _, root in outcomes(100, edges)]
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


@pytest.mark.parametrize(
    "tiled", [False, True], ids=["whole buckets", "tiles, nothing broadcast"]
)
def test_jaccard_join_matches_brute_force(spark, settings, tiled):
    rng = random.Random(0)
    base, passage, long_text, boundary_text = (
        generate_text(rng, length) for length in (120, 60, 90_000, 24)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(40))}" for _ in range(60)]
    texts += itertools.accumulate(
        range(12), lambda text, _: apply_random_edits(rng, text, 2), initial=base
    )
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 4)[0],
        boundary_text.rsplit(" ", 5)[0],
        "a b",
        " a\nb ",
        "b a",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    if tiled:
        settings({BROADCAST_BYTES_SETTING: "0"})
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    jaccard_settings = JaccardSettings(block_docs=8 if tiled else 512)
    rows = collect_sorted_records(
        cluster_by_jaccard(documents(spark, texts), jaccard_settings)
    )
    expected = outcomes(len(texts), find_similar_pairs(texts))
    assert [(row["n_links"], row["class_id"]) for row in rows] == expected
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in rows)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    draws = np.random.default_rng(0).random((20_000, JaccardSettings().values))

    def pass_rate(jaccard: float) -> float:
        matches = (draws < jaccard + (1 - jaccard) / 256).cumsum(axis=1)
        steps = JaccardSettings().schedule()
        return np.all(
            [matches[:, step.stop - 1] >= min_matches for step, min_matches in steps], 0
        ).mean()

    assert pass_rate(0.8) == 1 and pass_rate(0.55) < 0.01
    with pytest.raises(ValueError, match="miss pairs"):
        JaccardSettings(threshold=0.5)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(1)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    expected = [
        (1, text, "x"),
        (4, other_text, "y"),
        (5, None, None),
        (6, None, None),
        (None, text, "z"),
    ]
    rows = [
        *expected,
        expected[1],
        (2, text, "x"),
        (3, f"{text} more", "x"),
        (2, text, "x"),
    ]
    docs = create_literal_df(spark, rows, f"{DOCUMENT_SCHEMA}, kept string")
    assert [
        tuple(row.values())
        for row in collect_sorted_records(drop_near_duplicates(docs))
    ] == expected
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_wider_beam_improves_recall():
    rng = np.random.default_rng(0)
    vectors, queries = (
        normalize_vectors(rng.standard_normal((n, 24))) for n in (3000, 200)
    )
    graph = Graph.build(vectors, 12, 48)
    true_neighbours = np.argsort(-queries @ vectors.T)[:, :10]

    def recall(beam: int) -> float:
        neighbours = graph.search(queries, beam, np.full(len(queries), NO_NODE))
        return (
            (true_neighbours[:, :, None] == neighbours[:, None, :10]).any(axis=2).mean()
        )

    assert len(graph.layers) > 2 and recall(10) < 0.95 < recall(80)


@pytest.mark.parametrize(
    "shard_size", [16_384, 700], ids=["one shard", "several shards"]
)
def test_vector_links_have_high_recall_and_no_false_positives(spark, shard_size):
    rng = np.random.default_rng(0)
    centres = normalize_vectors(rng.standard_normal((1500, 64)))
    centre_ids = np.r_[np.arange(1500), np.zeros(300, int), rng.integers(400, size=600)]
    noise = rng.standard_normal((len(centre_ids), 64))
    vectors = centres[centre_ids] + noise * rng.uniform(0, 0.025, (len(centre_ids), 1))
    vectors[-50:] = vectors[-51]
    labels = (rng.random(len(centre_ids)) < 0.1).astype(int)
    input_rows = zip(itertools.count(), vectors.tolist(), labels.tolist())
    df = create_literal_df(spark, input_rows, EMBEDDING_SCHEMA)

    result = find_duplicates(df, DedupSettings(shard_size=shard_size, search_beam=2))
    is_duplicate = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & (labels[:, None] == labels)
    true_links, true_roots = np.array(
        outcomes(len(centre_ids), np.argwhere(np.triu(is_duplicate, 1)))
    ).T
    rows = result.vectors.toArrow().sort_by("vec_id")
    links = rows["n_links"].to_numpy()
    roots = rows["component_id"].to_numpy()
    assert (links <= true_links).all() and (true_roots[roots] == true_roots).all()
    assert np.mean(links[true_links > 0] / true_links[true_links > 0]) >= 0.98
    assert np.mean(roots == true_roots) >= 0.99
    audits = result.audits.collect()
    assert (
        min(row.recall for row in audits) >= 0.98
        and max(row.beam for row in audits) > 2
    )


@pytest.mark.parametrize("later", [1, 299], ids=["same block", "later block"])
@pytest.mark.parametrize(
    "finders", [[0], [1], [0, 1]], ids=["earlier", "later", "both"]
)
def test_pair_is_counted_once_regardless_of_search_direction(
    monkeypatch, later, finders
):
    vectors = normalize_vectors(np.random.default_rng(0).standard_normal((300, 64)))
    endpoints = [0, later]
    vectors[later] = vectors[0] + 0.001

    def fake_search(graph, queries, beam, own):
        neighbours = np.full((len(queries), beam), NO_NODE)
        neighbours[:, 0] = own
        for side in finders:
            neighbours[own == endpoints[side], 1] = endpoints[1 - side]
        return neighbours

    monkeypatch.setattr(Graph, "search", fake_search)
    # The recall audit would catch these misses and scan the shard, which finds both directions.
    no_audit_settings = DedupSettings(min_recall=0)
    adjacency = [[NO_NODE] * 2 * no_audit_settings.degree] * 300
    columns = {
        "node": range(300),
        "copies": [1] * 300,
        "vector": vectors.tolist(),
        "lists": adjacency,
    }
    rows = _search(
        pa.table(columns), pa.table(columns), True, no_audit_settings
    ).to_pylist()[:-1]
    assert [(row["node"], row["root"], row["linked"]) for row in rows] == [
        (0, 0, 1),
        (later, 0, 1),
    ]


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 0.0], None)] * 2
    rows += [([1.0], 1), ([1.0, 0.0], 2), ([-1.0, 0.0], 1)]
    linked_rows = [
        (50, [1e300, 0.0], 1),
        (51, [1e-300, -0.0], 1),
        *[(52, [1.0, 0.1], 1)] * 2,
    ]
    rows = [
        *((n, *row) for n, row in enumerate(rows)),
        *linked_rows,
        (None, [1.0, 0.0], 1),
    ]
    df = create_literal_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 as vector", "2 as kept"
    )
    actual = [
        tuple(row.values())
        for row in collect_sorted_records(find_duplicates(df).vectors, "vec_id")
    ]
    assert actual == [
        *((n, 0, n, True) for n in range(17)),
        *((n, 3, 50, n == 50) for n in (50, 51, 52, 52)),
        (None, 0, None, True),
    ]
    assert find_duplicates(df.limit(0)).vectors.collect() == []
