"""Tests for Sainte-Lague apportionment against sequential allocation, and for mixing invariants."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted_records
from threatsift.llm import mixing
from threatsift.llm.words import word_count
from threatsift.runtime import create_literal_df

SETTINGS = mixing.MixSettings(block_tokens=16, docs_per_shard=50)
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        caps = {source: 3 * sizes[source] for source in uncapped}
        over_cap = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sainte_lague_matches_sequential_allocation(spark):
    rng, rows, expected = random.Random(0), [], {}
    for district in range(60):
        votes = [1, *rng.choices([0, 1, 3, 5, 9, 15, 1000], k=rng.randrange(12))]
        seats, allocations = rng.choice([0, 1, 2, 7, 30, 500]), [0] * len(votes)
        for _ in range(seats):
            quotients = [
                count / (2 * allocated + 1)
                for count, allocated in zip(votes, allocations, strict=True)
            ]
            allocations[quotients.index(max(quotients))] += 1
        rows += [(district, party, count, seats) for party, count in enumerate(votes)]
        expected |= {
            (district, party): allocated for party, allocated in enumerate(allocations)
        }
    parties = create_literal_df(
        spark, rows, "district int, party int, votes long, seats long"
    )
    result = mixing.allocate_sainte_lague(parties, ["district"], "party").collect()
    assert {(row.district, row.party): row.won for row in result} == expected


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    counts = {"Z": 3, "a": 900, "b": 200, "é": 150, "😀": 1, None: 60}
    weights = dict(zip(counts, [5, 2, 1, 5, 2, 1], strict=True))
    rows = [
        (n, source, rng.randrange(200))
        for n, source in enumerate(Counter(counts).elements())
    ]
    docs = create_literal_df(spark, rows, "doc_id long, source string, size long")
    weights_df = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights_df.collect()) == weights

    plan_df = mixing.plan_mix(docs, weights_df, F.col("size"), SETTINGS)
    plan = collect_sorted_records(plan_df)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes, weights)
    for row in plan:
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert abs(row["copies"] * row["size"] - row["taken"]) <= row["size"] / 2
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 2 * SETTINGS.block_tokens
        for source in counts
    )
    assert (
        collect_sorted_records(
            mixing.plan_mix(docs.repartition(5), weights_df, F.col("size"), SETTINGS)
        )
        == plan
    )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_mixing_preserves_columns_for_edge_case_rows(spark):
    long_text = "word " * 160_000
    rows = [
        (None, long_text, "a", "x"),
        (1, None, "a", "x"),
        (2, "", "a", "x"),
        (3, long_text, "b", "x"),
    ]
    rows += [(4, "word " * 16, None, "y")] * 2 + [(5, "", "blank", "x")]
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, source string, copies string"
    )
    weights = create_literal_df(
        spark, [("a", 1.0), (None, 1.0), ("blank", 1.0), ("c", 1.0)], WEIGHT_SCHEMA
    )
    mixed = mixing.mix_documents(docs, weights, word_count(F.col("text")), SETTINGS)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == {rows[0]: 2, rows[4]: 6}


def test_empty_input_produces_empty_plan(spark):
    docs = create_literal_df(spark, [], "doc_id long, source string, taken string")
    assert (
        mixing.plan_mix(
            docs, mixing.assign_cyclic_weights(docs, [1]), F.lit(1)
        ).collect()
        == []
    )
