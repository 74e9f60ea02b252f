"""End-to-end tests of the five stages on synthetic data. The toxic term is a made-up word."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import generate_text
from threatsift.llm import corpus
from threatsift.runtime import create_literal_df

SCHEMA = (
    "doc_id long, text string, source string, kept string, score string, row string"
)
LABEL_SCHEMA = "doc_id long, toxic int"


def run_pipeline(spark, data_dir, rows, labels):
    create_literal_df(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_literal_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_text(rng, 500).split()
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(301)]
    clean = {n: texts[n] for n in range(240)} | {None: texts[300]}
    toxic = {n: f"{texts[n]} zorglying" for n in range(240, 300)}
    duplicates = {300: texts[0], 301: f"{texts[1]} more"}
    low_quality = {400: None, 401: "", 402: "again and " * 50_000}
    rows = [
        (n, text, rng.choice(["a", "b", "c", None]), "x", "y", None)
        for n, text in (clean | toxic | duplicates | low_quality).items()
    ]
    labels = [(n, int(n in toxic)) for n in range(0, 300, 2)]
    encoded = run_pipeline(spark, tmp_path, [*rows, rows[5]], labels)

    def count_ids_after(stage: str) -> Counter:
        stage_rows = spark.read.parquet(f"{tmp_path}/out/{stage}").collect()
        assert set(stage_rows) <= set(rows)
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids_after("quality_rules") == Counter([*clean, *toxic, *duplicates, 5])
    assert count_ids_after("toxicity") == Counter([*clean, *duplicates, 5])
    assert count_ids_after("near_duplicates") == Counter([*clean])
    mixed_counts = count_ids_after("source_mixing")
    assert len(mixed_counts) < len(clean) and max(mixed_counts.values()) in (2, 3)
    assert abs(mixed_counts.total() - len(clean)) <= 5

    decoded = corpus.load_codec().decode(encoded).collect()
    assert Counter(row.doc_id for row in decoded) == mixed_counts
    assert all(row.decoded_text == clean[row.doc_id] for row in decoded)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []
