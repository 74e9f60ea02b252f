"""Training data pipeline: filter, deduplicate, mix and encode raw documents as token ids.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm import corpus
from threatsift.llm.jaccard import drop_near_duplicates
from threatsift.llm.mixing import assign_cyclic_weights, mix_documents
from threatsift.llm.repetition import apply_repetition_rules
from threatsift.llm.words import word_count
from threatsift.runtime import resolve_job_folder


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or too repetitive texts. Duplicate rows are kept or dropped together."""
    return _filter_by_text(
        docs, lambda texts: apply_repetition_rules(texts).filter("kept")
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `docs` and the `labels` table, and drop documents predicted toxic.

    Null and empty texts are kept. If no document is labelled toxic, all rows are kept. Duplicate
    rows are kept or dropped together.
    """
    model = corpus.train_toxicity_model(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return _filter_by_text(
        docs, lambda texts: model.score(texts).filter(F.col("predicted") == 0)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so per-source word counts match the source weights.

    A null source is treated as its own source, texts with no words are never sampled, and
    duplicate rows count as separate documents.
    """
    weights = assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, word_count(F.col("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any columns with those names.

    Null or empty text yields no tokens. Every duplicate produced by source mixing is encoded.
    """
    encoded = corpus.load_codec().encode(docs, offsets=False)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_unrepetitive),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet to `output_dir/<stage>`, which must not exist yet, and read
    back by the next. Without `output_dir`, outputs are kept only for the application's lifetime.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{job_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{job_dir}/{name}")
    return docs


def _filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn`, packing rows into a struct so it cannot overwrite the input columns."""
    return filter_fn(docs.select("text", F.struct("*").alias("row"))).select("row.*")
