"""Corpus table readers, plus settings and helpers shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm.bpe import BytePairCodec
from threatsift.llm.jaccard import cluster_by_jaccard, select_representative_rows
from threatsift.llm.toxicity import ToxicityModel, fit_toxicity
from threatsift.runtime import materialize_lookup, materialize
from threatsift.sources import filesystem

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_MIN_BYTES_PER_TASK = 1024 * 1024
# At or above this many bytes per core, Spark's own file splitting outperforms an extra shuffle.
_MIN_AUTO_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across cores if the input is too small to auto-split."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = filesystem.size_in_bytes(spark, f"{data_dir}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if n_partitions > 1 and size_bytes < n_cores * _MIN_AUTO_SPLIT_BYTES:
        return docs.repartition(n_partitions, "doc_id")
    return docs


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the documents labelled toxic as positives and all of `docs` as unlabelled data.

    Each cluster of exact or near-duplicates counts once; otherwise, ordinary words in a heavily
    duplicated text would be learned as toxic. Labelled clusters are assumed to be a representative
    sample, so their toxic fraction is the class prior. Non-toxic labels are never used as negative
    examples. Null labels and labels for documents outside `docs` are ignored. A cluster is toxic
    if any of its labels is toxic.
    """
    toxic_flags = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    # Key texts by content hash so that duplicates with null or non-unique ids are also grouped.
    text_id = F.xxhash64("text")
    labelled = docs.select("doc_id", text_id.alias("text_id")).join(
        toxic_flags, "doc_id"
    )
    toxic_flags = labelled.groupBy(F.col("text_id").alias("doc_id")).agg(
        F.max("toxic").alias("toxic")
    )
    texts, toxic_flags = _deduplicate_texts(
        docs.select(text_id.alias("doc_id"), "text"), toxic_flags
    )
    (prior,) = toxic_flags.agg(F.avg("toxic")).first()
    toxic_ids = materialize_lookup(
        toxic_flags.filter(F.col("toxic") == 1).select("doc_id"), "confirmed-toxic"
    )
    return fit_toxicity(texts.join(toxic_ids, "doc_id", "semi"), texts, prior or 0.0)


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"Name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return BytePairCodec.from_rank_file(os.path.join(resolved_dir, RANK_FILE))


def _deduplicate_texts(
    texts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one text per duplicate cluster, preferring a toxic one, and those texts' labels."""
    members = cluster_by_jaccard(texts).select("doc_id", "class_id", "n_rows")
    members = materialize(members.join(labels, "doc_id", "left"), "group-members")
    representatives = members.groupBy("class_id").agg(
        F.max(F.struct("toxic", "doc_id")).alias("one")
    )
    representatives = materialize(representatives.select("one.*"), "group-verdicts")
    clusters = members.join(
        representatives.select("doc_id", F.lit(True).alias("kept")), "doc_id", "left"
    )
    return (
        select_representative_rows(texts, clusters.fillna({"kept": False})),
        representatives,
    )
