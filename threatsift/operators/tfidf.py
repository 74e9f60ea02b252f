"""DataFrame-based TF-IDF for vocabularies of any size. Documents store terms in an array column."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.term_counts import count_terms
from threatsift.runtime import materialize_lookup, materialize, ship_package

_MOST_OCCURRENCES_PER_TASK = 1_000_000
# Hash partitioning distributes many small buckets more evenly than one bucket per task.
_PARTS_PER_TASK = 8


def smooth_idf(total_documents: int, doc_freq: Column) -> Column:
    """Compute `ln((1 + N) / (1 + df)) + 1`. Spark's IDF omits the `+ 1`, zeroing common terms."""
    return F.log((1 + total_documents) / (1 + doc_freq)) + 1


def compute_term_statistics(documents_df: DataFrame, total_documents: int) -> DataFrame:
    """Compute total `occurrences`, document frequency (`documents`) and `idf` for each `term`."""
    return (
        explode_terms(documents_df)
        .groupBy("term")
        .agg(
            F.count("*").alias("occurrences"), F.count_if("is_first").alias("documents")
        )
        .withColumn("idf", smooth_idf(total_documents, F.col("documents")))
    )


def compute_subset_statistics(
    documents_df: DataFrame, tokens_col: str, longest: int, subsets: Sequence[Column]
) -> DataFrame:
    """Compute term statistics for the full corpus and each subset, counting terms only once.

    Terms are n-grams of up to `longest` tokens from `tokens_col`. `own_occurrences` and `own_idf`
    have one entry per subset, which is 0 if the term is absent. `holder` is the ID of the only
    document containing the term, or null if it appears in multiple documents.
    """
    ship_package(documents_df.sparkSession)
    predicates = [F.lit(True), *(F.nvl(subset, F.lit(False)) for subset in subsets)]
    doc_counts = documents_df.agg(*map(F.count_if, predicates)).first()
    group_ids = range(len(predicates))
    count_cols = [
        f"{name}_{n}" for n in group_ids for name in ("occurrences", "documents")
    ]

    def count_batch_terms(batches):
        for batch in batches:
            terms, row_indices, term_indices, term_freqs = count_terms(
                batch[0], longest
            )
            doc_ids = np.empty(len(terms), np.int64)
            counts = []
            doc_ids[term_indices] = batch[1].to_numpy()[row_indices]
            for group_flags in batch.columns[2:]:
                mask = group_flags.to_numpy(zero_copy_only=False)[row_indices]
                for weights in (term_freqs * mask, mask):
                    counts.append(
                        np.bincount(term_indices, weights, len(terms)).astype(np.int64)
                    )
            yield pa.record_batch(
                [terms, doc_ids, *counts], ["term", "holder", *count_cols]
            )

    flag_cols = (predicate.alias(f"_in_{n}") for n, predicate in enumerate(predicates))
    flagged_df = documents_df.select(
        tokens_col, F.monotonically_increasing_id().alias("_row"), *flag_cols
    )
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in ("holder", *count_cols))]
    )
    occurrences = [F.sum(f"occurrences_{n}") for n in group_ids]
    doc_freqs = [F.sum(f"documents_{n}") for n in group_ids]
    idf = [
        F.when(doc_freqs[n] > 0, smooth_idf(doc_counts[n], doc_freqs[n])).otherwise(0.0)
        for n in group_ids
    ]
    by_term = flagged_df.mapInArrow(count_batch_terms, schema).groupBy("term")
    return by_term.agg(
        occurrences[0].alias("occurrences"),
        idf[0].alias("idf"),
        F.when(doc_freqs[0] == 1, F.min("holder")).alias("holder"),
        F.array(*occurrences[1:]).alias("own_occurrences"),
        F.array(*idf[1:]).alias("own_idf"),
    )


def explode_terms(documents_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per `term` occurrence; `is_first` is true once per term and document.

    Sorting each array makes duplicates adjacent, so they can be flagged without a shuffle.
    """
    sorted_df = documents_df.select(*keep_cols, F.sort_array("terms").alias("_sorted"))
    exploded_df = sorted_df.select(
        *keep_cols, "_sorted", F.posexplode_outer("_sorted").alias("_place", "term")
    )
    is_duplicate = F.col("term").eqNullSafe(F.get("_sorted", F.col("_place") - 1))
    non_null_df = exploded_df.filter(F.col("term").isNotNull())
    return non_null_df.select(*keep_cols, "term", (~is_duplicate).alias("is_first"))


def get_top_terms(stats_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent terms with a `term_rank`, breaking ties alphabetically."""
    sort_cols = [F.desc("occurrences"), F.asc("term")]
    top_terms_df = stats_df.orderBy(*sort_cols).limit(top_n)
    return top_terms_df.withColumn(
        "term_rank", F.row_number().over(Window.orderBy(*sort_cols))
    )


def compute_tfidf_weights(
    documents_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Compute the L2-normalized TF-IDF `weight` for each document and in-vocabulary `term`.

    The join is salted by document bucket, with one lookup per bucket and term, so frequent terms
    do not cause skew. The task count scales with the input to keep task size bounded.
    """
    materialized_df = materialize(documents_df.select("ingest_seq", "terms"), "terms")
    occurrences = materialized_df.agg(F.sum(F.array_size("terms"))).first()[0] or 0
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, 1 + occurrences // _MOST_OCCURRENCES_PER_TASK)
    salted_df = materialized_df.withColumn(
        "_part", F.pmod(F.xxhash64("ingest_seq"), num_tasks * _PARTS_PER_TASK)
    )
    salted_df = salted_df.repartition(num_tasks, "_part")
    join_keys = ["_part", "term"]
    terms_df = salted_df.select("ingest_seq", "_part", F.explode("terms").alias("term"))
    lookup_df = materialize_lookup(vocabulary_df.select("term", "idf"), "terms")
    salted_lookup_df = (
        terms_df.select(join_keys)
        .distinct()
        .repartition(num_tasks, "term")
        .join(lookup_df, "term")
    )
    matched_df = terms_df.repartition(num_tasks, *join_keys).join(
        salted_lookup_df.repartition(num_tasks, *join_keys), join_keys
    )
    # Repartition by document so the aggregation and the window share one shuffle.
    matched_df = matched_df.repartition(num_tasks, "ingest_seq")
    weights_df = matched_df.groupBy("ingest_seq", "term").agg(
        F.sum("idf").alias("weight")
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("ingest_seq")))
    return weights_df.withColumn("weight", F.col("weight") / l2_norm)
