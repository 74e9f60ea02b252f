"""TF-IDF features for the classifiers, using an exact vocabulary of any size.

The most frequent terms are stored in MLlib stages and broadcast. The rest stay in a table
and are joined. The cutoff between the two affects the query plan, but not the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions import tokens
from threatsift.ml.blocks import SHARD_BITS, Reweighting
from threatsift.ml.vectors import Vectorizer
from threatsift.operators.merging import union_feeds
from threatsift.operators.tfidf import compute_subset_statistics
from threatsift.runtime import (
    materialize_lookup,
    cached,
    materialize,
    ship_package,
    with_join_hint,
)

COUNT_FEATURE = "#count"
BROADCAST_TERMS_SETTING = "spark.threatsift.maxBroadcastTerms"
DEFAULT_BROADCAST_TERMS = 2**18

_CELLS_SCHEMA = "array<struct<position: long, idf: double, weights: array<double>>>"


@dataclass(frozen=True)
class Vocabulary:
    """A fitted `pipeline` for common terms and an optional materialized table of `rare` terms.

    The table has `term`, `idf` and `position`, which encodes a shard and an offset within it. A
    term's weight in a linear model is its `share` times the weight fitted for its `slot`.

    `widths` holds the feature count of each document subset. All subsets use the same positions,
    but each has its own IDF, stored in `own_pipelines` and the table's `own_idf` column, which is 0
    for terms outside its vocabulary. `reweighting` converts `pipeline` vectors to subset vectors.
    """

    pipeline: PipelineModel
    own_pipelines: Sequence[PipelineModel]
    reweighting: Reweighting
    widths: np.ndarray
    rare: DataFrame | None = None
    shards: int = 0
    slots: int = 0


@dataclass(frozen=True)
class TextFeatures:
    """Configuration for converting the text in `column` to a `features` vector.

    Terms are n-grams of up to `longest` tokens. Their TF-IDF weights are L2-normalized, and
    `with_count` appends the row's unscaled `count`. If set, `max_terms` limits the vocabulary to
    the most frequent terms; otherwise every term is kept.
    """

    column: str
    tokenizer: str = "words"
    longest: int = 1
    max_terms: int | None = None
    stop_words: tuple[str, ...] = ()
    with_count: bool = False

    def with_tokens(self, df: DataFrame) -> DataFrame:
        tokenize = {
            "words": lambda text: tokens.word_tokens(text, self.stop_words),
            "xss": tokens.xss_tokens,
            "injection": tokens.injection_tokens,
            "lower-case injection": lambda text: tokens.injection_tokens(
                text, lowercase=True
            ),
        }[self.tokenizer]
        return df.withColumn("_tokens", tokenize(F.col(self.column)))

    def with_terms(self, df: DataFrame) -> DataFrame:
        return self.spelled_out(self.with_tokens(df))

    def spelled_out(self, documents: DataFrame) -> DataFrame:
        """Replace the tokens from `with_tokens` with the n-gram `terms` the MLlib stages expect."""
        terms = tokens.ngrams(F.col("_tokens"), self.longest)
        return documents.withColumn("terms", terms).drop("_tokens")

    def vectorizer(self, pipeline: PipelineModel) -> Vectorizer:
        """Return a vectorizer that computes the same vectors as `pipeline` from token batches."""
        count_model, idf_scaler = pipeline.stages[:2]
        terms = pa.array(count_model.vocabulary, pa.string())
        idf = idf_scaler.getScalingVec().toArray()
        return Vectorizer(terms, idf, self.longest, self.with_count)

    def fit(self, documents: DataFrame, subsets: Sequence[Column] = ()) -> Vocabulary:
        """Fit the vocabulary and IDF weights on the output of `with_tokens` and its `subsets`."""
        spark = documents.sparkSession
        subsets = subsets or [F.lit(True)]
        broadcast_limit = (
            spark.conf.get(BROADCAST_TERMS_SETTING, None) or DEFAULT_BROADCAST_TERMS
        )
        limit = self.max_terms or int(broadcast_limit)
        with (
            cached(
                compute_subset_statistics(documents, "_tokens", self.longest, subsets)
            ) as stats_df,
            cached(self._commonest(stats_df, limit, len(subsets))) as common_df,
        ):
            if not (vocab_size := common_df.count()):
                # Vectors cannot be empty, so fall back to a placeholder term that matches no text.
                placeholder_df = spark.sql("SELECT array('') AS _tokens")
                return self.fit(placeholder_df, [F.lit(True)] * len(subsets))
            vocabulary = self._of_common_terms(common_df, vocab_size)
            if self.max_terms or vocab_size < limit:
                return vocabulary
            rare_stats_df = stats_df.join(
                F.broadcast(common_df.select("term")), "term", "anti"
            )
            return _with_rare_terms(
                vocabulary, materialize(rare_stats_df, "rare-terms"), limit
            )

    def _commonest(
        self, stats_df: DataFrame, limit: int, num_subsets: int
    ) -> DataFrame:
        """Select the most frequent terms here, because CountVectorizer breaks ties arbitrarily."""
        if num_subsets == 1 or not self.max_terms:
            return stats_df.orderBy(F.desc("occurrences"), "term").limit(limit)

        def select_top_terms(subset_idx: int) -> DataFrame:
            ranked_df = stats_df.orderBy(
                F.col("own_occurrences")[subset_idx].desc(), "term"
            )
            return ranked_df.limit(limit).withColumn("_chooser", F.lit(subset_idx))

        def mask_unselected_idf(idf: Column, subset_idx: Column) -> Column:
            return F.when(F.array_contains("_choosers", subset_idx), idf).otherwise(0.0)

        top_df = union_feeds(*map(select_top_terms, range(num_subsets))).groupBy(
            "term", "idf", "own_idf"
        )
        top_df = top_df.agg(F.collect_set("_chooser").alias("_choosers"))
        top_df = top_df.withColumn(
            "own_idf", F.transform("own_idf", mask_unselected_idf)
        )
        return top_df.repartition(1).sortWithinPartitions("term")

    def _of_common_terms(self, common_df: DataFrame, vocab_size: int) -> Vocabulary:
        single_term_df = common_df.select(
            F.array("term").alias("terms"), "idf", "own_idf"
        )
        count_vectorizer = CountVectorizer(
            vocabSize=vocab_size, inputCol="terms", outputCol="_counts"
        )
        count_vectorizer = count_vectorizer.fit(single_term_df)
        table = common_df.select("term", "idf", "own_idf").toArrow()
        term_to_idx = {term: idx for idx, term in enumerate(table["term"].to_pylist())}
        table = table.take([term_to_idx[term] for term in count_vectorizer.vocabulary])
        idf = np.array(table["idf"])
        subset_idfs = np.array(table["own_idf"].combine_chunks().flatten()).reshape(
            vocab_size, -1
        )
        idf_ratios = np.pad(
            subset_idfs / idf[:, None],
            ((0, self.with_count), (0, 0)),
            constant_values=1,
        )
        return Vocabulary(
            self._stages(count_vectorizer, idf),
            [
                self._stages(count_vectorizer, subset_idf)
                for subset_idf in np.ascontiguousarray(subset_idfs.T)
            ],
            Reweighting(
                idf_ratios, count_position=vocab_size if self.with_count else -1
            ),
            np.maximum(np.count_nonzero(subset_idfs, axis=0), 1) + self.with_count,
        )

    def _stages(
        self, count_model: CountVectorizerModel, idf: np.ndarray
    ) -> PipelineModel:
        normalized_col = "_unit" if self.with_count else "features"
        weights = Vectors.dense(idf)
        stages = [
            count_model,
            ElementwiseProduct(
                scalingVec=weights, inputCol="_counts", outputCol="_weighted"
            ),
            Normalizer(inputCol="_weighted", outputCol=normalized_col),
        ]
        if self.with_count:
            stages.append(
                VectorAssembler(
                    inputCols=[normalized_col, "count"], outputCol="features"
                )
            )
        return PipelineModel(stages)


def with_vector_inputs(
    documents: DataFrame, vectorizer: Vectorizer, rare_df: DataFrame | None = None
) -> DataFrame:
    """Add the remaining `VECTOR_INPUTS` columns to the output of `with_tokens`.

    `rare_df` holds the `position`, `idf` and `weights` of each `term` missing from the vectorizer.
    """
    if rare_df is None:
        documents = documents.withColumn("_cells", F.array().cast(_CELLS_SCHEMA))
    else:
        documents = _with_rare_cells(documents, vectorizer, rare_df)
    count = F.col("count") if vectorizer.with_count else F.lit(0)
    return documents.withColumn("_count", count.cast("double"))


def vector_entries(vector: Column) -> tuple[Column, Column]:
    """Return a vector's stored indices and values without densifying it."""
    vector_struct = F.unwrap_udt(vector)
    dense_indices = F.sequence(F.lit(0), F.size(vector_struct["values"]) - 1)
    return F.coalesce(vector_struct["indices"], dense_indices), vector_struct["values"]


def feature_name(position: Column, pipeline: PipelineModel) -> Column:
    """Return the feature name at `position`: a common term or the trailing count feature."""
    names = "\n".join([*pipeline.stages[0].vocabulary, COUNT_FEATURE])
    return F.get(F.split(F.lit(names), "\n"), position)


def _with_rare_cells(
    documents: DataFrame, vectorizer: Vectorizer, rare_df: DataFrame
) -> DataFrame:
    """Add rare terms as `_cells`, without shuffling common terms or rows that have only those."""
    ship_package(documents.sparkSession)
    oov_terms = F.arrow_udf(
        lambda token_batch: vectorizer.other_terms(token_batch), "array<string>"
    )("_tokens")
    indexed_df = documents.withColumns(
        {"_others": oov_terms, "_row": F.monotonically_increasing_id()}
    )
    # Materialize so that both sides of the join see the same row IDs.
    indexed_df = materialize(indexed_df, "terms")

    terms_df = indexed_df.select("_row", F.explode("_others").alias("term"))
    matched_df = terms_df.join(with_join_hint(rare_df), "term").repartition("_row")
    cells_df = matched_df.groupBy("_row").agg(
        F.collect_list(F.struct("position", "idf", "weights"))
    )
    lookup_df = materialize_lookup(cells_df.toDF("_row", "_cells"), "rare-cells")

    has_oov_terms = F.size("_others") > 0
    empty_cells = F.array().cast(_CELLS_SCHEMA)
    joined_df = indexed_df.filter(has_oov_terms).join(lookup_df, "_row", "left")
    return union_feeds(
        joined_df.select(
            *documents.columns, F.coalesce("_cells", empty_cells).alias("_cells")
        ),
        indexed_df.filter(~has_oov_terms).select(
            *documents.columns, empty_cells.alias("_cells")
        ),
    )


def _with_rare_terms(
    vocabulary: Vocabulary, rare_stats_df: DataFrame, limit: int
) -> Vocabulary:
    """Hash-partition rare terms into shards. Terms unique to the same document share one slot.

    Under an L2 penalty, the optimal weights of those terms are proportional to their counts, so
    fitting one shared parameter leaves the optimum unchanged. This covers most rare terms.
    """
    num_subsets = len(vocabulary.widths)
    is_shared = F.col("holder").isNull()
    term_counts = [
        F.count_if(F.col("own_idf")[subset_idx] > 0)
        for subset_idx in range(num_subsets)
    ]
    num_slots, *widths = rare_stats_df.agg(
        F.count_if(is_shared) + F.count_distinct("holder"), *term_counts
    ).first()
    if not (num_shards := math.ceil(2 * num_subsets * num_slots / limit)):
        return vocabulary

    slot_keys = ("holder", "_shared_term")
    sharded_df = rare_stats_df.withColumn(
        "_shared_term", F.when(is_shared, F.col("term"))
    )
    sharded_df = sharded_df.withColumn(
        "_shard", F.pmod(F.xxhash64(*slot_keys), F.lit(num_shards)) + 1
    )
    shard_window = Window.partitionBy("_shard")
    shard_offset = F.shiftleft("_shard", SHARD_BITS) - 1
    squared_norm = F.sum(F.col("occurrences") ** 2).over(
        Window.partitionBy("_shard", *slot_keys)
    )
    rare_df = sharded_df.repartitionByRange(num_shards, "_shard").select(
        *("term", "idf", "own_idf"),
        (
            shard_offset + F.row_number().over(shard_window.orderBy(*slot_keys, "term"))
        ).alias("position"),
        (shard_offset + F.dense_rank().over(shard_window.orderBy(*slot_keys))).alias(
            "slot"
        ),
        (F.col("occurrences") / F.sqrt(squared_norm)).alias("share"),
    )
    rare_df = materialize(rare_df, "rare-terms")
    widths = vocabulary.widths + widths
    return replace(
        vocabulary, widths=widths, rare=rare_df, shards=num_shards, slots=num_slots
    )
