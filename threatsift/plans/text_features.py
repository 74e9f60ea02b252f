"""Jobs that expose the models' tokens and feature weights as tables for inspection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatsift.functions import tokens
from threatsift.ml import recipes
from threatsift.ml.features import feature_name, vector_entries
from threatsift.ml.training import repartition_deterministically
from threatsift.operators import tfidf
from threatsift.operators.payloads import XSS_CORPUS
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import ROUTE_XSS, XSS, Rules
from threatsift.runtime import materialize


def xss_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and tokenize labelled payloads, keeping each XSS signature as one token."""
    tokens_col = tokens.xss_tokens(F.col("query_text"))
    return _build_token_rows(
        Site(spark, data_dir).payloads(), tokens_col, tokens.XSS_SIGNATURES
    )


def injection_tokens(
    spark: SparkSession, data_dir: str, *, lowercase: bool = False
) -> DataFrame:
    """Tokenize labelled payloads, keeping each SQL injection or XSS signature as one token."""
    tokens_col = tokens.injection_tokens(F.col("query_text"), lowercase)
    return _build_token_rows(
        Site(spark, data_dir).payloads(), tokens_col, tokens.INJECTION_SIGNATURES
    )


def request_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web model's 5,000 unigrams and bigrams with their frequencies and IDF weights."""
    site = Site(spark, data_dir)
    featurizer = recipes.request_features(site.tables.stop_words())
    requests = materialize(site.requests().select("logs"), "requests")
    term_stats = tfidf.compute_term_statistics(
        featurizer.with_terms(requests), requests.count()
    )
    vocabulary = tfidf.get_top_terms(term_stats, featurizer.max_terms)
    return vocabulary.select("term", "term_rank", "occurrences", "documents", "idf")


def request_tfidf_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return web model features per request: TF-IDF weights, and the raw streak as "#count"."""
    vectors, pipeline_model = _vectorize_requests(Site(spark, data_dir, rules))
    indices, values = vector_entries(F.col("features"))
    count_index = len(pipeline_model.stages[0].vocabulary)
    entries = F.arrays_zip(
        F.array_append(indices, count_index).alias("position"),
        F.array_append(values, F.col("count").cast("double")).alias("weight"),
    )
    feature = feature_name(F.col("position"), pipeline_model).alias("feature")
    return vectors.select("ingest_seq", F.inline(entries)).select(
        "ingest_seq", feature, "weight"
    )


def statement_tfidf_features(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute TF-IDF for XSS-routed statements, with IDF fitted on the labelled XSS corpus."""
    site = Site(spark, data_dir, rules)
    featurizer = recipes.XSS_FEATURES
    corpus = site.examples(XSS_CORPUS, XSS)
    vocabulary = tfidf.compute_term_statistics(
        featurizer.with_terms(repartition_deterministically(corpus)), corpus.count()
    )
    statements = featurizer.with_terms(
        site.routed_statements().filter(F.col("route") == ROUTE_XSS)
    )
    return tfidf.compute_tfidf_weights(statements, vocabulary)


def naive_bayes_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = 1.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit naive Bayes on all labelled requests; return log priors and feature log likelihoods."""
    vectors, pipeline_model = _vectorize_requests(Site(spark, data_dir, rules))
    term_sums = vector_to_array(Summarizer.sum(F.col("features")))
    class_stats = vectors.groupBy("label").agg(
        F.array_append(term_sums, F.sum("count").cast("double")).alias("sums"),
        F.count("*").alias("requests"),
    )
    prior = F.col("requests") / F.sum("requests").over(Window.partitionBy())
    smoothed_total = F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x + alpha)
    totals = class_stats.withColumns(
        {"log_prior": F.log(prior), "total": smoothed_total}
    )
    return totals.select(
        "label",
        "log_prior",
        "total",
        F.posexplode_outer("sums").alias("position", "weight_sum"),
    ).select(
        "label",
        feature_name(F.col("position"), pipeline_model).alias("feature"),
        "weight_sum",
        F.log((F.col("weight_sum") + alpha) / F.col("total")).alias("log_likelihood"),
        "log_prior",
    )


def _build_token_rows(
    payloads: DataFrame, tokens_col: Column, signatures: Sequence[str]
) -> DataFrame:
    exploded = payloads.select(
        "ingest_seq", F.posexplode(tokens_col).alias("pos", "token")
    )
    return exploded.withColumn(
        "is_signature", tokens.is_signature(F.col("token"), signatures)
    )


def _vectorize_requests(site: Site):
    """Return labelled requests with text-only feature vectors, and the fitted pipeline."""
    featurizer = recipes.request_features(site.tables.stop_words(), with_count=False)
    requests = site.four_class_requests("logs").select(
        "ingest_seq", "logs", "count", "label"
    )
    documents = materialize(featurizer.with_tokens(requests).drop("logs"), "terms")
    pipeline_model = featurizer.fit(documents).pipeline
    return pipeline_model.transform(featurizer.spelled_out(documents)), pipeline_model
