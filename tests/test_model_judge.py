"""Tests for routing statements to models. All statements are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.support import collect_rows
from threatsift.ml.serving import INJECTION_MODEL, XSS_MODEL, ModelPredictor
from threatsift.rules import INJECTION, XSS, Rules
from threatsift.runtime import create_literal_df


def test_each_model_scores_only_statements_routed_to_it(spark):
    scored_seqs = {}

    def make_stub_model(label):
        def score(df):
            scored_seqs[label] = collect_rows(df, "ingest_seq")
            return df.withColumn("prediction", F.lit(label))

        return SimpleNamespace(score=score)

    statements = [
        "SELECT 1",
        "<b>",
        "SELECT * FROM users WHERE id = 1",
        None,
        "SELECT 1",
    ]
    statements_df = create_literal_df(
        spark, enumerate(statements), "ingest_seq long, statement string"
    )
    predictor = ModelPredictor(
        {INJECTION_MODEL: make_stub_model(INJECTION), XSS_MODEL: make_stub_model(XSS)}
    )
    scored_df = predictor.statements(
        statements_df.withColumn("route", Rules().route(F.col("statement")))
    )

    expected = [
        "SQL Injection",
        "Cross-Site Scripting",
        "Normal",
        "Normal",
        "SQL Injection",
    ]
    assert collect_rows(scored_df, "statement", "prediction") == list(
        zip(statements, expected, strict=True)
    )
    assert scored_seqs == {INJECTION: [0, 4], XSS: [1]}
