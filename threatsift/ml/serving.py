"""Inference with saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.ml.classifier import Classifier
from threatsift.operators.merging import union_feeds
from threatsift.rules import (
    PACKET_CLASSES,
    ROUTE_INJECTION,
    ROUTE_XSS,
    SAFE,
    STATEMENT_CLASSES,
    WEB_CLASSES,
    class_name,
)
from threatsift.runtime import run_in_parallel, materialize

# Subdirectories of the models directory for the four models that detection jobs load.
WEB_MODEL, INJECTION_MODEL, XSS_MODEL, FLOOD_MODEL = SERVED_MODELS = (
    "web",
    "sqli",
    "xss",
    "flood",
)
STATEMENT_MODELS = (INJECTION_MODEL, XSS_MODEL)

_MODEL_BY_ROUTE = {ROUTE_INJECTION: INJECTION_MODEL, ROUTE_XSS: XSS_MODEL}


class ModelPredictor:
    """A `threatsift.operators.detections.Predictor` backed by the trained classifiers."""

    request_columns = ("logs",)

    def __init__(self, models: Mapping[str, Classifier]):
        self.models = models

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        models_dir: str,
        model_names: Sequence[str] = SERVED_MODELS,
    ) -> ModelPredictor:
        loaders = [
            partial(Classifier.load, spark, f"{models_dir}/{name}")
            for name in model_names
        ]
        return cls(
            dict(zip(model_names, run_in_parallel(spark, *loaders), strict=True))
        )

    def requests(self, requests: DataFrame) -> DataFrame:
        return self._named(requests, WEB_MODEL, WEB_CLASSES)

    def packets(self, packets: DataFrame) -> DataFrame:
        return self._named(packets, FLOOD_MODEL, PACKET_CLASSES)

    def statements(self, routed_df: DataFrame) -> DataFrame:
        """Classify statements, materializing them once so each model reads only its own route."""
        materialized_df = materialize(routed_df, "routed")
        route = F.col("route")
        scored_dfs = [
            self._named(
                materialized_df.filter(route == model_route),
                model_name,
                STATEMENT_CLASSES,
            )
            for model_route, model_name in _MODEL_BY_ROUTE.items()
        ]
        unmatched_df = materialized_df.filter(
            route.isNull() | ~route.isin(*_MODEL_BY_ROUTE)
        )
        return union_feeds(
            *scored_dfs,
            unmatched_df.withColumn("prediction", F.lit(STATEMENT_CLASSES[SAFE])),
        )

    def _named(
        self, df: DataFrame, model_name: str, classes: Mapping[int, str]
    ) -> DataFrame:
        prediction = class_name(F.col("prediction"), classes).alias("prediction")
        return self.models[model_name].score(df).select(*df.columns, prediction)
