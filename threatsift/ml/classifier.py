"""Score, save and load a fitted classifier together with its feature pipeline."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.evaluation import with_computed
from threatsift.ml.features import TextFeatures
from threatsift.ml.forest import ForestModel
from threatsift.ml.vectors import Vectorizer
from threatsift.ml.vote import EnsembleMember, VotingModel, mean_probabilities
from threatsift.sources import filesystem


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier and its feature pipeline.

    `pipeline` holds the feature stages, plus an MLlib classifier unless `vote` or `forest` is set.
    A single-class classifier has no pipeline and always predicts that class.
    """

    classes: tuple[int, ...]
    text: TextFeatures | None = None
    pipeline: PipelineModel | None = None
    vote: VotingModel | None = None
    forest: ForestModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, in the order of `classes`, and the top class as `prediction`.

        A voting ensemble also adds `member_probabilities`.
        """
        output_cols = df.columns
        if self.pipeline is None:
            scored_df, probabilities = df, F.array(F.lit(1.0))
        elif self.vote:
            output_cols = [*output_cols, "member_probabilities"]
            scored_df = self._voted(df, output_cols[-1], as_probabilities=True)
            shape = len(self.vote.weights), len(self.classes)
            probabilities = mean_probabilities(F.col(output_cols[-1]), *shape)
        elif self.forest:
            tokenized_df = self.text.with_tokens(df)
            probabilities = F.col("_shares")
            scored_df = self.forest.with_scores(
                tokenized_df, self._vectorizer, "_shares"
            )
        else:
            scored_df = self.pipeline.transform(
                self.text.with_terms(df) if self.text else df
            )
            probabilities = vector_to_array(F.col("_probability"))
        scored_df = with_computed(scored_df, "probabilities", probabilities)
        prediction = self.likeliest(F.col("probabilities")).alias("prediction")
        return scored_df.select(*output_cols, "probabilities", prediction)

    def margins(self, df: DataFrame) -> DataFrame:
        """Add a `margins` column with each ensemble member's raw score for each class."""
        scored_df = self._voted(df, "margins", as_probabilities=False)
        return scored_df.select(*df.columns, "margins")

    def _voted(
        self, df: DataFrame, output_col: str, as_probabilities: bool
    ) -> DataFrame:
        tokenized_df = self.text.with_tokens(df)
        return self.vote.with_scores(
            tokenized_df, self._vectorizer, output_col, as_probabilities
        )

    @cached_property
    def _vectorizer(self) -> Vectorizer:
        return self.text.vectorizer(self.pipeline)

    def likeliest(self, probabilities: Column) -> Column:
        """Return the class with the highest probability; ties go to the lowest class."""
        position = F.array_position(probabilities, F.array_max(probabilities))
        return F.element_at(F.lit(list(self.classes)), position.cast("int"))

    def probability_of(self, label: int) -> Column:
        """Return the probability of class `label` as a column of a scored DataFrame."""
        if label not in self.classes:
            return F.lit(0.0)
        return F.col("probabilities")[self.classes.index(label)]

    def with_members(self, members: Sequence[EnsembleMember]) -> Classifier:
        return replace(self, vote=self.vote and self.vote.only(members))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`. Settings are written last so a partial save is never loaded."""
        filesystem.write_text(spark, f"{path}/settings.json", "")
        if self.pipeline:
            self.pipeline.write().overwrite().save(f"{path}/pipeline")
        if self.vote:
            filesystem.write_bytes(spark, f"{path}/vote.npz", self.vote.to_bytes())
        if self.forest:
            filesystem.write_bytes(spark, f"{path}/forest.npz", self.forest.to_bytes())
        has_rare_terms = bool(self.vote) and self.vote.rare is not None
        if has_rare_terms:
            self.vote.rare.write.parquet(f"{path}/rare_terms", "overwrite")
        settings = {
            "classes": self.classes,
            "text": self.text and asdict(self.text),
            "has_pipeline": bool(self.pipeline),
            "has_vote": bool(self.vote),
            "has_forest": bool(self.forest),
            "has_rare_terms": has_rare_terms,
        }
        filesystem.write_text(
            spark, f"{path}/settings.json", json.dumps(settings, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        if not (settings_json := filesystem.read_text(spark, f"{path}/settings.json")):
            raise FileNotFoundError(
                f"There is no saved model in {path}; train it first"
            )
        settings = json.loads(settings_json)
        text = None
        pipeline = None
        vote = None
        forest = None
        if text_config := settings["text"]:
            text = TextFeatures(
                **{**text_config, "stop_words": tuple(text_config["stop_words"])}
            )
        if settings["has_pipeline"]:
            pipeline = PipelineModel.load(f"{path}/pipeline")
        if settings["has_vote"]:
            has_rare_terms = settings.get("has_rare_terms")
            rare_terms_df = (
                spark.read.parquet(f"{path}/rare_terms") if has_rare_terms else None
            )
            vote = VotingModel.from_bytes(
                filesystem.read_bytes(spark, f"{path}/vote.npz"), rare_terms_df
            )
        if settings.get("has_forest"):
            forest = ForestModel.from_bytes(
                filesystem.read_bytes(spark, f"{path}/forest.npz")
            )
        return cls(tuple(settings["classes"]), text, pipeline, vote, forest)
