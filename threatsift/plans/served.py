"""Training and loading of the four models used by the detection jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from threatsift.ml import recipes
from threatsift.ml.classifier import Classifier
from threatsift.ml.serving import (
    FLOOD_MODEL,
    INJECTION_MODEL,
    SERVED_MODELS,
    WEB_MODEL,
    XSS_MODEL,
    ModelPredictor,
)
from threatsift.operators.payloads import INJECTION_CORPUS, XSS_CORPUS
from threatsift.operators.splits import DEFAULT_SEED, assign_holdout
from threatsift.plans.experiment import filter_training_rows
from threatsift.plans.site import Site
from threatsift.rules import INJECTION, XSS
from threatsift.runtime import run_in_parallel, materialize, create_scratch_folder

log = logging.getLogger(__name__)

PAYLOAD_TEST_SHARE = 0.3
PACKET_TEST_SHARE = 0.2


def fit_web(site: Site) -> tuple[Classifier, DataFrame]:
    """Fit the untuned three-model voting ensemble and return it with its training data."""
    train_df = site.four_class_training_set()
    return recipes.served_web_vote(site.tables.stop_words()).fit(train_df), train_df


def fit_injection(site: Site, seed: int = DEFAULT_SEED) -> tuple[Classifier, DataFrame]:
    """Fit the SQL injection model and return it with the corpus, flagged by `is_test`."""
    df = assign_holdout(
        site.examples(INJECTION_CORPUS, INJECTION), PAYLOAD_TEST_SHARE, seed
    )
    return recipes.injection_boosting(seed).fit(filter_training_rows(df)), df


def fit_xss(site: Site, seed: int = DEFAULT_SEED) -> tuple[Classifier, DataFrame]:
    """Fit the cross-site scripting model and return it with the corpus, flagged by `is_test`."""
    df = assign_holdout(site.examples(XSS_CORPUS, XSS), PAYLOAD_TEST_SHARE, seed)
    return recipes.xss_logistic().fit(filter_training_rows(df)), df


def fit_flood(site: Site, seed: int = DEFAULT_SEED) -> tuple[Classifier, DataFrame]:
    """Fit the flood model and return it with the training capture, flagged by `is_test`."""
    packets = site.counted_records("train")
    packets = packets.select("ingest_seq", "event_time", "src_ip", "count", "label")
    df = assign_holdout(materialize(packets, "packets"), PACKET_TEST_SHARE, seed)
    return recipes.fit_flood_forest(filter_training_rows(df), seed), df


_FITTERS = {
    WEB_MODEL: fit_web,
    INJECTION_MODEL: fit_injection,
    XSS_MODEL: fit_xss,
    FLOOD_MODEL: fit_flood,
}


def load_predictor(
    site: Site, models_dir: str | None, model_names: Sequence[str] = SERVED_MODELS
) -> ModelPredictor:
    """Load the named models, failing if one is missing from `models_dir`.

    If `models_dir` is None, as on a first run, the models are first fitted and saved to a scratch
    directory. Training is seeded, so they match the training jobs' models, except that the web
    model skips hyperparameter search.
    """
    if models_dir is None:
        log.info("No models folder was given; fitting %s first", ", ".join(model_names))
        models_dir = create_scratch_folder(site.spark, "models")

        def fit_and_save(name: str) -> None:
            classifier, _ = _FITTERS[name](site)
            classifier.save(site.spark, f"{models_dir}/{name}")

        run_in_parallel(
            site.spark, *[partial(fit_and_save, name) for name in model_names]
        )
    return ModelPredictor.load(site.spark, models_dir, model_names)
