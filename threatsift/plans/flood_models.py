"""Jobs that train and validate the flood classifier on labelled packet captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.ml.serving import FLOOD_MODEL
from threatsift.operators.metrics import class_report
from threatsift.operators.splits import DEFAULT_SEED
from threatsift.plans import served
from threatsift.plans.experiment import Experiment
from threatsift.plans.site import DEFAULT_RULES, Site
from threatsift.rules import PACKET_CLASSES, VALIDATION_CLASSES, Rules, class_name
from threatsift.runtime import run_in_parallel, resolve_job_folder, materialize
from threatsift.sources.exports import report, write_csv

_PACKET_COLUMNS = ("ingest_seq", "event_time", "src_ip", "count", "label")


def train_flood_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train the flood classifier on sliding-window request counts, evaluate it, and save it."""
    classifier, packets = served.fit_flood(Site(spark, data_dir, rules), seed)
    experiment = Experiment(spark, output_dir, FLOOD_MODEL, PACKET_CLASSES)
    scored = experiment.finish_holdout(classifier, packets)
    return scored.select(*_PACKET_COLUMNS, "is_test", "prediction")


def validate_flood_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    models_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the saved flood model against rule-based labels on the validation capture.

    Writes all rows as CSV to `validation`, and reports per-class metrics and the ten earliest rows.
    """
    site = Site(spark, data_dir, rules)
    folder = resolve_job_folder(spark, output_dir)
    classifier = served.load_predictor(site, models_dir, [FLOOD_MODEL]).models[
        FLOOD_MODEL
    ]
    packets = site.counted_records("validation").select(*_PACKET_COLUMNS)
    scored = materialize(classifier.score(packets).drop("probabilities"), "scored")
    results = scored.select(
        *_PACKET_COLUMNS,
        class_name(F.col("label"), VALIDATION_CLASSES).alias("actual_label"),
        class_name(F.col("prediction"), VALIDATION_CLASSES).alias("predicted_label"),
    )
    earliest_rows = results.orderBy("event_time", "ingest_seq").limit(10)
    run_in_parallel(
        spark,
        lambda: write_csv(results, f"{folder}/validation"),
        lambda: report(
            class_report(scored, VALIDATION_CLASSES), folder, "validation/classes"
        ),
        lambda: report(earliest_rows, folder, "validation/earliest_rows"),
    )
    return results
