"""Check that fitting MLlib tree models does not recompute feature vectors."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from threatsift.ml.training import fit_estimator


def test_gbt_fit_computes_each_feature_vector_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda row_id: udf_calls.add(1) or [float(row_id)], "array<double>"
    )
    columns = {
        "label": F.col("id") % 2,
        "features": array_to_vector(counting_udf("id")),
    }
    train_df = spark.range(40, numPartitions=1).withColumns(
        {**columns, "weight": F.lit(1.0)}
    )
    fit_estimator(GBTClassifier(maxIter=1, maxDepth=1), train_df, (0, 1))
    assert udf_calls.value == 40
