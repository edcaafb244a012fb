"""Segment export customers by buying behaviour using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import cast_to_double
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.plans.customers.loyalty import (
    DEFAULT_AS_OF_DATE,
    compute_customer_activity,
)
from tallyloom.plans.models.convergence import MAX_ITERATIONS, require_convergence
from tallyloom.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "purchase_days", "revenue")


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based `segment` label to each row from `compute_customer_activity`.

    The RFM features are log-transformed and standardised. Otherwise revenue would dominate the
    other two, and the largest customer would form its own cluster.
    """
    customers = materialize(cast_to_double(activity, "revenue"))
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = customers.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]
    features = customers.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    k_means = KMeans(
        featuresCol="point", predictionCol="segment", k=num_segments, seed=seed
    )
    model = k_means.setMaxIter(MAX_ITERATIONS).setTol(0.005).fit(features)
    require_convergence("segment", model.summary.numIter)
    return model.transform(features).drop("point")


def run_customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster export customers by buying behaviour, into five segments by default."""
    return segment_customers(
        compute_customer_activity(read_exports(spark, data_dir), as_of), segments
    )
