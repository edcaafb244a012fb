"""Approximate percentiles of order line amounts, and heavy-hitter SKUs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.operators.aggregates import sum_by
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.scratch import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Size parameter of the KLL sketch; keeps the rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_AMOUNT_SCALE_FACTOR = 10_000
_MERGE_SALT_BUCKETS = 256


def approx_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate amount `PERCENTILES` per month and fulfilment type.

    Amounts are sketched as integers scaled by 10,000 rather than as doubles, so every estimate
    exactly matches an amount in the input.
    """
    scaled_amount = (F.col("amount") * _AMOUNT_SCALE_FACTOR).cast("bigint")
    sketches = (
        _with_merge_salt(sales.select("month", "fulfilment", "amount"))
        .groupBy("month", "fulfilment", "branch")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("month", "fulfilment")
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        for name, rank in PERCENTILES.items()
    }
    return sketches.withColumns(
        {
            name: (estimate / _AMOUNT_SCALE_FACTOR).cast(MONEY_TYPE)
            for name, estimate in estimates.items()
        }
    ).drop("sketch")


def approx_heavy_skus(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every SKU with at least `share` of the rows, and none with less than `share / 2`.

    A frequent-items sketch has a count error below `6 / num_counters` of the rows regardless of row
    order, and the same bound holds for a sum of sketches. Here that bound is a quarter of `share`,
    and the threshold is three quarters of `share`.
    """
    num_counters = math.ceil(24 / share)
    top_k = F.expr(f"approx_top_k(sku, {num_counters}, {num_counters})").alias("top")
    partial_aggregates = materialize(
        _with_merge_salt(sales.select("sku"))
        .groupBy("branch")
        .agg(F.count("*").alias("rows"), top_k)
    )
    sku_counts = partial_aggregates.select(F.inline("top")).toDF("sku", "rows")
    threshold = partial_aggregates.agg(F.sum("rows") * share * 0.75).scalar()
    return sum_by(sku_counts, ["sku"], "rows", "estimated_rows").filter(
        F.col("estimated_rows") >= threshold
    )


def _with_merge_salt(df: DataFrame) -> DataFrame:
    """Add a salt for two-stage merging, as one task could not handle every partition's sketch."""
    return df.withColumn("branch", F.spark_partition_id() % _MERGE_SALT_BUCKETS)


def run_approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per month and fulfilment type."""
    return approx_amount_quantiles(read_sales(spark, data_dir))


def run_approx_heavy_skus(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent SKUs in domestic order lines, with approximate counts."""
    return approx_heavy_skus(read_sales(spark, data_dir), share)
