"""Approximate distinct order and SKU counts from monthly HyperLogLog sketches.

Monthly distinct counts are not additive, but their sketches can be merged, so yearly and overall
counts can be estimated without rescanning the sales data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import null_if_unknown, null_if_empty
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import resolve_output_folder

# 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute each month's row count and HLL sketches of its `order_id` values and known SKUs."""
    return sales.groupBy("month").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(null_if_empty(F.col("order_id")), SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg(null_if_unknown(F.col("sku")), SKETCH_BITS).alias("skus"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per `period`: each month, each year, `undated` and `all`.

    The input may have multiple rows per month, so sketches for new batches can simply be appended.
    """

    def estimate_distinct(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(col_name)).alias(
            f"distinct_{col_name}"
        )

    month = F.col("month")
    periods = F.array(
        F.coalesce(month, F.lit("undated")), F.substring(month, 1, 4), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(F.array_compact(periods)))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("orders"),
            estimate_distinct("skus"),
        )
    )


def run_approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct orders and SKUs per month, year and overall."""
    sketches = monthly_sketches(read_sales(spark, data_dir, keep=["order_id"]))
    return estimate_distinct_counts(
        write_parquet(
            sketches, resolve_output_folder(spark, output_root, "monthly_sketches")
        )
    )
