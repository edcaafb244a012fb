"""Revenue and cancellation metrics by promotion code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES
from tallyloom.functions.text import MISSING_TOKENS, label_key
from tallyloom.plans.cleaning.sales import parse_sales
from tallyloom.plans.cleaning.versions import dedupe_sales
from tallyloom.sources.parquet import read_feed


def promotion_performance(raw_sales: DataFrame) -> DataFrame:
    """Compute the order line count, cancellation rate and revenue for each promotion `code`.

    Lines are deduplicated to their latest version. Lines without an amount are still counted, since
    cancelled lines often have none. A line's amount is split evenly across its codes, so total
    revenue equals that of the non-cancelled lines with a promotion.
    """
    order_lines = parse_sales(
        dedupe_sales(raw_sales, through="promotion_ids"), keep=["promotion_ids"]
    )
    trimmed_codes = F.transform(
        F.split("promotion_ids", ","), lambda code: F.trim(code)
    )
    lines_with_codes = order_lines.select(
        F.array_except(trimmed_codes, F.lit(list(MISSING_TOKENS))).alias("codes"),
        label_key(F.col("status")).eqNullSafe("CANCELLED").alias("cancelled"),
        "amount",
    )
    amount_per_code = F.when(
        ~F.col("cancelled"), F.try_divide("amount", F.array_size("codes"))
    )
    exploded = lines_with_codes.withColumn("part", amount_per_code).select(
        F.explode("codes").alias("code"), "*"
    )
    return exploded.groupBy("code").agg(
        F.count("*").alias("lines"),
        F.avg(F.col("cancelled").cast("int")).alias("cancel_rate"),
        F.zeroifnull(F.sum("part")).cast("double").alias("revenue"),
    )


def run_promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines, cancellations and revenue per promotion code."""
    return promotion_performance(read_feed(spark, data_dir, DOMESTIC_SALES))
