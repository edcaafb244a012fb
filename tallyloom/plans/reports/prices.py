"""Reports on the cleaned price sheet. Duplicate rows and rows without a SKU are retained.

The reports are written unsorted. `sources.reports` sorts them once, on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.rowwise import (
    row_argmax,
    row_argmin,
    row_count,
    row_range,
    row_sum,
)
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.sources.reports import write_report


def build_spread_columns() -> list[Column]:
    """Build columns for a row's price spread and its highest- and lowest-priced channels.

    All three are null if the row has no prices.
    """
    return [
        row_range(CHANNELS).alias("max_channel_diff"),
        row_argmax(CHANNELS).alias("max_platform"),
        row_argmin(CHANNELS).alias("min_platform"),
    ]


def pricing_across_platforms(pricing: DataFrame) -> DataFrame:
    """Select the SKU and one price column per channel."""
    return pricing.select("sku", *CHANNELS)


def max_price_diff_across_platforms(pricing: DataFrame) -> DataFrame:
    """Select the SKU, the channel prices and the columns from `build_spread_columns`."""
    return pricing.select("sku", *CHANNELS, *build_spread_columns())


def avg_price_per_sku(pricing: DataFrame) -> DataFrame:
    """Return each SKU's mean price across all its rows and channels, or null if it has none."""
    avg_price = F.try_divide(F.sum(row_sum(CHANNELS)), F.sum(row_count(CHANNELS)))
    return pricing.groupBy("sku").agg(avg_price.alias("avg_price"))


def run_pricing_across_platforms(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each SKU's prices, with one column for each of the eight channels."""
    report = pricing_across_platforms(read_pricing(spark, data_dir))
    return write_report(report, output_root, "pricing_across_platforms")


def run_max_price_diff_across_platforms(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each row's price spread, with its highest- and lowest-priced channels."""
    report = max_price_diff_across_platforms(read_pricing(spark, data_dir))
    return write_report(report, output_root, "max_price_diff_across_platforms")


def run_avg_price_per_sku(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write each SKU's average price across channels."""
    report = avg_price_per_sku(read_pricing(spark, data_dir))
    return write_report(report, output_root, "avg_price_per_sku")
