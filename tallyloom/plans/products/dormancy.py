"""Find listed SKUs that have stopped selling, as candidates for clearance or delisting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.dates import date_literal
from tallyloom.functions.rowwise import row_min
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.plans.cleaning.markets import read_market_sales
from tallyloom.plans.cleaning.prices import read_pricing
from tallyloom.plans.pricing.channels import nullify_zero_prices


def dormant_listings(
    market_sales: DataFrame, pricing: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Return listed SKUs with no sales in either market in the `idle_days` before `as_of`.

    `last_sold` and `days_idle` are null for SKUs that had never been sold.
    """
    cutoff = date_literal(as_of)
    prices = nullify_zero_prices(exclude_value(pricing, "sku"))
    listings = prices.groupBy("sku").agg(F.min(row_min(CHANNELS)).alias("lowest_price"))
    sku_sales = (
        market_sales.filter((F.col("qty") > 0) & (F.col("date") < cutoff))
        .groupBy("sku")
        .agg(F.max("date").alias("last_sold"), F.sum("qty").alias("units_sold"))
    )
    return (
        drop_missing(listings, "lowest_price")
        .join(sku_sales, "sku", "left")
        .withColumns(
            {
                "units_sold": F.zeroifnull("units_sold"),
                "days_idle": F.datediff(cutoff, "last_sold"),
            }
        )
        .filter(F.isnull("last_sold") | (F.col("days_idle") > idle_days))
    )


def run_dormant_listings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2023, 1, 1),
    idle_days: int = 90,
) -> DataFrame:
    """List the SKUs on the price sheet with no recent sales (the last 90 days by default)."""
    sales = read_market_sales(spark, data_dir)
    pricing = read_pricing(spark, data_dir)
    return dormant_listings(sales, pricing, as_of, idle_days)
