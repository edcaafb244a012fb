"""Dashboard queries over the stored reports: revenue shares, totals and SKU searches.

The `run_*` entry points first refresh the report that they read.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.numbers import MONEY_TOTAL_TYPE
from tallyloom.operators.aggregates import reaggregate, share_of_total
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import search
from tallyloom.plans.reports import domestic, exports, prices
from tallyloom.sources.reports import read_report
from tallyloom.sources.scratch import scratch_folder

EXTRA_LARGE_SIZES_PATTERN = "-x+l"
TUNICS_AND_DRESSES_PATTERN = "^(tn|dr)[0-9]+"


def fulfilment_share(spark: SparkSession, root: str) -> DataFrame:
    """Return each fulfilment type's fraction of total revenue."""
    report = read_report(spark, root, "sales_by_fulfilment")
    # Sum as decimals: with doubles, offsetting revenues would leave a rounding error, not zero.
    decimal_revenue = report.select(
        "fulfilment", report["revenue"].cast(MONEY_TOTAL_TYPE)
    )
    return cast_to_double(share_of_total(decimal_revenue, "revenue"), "revenue")


def customer_totals(
    spark: SparkSession, root: str, report: str = "monthly_sales_by_customer"
) -> DataFrame:
    """Sum revenue per named customer, using only the rows in a month-customer report."""
    return reaggregate(read_report(spark, root, report), "customer", "revenue")


def search_pricing(spark: SparkSession, root: str, pattern: str | None) -> DataFrame:
    """The channel prices of the SKUs that match a regular expression."""
    return search(read_report(spark, root, "pricing_across_platforms"), "sku", pattern)


def search_price_spread(
    spark: SparkSession, root: str, pattern: str | None
) -> DataFrame:
    """The price spreads of the SKUs that match a regular expression, widest first."""
    matches = search(
        read_report(spark, root, "max_price_diff_across_platforms"), "sku", pattern
    )
    return matches.select("sku", "max_channel_diff", "max_platform", "min_platform")


def run_fulfilment_share(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute each fulfilment type's share of revenue from the stored fulfilment report."""
    root = output_root or scratch_folder(spark)
    domestic.run_sales_by_fulfilment(spark, data_dir, root)
    return fulfilment_share(spark, root)


def run_customer_totals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Aggregate the stored month-customer report by customer."""
    root = output_root or scratch_folder(spark)
    exports.run_monthly_sales_by_customer(spark, data_dir, root)
    return customer_totals(spark, root)


def run_search_pricing(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pattern: str = EXTRA_LARGE_SIZES_PATTERN,
) -> DataFrame:
    """Search the stored channel price report by a SKU pattern."""
    root = output_root or scratch_folder(spark)
    prices.run_pricing_across_platforms(spark, data_dir, root)
    return search_pricing(spark, root, pattern)


def run_search_price_spread(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pattern: str = TUNICS_AND_DRESSES_PATTERN,
) -> DataFrame:
    """Search the stored price spread report by a SKU pattern."""
    root = output_root or scratch_folder(spark)
    prices.run_max_price_diff_across_platforms(spark, data_dir, root)
    return search_price_spread(spark, root, pattern)
