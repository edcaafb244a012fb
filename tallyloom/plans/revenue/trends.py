"""Revenue trends over time. Rows without a date are excluded.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date
range rather than by the sales volume of a style or SKU.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_index, month_start
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_unparsed
from tallyloom.plans.cleaning.markets import DOMESTIC, EXPORT, read_market_sales
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.plans.reports.domestic import compute_monthly_style_revenue


def combined_monthly_revenue(market_sales: DataFrame) -> DataFrame:
    """Compute monthly domestic and export revenue, with the export share and year-to-date total."""

    def sum_market_revenue(market: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("market") == market, F.col("amount"))))

    monthly_totals = (
        drop_unparsed(market_sales, "date")
        .groupBy(month_start(F.col("date")).alias("month"))
        .agg(
            sum_market_revenue(DOMESTIC).alias("domestic"),
            sum_market_revenue(EXPORT).alias("export"),
        )
    )
    total_revenue = F.col("domestic") + F.col("export")
    ytd_window = Window.partitionBy(F.year("month")).orderBy("month")
    return monthly_totals.select(
        "month",
        F.col("domestic").cast("double").alias("domestic_revenue"),
        F.col("export").cast("double").alias("export_revenue"),
        F.try_divide(F.col("export"), total_revenue.cast("double")).alias(
            "export_share"
        ),
        F.sum(total_revenue).over(ytd_window).cast("double").alias("year_to_date"),
    )


def monthly_growth_by_style(sales: DataFrame) -> DataFrame:
    """Compare each style's monthly revenue with its revenue 1 and 12 calendar months earlier.

    A comparison month with no sales yields null rather than the most recent month with sales.
    """
    style_window = Window.partitionBy("style").orderBy(month_index(F.col("month")))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(style_window.rangeBetween(-months, -months))

    with_lags = compute_monthly_style_revenue(drop_unparsed(sales, "date")).withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )
    previous = F.col("previous_month_revenue")
    growth = F.when(
        previous > 0, (F.col("revenue") - previous) / previous.cast("double")
    )
    return cast_to_double(
        with_lags.withColumn("growth", growth),
        "revenue",
        "previous_month_revenue",
        "previous_year_revenue",
    )


def rolling_sku_revenue(sales: DataFrame) -> DataFrame:
    """Compute each SKU's revenue per day with sales, plus trailing 7-day and 28-day totals."""

    def trailing_window(days: int) -> WindowSpec:
        return Window.partitionBy("sku").orderBy("day_number").rangeBetween(1 - days, 0)

    daily_totals = (
        drop_unparsed(sales, "date")
        .groupBy("sku", "date")
        .agg(F.sum("amount").alias("revenue"), F.sum("qty").alias("units"))
        .withColumn("day_number", F.unix_date("date"))
    )
    rolling_totals = daily_totals.select(
        "sku",
        "date",
        "revenue",
        F.sum("revenue").over(trailing_window(7)).alias("revenue_7d"),
        F.sum("revenue").over(trailing_window(28)).alias("revenue_28d"),
        F.sum("units").over(trailing_window(28)).alias("units_28d"),
    )
    return cast_to_double(rolling_totals, "revenue", "revenue_7d", "revenue_28d")


def run_combined_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domestic and export revenue by calendar month."""
    return combined_monthly_revenue(read_market_sales(spark, data_dir))


def run_monthly_growth_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each style's monthly revenue month over month and year over year."""
    return monthly_growth_by_style(read_sales(spark, data_dir))


def run_rolling_sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each SKU's daily domestic revenue with trailing 7-day and 28-day totals."""
    return rolling_sku_revenue(read_sales(spark, data_dir))
