"""Reports on cleaned domestic sales.

All rows are included regardless of status or currency, and `orders` is a row count. In these
reports, `category` holds the style. See `plans.revenue.net` for revenue net of cancellations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.operators.aggregates import sum_and_count_by, sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.ranking import top_k, top_keys
from tallyloom.plans.cleaning.sales import read_sales
from tallyloom.sources.reports import write_report
from tallyloom.sources.scratch import materialize
from tallyloom.sources.views import register_views


def top_categories(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` styles by revenue, with `style` renamed to `category`."""
    return top_keys(sales, "style", "amount", k).withColumnRenamed("style", "category")


def compute_monthly_style_revenue(sales: DataFrame) -> DataFrame:
    """Sum exact revenue by style and month start date, which is null for undated rows."""
    return sum_by(
        sales, ["style", month_start(F.col("date")).alias("month")], "amount", "revenue"
    )


def filter_to_top_styles(monthly_revenue: DataFrame, k: int = 5) -> DataFrame:
    """Filter `compute_monthly_style_revenue` output to the dated rows of the top `k` styles.

    Undated revenue counts towards the ranking, so a top style may have no output rows. Each
    style's months are collected into an array before ranking to avoid a second scan of the sales;
    two-digit years limit the array to 1,200 months.
    """
    styles = monthly_revenue.groupBy(F.col("style").alias("category")).agg(
        F.sum("revenue").alias("total"),
        F.collect_list(F.struct("month", "revenue")).alias("months"),
    )
    style_months = top_k(styles, "total", k, ["category"]).select(
        "category", F.inline("months")
    )
    report = drop_missing(style_months, "month").select("month", "category", "revenue")
    return cast_to_double(report, "revenue")


def monthly_sales_by_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return monthly revenue for the `k` best-selling styles, sorted by month and style."""
    return filter_to_top_styles(compute_monthly_style_revenue(sales), k).orderBy(
        "month", "category"
    )


def compute_sku_and_fulfilment_totals(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the exact `totals` for the SKU and fulfilment reports in one scan of the sales.

    Fulfilment has low cardinality, so it adds few groups per task compared with SKU alone.
    """
    keys = ["sku", "fulfilment"]
    totals = sum_and_count_by(
        sales, keys, "amount", "revenue", "orders", separately=True
    )
    materialized_totals = materialize(totals)
    by_sku, by_fulfilment = (
        materialized_totals.filter(F.col("by") == key_index).select(
            key, "revenue", "orders"
        )
        for key_index, key in enumerate(keys)
    )
    return by_sku.withColumnRenamed("revenue", "total_gross"), by_fulfilment


def top_product_sku_by_amount(
    sales: DataFrame, k: int = 10, totals: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` SKUs by revenue. The placeholder SKU is included in the ranking.

    Pass `totals` to reuse precomputed totals per SKU.
    """
    if totals is None:
        totals = sum_and_count_by(sales, ["sku"], "amount", "total_gross", "orders")
    return cast_to_double(top_k(totals, "total_gross", k, ["sku"]), "total_gross")


def sales_by_fulfilment(sales: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return revenue and row count per fulfilment type, including null.

    Pass `totals` to reuse precomputed totals per fulfilment type.
    """
    if totals is None:
        totals = sum_and_count_by(sales, ["fulfilment"], "amount", "revenue", "orders")
    return cast_to_double(totals, "revenue")


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best-selling styles and register them as the view `top_categories`."""
    categories = top_categories(read_sales(spark, data_dir))
    register_views(top_categories=categories)
    return categories


def run_monthly_sales_by_category(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the monthly revenue of the five best-selling styles."""
    report = monthly_sales_by_category(read_sales(spark, data_dir))
    return write_report(report, output_root, "monthly_sales_by_category")


def run_top_product_sku_by_amount(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the top ten domestic SKUs by revenue."""
    report = top_product_sku_by_amount(read_sales(spark, data_dir))
    return write_report(report, output_root, "top_product_sku_by_amount")


def run_sales_by_fulfilment(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write revenue and row count per fulfilment type."""
    report = sales_by_fulfilment(read_sales(spark, data_dir))
    return write_report(report, output_root, "sales_by_fulfilment")
