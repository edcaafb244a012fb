"""Reports on cleaned export sales. `month` is the source ledger's label, such as `Jun-21`."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import exclude_value
from tallyloom.operators.joins import keep_top_keys
from tallyloom.operators.ranking import first_n, top_k
from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.sources.reports import write_report


def monthly_sales_by_customer(exports: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` month-customer revenue totals in lexicographic, not revenue, order."""
    return cast_to_double(
        first_n(_compute_monthly_revenue(exports), ["month", "customer"], n), "revenue"
    )


def monthly_sales_by_top_customers(exports: DataFrame, k: int = 10) -> DataFrame:
    """Return monthly revenue for the top `k` named customers by total spend."""
    top_customer_sales = keep_top_keys(exports, "customer", "gross_amount", k)
    return cast_to_double(_compute_monthly_revenue(top_customer_sales), "revenue")


def top_intl_product_sku_by_amount(exports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` SKUs by gross amount, excluding freight and other lines with no SKU."""
    total_column = "total_gross_amount"
    totals = sum_by(
        exclude_value(exports, "sku"), ["sku"], "gross_amount", total_column
    )
    return cast_to_double(top_k(totals, total_column, k, ["sku"]), total_column)


def _compute_monthly_revenue(exports: DataFrame) -> DataFrame:
    return sum_by(exports, ["month", "customer"], "gross_amount", "revenue")


def run_monthly_sales_by_customer(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write export revenue for the first ten month-customer groups in lexicographic order."""
    report = monthly_sales_by_customer(read_exports(spark, data_dir))
    return write_report(report, output_root, "monthly_sales_by_customer")


def run_monthly_sales_by_top_customers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the monthly export revenue of the top ten customers by total spend."""
    report = monthly_sales_by_top_customers(read_exports(spark, data_dir))
    return write_report(report, output_root, "monthly_sales_by_top_customers")


def run_top_intl_product_sku_by_amount(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the top ten export SKUs by gross amount."""
    report = top_intl_product_sku_by_amount(read_exports(spark, data_dir))
    return write_report(report, output_root, "top_intl_product_sku_by_amount")
