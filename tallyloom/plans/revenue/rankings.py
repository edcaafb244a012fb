"""SKU rankings by revenue. Ties are broken by SKU in ascending order."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.functions.text import UNKNOWN
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_unparsed, exclude_value
from tallyloom.operators.ranking import with_running_totals, top_per_group
from tallyloom.plans.cleaning.markets import DOMESTIC, read_market_sales
from tallyloom.plans.cleaning.sales import read_sales


def top_skus_per_month(market_sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` SKUs by revenue for each market and month.

    The placeholder SKU is ranked only in the domestic market.
    """
    eligible_sales = drop_unparsed(market_sales, "date").filter(
        (F.col("market") == DOMESTIC) | (F.col("sku") != UNKNOWN)
    )
    month = month_start(F.col("date")).alias("month")
    totals = sum_by(eligible_sales, ["market", month, "sku"], "amount", "revenue")
    top_skus = top_per_group(totals, ["market", "month"], [F.desc("revenue"), "sku"], k)
    return cast_to_double(
        top_skus.select("market", "month", "place", "sku", "revenue"), "revenue"
    )


def compute_sku_abc_classes(
    sales: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Compute the rank, cumulative share and ABC class of each known SKU with positive revenue.

    A SKU is in class A if higher-ranked SKUs account for less than `a_share` of total revenue, in
    class B if they account for less than `b_share`, and in class C otherwise.
    """
    revenue = F.col("revenue")
    sku_revenue = sum_by(
        exclude_value(sales, "sku"), ["sku"], "amount", "revenue"
    ).filter(revenue > 0)
    ranked = with_running_totals(
        sku_revenue, [revenue.desc(), "sku"], {"skus": F.lit(1), "money": revenue}
    )
    running_total = F.col("running_money")
    total = F.col("total_money")
    preceding_total = running_total - revenue
    abc_class = F.when(preceding_total < total * a_share, "A").when(
        preceding_total < total * b_share, "B"
    )
    return ranked.select(
        "sku",
        revenue.cast("double"),
        F.col("running_skus").alias("place"),
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def run_top_skus_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling SKUs of every month in each market."""
    return top_skus_per_month(read_market_sales(spark, data_dir))


def run_sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by domestic revenue and assign ABC classes by cumulative share."""
    return compute_sku_abc_classes(read_sales(spark, data_dir))
