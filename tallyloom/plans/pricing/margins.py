"""Compute sales margins from the unit costs on the price sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.filters import drop_missing, exclude_value
from tallyloom.plans.cleaning.markets import read_market_sales
from tallyloom.plans.cleaning.prices import read_pricing


def get_sku_costs(pricing: DataFrame) -> DataFrame:
    """Return one unit cost (`tp`) and `catalog` for each SKU with a known cost.

    If a SKU has conflicting rows, the highest cost is used to keep margins conservative. Ties are
    broken by catalog in ascending order, nulls last.
    """
    sort_key = F.struct(-F.col("tp"), F.isnull("catalog"), "catalog", "tp")
    costs = (
        drop_missing(pricing, "sku", "tp")
        .groupBy("sku")
        .agg(F.min(sort_key).alias("cost"))
    )
    return costs.select("sku", "cost.tp", "cost.catalog")


def margin_by_catalog(market_sales: DataFrame, pricing: DataFrame) -> DataFrame:
    """Compute units, revenue, cost and margin per market and catalog for sales with a known cost.

    Sales are pre-aggregated to avoid join skew, so even a best seller contributes at most two rows.
    """
    sku_sales = (
        exclude_value(market_sales, "sku")
        .filter(F.col("qty") > 0)
        .groupBy("market", "sku")
        .agg(F.sum("qty").alias("units"), F.sum("amount").alias("revenue"))
    )
    totals = (
        sku_sales.join(get_sku_costs(pricing), "sku")
        .groupBy("market", "catalog")
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units").cast("decimal(19,0)") * F.col("tp")).alias("cost"),
        )
    )
    margins = totals.withColumn("margin", F.col("revenue") - F.col("cost"))
    return cast_to_double(margins, "revenue", "cost", "margin")


def run_margin_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin per catalog and market."""
    return margin_by_catalog(
        read_market_sales(spark, data_dir), read_pricing(spark, data_dir)
    )
