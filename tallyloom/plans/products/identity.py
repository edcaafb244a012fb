"""Identify relisted SKUs of the same product through shared marketplace listings (ASINs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import UNKNOWN, ascii_upper
from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.components import build_shared_key_edges, with_component_totals
from tallyloom.plans.cleaning.warehouse import read_warehouse_sales
from tallyloom.sources.scratch import materialize


def group_skus_by_product(warehouse_sales: DataFrame) -> DataFrame:
    """Return each valid SKU with its group's minimum SKU, SKU count and total revenue.

    A group is a connected component of SKUs linked by shared listings. Blank and placeholder SKUs
    are excluded because they would link unrelated products.
    """
    sku = F.col("sku")
    is_placeholder = (F.length(sku) == len(UNKNOWN)) & (
        ascii_upper(sku) == UNKNOWN.upper()
    )
    valid_sales = warehouse_sales.filter((F.trim(sku) != "") & ~is_placeholder)
    listings = materialize(sum_by(valid_sales, ["sku", "asin"], "amount", "revenue"))
    groups = with_component_totals(
        sum_by(listings, ["sku"], "revenue", "revenue"),
        "sku",
        build_shared_key_edges(listings, "sku", "asin"),
        group_sku=F.min("sku"),
        group_size=F.count("*"),
        group_revenue=F.sum("revenue"),
    )
    return groups.drop("revenue")


def run_product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relisted SKUs of the same product and report their combined revenue."""
    return group_skus_by_product(read_warehouse_sales(spark, data_dir))
