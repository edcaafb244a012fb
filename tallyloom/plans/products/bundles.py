"""Market basket analysis of styles. A basket is the set of styles in one domestic order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tallyloom.operators.filters import exclude_value
from tallyloom.plans.cleaning.sales import read_sales


def build_style_baskets(sales: DataFrame) -> Baskets:
    """Build baskets from cleaned sales that have an `order_id` and a known style."""
    lines = exclude_value(sales, "style").filter(F.col("order_id") != "")
    return Baskets.of(lines, "order_id", "style")


def find_styles_bought_together(
    sales: DataFrame, k: int = 3, min_orders: int = 2
) -> DataFrame:
    """Return each style's top `k` co-occurring styles. `lift` > 1 means more often than chance."""
    top_pairs = find_top_cooccurring_items(build_style_baskets(sales), k, min_orders)
    return top_pairs.toDF("style", "other_style", "shared_orders", "lift")


def find_frequent_style_sets(
    sales: DataFrame,
    min_size: int = 2,
    max_size: int = 4,
    min_orders: int = 5,
    one_in: int = 20_000,
) -> DataFrame:
    """Return style sets with at least `min_orders` orders and support of at least `1 / one_in`."""
    baskets = build_style_baskets(sales)
    itemsets = find_frequent_itemsets(
        baskets, max(min_orders, math.ceil(baskets.count / one_in), 1), max_size
    )
    return itemsets.select(
        F.col("items").alias("styles"),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("orders"),
    ).filter(F.col("set_size") >= min_size)


def run_styles_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each style, find the three styles most often bought in the same order."""
    return find_styles_bought_together(read_sales(spark, data_dir, keep=["order_id"]))


def run_frequent_style_sets(
    spark: SparkSession,
    data_dir: str,
    min_size: int = 2,
    max_size: int = 4,
    min_orders: int = 5,
    one_in: int = 20_000,
) -> DataFrame:
    """Find sets of styles that are often ordered together, as candidates for bundles."""
    sales = read_sales(spark, data_dir, keep=["order_id"])
    return find_frequent_style_sets(sales, min_size, max_size, min_orders, one_in)
