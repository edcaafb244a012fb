"""Compare prices across sales channels on the base price sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import CHANNELS
from tallyloom.functions.rowwise import row_count, row_max, row_min, row_sum
from tallyloom.operators.columns import prevent_filter_pushdown, convert_columns
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.joins import Lookup, lookup_join
from tallyloom.plans.cleaning.prices import read_pricing


def unpivot_channel_prices(pricing: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per non-null `price`, with its `channel` label and the `id_cols`."""
    structs = [
        F.struct(F.lit(label).alias("channel"), F.col(name).alias("price"))
        for name, label in CHANNELS.items()
    ]
    return drop_missing(pricing.select(*id_cols, F.inline(F.array(*structs))), "price")


def nullify_zero_prices(pricing: DataFrame) -> DataFrame:
    """Replace non-positive channel prices with null. Price sheets use 0 for "not listed"."""
    return convert_columns(pricing, CHANNELS, lambda price: F.when(price > 0, price))


def channel_price_position(pricing: DataFrame) -> DataFrame:
    """Compute lowest-price and highest-price counts and a price index per category and channel.

    Only rows with at least two positive prices are compared. Ties count for every tied channel,
    and a `price_index` of 1 means the channel's price equals the row average.
    """
    rows = nullify_zero_prices(pricing).withColumn("priced", row_count(CHANNELS))
    statistics = {
        "lowest": row_min(CHANNELS),
        "highest": row_max(CHANNELS),
        "mean": row_sum(CHANNELS) / F.col("priced"),
    }
    comparable = (
        prevent_filter_pushdown(rows, "priced")
        .filter(F.col("priced") >= 2)
        .withColumns(statistics)
    )
    prices = unpivot_channel_prices(comparable, "category", *statistics)
    price = F.col("price")
    return prices.groupBy("category", "channel").agg(
        F.count("*").alias("priced_rows"),
        F.count_if(price == F.col("lowest")).alias("cheapest_rows"),
        F.count_if(price == F.col("highest")).alias("dearest_rows"),
        F.avg(price / F.col("mean")).alias("price_index"),
    )


def price_list_conflicts(pricing: DataFrame) -> DataFrame:
    """Return the SKU and channel pairs with more than one distinct price on the price sheet.

    Prices are parsed and shuffled only for the few SKUs that appear more than once.
    """
    duplicate_skus = Lookup.of(
        pricing.groupBy("sku").count().filter(F.col("count") > 1), "sku"
    )
    prices = unpivot_channel_prices(
        lookup_join(pricing, duplicate_skus, how="left_semi"), "sku"
    )
    price_ranges = prices.groupBy("sku", "channel").agg(
        F.count_distinct("price").alias("price_count"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    return price_ranges.filter(F.col("price_count") > 1)


def run_channel_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels usually have the lowest or highest price in each category."""
    return channel_price_position(read_pricing(spark, data_dir))


def run_price_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that the price sheet lists with conflicting prices on the same channel."""
    return price_list_conflicts(read_pricing(spark, data_dir))
