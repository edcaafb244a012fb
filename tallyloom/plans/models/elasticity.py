"""Estimate the price elasticity of demand for each style."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import MONEY_TYPE
from tallyloom.operators.filters import drop_unparsed, exclude_value
from tallyloom.plans.cleaning.sales import read_sales

# Slopes below this magnitude are rounding noise and are reported as 0.
NEGLIGIBLE_SLOPE = 1e-6


def compute_weekly_demand(sales: DataFrame) -> DataFrame:
    """Compute `units` and mean `price` per known style and week (Monday to Sunday) with sales."""
    valid_sales = drop_unparsed(exclude_value(sales, "style"), "date").filter(
        (F.col("qty") > 0) & (F.col("amount") > 0)
    )
    weekly_demand = valid_sales.groupBy(
        "style", F.trunc("date", "week").alias("week")
    ).agg(
        F.sum("qty").alias("units"),
        (F.sum("amount") / F.sum("qty")).cast(MONEY_TYPE).alias("price"),
    )
    return weekly_demand.filter(F.col("price") > 0)


def price_elasticity(sales: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Estimate each style's elasticity as the least-squares slope of weekly log units on log price.

    An elasticity of -1.5 means that a 1% higher price is associated with 1.5% fewer units. Styles
    with fewer than `min_weeks` weeks of sales, or with no price variation, are excluded.
    """
    slope = F.regr_slope(F.ln("units"), F.ln("price"))
    estimates = (
        compute_weekly_demand(sales)
        .groupBy("style")
        .agg(
            F.count("*").alias("weeks"),
            F.when(F.abs(slope) >= NEGLIGIBLE_SLOPE, slope)
            .otherwise(0.0)
            .alias("elasticity"),
            (F.min("price") < F.max("price")).alias("price_varies"),
        )
    )
    return estimates.filter((F.col("weeks") >= min_weeks) & F.col("price_varies")).drop(
        "price_varies"
    )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each style's price elasticity from weekly units sold and prices paid."""
    return price_elasticity(read_sales(spark, data_dir))
