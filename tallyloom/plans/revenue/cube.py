"""Domestic revenue precomputed for every combination of dashboard filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import cast_to_double
from tallyloom.plans.cleaning.sales import read_sales

CUBE_DIMENSIONS = ("month", "fulfilment", "b2b")


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, units and row count for every combination of the cube dimensions.

    `rolled_up` is the grouping ID bitmask that distinguishes subtotals from null dimension values:
    4 when month is rolled up, 2 for fulfilment and 1 for the B2B flag. Sales are pre-aggregated at
    the finest grain, so the cube does not expand every sales row eight times.
    """
    base_totals = sales.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("amount").alias("revenue"),
        F.sum("qty").alias("units"),
        F.count("*").alias("orders"),
    )
    measures = ("revenue", "units", "orders")
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cast_to_double(
        cube.select("rolled_up", *CUBE_DIMENSIONS, *measures), "revenue"
    )


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute domestic revenue by month, fulfilment and B2B flag, with subtotals."""
    return revenue_cube(read_sales(spark, data_dir))
