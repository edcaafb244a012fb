"""Star schema for both markets: a cleaned sales fact table and product, customer and day dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import cast_to_double
from tallyloom.operators.dimensions import Dimension
from tallyloom.plans.cleaning.markets import read_market_sales
from tallyloom.session import map_concurrently
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import materialize, resolve_output_folder

DIMENSIONS = (
    Dimension("product", ("sku", "style")),
    Dimension("customer", ("customer",)),
    Dimension("day", ("date",)),
)


@dataclass(frozen=True)
class StarSchema:
    """Persisted fact and dimension tables. Null customers and dates each get a dimension member."""

    facts: DataFrame
    products: DataFrame
    customers: DataFrame
    days: DataFrame


def build_star_schema(market_sales: DataFrame, root: str) -> StarSchema:
    """Write `fact_sales` and the `dim_*` tables under `root` and validate referential integrity."""
    spark = market_sales.sparkSession
    sales = materialize(market_sales)

    def write_dimension(dimension: Dimension) -> DataFrame:
        return write_parquet(dimension.members(sales), f"{root}/dim_{dimension.name}")

    dim_tables = map_concurrently(spark, write_dimension, DIMENSIONS)
    keyed_sales = sales
    for dimension, dim_table in zip(DIMENSIONS, dim_tables, strict=True):
        keyed_sales = dimension.replace_attributes(keyed_sales, dim_table)
    facts = write_parquet(keyed_sales, f"{root}/fact_sales")

    def validate_foreign_keys(dimension: Dimension, dim_table: DataFrame) -> None:
        violation = dimension.broken_keys(facts, dim_table).first()
        if violation:
            raise RuntimeError(
                f"Facts do not find exactly one {dimension.name}: {violation}"
            )

    map_concurrently(spark, validate_foreign_keys, DIMENSIONS, dim_tables)
    return StarSchema(facts, *dim_tables)


def product_summary(star: StarSchema) -> DataFrame:
    """Compute row count, revenue, distinct named customers and date range per market and product."""
    anonymous_key = (
        star.customers.filter(F.col("customer").isNull())
        .select("customer_key")
        .scalar()
    )
    is_named = ~F.col("customer_key").eqNullSafe(anonymous_key)
    # Safe to broadcast: two-digit years limit the day dimension to one century.
    totals = (
        star.facts.join(F.broadcast(star.days), "day_key")
        .withColumn("named_customer", F.when(is_named, F.col("customer_key")))
        .groupBy("market", "product_key")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("amount").alias("revenue"),
            F.count_distinct("named_customer").alias("customers"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    summary = totals.join(star.products, "product_key")
    return cast_to_double(
        summary.select("market", "sku", "style", *totals.columns[1:]), "revenue"
    )


def run_build_star_schema(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish both markets' sales as a star schema and summarise it per product."""
    root = resolve_output_folder(spark, output_root, "star")
    return product_summary(build_star_schema(read_market_sales(spark, data_dir), root))
