"""Combine domestic and export sales under a common schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.cleaning.exports import read_exports
from tallyloom.plans.cleaning.sales import read_sales

DOMESTIC = "domestic"
EXPORT = "export"


def combine_market_sales(sales: DataFrame, exports: DataFrame) -> DataFrame:
    """Union cleaned sales and tag each row with its `market`. Domestic rows get a null customer."""
    common_cols = ["market", "date", "style", "sku", "qty", "amount"]
    domestic_df = sales.withColumn("market", F.lit(DOMESTIC)).select(*common_cols)
    export_df = exports.withColumns(
        {
            "market": F.lit(EXPORT),
            "qty": F.col("pieces"),
            "amount": F.col("gross_amount"),
        }
    )
    return domestic_df.unionByName(
        export_df.select(*common_cols, "customer"), allowMissingColumns=True
    )


def read_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and combine the domestic and export sales in `data_dir`."""
    return combine_market_sales(
        read_sales(spark, data_dir), read_exports(spark, data_dir)
    )
