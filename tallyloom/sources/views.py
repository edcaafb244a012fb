"""Temporary views that let analysts query the tables with SQL."""

from pyspark.sql import DataFrame, SparkSession


def register_views(**tables: DataFrame) -> None:
    """Create or replace a temporary view for each DataFrame, named after its keyword argument."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Register a SQL query as a temporary view and return the view as a DataFrame."""
    spark.sql(query).createOrReplaceTempView(name)
    return spark.table(name)
