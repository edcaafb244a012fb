"""Parquet inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.feeds import Feed


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw feed from `<data_dir>/<feed name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.name}.parquet")


def write_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a Parquet folder and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
