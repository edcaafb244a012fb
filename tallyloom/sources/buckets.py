"""Bucketed Parquet datasets, which avoid a shuffle when joining or grouping on the bucket keys.

Spark tracks bucketing only in its catalog, so a folder is temporarily registered as an external
table while it is written or opened. Dropping the table does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.session import temporary_settings
from tallyloom.sources.filesystem import StoragePath

# The bucket count scales with the data and can exceed Spark's default limit of 100,000.
_MAX_BUCKETS_SETTINGS = {"spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1)}


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like `write_parquet`, but bucket the output by `keys`.

    The input should be partitioned as by `repartition(num_buckets, *keys)`. Any other partitioning
    is still written correctly, but produces one file per task and bucket.
    """
    spark = df.sparkSession
    path = StoragePath(spark, folder).absolute()
    # With a second concurrent writer, a task sorts its rows only if they span multiple buckets.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    with _temp_table_name(spark) as table_name, temporary_settings(
        spark, writer_settings
    ):
        df.write.bucketBy(num_buckets, *keys).saveAsTable(
            table_name, "parquet", "overwrite", path=path
        )
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read data written by `write_bucketed` with the same keys and bucket count, in any session."""
    quoted_keys = ", ".join("`" + key.replace("`", "``") + "`" for key in keys)
    storage_clause = (
        f"USING parquet CLUSTERED BY ({quoted_keys}) INTO {num_buckets} BUCKETS"
    )
    path = StoragePath(spark, folder).absolute()
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause} LOCATION :path",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a bucketed table and drop the table on exit."""
    table_name = f"tallyloom_buckets_{uuid.uuid4().hex}"
    with temporary_settings(spark, _MAX_BUCKETS_SETTINGS):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
