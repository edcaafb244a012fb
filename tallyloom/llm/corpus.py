"""Corpus table helpers and column expressions shared by several operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.columns import column
from tallyloom.operators.ranking import first_n
from tallyloom.session import temporary_settings
from tallyloom.sources.buckets import write_bucketed
from tallyloom.sources.scratch import materialize, scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    The default is eight times larger, and an executor holds several copies of each batch. The
    setting is not restored, because results are evaluated lazily after the operator returns.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "8m")


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and eagerly clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(df.sparkSession, cleanup_conf):
        return materialize(df)


def materialize_partitioned(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Like `materialize_and_release`, but bucket by `key` to preserve the existing partitioning."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(df.sparkSession, cleanup_conf):
        return write_bucketed(
            df, scratch_folder(df.sparkSession), [key], num_partitions
        )


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object from this package with its code. Each worker deserializes it once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to `max_rows` distinct rows for classifier training, taking the lowest hashes.

    A plain top-N would send `max_rows` rows from every partition to a single task. Counting first
    allows a hash pre-filter, so only about twice `max_rows` rows are shuffled in total.
    """
    row_hash = F.xxhash64(F.lit(seed), row_as_struct(df))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return first_n(
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct(), [row_hash], max_rows
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns of `df` into a struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    top_bit = F.log2(F.size(sorted_array) + 1).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.sequence(top_bit, F.lit(0)), F.lit(0), advance)
