"""Skew-tolerant joins, for data where one key may hold a third of the large side's rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.columns import column
from tallyloom.operators.filters import drop_missing
from tallyloom.operators.ranking import top_keys
from tallyloom.sources.filesystem import StoragePath
from tallyloom.sources.parquet import write_parquet
from tallyloom.sources.scratch import materialize, scratch_folder

# A hot key's salt buckets are hash-partitioned, so keep them small enough to balance the load.
_PIECES_PER_PARTITION = 4
# Minimum size of each column value in a broadcast hash table, regardless of on-disk compression.
_BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per join key (`on`).

    Lookups such as one row per SKU grow with the data, so broadcast eligibility is determined
    from the stored size and row count rather than assumed.
    """

    rows: DataFrame
    on: tuple[str, ...]
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, *on: str) -> Self:
        """Store the rows and compare their size with `spark.sql.autoBroadcastJoinThreshold`."""
        spark = df.sparkSession
        path = scratch_folder(spark)
        threshold = _get_broadcast_threshold(spark)
        stored_df = write_parquet(df, path)
        max_rows = threshold // ((len(df.columns) + 1) * _BYTES_PER_VALUE)
        within_threshold = StoragePath(spark, path).size() <= threshold
        return cls(
            stored_df,
            on,
            within_threshold and stored_df.coalesce(1).count() <= max_rows,
        )

    def renamed(self, *names: str) -> Self:
        """Return a lookup over the same stored data with renamed columns."""
        rename_map = dict(zip(self.rows.columns, names, strict=True))
        return replace(
            self, rows=self.rows.toDF(*names), on=tuple(map(rename_map.get, self.on))
        )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a shuffle partition, with a salt bucket count for each."""

    on: Sequence[str]
    splits: DataFrame

    @classmethod
    def of(cls, fact_df: DataFrame, on: Sequence[str]) -> Self:
        """Detect hot keys in a single pass that shuffles only key hashes and row counts."""
        num_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = num_partitions * _PIECES_PER_PARTITION
        counts = fact_df.groupBy(F.xxhash64(*on).alias("_key")).count()
        num_salts = F.ceil(
            F.col("count") / counts.agg(F.sum("count")).scalar() * num_buckets
        )
        # Each hot key exceeds one bucket, so fewer than `num_buckets` keys are broadcast.
        return cls(
            on,
            materialize(
                counts.select("_key", num_salts.alias("_ways")).filter("_ways > 1")
            ),
        )

    def split(self, fact_df: DataFrame) -> DataFrame:
        """Add a `_salt` column that spreads each hot key's rows over buckets. Other keys get 0."""
        # The salt must be deterministic, or task retries can drop or duplicate rows. That rules
        # out random numbers and floating-point sums, and maps cannot be hashed. The partition id
        # spreads out exact duplicates.
        stable_cols = [
            column(name)
            for name, dtype in fact_df.dtypes
            if dtype not in ("float", "double") and "map<" not in dtype
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *stable_cols)
        return (
            self._with_ways(fact_df)
            .withColumn("_salt", F.pmod(row_hash, "_ways"))
            .drop("_ways")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per `_salt` value of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        return self._with_ways(df).withColumn("_salt", salts).drop("_ways")

    def _with_ways(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_key", F.xxhash64(*self.on))
        return (
            keyed_df.join(F.broadcast(self.splits), "_key", "left")
            .fillna(1, "_ways")
            .drop("_key")
        )


def lookup_join(fact_df: DataFrame, *lookups: Lookup, how: str = "inner") -> DataFrame:
    """Join skewed facts to each lookup in turn (`inner`, `left`, `left_semi` or `left_anti`).

    Small lookups are broadcast to avoid shuffling the facts. Large lookups use a shuffle join
    with the hot keys salted.
    """
    joined_df = fact_df
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = joined_df.join(F.broadcast(lookup.rows), list(lookup.on), how)
        elif (hot_keys := HotKeys.of(fact_df, lookup.on)).splits.isEmpty():
            joined_df = joined_df.join(lookup.rows, list(lookup.on), how)
        else:
            salted_df = hot_keys.split(joined_df).join(
                hot_keys.repeat(lookup.rows), [*lookup.on, "_salt"], how
            )
            joined_df = salted_df.drop("_salt")
    return joined_df


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Rows of a skewed key are split into blocks and each block pair becomes a separate join key,
    spreading the output across tasks. The block count is derived from `left`.
    """
    block_counts = left.groupBy(*on).agg(
        F.ceil(F.count("*") / block_rows).alias("_ways")
    )
    skewed_keys = Lookup.of(block_counts.filter("_ways > 1"), *on)
    if skewed_keys.rows.isEmpty():
        return left.join(right, list(on))
    join_keys = [*on, "_left", "_right"]
    # Pin the partition count, or Spark would coalesce these small inputs regardless of output size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        sized_df = lookup_join(df, skewed_keys, how="left").fillna(1, "_ways")
        salted_df = sized_df.withColumn(
            salt_col, F.pmod(F.xxhash64(*map(column, df.columns)), "_ways")
        )
        replica_ids = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        return (
            salted_df.withColumn(replica_col, replica_ids)
            .drop("_ways")
            .repartition(num_partitions, *join_keys)
        )

    left_blocks = salt_and_replicate(left, "_left", "_right").hint("merge")
    return left_blocks.join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    ).drop("_left", "_right")


def as_of_join(
    fact_df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each fact to the latest version of its key where `valid_from_col` <= `time_col`.

    `versions` must be unique by key and `valid_from_col`. Facts with no matching version, a null
    key or a null time get nulls. Both sides are unioned and sorted per salted key, and versions
    are forward-filled, which avoids the row explosion of a range join.
    """
    payload = F.struct(*[name for name in versions.columns if name not in on])
    version_starts = drop_missing(versions, *on, valid_from_col).select(
        *on, F.col(valid_from_col).alias("_at"), payload.alias("_version")
    )
    hot_keys = HotKeys.of(fact_df, on)
    timeline = hot_keys.split(fact_df.withColumn("_at", F.col(time_col))).unionByName(
        hot_keys.repeat(version_starts), allowMissingColumns=True
    )
    is_fact = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(*on, "_salt")
        .orderBy(F.asc_nulls_first("_at"), is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(fill_window)
        )
        .filter(is_fact)
        .select(*fact_df.columns, "_in_force.*")
    )


def keep_top_keys(df: DataFrame, key_col: str, value_col: str, k: int) -> DataFrame:
    """Filter to the top `k` non-null keys by sum of `value_col`, using a semi join."""
    keyed_df = drop_missing(df, key_col)
    return keyed_df.join(
        F.broadcast(top_keys(keyed_df, key_col, value_col, k)), key_col, "left_semi"
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Parse the session's broadcast threshold, such as `10MB` or `-1`, into bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
