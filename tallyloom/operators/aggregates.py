"""Grouped sums, shares of totals and deduplication by key.

All of these use map-side aggregation for frequent keys, so even a key that holds a third of the
rows shuffles only one row per task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.columns import column, alias_columns
from tallyloom.operators.filters import drop_missing

_SORTED_ROWS_PER_TASK = 200_000
_KEY_BUCKETS = 4_096


def count_nulls(rows: DataFrame) -> list[Column]:
    """Build a null-count aggregate for each column, aliased to that column's name."""
    return [F.count_if(column(name).isNull()).alias(name) for name in rows.columns]


def null_profile(rows: DataFrame) -> DataFrame:
    """Return one row with the null count of each column, computed in a single scan."""
    return rows.agg(*count_nulls(rows))


def sum_by(
    rows: DataFrame, keys: Sequence[str | Column], value_col: str, total_col: str
) -> DataFrame:
    """Sum `value_col` per key as `total_col`. Null keys are grouped like any other."""
    return rows.groupBy(*keys).agg(F.sum(value_col).alias(total_col))


def sum_and_count_by(
    rows: DataFrame,
    keys: Sequence[str | Column],
    value_col: str,
    total_col: str,
    count_col: str,
    separately: bool = False,
) -> DataFrame:
    """Aggregate like `sum_by`, adding the row count as `count_col`.

    With `separately`, each key is its own grouping set in a single scan, and `by` holds its index.
    """
    aggregates = [F.sum(value_col).alias(total_col), F.count("*").alias(count_col)]
    if not separately:
        return rows.groupBy(*keys).agg(*aggregates)
    key_index = F.coalesce(
        *[F.when(F.grouping(key) == 0, index) for index, key in enumerate(keys)]
    )
    return rows.groupingSets([[key] for key in keys], *keys).agg(
        *aggregates, key_index.alias("by")
    )


def reaggregate(report: DataFrame, key: str, value_col: str) -> DataFrame:
    """Sum and sort a report by one key for charting, dropping null keys and using 0 for null sums."""
    totals = (
        drop_missing(report, key)
        .groupBy(key)
        .agg(F.zeroifnull(F.sum(value_col)).alias(value_col))
    )
    return totals.orderBy(key)


def share_of_total(
    rows: DataFrame, value_col: str, share_col: str = "share"
) -> DataFrame:
    """Add each row's fraction of the sum of `value_col`; null if that sum is 0."""
    total = rows.agg(F.sum(value_col).cast("double")).scalar()
    return rows.withColumn(share_col, F.try_divide(value_col, total))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the full row with the greatest `order_by` values per key, ranking nulls lowest.

    Ties are broken by the remaining columns from left to right, so the result never depends on row
    order. `extra_aggs` adds named aggregates over each key's rows. Supports streaming DataFrames.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*map(column, [*order_by, *tiebreakers]))).alias("_winner")
    deduplicated = rows.groupBy(*keys).agg(max_row, *alias_columns(extra_aggs))
    return deduplicated.select(*keys, "_winner.*", *extra_aggs).select(
        *map(column, rows.columns), *extra_aggs
    )


@dataclass(frozen=True)
class PartitionPlan:
    """The partition count (`tasks`) that keeps sorts small, and the skewed key buckets (`crowded`).

    Keys are counted in a fixed number of hash buckets to limit the data collected to the driver.
    """

    tasks: int
    crowded: Sequence[int] = ()

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a plan by eagerly counting rows in a scan that reads only the key columns."""
        bucket_sizes = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
        total_rows = sum(bucket_sizes.values())
        if total_rows <= _SORTED_ROWS_PER_TASK:
            return cls(tasks=1)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(cores, math.ceil(total_rows / _SORTED_ROWS_PER_TASK))
        skew_threshold = total_rows / num_tasks + total_rows / _KEY_BUCKETS
        return cls(
            num_tasks,
            [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold],
        )


def deduplicate_mostly_unique(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_plan: PartitionPlan | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Apply `deduplicate_by_key` to a large table in which most keys have only one or a few rows.

    Map-side aggregation saves nothing for such keys and makes each task sort its entire input.
    Instead, rows are counted eagerly and repartitioned by key across enough tasks to keep each sort
    small. Only skewed key buckets that would overload a task are still aggregated before the
    shuffle. Pass `partition_plan` to reuse a precomputed plan.
    """
    if rows.isStreaming:
        return deduplicate_by_key(rows, keys, order_by, **extra_aggs)
    partition_plan = partition_plan or PartitionPlan.of(rows, keys)
    if partition_plan.tasks == 1:
        return deduplicate_by_key(rows, keys, order_by, **extra_aggs)

    is_skewed = _hash_bucket(keys).isin(*partition_plan.crowded)
    repartitioned = rows.filter(~is_skewed).repartition(partition_plan.tasks, *keys)
    deduplicated = deduplicate_by_key(repartitioned, keys, order_by, **extra_aggs)
    if not partition_plan.crowded:
        return deduplicated
    return deduplicated.union(
        deduplicate_by_key(rows.filter(is_skewed), keys, order_by, **extra_aggs)
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
