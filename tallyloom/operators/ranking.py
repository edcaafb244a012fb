"""Sorting, top-k, running totals and medians that avoid single-task bottlenecks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import sum_by
from tallyloom.operators.columns import alias_columns
from tallyloom.sources.scratch import materialize


def sort_rows(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Globally sort a DataFrame whose sort keys may be heavily skewed.

    A plain `orderBy` sends all tied rows to one task. Using the source partition id as a
    tiebreaker lets the range partitioner split them across tasks.
    """
    return (
        df.withColumn("_tie", F.spark_partition_id())
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )


def first_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`. Each task keeps only its local top `n`."""
    return df.orderBy(*order_by).limit(n)


def top_k(
    df: DataFrame, value_col: str, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by descending `value_col`, then ascending `tiebreakers`."""
    return first_n(df, [F.desc(value_col), *tiebreakers], k)


def top_keys(df: DataFrame, key_col: str, value_col: str, k: int) -> DataFrame:
    """Return the top `k` keys by sum of `value_col`, selecting only the key column."""
    return top_k(
        sum_by(df, [key_col], value_col, "_total"), "_total", k, [key_col]
    ).select(key_col)


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    Spark also applies the rank limit before the shuffle, so a large group contributes at most
    `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum `running_<name>` and a group total `total_<name>` for each value.

    Sums reset for each `within` group, and `order_by` must be unique within a group. A plain
    window would process a whole group in one task. Instead, rows are range-partitioned into
    blocks, each block is summed independently, and only block totals are exchanged.
    """
    # A struct keeps the group usable as a join key even if it contains nulls or `within` is empty.
    keys = {"_group": F.struct(F.lit(0), *within), "_block": F.spark_partition_id()}
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    blocks = materialize(df.repartitionByRange(*within, *order_by).withColumns(keys))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(*keys)
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    block_sums = {}
    offset_exprs = {}
    output_exprs = {}
    for name, value in values.items():
        block_sums[name] = F.sum(value)
        offset_exprs[f"_before_{name}"] = F.sum(name).over(preceding_window)
        offset_exprs[f"_total_{name}"] = F.sum(name).over(group_window)
        output_exprs[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.sum(
            value
        ).over(running_window)
        output_exprs[f"total_{name}"] = F.coalesce(
            f"_total_{name}", F.sum(value).over(block_window)
        )

    # Only groups spanning multiple blocks need offsets, so there are at most two rows per block.
    offsets_df = (
        blocks.groupBy(*keys)
        .agg(*alias_columns(block_sums))
        .select(
            *keys,
            *alias_columns(offset_exprs),
            F.count("*").over(group_window).alias("_blocks"),
        )
        .filter(F.col("_blocks") > 1)
    )
    joined_df = blocks.join(F.broadcast(offsets_df), list(keys), "left")
    return joined_df.select(*df.columns, *alias_columns(output_exprs))


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, like `row_number` but distributed across tasks."""
    numbered_df = with_running_totals(df, order_by, {output_col: F.lit(1)}, within)
    return numbered_df.select(
        *df.columns, F.col(f"running_{output_col}").alias(output_col)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count (`rows`) and exact `median` per key, using the lower middle value."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = with_running_totals(
        histogram, [value_col], {"rows": F.col("_rows")}, within=keys
    )
    running_count = F.col("running_rows")
    total = F.col("total_rows")
    is_median = (2 * running_count >= total) & (
        2 * (running_count - F.col("_rows")) < total
    )
    return cumulative_df.filter(is_median).select(
        *keys, total.alias("rows"), F.col(value_col).alias("median")
    )
