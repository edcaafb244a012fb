"""Resolve the latest version of order lines that were exported or changed more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, ORDER_LINE_HEADERS
from tallyloom.operators.aggregates import PartitionPlan, deduplicate_mostly_unique
from tallyloom.sources.parquet import read_feed

# Ordering columns for an order line's change messages; the highest values take precedence.
MESSAGE_ORDER = ("changed_at", "update_id")


def dedupe_sales(
    raw: DataFrame, through: str | None = None, deal: PartitionPlan | None = None
) -> DataFrame:
    """Return the last received raw row per order line, with the line's row count as `copies`.

    Ties on `received_at` are broken column by column, keeping the greatest value, so later columns
    never affect earlier ones. If `through` is set, the columns after it are pruned and returned as
    nulls, which avoids scanning and shuffling the long promotion lists.

    `deal` is an optional precomputed `PartitionPlan` for `raw`, keyed by `line_id`.
    """
    text_columns = list(ORDER_LINE_HEADERS)
    selected_columns = (
        text_columns[: text_columns.index(through) + 1] if through else text_columns
    )
    deduplicated = deduplicate_mostly_unique(
        raw.select("line_id", *selected_columns, "received_at"),
        ["line_id"],
        ["received_at"],
        deal,
        copies=F.count("*"),
    )
    null_columns = {
        name: F.lit(None).cast("string")
        for name in text_columns[len(selected_columns) :]
    }
    return deduplicated.withColumns(null_columns).select(
        *DOMESTIC_SALES.columns, "copies"
    )


def is_delete() -> Column:
    """Return a predicate for delete messages. Other change messages contain the full new row."""
    return F.col("change_kind") == "delete"


def run_dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and re-exported order lines, keeping the latest version of each."""
    return dedupe_sales(read_feed(spark, data_dir, DOMESTIC_SALES))
