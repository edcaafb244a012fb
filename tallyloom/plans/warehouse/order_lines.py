"""The current version of every order line, kept up to date from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.feeds import DOMESTIC_SALES, SALES_UPDATES
from tallyloom.operators.aggregates import PartitionPlan, deduplicate_mostly_unique
from tallyloom.operators.merging import upsert_newer
from tallyloom.plans.cleaning.versions import MESSAGE_ORDER, dedupe_sales, is_delete
from tallyloom.plans.cleaning.warehouse import clean_warehouse_sales
from tallyloom.sources.parquet import read_feed
from tallyloom.sources.scratch import resolve_output_folder
from tallyloom.sources.versioned import VersionedTable


class OrderLinesTable:
    """A persisted table with one row per order line, cleaned using the warehouse rules.

    Deleted lines are kept as tombstones so that an older message cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root, key=["line_id"])

    def initialize(self, raw_sales: DataFrame) -> None:
        """Load the latest exported row for each order line. Subsequent calls are no-ops."""
        metadata_columns = [
            "line_id",
            F.lit(None).cast("bigint").alias("update_id"),
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(False).alias("deleted"),
        ]
        partition_plan = PartitionPlan.of(raw_sales, ["line_id"])
        order_lines = clean_warehouse_sales(
            dedupe_sales(raw_sales, deal=partition_plan), metadata_columns
        )
        self.table.replace(order_lines, "initial", buckets=partition_plan.tasks)

    def merge(self, updates: DataFrame, batch_id: str) -> None:
        """Upsert change messages. Ordering, batching and duplicates do not affect the result."""
        metadata_columns = [
            "line_id",
            "update_id",
            "changed_at",
            is_delete().alias("deleted"),
        ]
        latest_updates = deduplicate_mostly_unique(
            clean_warehouse_sales(updates, metadata_columns), ["line_id"], MESSAGE_ORDER
        )
        upsert_newer(self.table, latest_updates, MESSAGE_ORDER, batch_id)

    def read(self) -> DataFrame:
        """Return the non-deleted order lines. `update_id` is null for lines that never changed."""
        return self.table.read().filter(~F.col("deleted")).drop("changed_at", "deleted")


def merge_backlog(table: OrderLinesTable, updates: DataFrame, batches: int) -> None:
    """Merge messages in equal-width `update_id` ranges, so an interruption loses at most one batch.

    Each batch ID includes a checksum of its update IDs, so a batch is skipped only if exactly the
    same IDs were already merged.
    """
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    range_width = (max_id - min_id + batches) // batches
    checksum_expr = F.sum(F.xxhash64("update_id").cast("decimal(28,0)"))
    for start_id in range(min_id, max_id + 1, range_width):
        end_id = min(start_id + range_width - 1, max_id)
        batch_updates = updates.filter(F.col("update_id").between(start_id, end_id))
        row_count, checksum = batch_updates.agg(F.count("*"), checksum_expr).first()
        if row_count:
            table.merge(
                batch_updates, f"updates-{start_id}-to-{end_id}-{row_count}-{checksum}"
            )


def run_merge_sales_updates(
    spark: SparkSession, data_dir: str, output_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into the order lines table."""
    table = OrderLinesTable(
        spark, resolve_output_folder(spark, output_root, "order_lines")
    )
    table.initialize(read_feed(spark, data_dir, DOMESTIC_SALES))
    merge_backlog(table, read_feed(spark, data_dir, SALES_UPDATES), batches)
    return table.read()
